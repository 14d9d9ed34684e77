"""Sources and sinks: tables in, scripts in, run results and audit rows out."""
