"""DataFrame-in, DataFrame-out operators; column names are arguments, never hard-coded."""
