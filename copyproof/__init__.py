"""copyproof: move tables between systems with Spark and prove that the copy is right.

Sub-packages:

- ``sources``: reading tables and script folders, storing run results.
- ``functions``: column expressions (canonical text, fingerprints, legacy SQL helpers).
- ``operators``: DataFrame-in, DataFrame-out building blocks (reconcile, catalog,
  enrichment, history maintenance, loads, script corpus jobs, profiles).
- ``plans``: whole jobs over a folder of tables, one function per job.
- ``streaming``: Structured Streaming jobs that keep targets in step with a feed.
"""

__version__ = "0.1.0"
