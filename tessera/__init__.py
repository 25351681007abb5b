"""tessera: analytics jobs for tables and streams, written as Spark DataFrame plans.

Subpackages:

- ``sources``: readers that turn raw inputs (tab dumps, delimited files kept as
  byte lines, broker messages) into typed DataFrames, and the table and file sinks.
- ``functions``: column expressions for lenient parsing and cleansing.
- ``operators``: reusable DataFrame-to-DataFrame building blocks (keyed-table
  maintenance, per-key sequences, profiling statistics, ranking, metrics, features).
- ``plans``: the end-to-end jobs, one function of ``(spark, root)`` per job, where
  ``root`` is the folder holding the source tables as ``<name>.parquet``.
- ``streaming``: the continuous fraud detector and its sinks.
"""

__version__ = "0.1.0"
