"""monthpanel: point-in-time client-by-month feature engineering on Apache Spark.

The library turns monthly product labels, card transactions, location visits,
support-dialog embeddings and precomputed sequence embeddings into one row of
model-ready features per (client, report month).  Every job is a plain
``DataFrame -> DataFrame`` composition of Spark SQL operators, so Catalyst
prunes columns, pushes filters into the Parquet scans and plans the shuffles.

Sub-packages:

* ``sources``   -- declared input schemas, table readers and writers.
* ``functions`` -- column expressions: calendar arithmetic, vector maths.
* ``operators`` -- reusable building blocks (label cleaning, history windows,
  geo aggregates, sampling, coverage audit, vector statistics).
* ``plans``     -- end-to-end jobs, each ``(spark, tables_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
