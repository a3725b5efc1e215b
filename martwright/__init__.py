"""martwright: turn raw retail order lines into a checked star-schema warehouse on Spark.

The package is organised the way the data flows:

* ``sources``   - landing CSV files, Parquet/CSV tables, atomic publication.
* ``functions`` - column expressions: strict parsing, labels, calendar, keys.
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks: quality
  rules, daily snapshots, type 2 histories, point-in-time joins.
* ``plans``     - the retail warehouse assembled from those operators, plus the
  reports and jobs a data team runs on it.
* ``streaming`` - Structured Streaming versions of ingestion and monitoring.

Every operator only builds a lazy plan; the jobs in ``plans.jobs`` and the
streaming runners are the only code that triggers work or writes files.
"""

__version__ = "0.1.0"
