"""Batch and streaming analytics over motor-racing feeds, built on Spark.

The package turns raw racing feeds (CSV and JSON from the timing service,
or the same feeds landed as Parquet) into conformed datasets and championship
reports.  Every job is a composition of Spark DataFrame operations so that
Catalyst prunes columns, pushes filters into scans and plans the shuffles.

Layout:

* ``sources``   - declared feed schemas, typed readers and Parquet writers.
* ``functions`` - column expressions: lineage stamps, names, clock parsing.
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - the racing jobs: ingestion, reports and analytics.
* ``streaming`` - Structured Streaming variants of the ingest and reports.
"""

__version__ = "0.1.0"
