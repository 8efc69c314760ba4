"""inflow: incremental order capture and lake ingestion on Apache Spark.

The library moves rows of a relational orders table through a timestamp
cursor into a message topic, decodes and cleans the messages with
Structured Streaming, appends them to a date-partitioned Parquet lake and
audits every stage (counts, duplicates, rejects, lag, reconciliation).

Layout:

- ``functions``: column expressions (JSON encode/decode, validation, dates).
- ``operators``: ``DataFrame -> DataFrame`` steps shared by batch and stream.
- ``sources``: readers and writers (tables, JDBC, topics, lake, ledger).
- ``streaming``: the Structured Streaming ingest jobs.
- ``plans``: ready-made jobs ``(spark, data_dir, **params) -> DataFrame``
  that read the standard tables from one folder and run one report or job.
"""

__version__ = "0.1.0"
