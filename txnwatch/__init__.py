"""Payment-transaction monitoring on Apache Spark.

The package decodes raw payment messages, deduplicates them, applies the
high-spend and impossible-travel rules, keeps a date/hour partitioned Parquet
warehouse of validated transactions, totals ingress per 6-hour event-time
bucket, and produces reconciliation and per-category fraud reports, in batch
and as Structured Streaming queries.

Layout:

* ``functions``  column expressions (time parsing, buckets, money, text)
* ``sources``    topic, JSON-lines, warehouse and sink readers/writers
* ``operators``  DataFrame -> DataFrame building blocks (ingest, rules, reports)
* ``plans``      whole jobs taking ``(spark, data_dir)``, one per report or feed
* ``streaming``  the streaming ingest and its alert, warehouse and totals outputs
"""

__all__ = ["config", "schemas", "session"]
