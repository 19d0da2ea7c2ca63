"""feedlens: news-feed monitoring on Apache Spark.

The package turns landed article-search responses into article events, enriches the
article event log with a detected language and an English sentiment score, stores the
enriched rows, and reports volume, sentiment, language and source breakdowns.  Every
operator is a DataFrame -> DataFrame (or Column -> Column) transform, so the same code
runs in batch and inside Structured Streaming micro-batches.

Sub-packages:

- ``sources``    table readers, the event-log envelope (files or Kafka), JDBC and the
                 enriched store writers.
- ``functions``  column expressions: text assembly, topic matching, time parsing,
                 JSON decode/encode, sentiment labels.
- ``operators``  the data-processing steps: feed ingest, event parsing, log audits,
                 language identification, sentiment scoring, dashboard reports.
- ``plans``      named jobs that read a folder of tables and compose the operators.
- ``streaming``  Structured Streaming jobs: enrich-and-store, live counts, stream dedupe.
"""

__version__ = "0.1.0"
