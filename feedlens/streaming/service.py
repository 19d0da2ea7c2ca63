"""The lasting service: enrich the live event log, store the articles and keep the dashboard
panels current.

    python -m feedlens.streaming.service --tables DIR --root DIR --path DIR
    python -m feedlens.streaming.service --tables DIR --root DIR --kafka HOST:PORT \\
        --option kafka.security.protocol=SASL_SSL \\
        --jdbc jdbc:postgresql://HOST/DB --jdbc-option user=news --console

One query enriches the messages and stores them under ``<root>/store``.  A second one follows
the store and adds each micro-batch to the totals under ``<root>/panels``, from which
``read_panels`` makes all six panels.  Three more keep the counts per sentiment, language and
hour under ``<root>/live``.  With ``--jdbc`` another one appends the articles to a database
table.  All restart from their checkpoints.  The service ends when any of them ends.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import panels
from feedlens.plans.models import fitted_model
from feedlens.session import build_session
from feedlens.sources.event_log import read_log_stream
from feedlens.sources.tables import read_table
from feedlens.sources.versions import make_dirs
from feedlens.streaming import jobs
from feedlens.streaming.totals import RunningTotals


def panel_totals(root: str) -> RunningTotals:
    """The totals behind the panels of the service that runs under ``root``."""
    return RunningTotals(f"{root}/panels", panels.TOTALS_SCHEMA, panels.add_up)


def read_panels(spark: SparkSession, root: str) -> DataFrame:
    """The present rows of all panels, also while the service runs."""
    return panels.panel_rows(panel_totals(root).read(spark))


def start(spark: SparkSession, log: DataFrame, tables: str, root: str, available_now: bool = False,
          console: bool = False, jdbc_url: str | None = None, jdbc_table: str = "articles_enriched",
          jdbc_props: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Start the queries of the service on the event-log stream ``log``.

    ``tables`` holds the labelled texts and the lexicon.  ``available_now`` processes what
    is there and ends, for tests and catch-up runs.
    """
    store = f"{root}/store"
    make_dirs(spark, store)
    started = [jobs.start_enrich_store(log, fitted_model(spark, tables), read_table(spark, tables, "sentiment_lexicon"),
                                       store, f"{root}/checkpoints/store", available_now=available_now, name="store")]
    if available_now:
        started[0].awaitTermination()
    started.append(jobs.start_panels(jobs.read_store_stream(spark, store), panel_totals(root),
                                     f"{root}/checkpoints/panels", console, available_now, "panels"))
    rows = jobs.read_store_stream(spark, store)
    results = {"sentiment": jobs.label_counts(rows, "sentiment"), "language": jobs.label_counts(rows, "detected_lang"),
               "hour": jobs.hourly_window_counts(rows, "event_time")}
    started += [jobs.start_complete(result, f"{root}/live/{name}", f"{root}/checkpoints/{name}",
                                    available_now=available_now, name=name) for name, result in results.items()]
    if jdbc_url:
        started.append(jobs.start_database_copy(jobs.read_store_stream(spark, store), jdbc_url, jdbc_table,
                                                f"{root}/checkpoints/database", jdbc_props, available_now, "database"))
    return started


def wait(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until any query ends, stop the others, and raise what ended it, if anything."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


def pairs(options: list[str]) -> dict[str, str]:
    """``KEY=VALUE`` arguments as a dictionary."""
    return dict(x.split("=", 1) for x in options)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--root", required=True)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka")
    source.add_argument("--path")
    parser.add_argument("--topic", default="articles")
    parser.add_argument("--max-per-trigger", type=int, default=None,
                        help="messages (Kafka) or files of one micro-batch")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="of the Kafka connector")
    parser.add_argument("--jdbc", metavar="URL", help="also append the articles to a database")
    parser.add_argument("--jdbc-table", default="articles_enriched")
    parser.add_argument("--jdbc-option", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--console", action="store_true", help="print the counts after every micro-batch")
    args = parser.parse_args(argv)
    spark = build_session()
    log = read_log_stream(spark, args.path, args.kafka, args.topic,
                          max_per_trigger=args.max_per_trigger or (100_000 if args.kafka else 16),
                          options=pairs(args.option))
    wait(spark, start(spark, log, args.tables, args.root, console=args.console, jdbc_url=args.jdbc,
                      jdbc_table=args.jdbc_table, jdbc_props=pairs(args.jdbc_option)))


if __name__ == "__main__":
    main()
