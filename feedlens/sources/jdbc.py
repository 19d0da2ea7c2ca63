"""JDBC sink and source for the enriched-article table.

Appends are made idempotent per micro-batch: rows carry ``batch_id``, and before a
batch is appended, rows already stored under that id are deleted, so a retried batch
is stored once.  The delete is one statement issued from the Spark driver through the
JVM's JDBC driver manager; the append itself runs in the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _execute(spark: SparkSession, url: str, sql: str, params=(), props=None) -> None:
    """Run one statement; ``{q}`` in ``sql`` becomes the database's identifier quote."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in (props or {}).items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        quote = conn.getMetaData().getIdentifierQuoteString().strip()
        stmt = conn.prepareStatement(sql.replace("{q}", quote))
        for i, p in enumerate(params, start=1):
            stmt.setLong(i, int(p))
        stmt.executeUpdate()
        stmt.close()
    finally:
        conn.close()


def name_forms(table: str) -> list[tuple[str | None, str]]:
    """Schema (None if not given) and name of ``table`` as a database may have stored
    them: as written, in upper case and in lower case."""
    *_, schema, name = [None, *table.replace('"', "").split(".")]
    return [(schema, name), (schema and schema.upper(), name.upper()), (schema and schema.lower(), name.lower())]


def table_exists(spark: SparkSession, url: str, table: str, props=None) -> bool:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in (props or {}).items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        meta = conn.getMetaData()
        for schema, name in name_forms(table):
            rs = meta.getTables(None, schema, name, None)
            found = rs.next()
            rs.close()
            if found:
                return True
        return False
    finally:
        conn.close()


def append_batch(batch: DataFrame, batch_id: int, url: str, table: str,
                 props: dict[str, str] | None = None, connections: int = 8) -> None:
    """Store one micro-batch in ``table``, replacing rows of an earlier attempt.

    At most ``connections`` tasks write at once.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if table_exists(spark, url, table, props):
        _execute(spark, url, f"DELETE FROM {table} WHERE {{q}}batch_id{{q}} = ?", [batch_id], props)
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "numPartitions", str(connections))
    for k, v in (props or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def read_table(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read the table, split over ``partitions`` ranges of ``partition_column`` if given.

    Predicate pushdown is off: some databases reject pushed string comparisons, and
    Spark applies the filters itself either way.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("pushDownPredicate", "false"))
    if partition_column and partitions:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    for k, v in (props or {}).items():
        reader = reader.option(k, v)
    return reader.load()
