"""Incremental refresh of the order master as order, item, payment and review rows arrive.

New files of the four order-level tables land in one folder per table. A
single streaming query unions the four file streams (each row tagged with its
table and its input position), and ``foreachBatch`` applies each micro-batch:

1. the batch's rows are added to the accumulated store, which is split into
   parts by a hash of the order id, in partitions named after the batch id
   (rewriting only those, so a replayed batch replaces its own earlier attempt
   and never doubles rows);
2. the orders the batch touches are recomputed with
   :func:`mercado.operators.prepare.order_master` from their rows accumulated
   so far and the static lookup tables; only the parts that hold such orders
   are listed and read;
3. the recomputed rows and the touched order ids are written to partitions of
   the same batch id.

The current master is, per order, the rows of the latest batch that touched
it; :func:`current_master` reads it and :func:`compact_master` writes it out
as a plain table. Progress lives in the streaming checkpoint, so a restart
resumes after the last committed batch and late rows are applied whenever
they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mercado.operators.prepare import MASTER_COLUMNS, order_master
from mercado.session import apply_session_conf
from mercado.sources.schemas import ORDINAL, SCHEMAS
from mercado.sources.tables import parquet_ordinal, read_raw_tables, typed_columns

ARRIVING = ["shop_orders", "order_items", "order_payments", "order_reviews"]
STATIC = ["shop_customers", "products", "sellers", "geolocation", "category_translation"]
PARTS = 64


def _arrivals(spark: SparkSession, landing: dict[str, str], files_per_batch: int) -> DataFrame:
    streams = []
    for table in ARRIVING:
        raw = (spark.readStream.schema(SCHEMAS[table])
               .option("maxFilesPerTrigger", files_per_batch).parquet(landing[table]))
        streams.append(raw.select(F.lit(table).alias("table_name"),
                                  *typed_columns(raw, table), parquet_ordinal().alias(ORDINAL)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def _write_partition(df: DataFrame, path: str, batch_id: int, *within: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*within, "batch_id").parquet(path))


def _apply_batch(store: str, static_dir: str, parts: int):
    rows_path = os.path.join(store, "rows")
    master_path = os.path.join(store, "master_log")
    touched_path = os.path.join(store, "touched")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        apply_session_conf(spark)
        arrived = batch.where(F.col("order_id").isNotNull())  # a row without an order joins nothing
        if arrived.isEmpty():
            return
        stored = spark.read.option("basePath", rows_path)
        part = F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int")
        _write_partition(arrived.withColumn("part", part).repartition("part"), rows_path, batch_id, "part")
        new = stored.parquet(os.path.join(rows_path, "part=*", f"batch_id={batch_id}"))
        _write_partition(new.select("order_id").distinct(), touched_path, batch_id)
        touched = spark.read.parquet(touched_path).where(F.col("batch_id") == batch_id).select("order_id")
        hit = [os.path.join(rows_path, f"part={r.part}") for r in new.select("part").distinct().collect()]
        seen = (stored.parquet(*hit).where(F.col("batch_id") <= batch_id)
                .join(touched, "order_id", "left_semi"))
        tables = read_raw_tables(spark, static_dir, STATIC)  # as they are now
        for table in ARRIVING:
            tables[table] = (seen.where(F.col("table_name") == table)
                             .select(*[f.name for f in SCHEMAS[table].fields], ORDINAL))
        _write_partition(order_master(tables), master_path, batch_id)

    return apply


def refresh_master(spark: SparkSession, landing: dict[str, str], static_dir: str, store: str,
                   checkpoint: str, available_now: bool = True, files_per_batch: int = 1_000,
                   interval: str = "1 minute", parts: int = PARTS):
    """Start (or resume) the incremental master refresh.

    ``landing`` maps each of the four arriving tables to its landing folder;
    ``static_dir`` holds the lookup tables (``<table>.parquet``). With
    ``available_now`` the call processes everything that has landed, in
    batches of ``files_per_batch`` files per table, and returns when done. The store
    is split into ``parts``, a number that must stay the same for as long as it is used:
    more of them let a batch of few orders read less, but each batch writes more files.
    """
    apply_session_conf(spark)
    writer = (_arrivals(spark, landing, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_apply_batch(store, static_dir, parts)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def _log_schema(spark: SparkSession) -> StructType:
    """Columns of the recomputed rows, which may not have been written yet."""
    ordinal = StructType().add("file", "string").add("row", "long")
    empty = {t: spark.createDataFrame([], StructType([*SCHEMAS[t].fields, StructField(ORDINAL, ordinal)]))
             for t in [*ARRIVING, *STATIC]}
    return StructType([*order_master(empty).schema.fields, StructField("batch_id", LongType())])


def current_master(spark: SparkSession, store: str) -> DataFrame:
    """The master as of the last applied batch: per order, the latest batch's rows.

    It is empty while no delivered order has arrived.
    """
    touched = spark.read.parquet(os.path.join(store, "touched"))
    latest = touched.groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.schema(_log_schema(spark)).parquet(os.path.join(store, "master_log"))
    return rows.join(latest, ["order_id", "batch_id"], "left_semi").select(*MASTER_COLUMNS)


def compact_master(spark: SparkSession, store: str, out_path: str) -> DataFrame:
    """Write the current master as a plain table (to a new path) and return it."""
    current_master(spark, store).write.parquet(out_path)
    return spark.read.parquet(out_path)


def batch_ids(spark: SparkSession, store: str) -> DataFrame:
    """Batch ids applied so far, ascending (for monitoring)."""
    return (spark.read.parquet(os.path.join(store, "touched")).select("batch_id").distinct()
            .orderBy("batch_id"))
