"""Reading, ingesting and writing the marketplace tables.

Every reader applies the declared schema by column name. Tables whose reports
take the first value in input order also record each row's position in
``source_ordinal`` (a struct of file path and row number), so that "first"
stays well defined after any shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField

from mercado.sources.csv_files import read_csv_files
from mercado.sources.schemas import ORDERED_TABLES, ORDINAL, SCHEMAS, TABLE_NAMES

# Text tokens that exported CSV files use for a missing value; each becomes null.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def parquet_ordinal() -> Column:
    """Input position of a Parquet row: file path, then row index within the file."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def typed_columns(df: DataFrame, table: str) -> list[Column | str]:
    """The declared columns of ``table``, cast by name where the input type differs.

    A missing column fails analysis; a value that does not fit its type (3.7
    instalments, a price of 12.345) fails the job rather than being changed.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    return [f.name if have.get(f.name) == f.dataType else _fitted(f) for f in SCHEMAS[table].fields]


def _fitted(field: StructField) -> Column:
    """A column cast to its declared type, if that keeps every value as it is."""
    value, typed = F.col(field.name), F.col(field.name).cast(field.dataType)
    if isinstance(field.dataType, (IntegralType, DecimalType)):
        exact = "decimal(38,10)"
        kept = value.isNull() | (value.cast(exact) == typed.cast(exact))
        typed = F.when(kept, typed).otherwise(F.raise_error(F.format_string(
            f"{field.name}: %s does not fit {field.dataType.simpleString()}", value.cast("string"))))
    return typed.alias(field.name)


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_raw_table(spark: SparkSession, source_dir: str, table: str,
                   with_ordinal: bool | None = None) -> DataFrame:
    """One raw Parquet table with its declared schema.

    Tables whose reports take a "first value in input order" (``ORDERED_TABLES``)
    also get ``source_ordinal``; other tables are read without it, so their
    scans never materialise row positions. Tables written by the ingest keep the
    positions that they had in their source.
    """
    raw = spark.read.parquet(table_path(source_dir, table))
    if with_ordinal is None:
        with_ordinal = table in ORDERED_TABLES
    position = F.col(ORDINAL) if ORDINAL in raw.columns else parquet_ordinal().alias(ORDINAL)
    extra = [position] if with_ordinal else []
    return raw.select(*typed_columns(raw, table), *extra)


def read_raw_tables(spark: SparkSession, source_dir: str,
                    tables: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    """The raw tables of a folder (``<table>.parquet`` each), typed.

    Scans are lazy; a report that touches two tables reads only those two, and
    only the columns it uses.
    """
    return {t: read_raw_table(spark, source_dir, t) for t in tables}


def read_csv_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Headed CSV exports, one path per table name, typed by the declared schemas.

    Columns are found by name in each file, so files of one table may order them differently
    or have more of them. Zip prefixes lose leading zeros the way an integer column does, and
    the usual missing-value tokens become null. See :func:`read_csv_files` for the dialect.
    """
    out = {}
    for table, path in paths.items():
        names = [f.name for f in SCHEMAS[table].fields]
        raw = read_csv_files(spark, path, names)
        cleaned = raw.select(*[F.when(~F.col(c).isin(CSV_NULL_TOKENS), F.col(c)).alias(c) for c in names], ORDINAL)
        out[table] = cleaned.select(*typed_columns(cleaned, table), ORDINAL)
    return out


def parse_timestamps(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Convert text columns to wall-clock timestamps; malformed text fails the job."""
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in cols})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by this library (master, features, typed raw tables)."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table and report ``n_rows`` and ``size_bytes``.

    Both come from the written files: the row count from a column-free scan of
    the new table and the size from a listing of its data files, so the input
    is never computed twice.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").option("compression", "zstd")  # ids take less space than by default
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(path)
             .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("size_bytes")))
    rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.select("n_rows", files.scalar().alias("size_bytes"))


def verify_roundtrip(df: DataFrame, path: str, expected_rows: int | None = None) -> DataFrame:
    """Reload a written table and compare its shape with the frame that wrote it.

    Returns ``n_rows, n_cols, matches``: the reloaded row and column counts and
    whether both, and the column names and types, equal the original's.
    ``expected_rows``, when the caller knows it from elsewhere, spares
    computing ``df`` a second time.
    """
    spark = df.sparkSession
    back = spark.read.parquet(path)
    same_schema = [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == \
                  [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    expected = F.lit(expected_rows) if expected_rows is not None else \
        df.agg(F.count(F.lit(1)).alias("n")).scalar()
    return back.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(back.columns)).alias("n_cols"),
        ((F.col("n_rows") == expected) & F.lit(same_schema)).alias("matches"),
    )


def write_typed_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write typed tables as ``<table>.parquet``, where every job can read them.

    Each row keeps its input position in ``source_ordinal``. Returns one row per table:
    ``table_name``, ``n_rows`` (as written, repeats counted) and ``n_columns`` (declared columns).
    """
    parts = []
    for table, typed in tables.items():
        dest = table_path(out_dir, table)
        typed.write.mode("overwrite").parquet(dest)
        parts.append(typed.sparkSession.read.parquet(dest).agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(SCHEMAS[table].fields)).alias("n_columns"),
        ))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def ingest_raw_tables(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Type the nine raw tables and write them under ``out_dir``.

    No row is dropped, deduplicated or reordered. Returns what :func:`write_typed_tables` does.
    """
    return write_typed_tables({t: read_raw_table(spark, source_dir, t, with_ordinal=True)
                               for t in TABLE_NAMES}, out_dir)


def ingest_csv_tables(spark: SparkSession, paths: dict[str, str], out_dir: str) -> DataFrame:
    """Type headed CSV exports, one path per table name, and write them under ``out_dir``."""
    return write_typed_tables(read_csv_tables(spark, paths), out_dir)
