"""Headed CSV files of any size, read in parallel and by column name.

A line break between quotes does not end a record, so the part of a file that a task reads
may begin in the middle of one. Whether it does follows from the quotes before it: they are
counted per part first, and the counts are added up along the file.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercado.session import fresh_work_dir
from mercado.sources.schemas import ORDINAL

# A row with too many or too few fields fails; quotes inside quotes are doubled.
DIALECT = {"mode": "FAILFAST", "quote": '"', "escape": '"', "multiLine": "true"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files with their places; ``odd`` lines open or close a quoted line break."""
    line = F.col("value")
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), line.alias("line"), (quotes % 2 == 1).alias("odd"))


def _parts(lines: DataFrame) -> DataFrame:
    """What each part of a file needs to know: its ``header`` and the odd lines ``before`` it."""
    counts = lines.groupBy("file", "block").agg(
        F.count_if("odd").alias("odd_lines"), F.min_by("line", F.when(F.col("block") == 0, F.col("row"))).alias("first"))
    file = Window.partitionBy("file")
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    path = fresh_work_dir(lines.sparkSession, "csv_parts")
    counts.select("file", "block", "odd_lines", F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)).alias("before"),
                  F.max("first").over(file).alias("header")).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def _joined_records(lines: DataFrame) -> DataFrame:
    """Lines with ``before`` and ``header`` as records: those that quotes hold together become one.

    Odd lines are numbered along the file. The first of each pair opens a quoted line break
    and the second closes one, so the lines from one to the other are a record. Only such
    lines are grouped.
    """
    earlier = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.col("before") + F.coalesce(F.sum(F.col("odd").cast("long")).over(earlier), F.lit(0))
    placed = lines.withColumn("passed", passed).withColumn("held", F.col("odd") | (F.col("passed") % 2 == 1))
    place = F.struct("block", "row", "line")
    held = (placed.where("held").groupBy("file", "header", F.floor(F.col("passed") / 2).alias("pair"))
            .agg(F.sort_array(F.collect_list(place)).alias("lines")))
    return placed.where("not held").select("file", "block", "row", "header", "line").unionByName(held.select(
        "file", F.col("lines")[0]["block"].alias("block"), F.col("lines")[0]["row"].alias("row"), "header",
        F.array_join("lines.line", "\n").alias("line")))


def _cells(record: Column, header: str, columns: list[str]) -> Column:
    """The wanted columns of a record as text, found by their names in its file's header."""
    names = next(csv.reader([header.removeprefix("\ufeff").removesuffix("\r")]))
    if missing := set(columns).difference(names):
        raise ValueError(f"no column {', '.join(sorted(missing))} in the header {header!r}")
    parsed = F.from_csv(record, ", ".join(f"c{i} string" for i in range(len(names))), DIALECT)
    return F.transform(F.array(parsed), lambda row: F.struct(*[
        row[f"c{names.index(c)}"].alias(c) for c in columns]))[0]


def read_csv_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``columns`` of the CSV files under ``path`` as text, with each row's place in ``source_ordinal``.

    Each file begins with a header, whose names say where its columns are; a missing one is an
    error. Large files are read by many tasks. Text comes back unchanged, line breaks between
    quotes included. Lines end in LF or CRLF; blank ones and repeated headers are skipped. A
    quote that is never closed, or a row with more or fewer fields than the header, fails. Only
    quoted fields may hold quotes. The files are read twice: first to count quotes.
    """
    lines = _lines(spark, path)
    parts = _parts(lines)
    unclosed = parts.groupBy("file").agg(F.sum("odd_lines").alias("n")).where("n % 2 = 1").first()
    if unclosed:
        raise ValueError(f"a quote is not closed in {unclosed.file}")
    headers = [r.header for r in parts.select("header").distinct().collect()]
    broken = not parts.where("odd_lines > 0").isEmpty()
    if broken or len(headers) > 1:
        lines = lines.join(parts.select("file", "block", "before", "header"), ["file", "block"])
    elif headers:
        lines = lines.withColumn("header", F.lit(headers[0]))
    else:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns)
                                     + f", {ORDINAL} struct<file: string, block: bigint, row: bigint>")
    records = (_joined_records(lines) if broken else lines).where("line <> header and trim('\\r ' from line) <> ''")
    record = F.when(F.endswith("line", F.lit("\r")), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    kinds = [(F.col("header") == header, _cells(record, header, columns)) for header in headers]
    cells = kinds[0][1] if len(kinds) == 1 else reduce(lambda chain, kind: chain.when(*kind), kinds[1:], F.when(*kinds[0]))
    return records.select(cells.alias("cells"), F.struct("file", "block", "row").alias(ORDINAL)).select("cells.*", ORDINAL)
