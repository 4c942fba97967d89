"""Readers and writers: declared schemas, CSV dialect, Parquet round trips, ingest."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mercado.plans import jobs
from mercado.sources.schemas import ORDINAL, SCHEMAS, TABLE_NAMES
from mercado.sources.tables import (
    ingest_raw_tables,
    read_csv_tables,
    read_raw_table,
    verify_roundtrip,
    write_table,
)


def test_csv_dialect(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    reviews = os.path.join(folder, "reviews.csv")
    # Made-up review text: a quoted two-line comment with doubled quotes, and "NA".
    with open(reviews, "w", encoding="utf-8") as f:
        f.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write('r1,o1,1,,"arrived ""broken""\r\nsecond line",2018-01-01 00:00:00,'
                "2018-01-02 10:00:00\n")
        f.write("r2,o2,5,,NA,2018-01-03 00:00:00,2018-01-04 10:00:00\n")
    customers = os.path.join(folder, "customers.csv")
    with open(customers, "w", encoding="utf-8") as f:
        f.write("customer_state,customer_id,customer_unique_id,customer_city,"
                "customer_zip_code_prefix,extra\n")
        f.write("SP,c1,u1,sao paulo,01037,x\n")
    t = read_csv_tables(spark, {"order_reviews": reviews, "shop_customers": customers})
    rows = t["order_reviews"].orderBy("review_id").collect()
    assert len(rows) == 2
    assert rows[0].review_comment_message == 'arrived "broken"\r\nsecond line'
    assert rows[1].review_comment_message is None
    assert rows[0].review_creation_date.isoformat() == "2018-01-01T00:00:00"
    c = t["shop_customers"].first()
    assert c.customer_zip_code_prefix == 1037
    assert "extra" not in t["shop_customers"].columns


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string") \
        .write.parquet(os.path.join(folder, "shop_customers.parquet"))
    with pytest.raises(AnalysisException):
        read_raw_table(spark, folder, "shop_customers")


def test_unparseable_value_fails(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    spark.createDataFrame([("c1", "u1", "abc", "city", "SP")],
                          "customer_id string, customer_unique_id string, "
                          "customer_zip_code_prefix string, customer_city string, "
                          "customer_state string") \
        .write.parquet(os.path.join(folder, "shop_customers.parquet"))
    with pytest.raises(Exception):
        read_raw_table(spark, folder, "shop_customers").collect()


def test_write_and_verify_roundtrip(spark, small_dir):
    master = jobs.delivered_rows(spark, small_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="master-"), "t")
    written = write_table(master, path).first()
    assert written.n_rows == master.count() and written.size_bytes > 0
    check = verify_roundtrip(master, path, written.n_rows).first()
    assert check.matches and check.n_cols == len(master.columns)


def test_ingest_keeps_every_row_in_input_order(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    summary = {r.table_name: r for r in ingest_raw_tables(spark, small_dir, out).collect()}
    assert set(summary) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        raw = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        assert summary[name].n_rows == raw.count()
        assert summary[name].n_columns == len(SCHEMAS[name].fields)
    typed = spark.read.parquet(os.path.join(out, "shop_orders.parquet"))
    rows = typed.orderBy(F.col(ORDINAL)).select("order_id").collect()
    original = spark.read.parquet(os.path.join(small_dir, "shop_orders.parquet")) \
        .select("order_id").collect()
    assert rows == original
    typed_master, master = (jobs.build_order_master(spark, folder).collect() for folder in (out, small_dir))
    assert sorted(map(repr, typed_master)) == sorted(map(repr, master))


def test_parse_timestamps_reads_wall_clock_and_rejects_garbage(spark):
    from mercado.sources.tables import parse_timestamps

    good = spark.createDataFrame([("2017-10-15 00:30:00",), (None,)], "t string")
    rows = parse_timestamps(good, ["t"]).collect()
    assert rows[0].t.isoformat() == "2017-10-15T00:30:00" and rows[1].t is None
    bad = spark.createDataFrame([("not a time",)], "t string")
    with pytest.raises(Exception):
        parse_timestamps(bad, ["t"]).collect()


def test_partitioned_write_reports_every_row(spark):
    df = spark.range(100).selectExpr("id", "CAST(id % 4 AS INT) AS part")
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "t")
    written = write_table(df, path, partition_by=["part"]).first()
    assert written.n_rows == 100
    assert spark.read.parquet(path).where("part = 1").count() == 25
