"""Streaming jobs survive a stop and restart without losing or doubling rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from mercado.operators import prepare
from mercado.sources.schemas import ORDINAL
from mercado.sources.tables import parquet_ordinal, read_raw_tables, typed_columns
from mercado.streaming import incremental, ingest
from tests.builders import order, table


def _land(df, folder: str, name: str) -> None:
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_order_ingest_restarts_exactly(spark):
    run = tempfile.mkdtemp(prefix="orders-stream-")
    landing = os.path.join(run, "landing")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    glob = os.path.join(landing, "*", "*.parquet")
    first = [order("o1"), order("o2"), order("o1")]          # a repeated copy
    _land(table(spark, "shop_orders", first), landing, "b0")
    assert ingest.stream_order_ingest(spark, glob, out, ckpt).count() == 2
    late = [order("o3"), order("o1", status="delivered")]    # a copy arriving late
    _land(table(spark, "shop_orders", late), landing, "b1")
    result = ingest.stream_order_ingest(spark, glob, out, ckpt)
    assert sorted(r.order_id for r in result.collect()) == ["o1", "o2", "o3"]
    again = ingest.stream_order_ingest(spark, glob, out, ckpt)
    assert again.count() == 3


def test_monthly_volume_counts_each_order_once(spark):
    run = tempfile.mkdtemp(prefix="monthly-stream-")
    landing = os.path.join(run, "landing")
    glob = os.path.join(landing, "*", "*.parquet")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    _land(table(spark, "shop_orders", [order("a", purchase="2018-01-05 10:00:00"),
                                       order("b", purchase="2018-02-05 10:00:00")]),
          landing, "b0")
    ingest.stream_monthly_order_volume(spark, glob, out, ckpt)
    _land(table(spark, "shop_orders", [order("a", purchase="2018-01-05 10:00:00"),
                                       order("c", purchase="2018-01-20 10:00:00")]),
          landing, "b1")
    result = ingest.stream_monthly_order_volume(spark, glob, out, ckpt)
    assert sorted(tuple(r) for r in result.collect()) == [("2018-01", 2), ("2018-02", 1)]


def test_daily_bad_review_rate(spark):
    run = tempfile.mkdtemp(prefix="reviews-stream-")
    landing = os.path.join(run, "landing")
    glob = os.path.join(landing, "*", "*.parquet")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    day = "2018-01-05 00:00:00"
    rows = [{"review_id": "r1", "order_id": "o1", "review_score": 1, "review_creation_date": day,
             "review_answer_timestamp": day},
            {"review_id": "r2", "order_id": "o2", "review_score": None,
             "review_creation_date": day, "review_answer_timestamp": day}]
    _land(table(spark, "order_reviews", rows), landing, "b0")
    _land(table(spark, "order_reviews", rows[:1]), landing, "b1")   # an exact copy, later
    result = ingest.stream_daily_bad_review_rate(spark, glob, out, ckpt).collect()
    assert [(str(r.day), r.n_reviews, r.bad_review_rate) for r in result] == \
        [("2018-01-05", 2, 0.5)]


def _batch_tables(spark, k: int) -> dict:
    item = {"order_item_id": 1, "seller_id": "s1", "product_id": "p1", "price": 10,
            "freight_value": 1, "shipping_limit_date": "2018-01-02 00:00:00"}
    if k == 0:
        return {
            "shop_orders": [order("o1", "c1"), order("o2", "c2")],
            "order_items": [{**item, "order_id": "o1"}],
            "order_payments": [{"order_id": "o1", "payment_sequential": 1,
                                "payment_type": "voucher", "payment_value": 11,
                                "payment_installments": 1}],
            "order_reviews": [{"review_id": "r1", "order_id": "o1", "review_score": 2}],
        }
    return {
        "shop_orders": [order("o3", "c1"), order("o1", "c1")],      # o1 repeated, late
        "order_items": [{**item, "order_id": "o1", "order_item_id": 2, "seller_id": "s2"},
                        {**item, "order_id": "o2"}],
        "order_payments": [{"order_id": "o2", "payment_sequential": 1,
                            "payment_type": "boleto", "payment_value": 10,
                            "payment_installments": 1}],
        "order_reviews": [{"review_id": "r2", "order_id": "o1", "review_score": 5}],
    }


def _static_tables(spark, folder: str) -> str:
    static_rows = {
        "shop_customers": [{"customer_id": "c1", "customer_state": "SP",
                            "customer_zip_code_prefix": 1000},
                           {"customer_id": "c2", "customer_state": "RJ"}],
        "sellers": [{"seller_id": "s1", "seller_state": "SP"}],
        "products": [{"product_id": "p1", "product_category_name": "casa"}],
        "geolocation": [{"geolocation_zip_code_prefix": 1000, "geolocation_lat": -23.0,
                         "geolocation_lng": -46.0, "geolocation_state": "SP"}],
        "category_translation": [{"product_category_name": "casa",
                                  "product_category_name_english": "home"}],
    }
    for name, rows in static_rows.items():
        df = table(spark, name, rows)
        df.select(*[c for c in df.columns if c != ORDINAL]).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


class _Refresh:
    """A master kept current from landing folders that the tests fill."""

    def __init__(self, spark):
        self.spark, run = spark, tempfile.mkdtemp(prefix="refresh-")
        self.static = _static_tables(spark, os.path.join(run, "static"))
        self.root, self.store, self.checkpoint = (os.path.join(run, name) for name in ("landing", "store", "checkpoint"))
        self.landing = {t: os.path.join(self.root, t, "*", "*.parquet") for t in incremental.ARRIVING}

    def land(self, batch: dict, name: str) -> None:
        for table_name in incremental.ARRIVING:
            df = table(self.spark, table_name, batch.get(table_name, []))
            _land(df.select(*[c for c in df.columns if c != ORDINAL]), os.path.join(self.root, table_name), name)

    def run(self) -> None:
        incremental.refresh_master(self.spark, self.landing, self.static, self.store, self.checkpoint)

    def orders(self) -> list[str]:
        return sorted(r.order_id for r in incremental.current_master(self.spark, self.store).collect())

    def assert_equals_rebuild(self) -> None:
        full = read_raw_tables(self.spark, self.static, incremental.STATIC)
        for name in incremental.ARRIVING:
            raw = self.spark.read.parquet(self.landing[name])
            full[name] = raw.select(*typed_columns(raw, name), parquet_ordinal().alias(ORDINAL))
        expected = sorted(map(tuple, prepare.order_master(full).collect()), key=repr)
        got = sorted(map(tuple, incremental.current_master(self.spark, self.store).collect()), key=repr)
        assert got == expected


def test_incremental_master_matches_full_rebuild(spark):
    refresh = _Refresh(spark)
    refresh.land(_batch_tables(spark, 0), "batch-0")
    refresh.run()
    assert refresh.orders() == ["o1", "o2"]
    refresh.land(_batch_tables(spark, 1), "batch-1")
    refresh.run()
    refresh.assert_equals_rebuild()
    assert len(refresh.orders()) == 6   # o1 twice (repeated row) x two reviews, o2 and o3


def test_a_batch_reads_only_the_parts_of_its_orders(spark):
    refresh = _Refresh(spark)
    refresh.land({"shop_orders": [order(f"o{i}", "c1") for i in range(9)]}, "batch-0")
    refresh.run()
    part = spark.sql(f"select pmod(xxhash64('o3'), {incremental.PARTS}) as part").first().part
    for folder, _, files in os.walk(os.path.join(refresh.store, "rows")):
        if "batch_id=" in folder and f"part={part}{os.sep}" not in folder:
            with open(os.path.join(folder, "unreadable.parquet"), "w") as f:
                f.write("no table")
    refresh.land({"order_reviews": [{"review_id": "r", "order_id": "o3", "review_score": 1}]}, "batch-1")
    refresh.run()
    refresh.assert_equals_rebuild()


def test_a_refresh_stopped_within_a_batch_goes_on(spark, monkeypatch):
    refresh = _Refresh(spark)
    refresh.land(_batch_tables(spark, 0), "batch-0")
    refresh.run()
    refresh.land(_batch_tables(spark, 1), "batch-1")

    def stop(tables):
        raise RuntimeError("stopped after the rows were stored")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "order_master", stop)
        with pytest.raises(Exception, match="stopped after"):
            refresh.run()
    refresh.run()
    refresh.run()
    refresh.assert_equals_rebuild()


DAY = "2018-01-05 00:00:00"
STREAMS = {
    ingest.stream_order_ingest: ("shop_orders", [order("a"), order("b")], [order("b"), order("c")],
                                 lambda r: r.order_id, ["a", "b", "c"]),
    ingest.stream_review_ingest: (
        "order_reviews",
        [{"review_id": "r1", "order_id": "o1", "review_comment_message": " two\r\nlines "}, {"review_id": "r1", "order_id": "o2"}],
        [{"review_id": "r1", "order_id": "o2"}, {"review_id": "r2", "order_id": "o1"}],
        lambda r: (r.review_id, r.order_id, r.review_comment_message),
        [("r1", "o1", " two\r\nlines "), ("r1", "o2", None), ("r2", "o1", None)]),
    ingest.stream_monthly_order_volume: ("shop_orders", [order("a"), order("b")], [order("b"), order("c")],
                                         tuple, [("2018-01", 3)]),
    ingest.stream_daily_bad_review_rate: (
        "order_reviews", [{"review_id": "r1", "order_id": "o1", "review_score": 1, "review_creation_date": DAY}],
        [{"review_id": "r2", "order_id": "o1", "review_score": 5, "review_creation_date": DAY}],
        lambda r: (str(r.day), r.n_reviews, r.bad_review_rate), [("2018-01-05", 2, 0.5)]),
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_a_stream_stopped_within_a_batch_goes_on(spark, tmp_path, stream):
    """One of the files of the first batch cannot be read at first."""
    name, good, late, key, expected = STREAMS[stream]
    for folder, rows in (("good", good), ("late", late)):
        table(spark, name, rows).coalesce(1).write.parquet(str(tmp_path / "made" / folder))
    os.makedirs(tmp_path / "landing")
    files = {folder: next((tmp_path / "made" / folder).glob("*.parquet")).read_bytes() for folder in ("good", "late")}
    (tmp_path / "landing" / "good.parquet").write_bytes(files["good"])
    (tmp_path / "landing" / "late.parquet").write_bytes(b"cut off")
    args = spark, str(tmp_path / "landing" / "*.parquet"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    with pytest.raises(Exception):
        stream(*args)
    (tmp_path / "landing" / "late.parquet").write_bytes(files["late"])
    for _ in range(2):
        assert sorted(map(key, stream(*args).collect()), key=repr) == expected
