"""Looking up keys takes memory by a target's different keys, not by its rows."""

from __future__ import annotations

from mercado.operators.quality import missing_keys
from mercado.sources.schemas import LINKS, SCHEMAS


_MOVED = {"BroadcastExchange": "numOutputRows", "Exchange": "shuffleRecordsWritten"}


def _moved_rows(plan) -> list[int]:
    """Rows that each broadcast and shuffle of a plan has moved, once the plan was run."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _moved_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _moved_rows(plan.plan())
    if name == "ReusedExchange":
        return _moved_rows(plan.child())
    own = [plan.metrics().apply(_MOVED[name]).value()] if name in _MOVED else []
    children = plan.children()
    return own + [n for i in range(children.size()) for n in _moved_rows(children.apply(i))]


def test_repeated_target_keys_are_moved_once_a_task(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    tables["geolocation"] = spark.createDataFrame(
        [(1000 + i % 3, 0.5, 0.5, "x", "SP") for i in range(600)], SCHEMAS["geolocation"])
    tables["sellers"] = spark.createDataFrame(
        [("a", 1001, "x", "SP"), ("b", 7, "x", "SP"), ("c", 7, "x", "SP")], SCHEMAS["sellers"])
    found = missing_keys(tables)
    assert [(r.table_name, r.target_table, r.missing_key, r.n_rows) for r in found.collect()] == [
        ("sellers", "geolocation", "7", 2)]
    moved = _moved_rows(found._jdf.queryExecution().executedPlan())
    assert 0 < max(moved) <= 3 * spark.sparkContext.defaultParallelism
