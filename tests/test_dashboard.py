"""The dashboard's panels for every state equal those of each state's rows alone."""

from mercado.operators import kpis
from mercado.plans import jobs
from tests.compare import same_rows


def test_every_choice_of_state_has_its_own_panels(spark, small_dir, tmp_path):
    table = str(tmp_path / "features")
    jobs.build_order_features(spark, small_dir).write.parquet(table)
    found = {}
    for r in jobs.state_dashboard(spark, small_dir, table).collect():
        found.setdefault(r.selected_state, []).append((r.panel, r.item, r.measure, r.value))
    states = [r.customer_state for r in jobs.state_options(spark, small_dir).collect()]
    assert set(found) == {None, *states}
    for state in (None, states[0], states[-1]):
        expected = []
        for name, panel in jobs.state_panels(spark, table, state).items():
            key = {p.__name__: k for p, k in kpis.PANELS.items()}[name]
            for r in panel.collect():
                item = None if key is None else str(r[key])
                expected += [(name, item, m, None if v is None else float(v)) for m, v in r.asDict().items()
                             if m not in (key, "seller_label")]
        ok, why = same_rows(found[state], expected)
        assert ok, why


def test_panels_of_hand_made_rows(spark):
    rows = spark.createDataFrame(
        [("SP", "s1", 10.0, True), ("SP", "s2", 30.0, False), ("RJ", "s1", 25.0, False), (None, "s1", 1.0, True)],
        "customer_state string, seller_id string, payment_value double, is_late boolean").selectExpr(
            "*", "5 as review_score", "false as is_bad_review", "2L as delivery_delay_days", "'card' as payment_type",
            "timestamp_ntz'2018-03-04 05:06:07' as order_purchase_timestamp")
    summary = kpis.dashboard_summary(rows)
    assert summary._jdf.queryExecution().executedPlan().toString().count("Scan") == 1
    found = {(r.selected_state, r.panel, r.item, r.measure): r.value for r in kpis.every_dashboard(summary).collect()}
    assert found["SP", "headline_kpis", None, "total_orders"] == 2
    assert found[None, "headline_kpis", None, "total_orders"] == 4
    assert found["SP", "late_rate_by_state", "SP", "late_rate"] == 0.5
    assert found[None, "top_revenue_sellers", "s1", "revenue"] == 36
    assert found["RJ", "top_revenue_sellers", "s1", "revenue"] == 25
    assert found["SP", "order_payment_mix", "card", "share"] == 1
    assert found["RJ", "delay_box_by_score", "5", "median"] == 2
