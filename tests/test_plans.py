"""Plan shape: built-in expressions only, pruned scans, raw events read once."""

import contextlib
import io
import os

import pytest

from tractionlab.plans import cohort_reports as cr
from tractionlab.plans import growth_reports as gr
from tractionlab.plans import table_reports as tr

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "fn",
    [gr.growth_components_daily, gr.booking_revenue_growth_monthly, gr.growth_by_platform, cr.revenue_cohorts_monthly,
     cr.cohort_variety_monthly, tr.load_activity_export, tr.validate_user_actions, tr.dedupe_actions, tr.column_cardinality],
)
def test_no_python_evaluation(spark, data_root, fn):
    text = plan_text(fn(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_growth_reads_stored_rollup_not_raw_events(spark, data_root):
    df = gr.growth_components_daily(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "user_actions.parquet" not in text and "user_period_activity" in text


def test_scan_is_pruned_and_filtered(spark, data_root):
    from tractionlab.operators.activity import user_period_activity
    from tractionlab.plans import app_tables as t

    rollup = user_period_activity(t.actions(spark, os.path.join(data_root, "sf0.001")), t.ACTIONS)
    text = plan_text(rollup)
    assert "ReadSchema: struct<user_id:bigint,acted_at:timestamp_ntz>" in text
    assert "IsNotNull(user_id)" in text and "IsNotNull(acted_at)" in text


def test_versions_use_aggregates_not_ranking_windows(spark, data_root):
    text = plan_text(tr.dedupe_actions(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in text
    assert any(node in text for node in ("HashAggregate", "ObjectHashAggregate", "SortAggregate"))


def test_heaviest_users_are_split_off_with_a_bounded_broadcast(spark, data_root):
    text = plan_text(tr.tag_cohorts(spark, os.path.join(data_root, "sf0.001")))
    # The hot users come from a top-k of the per-user aggregate, so the
    # broadcast holds at most that many rows whatever the data size.
    assert "TakeOrderedAndProject(limit=100000" in text
    assert "BroadcastExchange" in text
    # No raw event is gathered into one partition.
    assert "SinglePartition" not in text
    assert not any(node in text for node in PYTHON_NODES)
