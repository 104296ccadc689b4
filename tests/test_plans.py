"""Plan shape: filters reach the scan, columns are pruned, no Python or nested loops."""

import pytest

from booking_analytics.plans import columns, daily

from conftest import sf_dir


def formatted(df) -> str:
    import io
    import contextlib

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_narrow_query_reads_only_its_columns(spark):
    text = formatted(columns.booking_slots(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<id:bigint,source:string,booking_time:bigint>" in text


@pytest.mark.parametrize(
    "query",
    [ daily.slot_load, daily.test_demand_daily],
)
def test_no_python_or_nested_loops(spark, query):
    text = formatted(query(spark, sf_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_lists_join_the_bookings_without_another_shuffle(spark):
    text = formatted(columns.booking_test_lists(spark, sf_dir("sf0.01")))
    assert text.count("Arguments: hashpartitioning(") == 2


@pytest.fixture
def no_auto_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
