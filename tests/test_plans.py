"""Plan shape: the relay is one narrow stage with no Python and no shuffle;
the average adds one exchange of partial sums; scans read only what they need."""

from conftest import tables
from telerelay.operators.feed import trace_lines
from telerelay.operators.metrics import decode_metric_records, drop_zero_readings, running_average
from telerelay.plans.average import feed_to_average
from telerelay.sources.broker import read_change_feed, read_topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _feed(spark):
    return read_change_feed(spark, path=f"{tables('sf0.01')}/change_feed.parquet")


def test_average_has_one_exchange(spark):
    plan = _plan(feed_to_average(_feed(spark)))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert "IsNotNull(key), IsNotNull(value)" in plan


def test_metric_scan_prunes_columns(spark):
    records = read_topic(spark, "velocity", path=f"{tables('sf0.01')}/metric_topic.parquet")
    plan = _plan(running_average(drop_zero_readings(decode_metric_records(records))))
    assert "ReadSchema: struct<value:binary>" in plan
