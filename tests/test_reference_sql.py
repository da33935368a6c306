"""Jobs return what their SQL statements say."""

import math

import duckdb
import pytest

from conftest import tables
from telerelay import jobs
from telerelay.reference_sql import RESULT_SQL


def plain(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value.replace(tzinfo=None) if getattr(value, "tzinfo", None) else value


@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_its_statement(spark, name):
    folder = tables("sf0.01")
    database = duckdb.connect()
    for table in ("change_feed", "metric_topic", "feed_commits", "watch_targets"):
        database.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    job = getattr(jobs, f"{name}_job", None) or getattr(jobs, name)
    want = sorted((tuple(map(plain, row)) for row in database.execute(RESULT_SQL[name]).fetchall()), key=repr)
    assert sorted((tuple(map(plain, row)) for row in job(spark, folder).collect()), key=repr) == want
