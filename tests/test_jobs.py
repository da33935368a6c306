"""Each job over whole captured tables, against a plain-Python statement of its rules."""

import math
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from conftest import arrow_rows, tables
from telerelay import jobs

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return tables(request.param)


@pytest.fixture(scope="module")
def annotated(folder):
    out = []
    for row in arrow_rows(folder, "change_feed"):
        a = bf.annotate(row)
        if a is not None:
            out.append(a)
    return out


def test_feed_record_status(spark, folder, annotated):
    got = Counter(tuple(r) for r in jobs.feed_record_status(spark, folder).collect())
    cols = ["partition", "offset", "valid_key", "scope", "scope_id", "bucket_id", "object_id",
            "in_target", "status", "value_text"]
    want = Counter(tuple(a[c] for c in cols) for a in annotated)
    assert got == want


def test_relay_and_trace(spark, folder, annotated):
    relayed = [("velocity", a["value_text"]) for a in annotated if a["in_target"] and a["value_text"] is not None]
    got = Counter((r.key, r.value) for r in jobs.bridge_job(spark, folder).collect())
    assert got == Counter(relayed)
    lines = Counter(r.line for r in jobs.trace_records(spark, folder).collect())
    assert lines == Counter(f"{k} : {v}" for k, v in relayed)


def test_quarantine(spark, folder, annotated):
    got = Counter(tuple(r) for r in jobs.feed_quarantine(spark, folder).collect())
    want = Counter(
        (a["partition"], a["offset"], a["key"], a["value"], bf.reject_reason(a))
        for a in annotated
        if bf.reject_reason(a) is not None
    )
    assert got == want


def test_stage_counts(spark, folder, annotated):
    rows = arrow_rows(folder, "change_feed")
    statuses = Counter(a["status"] for a in annotated if a["in_target"])
    metric = [a for a in annotated if a["value_text"] is not None]
    want = {
        "records": len(rows),
        "not_null": len(annotated),
        "valid_key": sum(1 for a in annotated if a["valid_key"]),
        "in_bucket": sum(1 for a in annotated if a["in_target"]),
        **{s: statuses.get(s, 0) for s in ("ok", "null_field", "null_body", "malformed", "not_object", "missing", "not_numeric")},
        "metric_records": len(metric),
        "nonzero_readings": sum(1 for a in metric if bf.float_reading(a["value_text"]) != 0),
    }
    got = {r.stage: r.records for r in jobs.feed_stage_counts(spark, folder).collect()}
    assert got == want


def test_feed_to_average(spark, folder, annotated):
    readings = [bf.float_reading(a["value_text"]) for a in annotated if a["value_text"] is not None]
    readings = [r for r in readings if r != 0]
    (row,) = jobs.feed_to_average_job(spark, folder).collect()
    assert row.topic == "velocity/avg"
    assert math.isclose(row.avg_velocity, bf.mean(readings), rel_tol=1e-12)
    assert row.payload == bf.six_decimal_text(row.avg_velocity)


def test_bucket_feed_counts(spark, folder, annotated):
    groups = defaultdict(lambda: [0, set(), 0])
    for a in annotated:
        if not a["valid_key"]:
            continue
        g = groups[(a["scope"], a["scope_id"], a["bucket_id"])]
        g[0] += 1
        g[1].add(a["object_id"])
        g[2] += bf.body_status(a["value"])[0] == "ok"
    want = {k: (v[0], len(v[1]), v[2]) for k, v in groups.items()}
    got = {(r.scope, r.scope_id, r.bucket_id): (r.records, r.objects, r.velocity_ok)
           for r in jobs.bucket_feed_counts(spark, folder).collect()}
    assert got == want


def test_watched_relay_and_averages(spark, folder):
    targets = [t for t in arrow_rows(folder, "watch_targets") if t["enabled"]]
    want = Counter()
    per_target = defaultdict(list)
    for row in arrow_rows(folder, "change_feed"):
        key, value = bf.text(row["key"]), bf.text(row["value"])
        if key is None or value is None:
            continue
        valid, scope, scope_id, bucket_id, _ = bf.decode_key(key)
        for t in targets:
            if valid and (scope, scope_id, bucket_id) == (t["scope"], t["scope_id"], t["bucket_id"]):
                status, number = bf.body_status(value, t["field"])
                if status in ("ok", "null_field"):
                    txt = bf.six_decimal_text(number)
                    want[(t["target_id"], row["partition"], row["offset"], t["metric_key"], txt)] += 1
                    r = bf.float_reading(txt)
                    if r != 0:
                        per_target[t["target_id"]].append(r)
    got = Counter(tuple(r) for r in jobs.watched_metric_relay(spark, folder).collect())
    assert got == want
    means = {r.target_id: r for r in jobs.watched_metric_averages(spark, folder).collect()}
    assert set(means) == set(per_target)
    for tid, values in per_target.items():
        assert means[tid].readings == len(values)
        assert math.isclose(means[tid].avg_value, bf.mean(values), rel_tol=1e-12)
        assert means[tid].topic == means[tid].metric_key + "/avg"


def test_fail_fast_raises_with_the_record(spark, folder):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        jobs.bridge_fail_fast(spark, folder).collect()
    assert "relay rejected record at partition" in str(err.value)


def test_watched_rows_land_in_their_topics(spark, scratch):
    import os

    from telerelay.operators.targets import write_watched

    folder = tables("odd")
    relayed = jobs.watched_metric_relay(spark, folder)
    path = os.path.join(scratch, "topics")
    write_watched(relayed, path=path)
    written = spark.read.parquet(path)
    got = Counter((r.topic, r.value.decode()) for r in written.collect())
    assert got == Counter((r.key, r.value) for r in relayed.collect())


def test_object_velocity_averages(spark, folder, annotated):
    per_object = defaultdict(list)
    for a in annotated:
        if a["in_target"] and a["value_text"] is not None:
            r = bf.float_reading(a["value_text"])
            if r != 0:
                per_object[a["object_id"]].append(r)
    got = {r.object_id: r for r in jobs.object_velocity_averages(spark, folder).collect()}
    assert set(got) == set(per_object)
    for obj, values in per_object.items():
        assert got[obj].readings == len(values)
        assert math.isclose(got[obj].avg_velocity, bf.mean(values), rel_tol=1e-12)
        assert got[obj].payload == bf.six_decimal_text(got[obj].avg_velocity)


def test_feed_retry_counts(spark, folder):
    records = {}
    for r in arrow_rows(folder, "change_feed"):
        records[(r["topic"], r["partition"], r["offset"])] = r
    sends = Counter((t, p, r["key"], r["value"], r["timestamp"]) for (t, p, _), r in records.items())
    want = defaultdict(lambda: [0, 0])
    for (t, p, *_), n in sends.items():
        want[(t, p)][0] += n
        want[(t, p)][1] += n - 1
    got = {(r.topic, r.partition): [r.records, r.retries] for r in jobs.feed_retry_counts(spark, folder).collect()}
    assert got == dict(want)


def test_payload_jobs(spark, folder):
    rows = arrow_rows(folder, "change_feed")
    want_status = Counter()
    want_numbers = Counter()
    for r in rows:
        value = bf.text(r["value"])
        if value is None:
            continue
        status, number = bf.body_status(value)
        want_status[(r["partition"], r["offset"], status)] += 1
        key = bf.text(r["key"])
        if key is None:
            continue
        valid, *parts = bf.decode_key(key)
        if valid and tuple(parts[:3]) == bf.TARGET and status in ("ok", "null_field"):
            want_numbers[(r["partition"], r["offset"], bf.six_decimal_text(number))] += 1
    got_status = Counter(tuple(r) for r in jobs.decode_payloads_job(spark, folder).collect())
    assert got_status == want_status
    extracted = Counter((r.partition, r.offset, bf.six_decimal_text(r.velocity)) for r in jobs.extract_metric_job(spark, folder).collect())
    assert extracted == want_numbers
    encoded = Counter((r.partition, r.offset, r.value) for r in jobs.encode_metric_records_job(spark, folder).collect())
    assert encoded == want_numbers
    assert {r.key for r in jobs.encode_metric_records_job(spark, folder).collect()} <= {"velocity"}
