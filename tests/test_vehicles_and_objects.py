"""Reports over vehicles, fields, outliers and current objects, against a plain-Python statement of their rules."""

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

import bruteforce as bf
from conftest import arrow_rows, tables
from telerelay import jobs
from telerelay.operators.outliers import exact_median
from telerelay.sources.broker import read_change_feed
from telerelay.sources import changelog
from telerelay.streaming.objects_stream import current_objects, object_history, start_current_objects, start_object_history


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return tables(request.param)


@pytest.fixture(scope="module")
def feed(folder):
    return arrow_rows(folder, "change_feed")


def readings(feed):
    for row in feed:
        a = bf.annotate(row)
        reading = bf.float_reading(a["value_text"]) if a else None
        if reading:
            yield row, a["object_id"], reading


def plain(row):
    return tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row)


def same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(math.isclose(a, b, rel_tol=1e-9) if isinstance(b, float) else a == b for a, b in zip(g, w)), (g, w)


def test_velocity_chart(spark, folder, feed):
    hours = defaultdict(list)
    for row, _, reading in readings(feed):
        hours[row["timestamp"].replace(tzinfo=None, minute=0, second=0, microsecond=0)].append(reading)
    want, so_far = [], []
    for hour in sorted(hours):
        so_far += hours[hour]
        want.append((hour, len(hours[hour]), bf.mean(hours[hour]), bf.mean(so_far)))
    same(sorted(plain(r) for r in jobs.velocity_chart(spark, folder).collect()), want)


def test_vehicle_trips(spark, folder, feed):
    reports = {(r["key"], r["value"], r["timestamp"]): (o, r["timestamp"].replace(tzinfo=None), v) for r, o, v in readings(feed)}
    want, trip = [], []
    for report in [*sorted(reports.values()), None]:
        if trip and (report is None or report[0] != trip[-1][0] or report[1] - trip[-1][1] > timedelta(minutes=30)):
            speeds = [v for _, _, v in trip]
            want.append((trip[0][0], trip[0][1], trip[-1][1], len(trip), bf.mean(speeds), max(speeds)))
            trip = []
        trip.append(report)
    same(sorted(plain(r) for r in jobs.vehicle_trips(spark, folder).collect()), want)


def test_spread_relay_is_even_and_repeatable(spark, folder, feed):
    annotated = [a for a in map(bf.annotate, feed) if a and a["value_text"] is not None]
    rows = jobs.spread_metric_relay(spark, folder).collect()
    assert Counter(tuple(r)[:4] for r in rows) == Counter((a["partition"], a["offset"], "velocity", a["value_text"]) for a in annotated)
    place = {(r.partition, r.offset): r.metric_partition for r in rows}
    assert all(place[r.partition, r.offset] == r.metric_partition for r in rows)
    assert max(Counter(place.values()).values()) <= len(place) / 8 + 20
    assert set(place.values()) <= set(range(12))


def test_bucket_field_profile(spark, folder, feed):
    want = defaultdict(lambda: [0, [], 0])
    for row in feed:
        key, value = bf.text(row["key"]), bf.text(row["value"])
        if key is None or not bf.decode_key(key)[0]:
            continue
        if bf.body_status(value)[0] in (None, "null_body", "malformed", "not_object"):
            continue
        for name, member in json.loads(value, parse_int=float).items():
            field = want[(*bf.decode_key(key)[1:4], name)]
            field[0] += 1
            field[2] += member is None
            if isinstance(member, float):
                field[1].append(member)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.bucket_field_profile(spark, folder).collect()}
    assert got == {
        key: (n, len(numbers), nulls, min(numbers, default=None), max(numbers, default=None))
        for key, (n, numbers, nulls) in want.items()
    }


def test_mean_distorting_readings(spark, folder):
    rows = [(r["partition"], r["offset"], bf.text(r["key"]), bf.float_reading(bf.text(r["value"]))) for r in arrow_rows(folder, "metric_topic")]
    rows = [r for r in rows if r[3]]
    finite = [r[3] for r in rows if math.isfinite(r[3])]
    middle = statistics.median(finite)
    spread = statistics.median(abs(v - middle) for v in finite)
    want = [r for r in rows if not math.isfinite(r[3]) or abs(r[3] - middle) > 10 * spread]
    got = [tuple(r) for r in jobs.mean_distorting_readings(spark, folder).collect()]
    assert Counter(map(repr, got)) == Counter(map(repr, want))


@pytest.mark.parametrize("n", [1, 2, 999, 1000])
def test_median_in_several_steps(spark, n):
    # Made-up values with very frequent ones and far outliers.
    values = [float(i * i) for i in range(n)] + [7.5] * 300 + [1e38]
    counted = spark.createDataFrame(list(Counter(values).items()), "value double, records long")
    assert exact_median(counted, most=20) == statistics.median(values)


def latest_objects(feed):
    last = {}
    for row in feed:
        key, value = bf.text(row["key"]), bf.text(row["value"])
        if key is None or value is None or not bf.decode_key(key)[0]:
            continue
        at = (row["timestamp"], row["partition"], row["offset"], row["topic"])
        name = bf.decode_key(key)[1:]
        if name not in last or at > last[name][0]:
            last[name] = (at, value)
    return sorted((*name, at[0].replace(tzinfo=None), at[1], at[2], value) for name, (at, value) in last.items() if value.lower() != "null")


def test_current_objects(spark, folder, feed):
    assert sorted(plain(r) for r in jobs.current_objects(spark, folder).collect()) == latest_objects(feed)


def versions(feed):
    """Every version of every object with the time of the next change."""
    changes = defaultdict(dict)
    for row in feed:
        key, value = bf.text(row["key"]), bf.text(row["value"])
        if key is not None and value is not None and bf.decode_key(key)[0]:
            at, place = row["timestamp"].replace(tzinfo=None), (row["partition"], row["offset"], row["topic"])
            changes[bf.decode_key(key)[1:]][at] = max(changes[bf.decode_key(key)[1:]].get(at, ((-1,), "")), (place, value))
    for name, moments in changes.items():
        times = sorted(moments)
        for at, following in zip(times, [*times[1:], None]):
            place, value = moments[at]
            if value.lower() != "null":
                yield (*name, at, following, *place[:2], value)


def test_object_history(spark, folder, feed):
    got = Counter(plain(r) for r in jobs.object_history(spark, folder).collect())
    assert got == Counter(versions(feed))


@pytest.mark.parametrize("merge_every", [32, 2])
def test_object_tables_go_on_after_a_restart(spark, scratch, monkeypatch, merge_every):
    monkeypatch.setattr(changelog, "MERGE_EVERY", merge_every)
    source = f"{scratch}/feed"
    feed = spark.read.parquet(f"{tables('odd')}/change_feed.parquet")
    # The later parts arrive only after a restart, older records among them.
    for part in range(5):
        feed.where(f"offset % 5 = {part}").coalesce(1).write.mode("append").parquet(source)
        for name, start in (("objects", start_current_objects), ("history", start_object_history)):
            stream = read_change_feed(spark, path=source, stream=True)
            start(stream, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", {"availableNow": True}).awaitTermination()
    rows = arrow_rows(tables("odd"), "change_feed")
    assert sorted(plain(r) for r in current_objects(spark, f"{scratch}/objects").collect()) == latest_objects(rows)
    assert Counter(plain(r) for r in object_history(spark, f"{scratch}/history").collect()) == Counter(versions(rows))
    assert len(changelog.change_folders(spark, f"{scratch}/history")) == (5 if merge_every == 32 else 2)


def test_velocity_and_engine_speed(spark, folder, feed):
    engines, want = defaultdict(list), []
    annotated = lambda bucket, field: ((r, bf.annotate(r, ("groups", "vehicle-monitoring", bucket), field)) for r in feed)
    for r, a in annotated("engine-logger", "rpm"):
        if a and a["status"] == "ok":
            engines[a["object_id"]].append((r["timestamp"], r["partition"], r["offset"], r["topic"], a["number"]))
    for r, a in annotated("can-logger", "velocity"):
        if a and a["status"] == "ok":
            last = max((e for e in engines[a["object_id"]] if e[0] <= r["timestamp"]), default=None)
            engine = (last[0].replace(tzinfo=None), last[4]) if last else (None, None)
            want.append((r["partition"], r["offset"], a["object_id"], r["timestamp"].replace(tzinfo=None), a["number"], *engine))
    assert Counter(plain(r) for r in jobs.velocity_and_engine_speed(spark, folder).collect()) == Counter(want)


def test_relay_audit(spark, folder, feed):
    commits, stops = arrow_rows(folder, "feed_commits"), {}
    for c in sorted(commits, key=lambda c: (c["committed_at"], c["next_offset"])):
        stops[c["topic"], c["partition"]] = c["next_offset"]
    counts = defaultdict(Counter)
    place = lambda r: (r["topic"], r["partition"], r["offset"])
    for (topic, partition, offset), r in {place(r): r for r in feed}.items():
        a = bf.annotate(r)
        if a and a["value_text"]:
            counts[a["value_text"]]["due" if offset < stops.get((topic, partition), 0) else "pending"] += 1
    for r in {place(r): r for r in arrow_rows(folder, "metric_topic")}.values():
        if r["key"] == b"velocity" and r["value"] is not None:
            counts[bf.text(r["value"])]["found"] += 1
    rows = ((v, n["due"], n["pending"], n["found"], max(0, n["due"] - n["found"]), max(0, n["found"] - n["due"] - n["pending"])) for v, n in counts.items())
    assert sorted(tuple(r) for r in jobs.relay_audit(spark, folder).collect()) == sorted(r for r in rows if r[4] or r[5])
