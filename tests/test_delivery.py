from collections import Counter, defaultdict

import bruteforce as bf
from conftest import arrow_rows, tables
from telerelay import jobs
from telerelay.operators.delivery import commit_positions, next_commits, resume_positions


def _positions(commits):
    latest = {}
    for c in commits:
        k = (c["topic"], c["partition"])
        cand = (c["committed_at"], c["next_offset"])
        if k not in latest or cand > latest[k]:
            latest[k] = cand
    return {k: v[1] for k, v in latest.items()}


def test_resume_positions_and_pending(spark):
    for name in ["odd", "sf0.01"]:
        folder = tables(name)
        feed = arrow_rows(folder, "change_feed")
        pos = _positions(arrow_rows(folder, "feed_commits"))
        parts = defaultdict(list)
        for r in feed:
            parts[(r["topic"], r["partition"])].append(r["offset"])
        want = {}
        for k in set(parts) | set(pos):
            start = pos.get(k, min(parts[k]) if parts[k] else None)
            want[k] = (start, "commit" if k in pos else "earliest", sum(1 for o in parts.get(k, []) if o >= start))
        got = {(r.topic, r.partition): (r.next_offset, r.source, r.pending)
               for r in jobs.feed_resume_positions(spark, folder).collect()}
        assert got == want

        relayed = Counter()
        for r in feed:
            k = (r["topic"], r["partition"])
            if k in pos and r["offset"] < pos[k]:
                continue
            a = bf.annotate(r)
            if a and a["in_target"] and a["value_text"] is not None:
                relayed[(r["partition"], r["offset"], "velocity", a["value_text"])] += 1
        assert Counter(tuple(r) for r in jobs.bridge_resume(spark, folder).collect()) == relayed


def test_commit_ties_and_repeats(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 12, 0)
    # Made-up commit history: a tie on committed_at, a verbatim repeat, an older commit.
    commits = spark.createDataFrame(
        [("t", 0, 10, t0), ("t", 0, 12, t0), ("t", 0, 12, t0), ("t", 0, 50, t0 - dt.timedelta(hours=1)),
         ("t", 1, 7, t0)],
        "topic string, partition int, next_offset long, committed_at timestamp",
    )
    got = {r.partition: r.next_offset for r in commit_positions(commits).collect()}
    assert got == {0: 12, 1: 7}
    feed = spark.createDataFrame(
        [("t", 0, 11), ("t", 0, 12), ("t", 0, 12), ("t", 2, 5), ("t", 2, 6)],
        "topic string, partition int, offset long",
    )
    rows = {r.partition: (r.next_offset, r.source, r.pending) for r in resume_positions(feed, commits).collect()}
    assert rows == {0: (12, "commit", 2), 1: (7, "commit", 0), 2: (5, "earliest", 2)}
    nxt = {r.partition: r.next_offset for r in next_commits(feed).collect()}
    assert nxt == {0: 13, 2: 7}


def test_dedupe_keeps_one_copy_per_record(spark):
    for name in ["odd", "sf0.01"]:
        folder = tables(name)
        rows = arrow_rows(folder, "change_feed")
        want = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
        got = jobs.dedupe_feed_deliveries(spark, folder).collect()
        assert len(got) == len(want)
        for r in got:
            w = want[(r.topic, r.partition, r.offset)]
            assert (r.key, r.value) == (w["key"], w["value"])


def test_event_lag(spark):
    for name in ["odd", "sf0.01"]:
        folder = tables(name)
        rows = arrow_rows(folder, "change_feed")
        parts = defaultdict(list)
        for r in rows:
            parts[(r["topic"], r["partition"])].append((r["offset"], r["timestamp"]))
        want = {}
        for k, recs in parts.items():
            by_offset = defaultdict(list)
            for off, ts in recs:
                by_offset[off].append(ts)
            latest = None
            late, worst = 0, 0.0
            for off in sorted(by_offset):
                for ts in by_offset[off]:
                    lag = max(0.0, (latest - ts).total_seconds()) if latest is not None else 0.0
                    late += lag > 60
                    worst = max(worst, lag)
                for ts in by_offset[off]:
                    latest = ts if latest is None else max(latest, ts)
            want[k] = (len(recs), late, round(worst, 6))
        got = {(r.topic, r.partition): (r.records, r.late_records, round(r.max_lag_seconds, 6))
               for r in jobs.feed_event_lag(spark, folder).collect()}
        assert got == want


def test_broadcast_only_within_the_bound(spark):
    from telerelay.operators.targets import bounded_broadcast

    small = spark.range(3)
    hinted = bounded_broadcast(small, max_rows=3)._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" in hinted
    assert bounded_broadcast(small, max_rows=2) is small
