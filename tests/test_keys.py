from pyspark.sql import functions as F

from bruteforce import decode_key
from conftest import arrow_rows, tables
from telerelay.functions.keys import decode_key as decode_key_column
from telerelay.operators.feed import decode_object_keys, filter_bucket
from telerelay.settings import Bucket
from telerelay.sources.broker import read_change_feed

# Made-up object keys covering the positional rules.
KEYS = {
    "objstore://groups/g/buckets/rw:b/objects/1": (True, "groups", "g", "b", "1"),
    "XXXXXXXXXXXgroups/g/x/ro:b/y/1": (True, "groups", "g", "b", "1"),
    "objstore://groups/g/buckets/can-logger/objects/1": (True, "groups", "g", "-logger", "1"),
    "objstore://groups/g/buckets/rw/objects/1": (True, "groups", "g", "", "1"),
    "objstore://groups//buckets/rw:b/objects/1": (True, "groups", "", "b", "1"),
    "objstore://Groups/g/buckets/rw:b/objects/1/body": (True, "Groups", "g", "b", "1"),
    "objstore://groups/g/buckets/rw:b/objects/": (False, None, None, None, None),
    "objstore://groups/g/buckets/rw:b/objects///": (False, None, None, None, None),
    "objstore://buckets/rw:b/objects/1": (False, None, None, None, None),
    "short": (False, None, None, None, None),
    "": (False, None, None, None, None),
    "objstore://grüppe/ß/buckets/rw:bü/objects/ö ": (True, "grüppe", "ß", "bü", "ö "),
}


def test_fixed_keys(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "key string")
    got = {r.key: tuple(r.k) for r in df.select("key", decode_key_column(F.col("key")).alias("k")).collect()}
    assert got == KEYS
    assert all(decode_key(k) == v for k, v in KEYS.items())


def test_odd_table_matches_plain_rules(spark):
    folder = tables("odd")
    feed = read_change_feed(spark, path=f"{folder}/change_feed.parquet")
    got = sorted(
        (r.partition, r.offset, r.key, r.valid, r.scope, r.scope_id, r.bucket_id, r.object_id)
        for r in decode_object_keys(feed).collect()
    )
    want = []
    for row in arrow_rows(folder, "change_feed"):
        if row["key"] is None:
            continue
        key = row["key"].decode("utf-8")
        want.append((row["partition"], row["offset"], key, *decode_key(key)))
    assert got == sorted(want)


def test_filter_bucket_ignores_bodies(spark):
    # Made-up records: a target key with a broken body, a foreign bucket, a ro: prefix.
    rows = [
        ("k://groups/vehicle-monitoring/buckets/rw:can-logger/objects/1".replace("k://", "objstore://"), "{broken", 0, 1),
        ("objstore://groups/vehicle-monitoring/buckets/ro:can-logger/objects/2", "{}", 0, 2),
        ("objstore://groups/vehicle-monitoring/buckets/can-logger/objects/3", "{}", 0, 3),
        ("objstore://groups/Vehicle-monitoring/buckets/rw:can-logger/objects/4", "{}", 0, 4),
        ("objstore://groups/vehicle-monitoring/buckets/rw:can-logger/objects/5", None, 0, 5),
        ("short", "{}", 0, 6),
    ]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset long")
    got = sorted(r.offset for r in filter_bucket(df, Bucket("groups", "vehicle-monitoring", "can-logger")).collect())
    assert got == [1, 2]


def test_filter_records_takes_any_column_predicate(spark):
    from telerelay.operators.records import filter_records, key_contains, value_contains

    # Made-up records, including null key and value and the text null.
    rows = [("a/buckets/rw:x", '{"velocity":1}', 0, 1), ("a/buckets/ro:x", "null", 0, 2),
            (None, '{"velocity":2}', 0, 3), ("a/buckets/rw:y", None, 0, 4), ("", "", 0, 5)]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset long")
    assert sorted(r.offset for r in filter_records(df, key_contains, "/buckets/rw:").collect()) == [1, 4]
    assert sorted(r.offset for r in filter_records(df, value_contains, "velocity").collect()) == [1, 3]

    def longer_than(n, key, value):
        from pyspark.sql import functions as F

        return F.length(key) + F.length(value) > n

    assert sorted(r.offset for r in filter_records(df, longer_than, 17).collect()) == [1, 2]
