import json
import math

from pyspark.sql import functions as F

from bruteforce import body_status, float_reading
from conftest import arrow_rows, tables
from telerelay.functions.payloads import with_body_status
from telerelay.functions.readings import float_reading as float_reading_column
from telerelay.operators.metrics import decode_metric_records, drop_zero_readings

# Made-up bodies covering every status.
BODIES = {
    '{"velocity":12.5}': ("ok", 12.5),
    '{"velocity":-7}': ("ok", -7.0),
    '{"velocity":1e2,"gps":{"a":[1,"x"]}}': ("ok", 100.0),
    '{"velocity":0.0000004}': ("ok", 4e-7),
    '{"velocity":1,"velocity":2}': ("ok", 2.0),
    '{"velocity":null}': ("null_field", 0.0),
    '{"velocity":-0.0}': ("ok", -0.0),
    '{"velocity":-0}': ("ok", -0.0),
    '{"acc":[-0.0],"velocity":-0.00 }': ("ok", -0.0),
    '{"velocity":-0.0,"velocity":0}': ("ok", 0.0),
    '{"velocity":1} x': ("malformed", None),
    '{"velocity":1}}': ("malformed", None),
    "[1],[2": ("malformed", None),
    '{"velocity":"12.5"}': ("not_numeric", None),
    '{"velocity":true}': ("not_numeric", None),
    '{"velocity":[1]}': ("not_numeric", None),
    '{"velocity":{"a":1}}': ("not_numeric", None),
    '{"Velocity":1}': ("missing", None),
    '{"gps":{"velocity":1}}': ("missing", None),
    "{}": ("missing", None),
    "null": ("null_body", None),
    "NULL": ("null_body", None),
    "Null": ("null_body", None),
    " null": ("not_object", None),
    '[{"velocity":1}]': ("not_object", None),
    "5": ("not_object", None),
    '{"velocity":': ("malformed", None),
    '{"velocity":NaN}': ("malformed", None),
    "{'velocity':1}": ("malformed", None),
    '{"velocity":01}': ("malformed", None),
    '{"velocity":1,}': ("malformed", None),
    "": ("malformed", None),
    ' \n{"velocity": 3}\t': ("ok", 3.0),
}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


def _classify(spark, values, field="velocity"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    out = with_body_status(df, field).orderBy("i").collect()
    return [(r.status, r.number) for r in out]


def test_fixed_bodies(spark):
    got = _classify(spark, list(BODIES))
    for (body, (status, number)), (g_status, g_number) in zip(BODIES.items(), got):
        assert g_status == status, body
        assert _same(g_number, number), body
        assert body_status(body) == (status, number) or _same(body_status(body)[1], number)


def test_field_from_a_column(spark):
    df = spark.createDataFrame(
        [('{"rpm":3100,"velocity":1}', "rpm"), ('{"rpm":3100}', "velocity"), ('{"rpm":null}', "rpm")],
        "value string, field string",
    )
    got = [(r.status, r.number) for r in with_body_status(df, F.col("field")).collect()]
    assert got == [("ok", 3100.0), ("missing", None), ("null_field", 0.0)]


def test_odd_bodies_match_plain_rules(spark):
    rows = arrow_rows(tables("odd"), "change_feed")
    values = [r["value"].decode("utf-8") for r in rows if r["value"] is not None]
    got = _classify(spark, values)
    for value, (status, number) in zip(values, got):
        want_status, want_number = body_status(value)
        assert status == want_status, value[:200]
        assert _same(number, want_number), value[:200]


# Made-up metric texts.
TEXTS = [
    "12.500000", "-6.000000", "0.100000", "16777217", "0.000000", "-0.000000", "1e-50", "-1e-50",
    "abc", "1,500000", "NaN", "1e40", "-1e40", " 12.5\n", "", "null", "12.5.1", "2.5e+01", "inf",
    "1.5f", "0x1p3", "Infinity", "-Infinity", ".5", "5.", None,
]


def test_readings(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    got = [r.f for r in df.orderBy("i").select(float_reading_column(F.col("t")).alias("f")).collect()]
    for t, g in zip(TEXTS, got):
        assert _same(g, float_reading(t)), t
    assert got[2] == 0.10000000149011612 and got[3] == 16777216.0


def test_odd_metric_topic(spark):
    folder = tables("odd")
    df = spark.read.parquet(f"{folder}/metric_topic.parquet")
    got = {(r.partition, r.offset, r.velocity if r.velocity == r.velocity else "nan")
           for r in drop_zero_readings(decode_metric_records(df)).collect()}
    want = set()
    for row in arrow_rows(folder, "metric_topic"):
        v = float_reading(None if row["value"] is None else row["value"].decode("utf-8"))
        if v is not None and (v != 0 or math.isnan(v)):
            want.add((row["partition"], row["offset"], "nan" if math.isnan(v) else v))
    assert got == want


def test_awkward_field_names(spark):
    # Made-up member names with quotes, a backslash and a bracket.
    names = ['it\'s "v"', "back\\slash", "a]b", "velocity"]
    body = json.dumps({n: i + 1 for i, n in enumerate(names)})
    df = spark.createDataFrame([(body, n) for n in names], "value string, field string")
    for i, n in enumerate(names):
        assert _classify(spark, [body], field=n) == [("ok", float(i + 1))]
    from telerelay.functions.payloads import with_body_status as wbs

    got = [(r.status, r.number) for r in wbs(df, F.col("field"), known_fields=names).collect()]
    assert got == [("ok", float(i + 1)) for i in range(len(names))]
