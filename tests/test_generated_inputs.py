"""Generated bodies and reading texts against the plain-Python rules."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

import bruteforce as bf
from telerelay.functions.payloads import with_body_status
from telerelay.functions.readings import float_reading

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**20), max_value=10**20),
    st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from([0.0, -0.0, 0.0000004, 3.0078125, 1e-300]),
    st.text(max_size=5),
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3), max_leaves=6)
members = st.lists(
    st.tuples(st.sampled_from(["velocity", "Velocity", "rpm", "gps", "velocity "]), values), max_size=4
)


def _object_text(pairs, spacing):
    sep = "," + spacing
    return "{" + spacing + sep.join(f"{json.dumps(k)}:{spacing}{json.dumps(v)}" for k, v in pairs) + spacing + "}"


mutations = st.sampled_from(["", " x", "}", ",", "]", " ", "\n", "truncate", "-0", "NaN"])


def _mutate(text, how):
    if how == "truncate":
        return text[: max(0, len(text) - 2)]
    if how == "-0":
        return text.replace(":0.0", ":-0.0").replace(": 0.0", ": -0.0")
    if how == "NaN":
        return text.replace("0.0", "NaN", 1)
    return text + how


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(members, st.sampled_from(["", " ", "\n\t"]), mutations), min_size=1, max_size=40))
def test_generated_bodies(spark, cases):
    texts = [_mutate(_object_text(pairs, sp), how) for pairs, sp, how in cases]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, value string")
    got = [(r.status, r.number) for r in with_body_status(df, "velocity").orderBy("i").collect()]
    for text, (status, number) in zip(texts, got):
        want_status, want_number = bf.body_status(text)
        assert status == want_status, text
        assert _same(number, want_number), text


reading_texts = st.one_of(
    st.from_regex(r"[ \t\n]{0,2}[+-]?[0-9]{0,12}(\.[0-9]{0,9})?([eE][+-]?[0-9]{1,3})?[ \n]{0,2}", fullmatch=True),
    st.floats(allow_nan=True).map(repr),
    st.text(max_size=8),
    st.sampled_from(["NaN", "-Infinity", "Infinity", "inf", "1,5", "12.5.1", "0x10", "1e", ".", "-.5", "+5."]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(reading_texts, min_size=1, max_size=60))
def test_generated_readings(spark, texts):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r.f for r in df.orderBy("i").select(float_reading(F.col("t")).alias("f")).collect()]
    for t, g in zip(texts, got):
        assert _same(g, bf.float_reading(t)), repr(t)
