import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bruteforce import six_decimal_text as expected
from telerelay.functions.decimal_text import six_decimal_text, with_six_decimal_text

EDGE = [
    0.0, -0.0, 5e-7, -5e-7, 4e-7, 3.0078125, -3.0078125, 0.0078125, 1.0000005, 0.9999995,
    999999.9999995, 2.0**-21, 2.0**52 + 0.5, 2.0**53, 2.0**63, 2.0**70 + 2.0**20, 1e30,
    5e-324, 1e-300, 12.5, -7.0, 100.0, float("nan"), float("inf"), float("-inf"),
]


def _render(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    column = [r.s for r in df.orderBy("i").select(six_decimal_text(F.col("x")).alias("s")).collect()]
    staged = [r.s for r in with_six_decimal_text(df, "x", "s").orderBy("i").collect()]
    assert column == staged
    return column


def test_edge_values(spark):
    assert _render(spark, EDGE) == [expected(v) for v in EDGE]


def test_examples_from_the_rules(spark):
    got = _render(spark, [3.0078125, 0.0000004, -0.0, -0.0000001, 12.5, None])
    assert got == ["3.007813", "0.000000", "-0.000000", "-0.000000", "12.500000", None]


bits = st.integers(min_value=0, max_value=2**64 - 1).map(lambda b: struct.unpack("<d", struct.pack("<Q", b))[0])
doubles = st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    st.integers(min_value=-(10**12), max_value=10**12).map(lambda k: k / 128.0),
    st.integers(min_value=-(10**13), max_value=10**13).map(lambda k: k / 10**7),
    bits,
)


@settings(max_examples=30, deadline=None)
@given(st.lists(doubles, min_size=1, max_size=200))
def test_matches_exact_rounding(spark, values):
    assert _render(spark, values) == [expected(v) for v in values]
