from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telerelay.functions.keys import decode_key
from telerelay.plans.average import feed_to_average


segment = st.text(alphabet=st.characters(blacklist_characters="/", blacklist_categories=("Cs",)), max_size=6)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(segment, segment, segment, segment, st.sampled_from(["rw:", "ro:", "xx:"])), min_size=1, max_size=20))
def test_keys_round_trip(spark, parts):
    keys = [f"objstore://{a}/{b}/buckets/{p}{c}/objects/{d}x" for a, b, c, d, p in parts]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = [tuple(r.k) for r in df.select(decode_key(F.col("key")).alias("k")).collect()]
    assert got == [(True, a, b, c, d + "x") for a, b, c, d, _ in parts]


reading = st.floats(min_value=-500, max_value=500, allow_nan=False).map(lambda v: round(v, 2))


@settings(max_examples=15, deadline=None)
@given(st.lists(reading, min_size=1, max_size=30), st.integers(min_value=0, max_value=5))
def test_zeros_and_foreign_records_leave_the_mean_unchanged(spark, values, extra):
    target = "objstore://groups/vehicle-monitoring/buckets/rw:can-logger/objects/o1"
    foreign = "objstore://groups/depot/buckets/rw:can-logger/objects/o1"
    base = [(target, f'{{"velocity":{v}}}', 0, i) for i, v in enumerate(values)]
    noise = [(target, '{"velocity":0.0000001}', 1, i) for i in range(extra)]
    noise += [(foreign, '{"velocity":99}', 1, 100 + i) for i in range(extra)]
    schema = "key string, value string, partition int, offset long"
    a = feed_to_average(spark.createDataFrame(base, schema)).collect()
    b = feed_to_average(spark.createDataFrame(base + noise, schema).repartition(3)).collect()
    assert [r.payload for r in a] == [r.payload for r in b]
