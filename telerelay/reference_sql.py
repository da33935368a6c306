"""The results of jobs as SQL statements, over views named after the tables.

They say in another language what a job returns, and the tests compare both.

Only queries whose rules DuckDB can state exactly are here.  Body-status
queries are absent: DuckDB's JSON validation accepts NaN and trailing
commas and its lookup takes the first of repeated members, so those are
checked against a plain-Python statement in the tests instead.
"""

# Reading grammar: optional sign, digits with optional point and fraction
# (or a fraction alone), optional exponent, or NaN / Infinity; white space
# around it is ignored.
_WS = r"[ \t\n\x0B\f\r]*"
_READING = r"^" + _WS + r"([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity))" + _WS + r"$"

READING_SQL = (
    "CAST(TRY_CAST(CASE WHEN regexp_matches(decode(value), '{p}') "
    "THEN regexp_extract(decode(value), '{p}', 1) END AS FLOAT) AS DOUBLE)"
).format(p=_READING)


def _six(x: str) -> str:
    """Six-decimal half-up text; DuckDB's printf rounds exact ties to even,
    and an exact tie at six decimals is an odd multiple of 1/128."""
    tie = f"(({x}) * 128 = floor(({x}) * 128) AND abs(({x}) * 128) < 9007199254740992 AND CAST(abs(({x}) * 128) AS BIGINT) % 2 = 1)"
    nudged = f"CASE WHEN {tie} THEN ({x}) + sign({x}) * 0.000000000931322574615478515625 ELSE ({x}) END"
    return f"printf('%.6f', {nudged})"


_READINGS = f"SELECT partition, \"offset\", {READING_SQL} AS velocity FROM metric_topic"

_KEYS = """
SELECT partition, "offset", key, len(seg) >= 6 AS valid,
       CASE WHEN len(seg) >= 6 THEN seg[1] END AS scope,
       CASE WHEN len(seg) >= 6 THEN seg[2] END AS scope_id,
       CASE WHEN len(seg) >= 6 THEN substr(seg[4], 4) END AS bucket_id,
       CASE WHEN len(seg) >= 6 THEN seg[6] END AS object_id
FROM (SELECT partition, "offset", decode(key) AS key,
             string_split(rtrim(substr(decode(key), 12), '/'), '/') AS seg
      FROM change_feed WHERE key IS NOT NULL)
"""

MEAN_SQL = f"SELECT avg(velocity) AS avg_velocity, count(velocity) AS readings FROM ({_READINGS}) WHERE velocity <> 0 OR isnan(velocity)"

_POSITIONS = """
WITH pos AS (
  SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS committed
  FROM feed_commits GROUP BY topic, partition),
feed AS (
  SELECT topic, partition, min("offset") AS earliest FROM change_feed GROUP BY topic, partition),
parts AS (
  SELECT coalesce(f.topic, p.topic) AS topic, coalesce(f.partition, p.partition) AS partition,
         coalesce(p.committed, f.earliest) AS next_offset,
         CASE WHEN p.committed IS NOT NULL THEN 'commit' ELSE 'earliest' END AS source
  FROM feed f FULL OUTER JOIN pos p ON f.topic = p.topic AND f.partition = p.partition)
SELECT parts.topic, parts.partition, parts.next_offset, parts.source,
       (SELECT count(*) FROM change_feed c
        WHERE c.topic = parts.topic AND c.partition = parts.partition
          AND c."offset" >= parts.next_offset) AS pending
FROM parts
"""

_CLASSES = f"""
WITH r AS (
  SELECT partition, "offset",
         CASE WHEN value IS NULL THEN 'null'
              WHEN velocity IS NULL THEN 'unparsed'
              WHEN velocity = 0 THEN 'zero'
              WHEN isnan(velocity) OR isinf(velocity) THEN 'nonfinite'
              ELSE 'counted' END AS class
  FROM (SELECT partition, "offset", value, {READING_SQL} AS velocity FROM metric_topic)),
c AS (SELECT * FROM (VALUES ('null'), ('unparsed'), ('zero'), ('nonfinite'), ('counted')) t(class))
SELECT c.class, count(r.class) AS records,
       count(DISTINCT CASE WHEN r.class IS NOT NULL THEN (r.partition, r."offset") END) AS distinct_records
FROM c LEFT JOIN r ON c.class = r.class GROUP BY c.class
"""

_RETRIES = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", key, value, "timestamp" FROM change_feed),
s AS (SELECT topic, partition, key, value, "timestamp", count(*) AS c FROM d
      GROUP BY topic, partition, key, value, "timestamp")
SELECT topic, partition, sum(c) AS records, sum(c - 1) AS retries FROM s GROUP BY topic, partition
"""

_LAG = """
WITH w AS (
  SELECT topic, partition, "timestamp" AS ts,
         max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM change_feed),
l AS (SELECT topic, partition,
             greatest(coalesce(date_diff('microsecond', ts, prev) / 1000000.0, 0.0), 0.0) AS lag FROM w)
SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE lag > 60) AS late_records,
       max(lag) AS max_lag_seconds
FROM l GROUP BY topic, partition
"""

RESULT_SQL = {
    "feed_retry_counts": _RETRIES,
    "feed_event_lag": _LAG,
    "filter_records": """
        SELECT partition, "offset", decode(key) AS key, decode(value) AS value
        FROM change_feed WHERE contains(decode(key), '/buckets/rw:')""",
    "read_change_feed": """
        SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset",
               "timestamp", "timestampType" FROM change_feed""",
    "read_metric_stream": """
        SELECT key, value, topic, partition, "offset", "timestamp", "timestampType" FROM metric_topic""",
    "dedupe_feed_deliveries": "SELECT DISTINCT * FROM change_feed",
    "feed_resume_positions": _POSITIONS,
    "drop_null_records": """
        SELECT partition, "offset", decode(key) AS key, decode(value) AS value
        FROM change_feed WHERE key IS NOT NULL AND value IS NOT NULL""",
    "decode_object_keys": _KEYS,
    "filter_bucket": """
        SELECT partition, "offset", decode(key) AS key, decode(value) AS value, seg[6] AS object_id
        FROM (SELECT *, string_split(rtrim(substr(decode(key), 12), '/'), '/') AS seg
              FROM change_feed WHERE key IS NOT NULL AND value IS NOT NULL)
        WHERE len(seg) >= 6 AND seg[1] = 'groups' AND seg[2] = 'vehicle-monitoring'
          AND substr(seg[4], 4) = 'can-logger'""",
    "decode_metric_records": _READINGS,
    "drop_zero_readings": f"SELECT * FROM ({_READINGS}) WHERE velocity <> 0 OR isnan(velocity)",
    "running_average": MEAN_SQL,
    "encode_result_messages": f"""
        SELECT 'velocity/avg' AS topic, {_six('avg_velocity')} AS payload
        FROM ({MEAN_SQL}) WHERE avg_velocity IS NOT NULL""",
    "average_job": f"""
        SELECT 'velocity/avg' AS topic, avg_velocity, {_six('avg_velocity')} AS payload
        FROM ({MEAN_SQL}) WHERE avg_velocity IS NOT NULL""",
    "publish_results": f"""
        SELECT 'velocity/avg' AS topic, {_six('avg_velocity')} AS payload, 1 AS qos, false AS retained
        FROM ({MEAN_SQL}) WHERE avg_velocity IS NOT NULL""",
    "metric_reading_counts": _CLASSES,
}
