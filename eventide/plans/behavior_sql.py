"""Reference SQL (DuckDB dialect) for the behaviour-log jobs.

Each constant states the result of the job of the same name over a view
``behavior_log``; tests compare the Spark job with it.
"""

# Valid behaviour rows: split on ',' after dropping trailing empty fields; the fifth
# field is an optional sign and ASCII digits within [0, 253402300799] seconds.
BEHAVIOR_ROWS_SQL = """
WITH split AS (
  SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM behavior_log
), decoded AS (
  SELECT line_no, line, f,
         CASE WHEN line IS NULL OR len(f) < 5 THEN NULL
              WHEN regexp_full_match(f[5], '[+-]?[0-9]+')
                   AND TRY_CAST(f[5] AS HUGEINT) BETWEEN 0 AND 253402300799
              THEN CAST(f[5] AS HUGEINT)::BIGINT END AS secs
  FROM split
)
SELECT line_no, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
       to_timestamp(0) + to_microseconds(secs * 1000000) AS ts, secs
FROM decoded WHERE secs IS NOT NULL
"""

PARSE_BEHAVIOR_LOG_SQL = f"""
SELECT line_no, user_id, item_id, category_id, behavior, ts FROM ({BEHAVIOR_ROWS_SQL})
"""

BEHAVIOR_LOG_QUARANTINE_SQL = """
WITH split AS (
  SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM behavior_log
)
SELECT line_no, line,
       CASE WHEN line IS NULL OR len(f) < 5 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM split
WHERE line IS NULL OR len(f) < 5
   OR NOT (regexp_full_match(f[5], '[+-]?[0-9]+')
           AND coalesce(TRY_CAST(f[5] AS HUGEINT) BETWEEN 0 AND 253402300799, false))
"""

# Page views counted per key in every 1 h window starting at each multiple of 5 min.
_SLIDING_VIEWS = """
SELECT ((secs * 1000 - (secs * 1000) % 300000) - k * 300000) AS start_ms, {key} AS k_, count(*) AS views
FROM ({rows}), range(0, 12) AS t(k)
WHERE behavior = 'pv'
GROUP BY 1, 2
"""

ITEM_VIEW_SLIDING_COUNTS_SQL = f"""
SELECT to_timestamp(0) + to_microseconds(start_ms * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((start_ms + 3600000) * 1000) AS window_end,
       k_ AS item_id, views
FROM ({_SLIDING_VIEWS.format(key='item_id', rows=BEHAVIOR_ROWS_SQL)})
"""

_TOP3 = """
SELECT to_timestamp(0) + to_microseconds(start_ms * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((start_ms + 3600000) * 1000) AS window_end,
       CAST(row_number() OVER (PARTITION BY start_ms ORDER BY views DESC, k_) AS INTEGER) AS rank,
       k_ AS {key}, views
FROM ({counts})
QUALIFY rank <= 3
"""

HOT_ITEMS_FROM_LOG_SQL = _TOP3.format(
    key="item_id", counts=_SLIDING_VIEWS.format(key="item_id", rows=BEHAVIOR_ROWS_SQL))

HOT_USERS_FROM_LOG_SQL = _TOP3.format(
    key="user_id", counts=_SLIDING_VIEWS.format(key="user_id", rows=BEHAVIOR_ROWS_SQL))

HOURLY_UNIQUE_VISITORS_SQL = f"""
SELECT to_timestamp(0) + to_microseconds((secs - secs % 3600) * 1000000) AS window_start,
       to_timestamp(0) + to_microseconds((secs - secs % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM ({BEHAVIOR_ROWS_SQL})
WHERE behavior = 'pv'
GROUP BY 1, 2
"""

BEHAVIOR_FANOUT_SQL = f"""
SELECT line_no, CAST(c AS INTEGER) AS copy_no, behavior, item_id
FROM ({BEHAVIOR_ROWS_SQL}),
     range(1, 1 + CASE behavior WHEN 'pv' THEN 1 WHEN 'buy' THEN 3 ELSE 0 END) AS t(c)
"""

ROUTE_BEHAVIOR_OUTPUTS_SQL = f"""
SELECT line_no, behavior,
       CASE WHEN behavior = 'pv' THEN 'main'
            WHEN behavior IN ('cart', 'fav', 'buy') THEN behavior
            ELSE 'other' END AS output
FROM ({BEHAVIOR_ROWS_SQL})
"""

REDISTRIBUTE_BY_KEY_SQL = PARSE_BEHAVIOR_LOG_SQL

HOT_ITEMS_REPORT_SQL = f"""
WITH top AS ({HOT_ITEMS_FROM_LOG_SQL})
SELECT window_end,
       'window end: ' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.'
       || coalesce(nullif(rtrim(lpad(CAST(epoch_us(window_end) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
       || chr(10)
       || string_agg('No.' || rank || ': item ' || item_id || ', views ' || views, chr(10) ORDER BY rank)
       || chr(10) AS report
FROM top GROUP BY window_end
"""

PUBLISH_LOG_TO_TOPIC_SQL = """
SELECT 'behavior-log' AS topic, CAST(NULL AS BLOB) AS key, encode(line) AS value FROM behavior_log
"""

RESULT_SINK_SQL = f"""
SELECT 'page-views' AS label, line_no, user_id, item_id, category_id, behavior, ts
FROM ({BEHAVIOR_ROWS_SQL}) WHERE behavior = 'pv'
"""

# Messages of the topic, one per (topic, partition, offset), decoded as UTF-8.
TOPIC_DECODE_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line FROM topic_messages
"""

HOT_ITEMS_FROM_TOPIC_SQL = _TOP3.format(
    key="item_id",
    counts=_SLIDING_VIEWS.format(
        key="item_id",
        rows=BEHAVIOR_ROWS_SQL.replace(
            "FROM behavior_log", "FROM (SELECT \"offset\" AS line_no, line FROM (" + TOPIC_DECODE_SQL + "))")))
