"""Reference SQL (DuckDB dialect) for the click, text, readings, key-time and order jobs.

Each constant states the result of the job of the same name over views named
after the tables; tests compare the Spark jobs with them.
"""

MEAN_EVENTS_PER_USER_SQL = """
SELECT count(*) AS clicks, count(DISTINCT "user") AS users,
       CASE WHEN count(DISTINCT "user") > 0 THEN count(*) / count(DISTINCT "user") END AS mean_per_user
FROM url_visits
"""

RUNNING_EVENTS_PER_USER_SQL = """
WITH f AS (
  SELECT seq, CASE WHEN seq = min(seq) OVER (PARTITION BY "user") AND "user" IS NOT NULL THEN 1 ELSE 0 END AS first
  FROM url_visits
)
SELECT seq, (count(*) OVER w)::DOUBLE / sum(first) OVER w AS running_mean
FROM f WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ARRIVAL_TIME_CLICK_COUNT_SQL = """
SELECT "user", to_timestamp(0) + to_microseconds(b * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((b + 5000) * 1000) AS window_end, count(*) AS clicks
FROM (SELECT "user", epoch_ms(arrival_ts) - epoch_ms(arrival_ts) % 5000 AS b FROM url_visits)
GROUP BY 1, 2, 3
"""

USER_CLICK_FILTER_SQL = """
SELECT seq, "user", url, ts, arrival_ts FROM url_visits WHERE "user" = 'guest'
"""

_TOKENS = """
SELECT line_id, generate_subscripts(toks, 1)::INTEGER AS pos, unnest(toks) AS token
FROM (SELECT line_id,
             CASE WHEN line = '' THEN ['']
                  WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS toks
      FROM text_lines)
"""

TOKENIZE_LINES_SQL = _TOKENS

WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS cnt FROM ({_TOKENS}) GROUP BY 1
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM ({_TOKENS})
"""

KEYED_SUM_SQL = "SELECT key, sum(value)::BIGINT AS value_sum FROM int_readings GROUP BY key"

KEYED_MAX_SQL = "SELECT key, max(value) AS value_max FROM int_readings GROUP BY key"

GLOBAL_MEAN_SQL = """
SELECT count(value) AS n, sum(value)::BIGINT AS value_sum,
       CASE WHEN count(value) > 0 THEN sum(value)::DOUBLE / count(value) END AS mean_value
FROM int_readings
"""

RUNNING_AGGREGATES_SQL = """
SELECT seq, key, count(*) OVER w AS running_count, (sum(value) OVER w)::BIGINT AS running_sum,
       max(value) OVER w AS running_max
FROM int_readings WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MEAN_SQL = """
SELECT seq, avg(value) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean
FROM int_readings WHERE value IS NOT NULL
"""

SQUARE_READINGS_SQL = """
SELECT seq, key, value, value::BIGINT * value::BIGINT AS value_squared FROM int_readings
"""

READING_FOLLOWUPS_SQL = """
SELECT DISTINCT key, ts + INTERVAL 5 SECOND AS due_ts FROM int_readings
"""

# Valid key-time rows: split on ' ' after dropping trailing empty fields; the second
# field is an optional sign and ASCII digits within [0, 253402300799] seconds.
KEY_TIME_ROWS_SQL = """
WITH s AS (
  SELECT seq, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM keyed_lines
), d AS (
  SELECT seq, f[1] AS key,
         CASE WHEN line IS NULL OR len(f) < 2 THEN NULL
              WHEN regexp_full_match(f[2], '[+-]?[0-9]+')
                   AND TRY_CAST(f[2] AS HUGEINT) BETWEEN 0 AND 253402300799
              THEN CAST(f[2] AS HUGEINT)::BIGINT END AS secs
  FROM s
)
SELECT seq, key, secs * 1000 AS t_ms, to_timestamp(0) + to_microseconds(secs * 1000000) AS ts
FROM d WHERE secs IS NOT NULL
"""

PARSE_KEY_TIME_LINES_SQL = f"SELECT seq, key, ts FROM ({KEY_TIME_ROWS_SQL})"

KEYED_TUMBLING_COUNT_SQL = f"""
SELECT key, to_timestamp(0) + to_microseconds(b * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((b + 5000) * 1000) AS window_end, count(*) AS cnt
FROM (SELECT key, t_ms - t_ms % 5000 AS b FROM ({KEY_TIME_ROWS_SQL}))
GROUP BY 1, 2, 3
"""

_WATERMARKED = f"""
SELECT seq, key, ts, t_ms, t_ms - t_ms % 5000 AS b,
       max(t_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
FROM ({KEY_TIME_ROWS_SQL})
"""

WATERMARK_AUDIT_SQL = f"""
SELECT seq, key, ts, to_timestamp(0) + to_microseconds(wm * 1000) AS watermark FROM ({_WATERMARKED})
"""

LATE_ROWS_SQL = f"""
SELECT seq, key, ts, to_timestamp(0) + to_microseconds(wm * 1000) AS watermark,
       coalesce(t_ms < wm, false) AS is_late
FROM ({_WATERMARKED})
"""

WINDOW_LATE_SPLIT_SQL = f"""
SELECT key, to_timestamp(0) + to_microseconds(b * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((b + 5000) * 1000) AS window_end, count(*) AS cnt
FROM ({_WATERMARKED})
WHERE wm IS NULL OR b + 5000 - 1 > wm
GROUP BY 1, 2, 3
"""

ALLOWED_LATENESS_SQL = f"""
WITH c AS (
  SELECT seq, key, b,
         CASE WHEN wm IS NULL OR wm < b + 4999 THEN 0 WHEN wm < b + 4999 + 5000 THEN 1 ELSE 2 END AS cls
  FROM ({_WATERMARKED})
), on_time AS (
  SELECT key, b, count(*) FILTER (WHERE cls = 0) AS c0 FROM c WHERE cls < 2 GROUP BY 1, 2
), emissions AS (
  SELECT key, b, 1 AS emit_no, c0 AS cnt FROM on_time WHERE c0 > 0
  UNION ALL
  SELECT c.key, c.b,
         row_number() OVER (PARTITION BY c.key, c.b ORDER BY c.seq) + CASE WHEN o.c0 > 0 THEN 1 ELSE 0 END,
         o.c0 + row_number() OVER (PARTITION BY c.key, c.b ORDER BY c.seq)
  FROM c JOIN on_time o USING (key, b) WHERE c.cls = 1
)
SELECT key, to_timestamp(0) + to_microseconds(b * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((b + 5000) * 1000) AS window_end,
       emit_no::INTEGER AS emit_no, cnt::BIGINT AS cnt, emit_no = 1 AS is_first
FROM emissions
"""

_FIRSTS = """
WITH o AS (SELECT order_id, min(ts) AS order_ts FROM order_events GROUP BY 1),
     p AS (SELECT order_id, min(ts) AS pay_ts FROM pay_events GROUP BY 1),
     b AS (SELECT coalesce(o.order_id, p.order_id) AS order_id, order_ts, pay_ts
           FROM o FULL OUTER JOIN p ON o.order_id = p.order_id)
"""

ORDER_PAYMENT_RECONCILE_SQL = _FIRSTS + """
SELECT order_id, 'matched' AS status, order_ts, pay_ts FROM b
WHERE order_ts IS NOT NULL AND pay_ts IS NOT NULL AND abs(epoch_ms(pay_ts) - epoch_ms(order_ts)) <= 5000
UNION ALL
SELECT order_id, 'payment_missing', order_ts, NULL FROM b
WHERE order_ts IS NOT NULL AND NOT (pay_ts IS NOT NULL AND abs(epoch_ms(pay_ts) - epoch_ms(order_ts)) <= 5000)
UNION ALL
SELECT order_id, 'order_missing', NULL, pay_ts FROM b
WHERE pay_ts IS NOT NULL AND NOT (order_ts IS NOT NULL AND abs(epoch_ms(pay_ts) - epoch_ms(order_ts)) <= 5000)
"""

ORDER_PAYMENT_MATCH_ANY_DELAY_SQL = _FIRSTS + """
SELECT order_id,
       CASE WHEN order_ts IS NOT NULL AND pay_ts IS NOT NULL THEN 'matched'
            WHEN order_ts IS NOT NULL THEN 'payment_missing' ELSE 'order_missing' END AS status,
       order_ts, pay_ts
FROM b
"""

ORDER_PAYMENT_RECONCILE_ONE_TO_ONE_SQL = """
WITH u AS (
  SELECT order_id, seq, ts, 0 AS side FROM order_events
  UNION ALL SELECT order_id, seq, ts, 1 FROM pay_events
), l AS (
  SELECT *, lag(side) OVER w AS ps, lag(ts) OVER w AS pt,
         row_number() OVER w AS rn
  FROM u WINDOW w AS (PARTITION BY order_id ORDER BY ts, side, seq)
), r AS (
  SELECT *, sum(CASE WHEN ps IS NULL OR ps = side OR epoch_us(ts) - epoch_us(pt) > 5000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY order_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM l
), q AS (
  SELECT *, (rn - min(rn) OVER (PARTITION BY order_id, run)) // 2 AS pair FROM r
)
SELECT order_id,
       CASE WHEN count(*) = 2 THEN 'matched' WHEN max(seq) FILTER (WHERE side = 0) IS NOT NULL
            THEN 'payment_missing' ELSE 'order_missing' END AS status,
       CASE WHEN count(*) = 2 THEN CASE WHEN arg_min(side, rn) = 0 THEN 'order' ELSE 'payment' END END AS first_side,
       max(seq) FILTER (WHERE side = 0) AS order_seq, max(seq) FILTER (WHERE side = 1) AS pay_seq,
       max(ts) FILTER (WHERE side = 0) AS order_ts, max(ts) FILTER (WHERE side = 1) AS pay_ts
FROM q GROUP BY order_id, run, pair
"""

ORDER_PAYMENT_PAIRS_SQL = """
SELECT o.order_id, o.seq AS order_seq, p.seq AS pay_seq, o.ts AS order_ts, p.ts AS pay_ts, p.event_type AS channel
FROM order_events o JOIN pay_events p ON o.order_id = p.order_id
"""

ORDER_PAYMENT_WINDOW_JOIN_SQL = """
SELECT o.order_id, to_timestamp(0) + to_microseconds(o.b * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((o.b + 5000) * 1000) AS window_end,
       o.seq AS order_seq, p.seq AS pay_seq, o.ts AS order_ts, p.ts AS pay_ts
FROM (SELECT *, epoch_ms(ts) - epoch_ms(ts) % 5000 AS b FROM order_events) o
JOIN (SELECT *, epoch_ms(ts) - epoch_ms(ts) % 5000 AS b FROM pay_events) p
  ON o.order_id = p.order_id AND o.b = p.b
"""

ORDER_VIEW_INTERVAL_JOIN_SQL = """
SELECT o.user_id, o.seq AS order_seq, v.seq AS view_seq, o.ts AS order_ts, v.ts AS view_ts
FROM user_actions o JOIN user_actions v ON o.user_id = v.user_id
WHERE o.event_type = 'order' AND v.event_type = 'pv' AND o.ts IS NOT NULL AND v.ts IS NOT NULL
  AND v.ts BETWEEN o.ts - INTERVAL 10 MINUTE AND o.ts + INTERVAL 5 MINUTE
"""

ORDER_FOLLOWUPS_SQL = """
SELECT DISTINCT order_id, ts + INTERVAL 5 SECOND AS due_ts FROM order_events
"""

ORDER_PAYMENT_UNION_SQL = """
SELECT 'order' AS source, seq, order_id, event_type, ts FROM order_events
UNION ALL
SELECT 'payment', seq, order_id, event_type, ts FROM pay_events
"""

ORDER_PAYMENT_UNION_WATERMARK_SQL = """
WITH u AS (
  SELECT 'order' AS source, seq, order_id, event_type, ts, 0 AS r FROM order_events
  UNION ALL SELECT 'payment', seq, order_id, event_type, ts, 1 FROM pay_events
), m AS (
  SELECT *, max(CASE WHEN r = 0 THEN epoch_ms(ts) END) OVER w AS mo,
            max(CASE WHEN r = 1 THEN epoch_ms(ts) END) OVER w AS mp
  FROM u WINDOW w AS (ORDER BY seq, r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, seq, order_id, event_type, ts,
       CASE WHEN mo IS NOT NULL AND mp IS NOT NULL
            THEN to_timestamp(0) + to_microseconds((least(mo, mp) - 1) * 1000) END AS watermark
FROM m
"""

JDBC_UPSERT_SQL = """
WITH w AS (SELECT k, arg_max(v, seq) AS v FROM kv_updates
           WHERE v IS NOT NULL AND length(k) <= 10 GROUP BY k)
SELECT t.k, coalesce(w.v, t.v) AS v FROM kv_target t LEFT JOIN w USING (k)
UNION ALL SELECT k, v FROM w WHERE k NOT IN (SELECT k FROM kv_target WHERE k IS NOT NULL)
"""

HASH_UPSERT_SQL = """
SELECT k AS field, CAST(arg_max(v, seq) AS VARCHAR) AS value FROM kv_updates WHERE v IS NOT NULL GROUP BY k
"""

SCALAR_UDF_SQL = """
SELECT seq, "user", url, rtrim(split_part(split_part(lower(url), '?', 1), '#', 1), '/') AS page
FROM url_visits WHERE url IS NOT NULL
"""

CUSTOM_AGGREGATE_SQL = """
SELECT key, count(value) AS n, avg(value) AS mean_value, (max(value) - min(value))::BIGINT AS value_range
FROM int_readings GROUP BY key
"""

WINDOW_APPLY_SQL = """
SELECT "user", to_timestamp(0) + to_microseconds(b * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((b + 60000) * 1000) AS window_end,
       count(*) AS clicks, count(DISTINCT url) AS distinct_urls, arg_min(url, seq) AS first_url
FROM (SELECT *, epoch_ms(ts) - epoch_ms(ts) % 60000 AS b FROM url_visits) GROUP BY 1, 2, 3
"""

CLICK_SESSIONS_SQL = """
WITH c AS (
  SELECT *, lag(ts) OVER w AS before FROM url_visits WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY "user" ORDER BY ts, seq, url NULLS FIRST)
), s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER
    (PARTITION BY "user" ORDER BY ts, seq, url NULLS FIRST ROWS UNBOUNDED PRECEDING) AS visit FROM c
), n AS (
  SELECT *, row_number() OVER (PARTITION BY "user", visit ORDER BY ts, seq, url NULLS FIRST) AS i,
    count(*) OVER (PARTITION BY "user", visit) AS clicks FROM s
)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks,
  max(url) FILTER (WHERE i = 1) AS first_url, max(url) FILTER (WHERE i = clicks) AS last_url
FROM n GROUP BY "user", visit
"""

CLICK_ARRIVAL_FOLLOWUPS_SQL = """
SELECT DISTINCT "user", arrival_ts + INTERVAL 10 SECOND AS due_ts FROM url_visits
"""

PAYMENT_SETTLEMENT_REPORT_SQL = """
WITH o AS (SELECT order_id, min(ts) AS order_ts FROM order_events WHERE ts IS NOT NULL GROUP BY order_id),
p AS (
  SELECT order_id, ts AS pay_ts, event_type AS channel FROM pay_events WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq, event_type NULLS FIRST) = 1
), b AS (
  SELECT order_ts, pay_ts, channel, epoch_us(pay_ts) - epoch_us(order_ts) AS delay
  FROM o FULL JOIN p ON o.order_id = p.order_id
)
SELECT date_trunc('day', coalesce(order_ts, pay_ts)) AS day_start,
  CASE WHEN pay_ts IS NULL THEN 'payment_missing' WHEN order_ts IS NULL THEN 'order_missing'
    WHEN abs(delay) <= 5000000 THEN 'matched' ELSE 'out_of_time' END AS outcome,
  channel, count(*) AS order_ids, avg(delay) / 1000000 AS mean_delay_s
FROM b GROUP BY ALL
"""
