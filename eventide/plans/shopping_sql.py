"""Reference SQL (DuckDB dialect) for the jobs of :mod:`eventide.plans.shopping` and of the streams about items and carts."""

from eventide.plans.behavior_sql import BEHAVIOR_ROWS_SQL

BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, item_id FROM ({BEHAVIOR_ROWS_SQL}) WHERE behavior = 'buy'),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS INT) AS rank, other_item_id, buyers
FROM p QUALIFY rank <= 5
"""

PURCHASE_FUNNEL_SQL = f"""
WITH r AS (SELECT category_id AS c, user_id AS u, behavior, secs FROM ({BEHAVIOR_ROWS_SQL})),
v AS (SELECT c, u, min(secs) AS t FROM r WHERE behavior = 'pv' GROUP BY ALL),
k AS (SELECT c, u, min(secs) AS t FROM r JOIN v USING (c, u) WHERE behavior = 'cart' AND secs >= v.t GROUP BY ALL),
b AS (SELECT DISTINCT c, u FROM r JOIN k USING (c, u) WHERE behavior = 'buy' AND secs >= k.t)
SELECT c AS category_id, count(*) AS viewers, (SELECT count(*) FROM k WHERE k.c = v.c) AS carters, (SELECT count(*) FROM b WHERE b.c = v.c) AS buyers
FROM v GROUP BY c
"""

VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, secs // 86400 AS day FROM ({BEHAVIOR_ROWS_SQL}) WHERE behavior = 'pv'),
f AS (SELECT user_id, min(day) AS first FROM d GROUP BY 1),
n AS (SELECT first, day - first AS later, count(*) AS visitors FROM d JOIN f USING (user_id) GROUP BY ALL)
SELECT to_timestamp(first * 86400) AS first_day, CAST(later AS INT) AS days_later, visitors,
       visitors / (SELECT visitors FROM n z WHERE z.first = n.first AND z.later = 0) AS share
FROM n
"""

ITEM_DAY_SCOREBOARD_SQL = f"""
SELECT to_timestamp(secs // 86400 * 86400) AS day_start, item_id,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT user_id) AS visitors
FROM ({BEHAVIOR_ROWS_SQL}) WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2
"""

ABANDONED_CART_REMINDERS_SQL = """
SELECT DISTINCT user_id, ts AS cart_ts, ts + INTERVAL 1 HOUR AS due_ts
FROM user_actions c
WHERE event_type = 'cart' AND ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM user_actions o
    WHERE o.user_id = c.user_id AND o.ts <= c.ts + INTERVAL 1 HOUR
      AND ((o.event_type = 'order' AND o.ts >= c.ts) OR (o.event_type = 'cart' AND o.ts > c.ts)))
"""
