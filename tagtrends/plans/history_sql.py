"""Reference SQL for the history jobs, over tables registered under their own names.

Each constant states in plain SQL what the job of the same name in
:mod:`tagtrends.plans.history` returns with its default parameters; the tests run them in
DuckDB over the same Parquet files and compare.
"""

# The current view: the latest version of each cell, then the larger count.
CURRENT_CELLS = """
SELECT day, hour, minute, tag, cnt, version FROM (
  SELECT *, row_number() OVER (PARTITION BY day, hour, minute, tag ORDER BY version DESC, cnt DESC) AS rn
  FROM trend_cells)
WHERE rn = 1
"""

HOURLY_TOTALS = f"""
SELECT day, hour, strftime(day, '%Y/%m/%d') || ':' || CAST(hour AS VARCHAR) AS hour_key, tag,
       CAST(sum(cnt) AS BIGINT) AS total
FROM ({CURRENT_CELLS}) GROUP BY day, hour, tag
"""

VERSION_CONFLICTS = f"""
SELECT w.day, w.hour, w.minute, w.tag, count(*) AS n_writes, count(DISTINCT w.cnt) AS n_values,
       any_value(c.cnt) AS current_cnt
FROM trend_cells w JOIN ({CURRENT_CELLS}) c USING (day, hour, minute, tag)
GROUP BY w.day, w.hour, w.minute, w.tag HAVING count(DISTINCT w.cnt) >= 2
"""

DAILY_TREND = f"""
SELECT day, tag, CAST(sum(cnt) AS BIGINT) AS total FROM ({CURRENT_CELLS}) GROUP BY day, tag
"""

RISING_TAGS = f"""
WITH t AS (SELECT CAST(day AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS hour_start, tag, total FROM ({HOURLY_TOTALS}))
SELECT a.hour_start, a.tag, a.total, CAST(coalesce(b.total, 0) AS BIGINT) AS prev_total,
       CAST(a.total - coalesce(b.total, 0) AS BIGINT) AS delta
FROM t a LEFT JOIN t b ON b.tag = a.tag AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
"""

GAP_REPORT = f"""
WITH c AS (SELECT DISTINCT CAST(day AS TIMESTAMP) + hour * INTERVAL 1 HOUR + minute * INTERVAL 1 MINUTE AS t
           FROM ({CURRENT_CELLS})),
     b AS (SELECT CAST(ceil(epoch(min(t)) / 120) * 120 AS BIGINT) AS lo,
                  CAST(floor(epoch(max(t)) / 120) * 120 AS BIGINT) AS hi FROM c),
     g AS (SELECT CAST(to_timestamp(s) AS TIMESTAMP) AS window_end FROM b, range(b.lo, b.hi + 1, 120) r(s))
SELECT window_end FROM g WHERE window_end NOT IN (SELECT t FROM c)
"""

_LATEST_HOUR = "(SELECT max(CAST(day AS TIMESTAMP) + hour * INTERVAL 1 HOUR) FROM trend_cells)"
_LATEST_CELL = "(SELECT max(CAST(day AS TIMESTAMP) + hour * INTERVAL 1 HOUR + minute * INTERVAL 1 MINUTE) FROM trend_cells)"

HOUR_SCAN = f"""
SELECT minute, tag, cnt FROM ({CURRENT_CELLS})
WHERE CAST(day AS TIMESTAMP) + hour * INTERVAL 1 HOUR = {_LATEST_HOUR}
"""

HOUR_TO_DATE_SERIES = f"""
WITH h AS (SELECT minute, tag, cnt FROM ({CURRENT_CELLS})
           WHERE CAST(day AS TIMESTAMP) + hour * INTERVAL 1 HOUR = {_LATEST_HOUR}),
     g AS (SELECT tag, CAST(m AS INTEGER) AS minute FROM (SELECT DISTINCT tag FROM h), range(0, 60) r(m))
SELECT g.tag, g.minute, CAST((SELECT coalesce(sum(cnt), 0) FROM h WHERE h.tag = g.tag AND h.minute <= g.minute) AS BIGINT) AS cum_total
FROM g
"""

WORD_CLOUD = f"""
SELECT tag, CAST(sum(cnt) AS BIGINT) AS total, 9.0 + 0.09 * CAST(sum(cnt) AS DOUBLE) AS size
FROM ({CURRENT_CELLS})
WHERE CAST(day AS TIMESTAMP) + hour * INTERVAL 1 HOUR = date_trunc('hour', {_LATEST_CELL})
  AND minute <= minute({_LATEST_CELL})
GROUP BY tag
"""

RANGE_TOTALS = f"""
WITH c AS (SELECT tag, cnt, CAST(day AS TIMESTAMP) + hour * INTERVAL 1 HOUR + minute * INTERVAL 1 MINUTE AS t
           FROM ({CURRENT_CELLS})),
     s AS (SELECT tag, CAST(sum(cnt) AS BIGINT) AS total FROM c
           WHERE t >= {_LATEST_CELL} + INTERVAL 1 MINUTE - INTERVAL 6 HOUR AND t < {_LATEST_CELL} + INTERVAL 1 MINUTE
           GROUP BY tag)
SELECT tag, total, CAST(row_number() OVER (ORDER BY total DESC, tag) AS INTEGER) AS rank FROM s
"""

PURGE_BEFORE = f"""
SELECT day, count(*) AS n_cells FROM ({CURRENT_CELLS})
WHERE day >= (SELECT max(day) FROM trend_cells) - INTERVAL 1 DAY
GROUP BY day
"""
