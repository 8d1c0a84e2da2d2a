"""Reference SQL (DuckDB dialect) for the counter series jobs, over the raw
``interface_counters`` table. The grid fill is stated with an ASOF join, independently
of the window-based fill the Spark job uses."""

from __future__ import annotations

REGULAR_SERIES_CTE = r"""
rd AS (
  SELECT CAST(switch_number AS VARCHAR) || ':' || interface_name AS series_key,
         CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts, max(broadcast) AS broadcast
  FROM interface_counters GROUP BY 1, 2
),
rdd AS (
  SELECT *, coalesce(broadcast - lag(broadcast) OVER (PARTITION BY series_key ORDER BY ts), 0) AS raw_delta,
         row_number() OVER (PARTITION BY series_key ORDER BY ts) AS rn
  FROM rd
),
per_key AS (
  SELECT series_key, sum(broadcast) AS bsum, sum(raw_delta) AS dsum,
         min(raw_delta) FILTER (WHERE rn > 1) AS dmin, max(raw_delta) FILTER (WHERE rn > 1) AS dmax,
         count(DISTINCT CAST(ts AS DATE)) AS days, min(ts) AS t0, max(ts) AS t1
  FROM rdd GROUP BY 1
),
kept AS (
  SELECT * FROM per_key
  WHERE bsum <> 0 AND dsum <> 0 AND NOT (dmin IS NOT NULL AND dmin = dmax)
    AND days = (SELECT count(DISTINCT CAST(ts AS DATE)) FROM rd)
),
grid AS (
  SELECT series_key, unnest(generate_series(t0, t1, INTERVAL 5 MINUTE)) AS ts FROM kept
),
filled AS (
  SELECT g.series_key, g.ts, r.broadcast FROM grid g ASOF JOIN rd r ON g.series_key = r.series_key AND r.ts <= g.ts
),
series AS (
  SELECT series_key, ts, CAST(broadcast AS BIGINT) AS broadcast,
         CAST(coalesce(broadcast - lag(broadcast) OVER (PARTITION BY series_key ORDER BY ts), 0) AS BIGINT) AS delta
  FROM filled
)
"""

REGULARIZE_COUNTER_SERIES_SQL = "WITH " + REGULAR_SERIES_CTE + " SELECT * FROM series"

ROLLING_THRESHOLD_ANOMALIES_SQL = (
    "WITH "
    + REGULAR_SERIES_CTE
    + r""",
r AS (
  SELECT series_key, ts, delta,
    CASE WHEN count(delta) OVER w = 24 THEN avg(delta) OVER w END AS roll_mean,
    CASE WHEN count(delta) OVER w = 24 THEN stddev_samp(delta) OVER w END AS roll_sd
  FROM series
  WINDOW w AS (PARTITION BY series_key ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT *, coalesce(delta > roll_mean + 2 * roll_sd, false) AS is_anomaly FROM r
"""
)

DAILY_ANOMALIES_SQL = (
    "WITH "
    + REGULAR_SERIES_CTE
    + r""",
sums AS (SELECT series_key, CAST(ts AS DATE) AS day, sum(delta) AS total FROM series GROUP BY 1, 2),
span AS (SELECT series_key, min(day) AS d0, max(day) AS d1 FROM sums GROUP BY 1),
days AS (SELECT series_key, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
t AS (
  SELECT d.series_key, d.day, CAST(coalesce(s.total, 0) AS BIGINT) AS total
  FROM days d LEFT JOIN sums s USING (series_key, day)
),
r AS (
  SELECT *, CASE WHEN count(total) OVER w = 12 THEN avg(total) OVER w END AS roll_mean,
            CASE WHEN count(total) OVER w = 12 THEN stddev_samp(total) OVER w END AS roll_sd
  FROM t WINDOW w AS (PARTITION BY series_key ORDER BY day ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT *, coalesce(total > roll_mean + 3 * roll_sd, false) AS is_anomaly FROM r
"""
)

WEEK_OVER_WEEK_PAIRS_SQL = (
    "WITH "
    + REGULAR_SERIES_CTE
    + r"""
SELECT a.series_key, a.ts, a.delta, b.delta AS delta_week_before, a.delta - b.delta AS change
FROM series a JOIN series b ON a.series_key = b.series_key AND a.ts = b.ts + INTERVAL 7 DAY
"""
)

SERIES_PROFILE_SQL = (
    "WITH "
    + REGULAR_SERIES_CTE
    + r"""
SELECT series_key, count(delta) AS n, avg(delta) AS mean, quantile_cont(delta, 0.5) AS median,
  min(delta) AS min, max(delta) AS max,
  (SELECT delta FROM series s2 WHERE s2.series_key = s.series_key GROUP BY delta ORDER BY count(*) DESC, delta LIMIT 1) AS mode,
  stddev_samp(delta) AS sd,
  CASE WHEN count(delta) > 2 AND stddev_samp(delta) > 0 THEN skewness(delta) END AS skewness,
  CASE WHEN count(delta) > 3 AND stddev_samp(delta) > 0 THEN kurtosis(delta) END AS kurtosis,
  quantile_cont(delta, 0.25) AS q1, quantile_cont(delta, 0.75) AS q3
FROM series s GROUP BY series_key
"""
)

COUNTER_GAP_FREQUENCIES_SQL = r"""
WITH d AS (
  SELECT DISTINCT switch_number, interface_name, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts
  FROM interface_counters
),
g AS (
  SELECT date_diff('second', lag(ts) OVER (PARTITION BY switch_number, interface_name ORDER BY ts), ts) AS gap_seconds FROM d
),
c AS (SELECT gap_seconds, count(*) AS n FROM g WHERE gap_seconds IS NOT NULL GROUP BY 1)
SELECT CAST(gap_seconds AS BIGINT) AS gap_seconds, CAST(n AS BIGINT) AS n,
  printf('%d:%02d', (gap_seconds % 86400) // 60, gap_seconds % 60) AS label,
  CAST(row_number() OVER (ORDER BY gap_seconds) AS INTEGER) AS rank
FROM c
"""


def all_sql() -> dict[str, str]:
    return {
        "regularize_counter_series": REGULARIZE_COUNTER_SERIES_SQL,
        "rolling_threshold_anomalies": ROLLING_THRESHOLD_ANOMALIES_SQL,
        "daily_anomalies": DAILY_ANOMALIES_SQL,
        "week_over_week_pairs": WEEK_OVER_WEEK_PAIRS_SQL,
        "series_profile": SERIES_PROFILE_SQL,
        "counter_gap_frequencies": COUNTER_GAP_FREQUENCIES_SQL,
    }
