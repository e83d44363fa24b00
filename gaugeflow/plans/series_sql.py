"""DuckDB reference queries for the time series jobs, mostly using simple self-joins."""

from gaugeflow.plans.revisions_sql import CURRENT_READINGS, SERIES_POINTS

SERIES_COVERAGE = f"""
SELECT time_series_id, last(monitoring_location_id ORDER BY day) AS monitoring_location_id,
    last(parameter_code ORDER BY day) AS parameter_code, min(day) AS first_day,
    max(day) AS last_day, count(*) AS reported_days, count(*) FILTER (isfinite(value)) value_days,
    value_days / (last_day - first_day + 1) AS coverage,
    (DATE '2024-09-30' - max(day) FILTER (isfinite(value)))::INT AS days_silent
FROM ({CURRENT_READINGS}) GROUP BY time_series_id"""

_POINTS_WITH_NEXT = f"""
SELECT time_series_id, day, value, lead(day) OVER along AS next_day,
    lead(value) OVER along AS next_value
FROM ({SERIES_POINTS}) WINDOW along AS (PARTITION BY time_series_id ORDER BY day)"""

SERIES_GAPS = f"""
SELECT p.time_series_id, p.day + 1 AS gap_start, next_day - 1 AS gap_end,
    (next_day - p.day - 1)::INT AS gap_days, count(r.day)::INT AS unusable_days,
    gap_days - unusable_days AS absent_days
FROM ({_POINTS_WITH_NEXT}) p LEFT JOIN ({CURRENT_READINGS}) r
    ON p.time_series_id = r.time_series_id AND r.day > p.day AND r.day < next_day
WHERE next_day - p.day > 1 GROUP BY p.time_series_id, p.day, next_day"""

FILL_SHORT_GAPS = f"""
WITH points AS ({_POINTS_WITH_NEXT})
SELECT time_series_id, day, value, false AS is_filled FROM points
UNION ALL
SELECT time_series_id, day + step, value + (next_value - value) * step / (next_day - day), true
FROM points, (VALUES (1), (2), (3)) steps(step) WHERE next_day - day BETWEEN step + 1 AND 4"""

ROLLING_SERIES_MEANS = f"""
WITH points AS ({SERIES_POINTS})
SELECT a.time_series_id, a.day, a.value, (count(*) FILTER (back < 7))::INT AS points_7d,
    avg(b.value) FILTER (back < 7) AS mean_7d, count(*)::INT AS points_30d,
    avg(b.value) AS mean_30d, a.value - max(b.value) FILTER (back = 1) AS day_change
FROM (SELECT *, unnest(range(30))::INT AS back FROM points) a
JOIN points b ON a.time_series_id = b.time_series_id AND b.day = a.day - back
GROUP BY a.time_series_id, a.day, a.value"""

SERIES_OUTLIERS = f"""
WITH points AS ({SERIES_POINTS}),
nearby AS (
    SELECT a.time_series_id, a.day, a.value, b.value AS other,
        median(b.value) OVER (PARTITION BY a.time_series_id, a.day) AS local_median
    FROM (SELECT *, unnest(range(-7, 8))::INT AS shift FROM points) a
    JOIN points b ON a.time_series_id = b.time_series_id AND b.day = a.day + shift)
SELECT time_series_id, day, value, count(*)::INT AS neighbours, local_median,
    median(abs(other - local_median)) AS local_mad,
    (value - local_median) / (1.4826 * local_mad) AS score
FROM nearby GROUP BY time_series_id, day, value, local_median
HAVING neighbours >= 9 AND local_mad > 0 AND abs(score) > 5"""


def _find_constant_runs(points_query: str) -> str:
    return f"""
SELECT time_series_id, min(day) AS start_day, max(day) AS end_day, count(*)::INT AS run_days, value
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY time_series_id ORDER BY day) AS run_no
    FROM (
        SELECT *,
            (lag(day) OVER along = day - 1 AND lag(value) OVER along = value) IS NOT TRUE AS opens
        FROM ({points_query}) WINDOW along AS (PARTITION BY time_series_id ORDER BY day)))
GROUP BY time_series_id, run_no, value"""


STUCK_SENSOR_RUNS = (
    f"FROM ({_find_constant_runs(SERIES_POINTS)}) WHERE run_days >= 7 AND value <> 0"
)

DISCHARGE_POINTS = f"FROM ({SERIES_POINTS}) WHERE parameter_code = '00060'"

ZERO_FLOW_SPELLS = f"""
WITH flows AS ({DISCHARGE_POINTS})
SELECT r.time_series_id, start_day, end_day, run_days AS spell_days, b.value AS value_before,
    a.value AS value_after
FROM ({_find_constant_runs("FROM flows")}) r
LEFT JOIN flows b ON b.time_series_id = r.time_series_id AND b.day = start_day - 1
LEFT JOIN flows a ON a.time_series_id = r.time_series_id AND a.day = end_day + 1
WHERE r.value = 0"""

CLIPPED_SERIES_STATISTICS = f"""
WITH RECURSIVE clipping(time_series_id, readings, passes, kept) AS (
    SELECT time_series_id, count(*), 0, list(value) FROM ({SERIES_POINTS}) GROUP BY time_series_id
    UNION ALL
    SELECT time_series_id, readings, passes + 1, remaining
    FROM (
        SELECT *, list_filter(kept, lambda v: abs(v - mean) <= 3 * deviation + 1e-9) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipping)
        WHERE len(kept) > 1)
    WHERE len(remaining) < len(kept))
SELECT time_series_id, readings, len(kept) AS kept_readings, passes AS rounds,
    list_min(kept) AS min_value, list_max(kept) AS max_value, list_avg(kept) AS mean_value,
    list_stddev_samp(kept) AS std_value
FROM clipping QUALIFY passes = max(passes) OVER (PARTITION BY time_series_id)"""
