"""The results of :mod:`roadpulse.plans.history`, stated in DuckDB's SQL over the input tables."""


def history_sql(source: str, keys: str = "reading_id") -> str:
    """Build a query that adds a per-junction row number (``place``), lags and moving averages to ``source``."""
    lag_exprs = ", ".join(
        f"CASE WHEN junction IS NOT NULL THEN lag(vehicles, {n}) OVER w END AS lag_vehicles_{n}h"
        for n in (1, 3, 6)
    )
    moving_avg_exprs = ", ".join(
        f"""CASE WHEN junction IS NOT NULL AND count(vehicles) OVER (w ROWS {n - 1} PRECEDING) = {n}
                 THEN avg(vehicles) OVER (w ROWS {n - 1} PRECEDING) END AS moving_avg_{n}h"""
        for n in (2, 6)
    )
    return f"""
    SELECT *, {lag_exprs}, {moving_avg_exprs}
    FROM (SELECT *, row_number() OVER (PARTITION BY junction ORDER BY date_time NULLS LAST, {keys}) AS place
          FROM ({source}))
    WINDOW w AS (PARTITION BY junction ORDER BY place)
    """


def correlation_sql(a: str, b: str) -> str:
    return f"""CASE WHEN count(DISTINCT {a}) FILTER ({b} IS NOT NULL) > 1
                     AND count(DISTINCT {b}) FILTER ({a} IS NOT NULL) > 1 THEN corr({a}, {b}) END"""


LAGS_AND_AVERAGES = (
    "lag_vehicles_1h, lag_vehicles_3h, lag_vehicles_6h, moving_avg_2h, moving_avg_6h"
)
READING_HISTORY = history_sql("FROM readings")
TIMED_HISTORY = history_sql(
    "FROM readings WHERE junction IS NOT NULL AND date_time IS NOT NULL"
)

VEHICLE_LAGS = f"""
SELECT reading_id, date_time, junction, vehicles, lag_vehicles_1h, lag_vehicles_3h, lag_vehicles_6h
FROM ({READING_HISTORY})
"""

VEHICLE_MOVING_AVERAGES = f"""
SELECT reading_id, date_time, junction, vehicles, moving_avg_2h, moving_avg_6h FROM ({READING_HISTORY})
"""

FORWARD_FILL_COUNTS = f"""
SELECT reading_id, date_time, junction, vehicles,
       CASE WHEN junction IS NOT NULL
            THEN last_value(vehicles IGNORE NULLS) OVER (PARTITION BY junction ORDER BY place) END AS filled
FROM ({READING_HISTORY})
"""

BACKWARD_FILL_COUNTS = f"""
SELECT reading_id, date_time, junction, vehicles,
       CASE WHEN junction IS NOT NULL
            THEN last_value(vehicles IGNORE NULLS) OVER (PARTITION BY junction ORDER BY place DESC) END AS filled
FROM ({READING_HISTORY})
"""

JUNCTION_LAG_CORRELATIONS = f"""
WITH paired AS (
    SELECT junction, vehicles, unnest([1, 3, 6]) AS lag_rows,
           unnest([lag_vehicles_1h, lag_vehicles_3h, lag_vehicles_6h]) AS earlier
    FROM ({READING_HISTORY}) WHERE junction IS NOT NULL
),
measured AS (
    SELECT junction, lag_rows, count(earlier) FILTER (vehicles IS NOT NULL) AS pairs,
           {correlation_sql("vehicles", "earlier")} AS r
    FROM paired GROUP BY junction, lag_rows
)
SELECT junction, lag_rows, pairs, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS corr FROM measured
"""

SERIES_GAP_REPORT = f"""
WITH earlier AS (
    SELECT junction, date_time, [lag(date_time, 1) OVER w, lag(date_time, 3) OVER w, lag(date_time, 6) OVER w] AS times
    FROM ({TIMED_HISTORY}) WINDOW w AS (PARTITION BY junction ORDER BY place)
),
spans AS (
    SELECT junction, unnest([1, 3, 6]) AS lag_rows, epoch_us(date_time) - epoch_us(unnest(times)) AS micros
    FROM earlier
)
SELECT junction, lag_rows,
       count(*) FILTER (micros = lag_rows * 3600000000) AS on_time,
       count(*) FILTER (micros < lag_rows * 3600000000) AS shorter,
       count(*) FILTER (micros > lag_rows * 3600000000) AS longer,
       max(micros) // 1000000 AS max_span_seconds
FROM spans GROUP BY junction, lag_rows
"""

REQUESTS_WITH_RECORDED_HISTORY = f"""
WITH last_at_each_time AS (
    SELECT *, 'J' || junction AS junction_code FROM ({TIMED_HISTORY})
    QUALIFY place = max(place) OVER (PARTITION BY junction, date_time)
),
matches AS (
    SELECT request_id, reading_id, (epoch_us(request_ts) - epoch_us(date_time)) // 1000000 AS age_seconds,
           vehicles, {LAGS_AND_AVERAGES}
    FROM (SELECT request_id, request_ts, junction_code FROM requests WHERE request_ts IS NOT NULL) AS asked
    ASOF JOIN last_at_each_time AS counted ON asked.junction_code = counted.junction_code AND request_ts >= date_time
)
SELECT * FROM (SELECT request_id FROM requests) LEFT JOIN matches USING (request_id)
"""
