"""The results of :mod:`roadpulse.plans.timeline`, stated in DuckDB's SQL over the input tables."""

HOURLY_JUNCTION_SERIES = """
WITH counted AS (
    SELECT junction, date_trunc('hour', date_time) AS counted_at, count(*) AS n, avg(vehicles) AS vehicles
    FROM (SELECT DISTINCT * FROM readings WHERE COLUMNS(*) IS NOT NULL) GROUP BY ALL
),
clock AS (
    SELECT junction, unnest(generate_series(min(counted_at), max(counted_at), INTERVAL 1 HOUR)) AS hour_start
    FROM counted GROUP BY junction
)
SELECT clock.junction, hour_start, if(hour_start = counted_at, n, 0) AS n_readings, vehicles,
       date_diff('hour', counted_at, hour_start) AS age_hours
FROM clock ASOF JOIN counted ON clock.junction = counted.junction AND hour_start >= counted_at
"""

CONGESTION_EPISODES = """
WITH rated AS (
    SELECT *, vehicles / peak AS density, sign(peak) * (5 * vehicles::HUGEINT - 4 * peak::HUGEINT) >= 0 AS is_high,
           row_number() OVER (PARTITION BY junction ORDER BY date_time, reading_id) AS place
    FROM (SELECT *, max(vehicles) OVER (PARTITION BY junction) AS peak FROM readings)
    WHERE junction IS NOT NULL AND date_time IS NOT NULL AND vehicles IS NOT NULL AND peak <> 0
),
high AS (
    SELECT *, place = lag(place) OVER junction_order + 1
              AND date_time <= lag(date_time) OVER junction_order + INTERVAL 1 HOUR AS goes_on
    FROM rated WHERE is_high WINDOW junction_order AS (PARTITION BY junction ORDER BY place)
)
SELECT junction, episode, min(date_time) AS start_time, max(date_time) AS end_time, count(*) AS n_readings,
       avg(density) AS mean_density, max(density) AS peak_density,
       first(date_time ORDER BY density DESC, date_time) AS peak_time
FROM (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY junction ORDER BY place) AS episode FROM high)
GROUP BY junction, episode
"""
