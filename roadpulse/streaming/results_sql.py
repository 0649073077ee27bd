"""DuckDB batch queries that compute each stream's expected output once all input has been processed."""

from roadpulse.plans.density_sql import LABELLED_READINGS, density_band_sql
from roadpulse.plans.evaluation_sql import ERROR_METRICS, FINITE_SCORES
from roadpulse.plans.history_sql import LAGS_AND_AVERAGES, TIMED_HISTORY
from roadpulse.plans.ingest_sql import PARSED_LINES
from roadpulse.plans.routes_sql import REQUEST_DELAYS
from roadpulse.plans.scoring_sql import REQUEST_PREDICTIONS

INGEST_READING_FILES_STREAM = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS loaded, count(*) FILTER (status <> 'ok') AS rejected,
       TRY_CAST(sum(vehicles) AS BIGINT) AS total_vehicles, min(date_time) AS first_time, max(date_time) AS last_time
FROM reading_files LEFT JOIN ({PARSED_LINES}) USING (file_name) GROUP BY file_name
"""

LIVE_JUNCTION_DENSITY_STREAM = f"""
SELECT junction, date_time, vehicles, peak_vehicles, density, {density_band_sql("density")} AS band,
       coords[1] AS lat, coords[2] AS lon
FROM ({LABELLED_READINGS}) LEFT JOIN junction_locations ON junction_code = 'J' || junction
WHERE junction IS NOT NULL AND date_time IS NOT NULL AND vehicles IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY junction ORDER BY date_time DESC, reading_id DESC) = 1
"""

LATEST_HISTORY_STREAM = f"""
SELECT junction, reading_id, date_time, vehicles, {LAGS_AND_AVERAGES}
FROM ({TIMED_HISTORY}) QUALIFY place = max(place) OVER (PARTITION BY junction)
"""

SCORE_REQUEST_STREAM = (
    f"SELECT request_id, is_valid, lat, lon, density, band FROM ({REQUEST_PREDICTIONS})"
)

REQUEST_BAND_COUNTS_STREAM = f"""
SELECT date_trunc('hour', request_ts) AS hour_start, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (band = 'Low') AS n_low, count(*) FILTER (band = 'Moderate') AS n_moderate,
       count(*) FILTER (band = 'High') AS n_high, avg(density) AS mean_density
FROM ({REQUEST_PREDICTIONS}) WHERE request_ts IS NOT NULL GROUP BY hour_start
"""

REQUEST_DELAY_STREAM = f"SELECT * EXCLUDE (duration) FROM ({REQUEST_DELAYS})"

ERROR_METRICS_STREAM = f"""
SELECT run_name, coalesce(split, 'unknown') AS split, {ERROR_METRICS} FROM ({FINITE_SCORES}) GROUP BY 1, 2
"""
