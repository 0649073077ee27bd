"""The results of :mod:`roadpulse.plans.features`, stated in DuckDB's SQL over the input tables."""

from roadpulse.plans.density_sql import LABELLED_READINGS
from roadpulse.plans.history_sql import history_sql
from roadpulse.plans.splitting_sql import uniform_hash_sql, split_label_sql

_LAG_COLUMNS = ("lag_vehicles_1h", "lag_vehicles_3h", "lag_vehicles_6h")
_MOVING_AVERAGE_COLUMNS = ("moving_avg_2h", "moving_avg_6h")
_SCALED_COLUMNS = (
    "vehicles",
    *_LAG_COLUMNS,
    *_MOVING_AVERAGE_COLUMNS,
    "vehicles_timeslot",
    "vehicles_weekend",
    "density",
)
_BASE_COLUMNS = "junction, vehicles, hour, day_of_week, month, is_weekend, time_slot, weather_rainy, weather_sunny"
_FULL_COLUMNS = f"{_BASE_COLUMNS}, {', '.join(_SCALED_COLUMNS[1:])}"


def _with_weather_sql(keys: str) -> str:
    weather_code = f"floor({uniform_hash_sql('weather', keys)} * 3)"
    indicators = f"({weather_code} = 1)::INT AS weather_rainy, ({weather_code} = 0)::INT AS weather_sunny"
    return f"SELECT *, {indicators} FROM ({LABELLED_READINGS})"


def feature_stage_ctes(keys: str = "reading_id") -> str:
    """Build the ``raw``, ``series_filled``, ``median_filled`` and ``scaled`` CTEs."""
    series_fill_exprs = ", ".join(
        f"last_value({name} IGNORE NULLS) OVER (PARTITION BY junction ORDER BY place {direction}) AS {name}"
        for names, direction in (
            (_LAG_COLUMNS, "DESC"),
            (_MOVING_AVERAGE_COLUMNS, "ASC"),
        )
        for name in names
    )
    median_fill_exprs = ", ".join(
        f"coalesce({name}, (SELECT median({name}::DOUBLE) FROM series_filled)) AS {name}"
        for name in ("junction", "hour", "day_of_week", "month", *_SCALED_COLUMNS)
    )
    scaling_exprs = ", ".join(
        f"""({name} - min({name}) OVER ())
            / coalesce(nullif(max({name}) OVER () - min({name}) OVER (), 0), 1) AS {name}"""
        for name in _SCALED_COLUMNS
    )
    return f"""
    raw AS MATERIALIZED (
        SELECT *, vehicles::DOUBLE * time_slot AS vehicles_timeslot, vehicles::DOUBLE * is_weekend AS vehicles_weekend
        FROM ({history_sql(_with_weather_sql(keys), keys)})
    ),
    series_filled AS MATERIALIZED (SELECT * REPLACE ({series_fill_exprs}) FROM raw),
    median_filled AS (SELECT * REPLACE ({median_fill_exprs}) FROM series_filled),
    scaled AS (SELECT * REPLACE ({scaling_exprs}) FROM median_filled)
    """


CYCLIC_HOUR_EXPRESSIONS = ", ".join(
    f"CASE WHEN abs({fn}(2 * pi() * hour / 24)) < 1e-12 THEN 0 ELSE {fn}(2 * pi() * hour / 24) END AS hour_{fn}"
    for fn in ("sin", "cos")
)

FEATURE_TABLE_BASE = f"SELECT reading_id, {_BASE_COLUMNS}, density FROM ({_with_weather_sql('reading_id')})"

FEATURE_TABLE_FULL = (
    f"WITH {feature_stage_ctes()} SELECT reading_id, {_FULL_COLUMNS} FROM scaled"
)

FEATURE_TABLE_FINAL = f"""
SELECT reading_id, {split_label_sql(0.2)} AS split, junction, is_weekend, time_slot, lag_vehicles_3h, lag_vehicles_6h,
       vehicles_timeslot, {CYCLIC_HOUR_EXPRESSIONS}, density
FROM ({FEATURE_TABLE_FULL})
"""

FEATURE_NULL_COUNTS = f"""
WITH {feature_stage_ctes()},
stages AS (
    SELECT 'raw' AS stage, count(COLUMNS(*)) FROM (SELECT {_FULL_COLUMNS} FROM raw)
    UNION ALL SELECT 'series_filled', count(COLUMNS(*)) FROM (SELECT {_FULL_COLUMNS} FROM series_filled)
    UNION ALL SELECT 'median_filled', count(COLUMNS(*)) FROM (SELECT {_FULL_COLUMNS} FROM median_filled)
)
SELECT stage, column_name, (SELECT count(*) FROM readings) - non_nulls AS nulls, non_nulls
FROM (UNPIVOT stages ON {_FULL_COLUMNS} INTO NAME column_name VALUE non_nulls)
"""

FEATURE_SUMMARY = f"""
WITH {feature_stage_ctes()}
SELECT column_name, count(x) AS n, count(*) - count(x) AS missing, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT unnest({_FULL_COLUMNS.split(", ")}) AS column_name, unnest([{_FULL_COLUMNS}]::DOUBLE[]) AS x FROM raw)
GROUP BY column_name
"""

MINMAX_SCALE_ON_TRAINING = f"""
WITH sided AS (SELECT *, {split_label_sql(0.2)} AS split FROM ({LABELLED_READINGS})),
training AS (SELECT vehicles::DOUBLE AS v, density AS d FROM sided WHERE split = 'train')
SELECT reading_id, split,
       (vehicles - (SELECT min(v) FROM training))
           / (SELECT coalesce(nullif(max(v) - min(v), 0), 1) FROM training) AS scaled_vehicles,
       (density - (SELECT min(d) FROM training))
           / (SELECT coalesce(nullif(max(d) - min(d), 0), 1) FROM training) AS scaled_density
FROM sided
"""
