"""The results of :mod:`roadpulse.plans.requests`, stated in DuckDB's SQL over the input tables."""

from roadpulse.plans.density_sql import time_slot_sql
from roadpulse.plans.history_sql import LAGS_AND_AVERAGES

_COUNT_COLUMNS_SQL = "lag_vehicles_3h, lag_vehicles_6h, vehicles_timeslot, vehicles, lag_vehicles_1h, moving_avg_2h, moving_avg_6h"
_COUNT_COLUMNS = _COUNT_COLUMNS_SQL.split(", ")
_FORM_SLOT = "list_position(['Morning', 'Afternoon', 'Evening', 'Night'], time_slot)"

_REQUESTS_WITH_DEFAULTS = f"""
SELECT * REPLACE (coalesce(is_weekend, false) AS is_weekend, {", ".join(f"coalesce({c}, 50) AS {c}" for c in _COUNT_COLUMNS)})
FROM requests
"""

VALIDATED_REQUESTS = f"""
SELECT form.*, coords[1] AS lat, coords[2] AS lon,
       CASE WHEN known.junction_code IS NULL THEN 'unknown_junction'
            WHEN {_FORM_SLOT} IS NULL THEN 'unknown_slot'
            WHEN least({_COUNT_COLUMNS_SQL}) < 0 OR greatest({_COUNT_COLUMNS_SQL}) > 500 THEN 'out_of_range' END AS reason,
       reason IS NULL AS is_valid
FROM ({_REQUESTS_WITH_DEFAULTS}) AS form LEFT JOIN junction_locations AS known ON form.junction_code = known.junction_code
"""

VALIDATE_REQUESTS = f"SELECT request_id, is_valid, reason, is_weekend, {_COUNT_COLUMNS_SQL} FROM ({VALIDATED_REQUESTS})"

REQUEST_FEATURE_ROWS = f"""
SELECT request_id,
       CASE WHEN regexp_full_match(junction_code, 'J[0-9]+') THEN TRY_CAST(junction_code[2:] AS BIGINT) END AS junction,
       vehicles, coalesce(hour(request_ts), 12)::INT AS hour, is_weekend::INT AS is_weekend,
       {_FORM_SLOT} AS time_slot, {LAGS_AND_AVERAGES}, vehicles_timeslot
FROM ({_REQUESTS_WITH_DEFAULTS})
"""


def _training_range_sql(feature: str) -> str:
    from_clause = "FROM (SELECT unnest(features, recursive := true) FROM saved_models WHERE model_name = 'serving')"
    return f"(SELECT lo {from_clause} WHERE name = '{feature}') AND (SELECT hi {from_clause} WHERE name = '{feature}')"


_MISMATCH_CONDITIONS = {
    "slot_code": f"{_FORM_SLOT} <> training_slot",
    "weekend_flag": "is_weekend <> (isodow(request_ts) >= 6)",
    "slot_product": "vehicles_timeslot <> vehicles::BIGINT * training_slot",
    **{
        f"range_{name}": f"{name} NOT BETWEEN {_training_range_sql(name)}"
        for name in _COUNT_COLUMNS
    },
}

REQUEST_TRAINING_MISMATCH = f"""
WITH slotted AS (
    SELECT *, CASE WHEN request_ts IS NOT NULL THEN {time_slot_sql("hour(request_ts)")} END AS training_slot FROM requests
)
""" + "UNION ALL".join(
    f"""
    SELECT '{name}' AS check_name, count(failed) AS n_checked, count(*) FILTER (failed) AS n_mismatched,
           n_mismatched / nullif(n_checked, 0) AS share
    FROM (SELECT {condition} AS failed FROM slotted)
    """ for name, condition in _MISMATCH_CONDITIONS.items()
)

MEDIAN_FILL_REQUESTS = f"""
SELECT request_id, {", ".join(f"coalesce({c}, median({c}::DOUBLE) OVER ()) AS {c}" for c in _COUNT_COLUMNS)} FROM requests
"""

ONE_HOT_TIME_SLOTS = """
SELECT request_id, 'time_slot_' || category AS column_name, (time_slot IS NOT DISTINCT FROM category)::INT AS indicator
FROM (SELECT *, unnest((SELECT list_sort(list_distinct(list(time_slot)))[2:] FROM requests)) AS category FROM requests)
"""
