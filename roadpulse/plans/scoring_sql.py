"""The results of :mod:`roadpulse.plans.scoring`, stated in DuckDB's SQL over the input tables."""

from roadpulse.plans.density_sql import (
    LABELLED_READINGS,
    density_band_sql,
    time_slot_sql,
)
from roadpulse.plans.evaluation_sql import ERROR_METRICS
from roadpulse.plans.features_sql import CYCLIC_HOUR_EXPRESSIONS
from roadpulse.plans.history_sql import (
    LAGS_AND_AVERAGES,
    REQUESTS_WITH_RECORDED_HISTORY,
    history_sql,
)
from roadpulse.plans.requests_sql import VALIDATED_REQUESTS
from roadpulse.plans.routes_sql import REQUEST_DELAYS

_INPUT_COLUMNS = f"junction, vehicles, hour, hour_sin, hour_cos, is_weekend, time_slot, {LAGS_AND_AVERAGES}, vehicles_timeslot"
_MAX_TREE_DEPTH = 6
_SERVING_MODEL = "FROM saved_models WHERE model_name = 'serving'"


def _predictions_sql(input_table: str, key: str, models_sql: str) -> str:
    """Build a query for ``key``, ``model_name`` and ``predicted`` that traverses each tree with one join per level."""
    feature_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in _INPUT_COLUMNS.split(", ")
    )
    traversal_sql = f"""
    SELECT {key}, {_INPUT_COLUMNS}, unnest((SELECT list(node_id) FROM nodes WHERE node = 0)) AS node_id FROM {input_table}"""
    for _ in range(_MAX_TREE_DEPTH):
        traversal_sql = f"""
        SELECT {key}, {_INPUT_COLUMNS},
               CASE WHEN feature = 'leaf' THEN node_id WHEN x IS NULL THEN if_missing
                    WHEN (x - lo) / (hi - lo) < threshold THEN if_below ELSE otherwise END AS node_id
        FROM (SELECT *, CASE feature {feature_cases} END AS x FROM ({traversal_sql}) JOIN nodes USING (node_id))"""
    return f"""
    WITH nodes AS MATERIALIZED (
        SELECT model_nodes.*, lo, hi, ids[left_node] AS if_below, ids[right_node] AS otherwise,
               ids[missing_node] AS if_missing
        FROM model_nodes SEMI JOIN ({models_sql}) USING (model_name)
        JOIN (SELECT model_name, tree, map(list(node), list(node_id)) AS ids FROM model_nodes GROUP BY ALL)
             USING (model_name, tree)
        LEFT JOIN (SELECT model_name, input.name AS feature, input.lo, input.hi
                   FROM (SELECT model_name, unnest(features) AS input FROM saved_models)) USING (model_name, feature)
    )
    SELECT {key}, model_name, label_min + (label_max - label_min) * (base_score + leaves) AS predicted
    FROM (SELECT {key}, model_name, sum(leaf_value) AS leaves FROM ({traversal_sql}) JOIN nodes USING (node_id) GROUP BY ALL)
    JOIN saved_models USING (model_name)
    """


REQUEST_PREDICTIONS = f"""
WITH checked AS ({VALIDATED_REQUESTS}),
timed AS (SELECT *, coalesce(hour(request_ts), 12) AS hour, {time_slot_sql("hour")} AS slot FROM checked WHERE is_valid),
encoded AS (
    SELECT request_id, junction_code[2:]::BIGINT AS junction, vehicles, hour, {CYCLIC_HOUR_EXPRESSIONS},
           is_weekend::INT AS is_weekend, slot AS time_slot, {LAGS_AND_AVERAGES}, vehicles * slot AS vehicles_timeslot
    FROM timed
)
SELECT request_id, request_ts, junction_code, is_valid, CASE WHEN is_valid THEN lat END AS lat,
       CASE WHEN is_valid THEN lon END AS lon, predicted AS density, {density_band_sql("predicted")} AS band
FROM checked
LEFT JOIN ({_predictions_sql("encoded", "request_id", _SERVING_MODEL)}) USING (request_id)
"""

SCORE_REQUESTS = f"""
SELECT request_id, is_valid, lat, lon, CASE WHEN is_valid THEN delay END AS delay, density, band
FROM ({REQUEST_PREDICTIONS}) JOIN ({REQUEST_DELAYS}) USING (request_id)
"""

SCORE_REQUESTS_FROM_HISTORY = f"""
WITH recorded AS (
    SELECT history.*, TRY_CAST(junction_code[2:] AS BIGINT) AS junction, hour(request_ts) AS hour, {CYCLIC_HOUR_EXPRESSIONS},
           (is_weekend IS TRUE)::INT AS is_weekend, {time_slot_sql("hour")} AS time_slot,
           history.vehicles::DOUBLE * {time_slot_sql("hour")} AS vehicles_timeslot
    FROM ({REQUESTS_WITH_RECORDED_HISTORY}) AS history JOIN requests USING (request_id) WHERE reading_id IS NOT NULL
)
SELECT request_id, age_seconds, density AS entered_density, band AS entered_band,
       predicted AS recorded_density, {density_band_sql("predicted")} AS recorded_band
FROM ({REQUEST_PREDICTIONS}) LEFT JOIN recorded USING (request_id)
LEFT JOIN ({_predictions_sql("recorded", "request_id", _SERVING_MODEL)}) USING (request_id)
WHERE is_valid
"""

SERVED_PREDICTION_METRICS = f"""
WITH observed AS (
    SELECT 'J' || junction AS junction_code, date_trunc('hour', date_time) AS hour_start, avg(density) AS label
    FROM ({LABELLED_READINGS}) WHERE density IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT unnest([band, 'All']) AS scope, label, density AS prediction
    FROM (SELECT *, date_trunc('hour', request_ts) AS hour_start FROM ({REQUEST_PREDICTIONS}) WHERE is_valid)
    JOIN observed USING (junction_code, hour_start)
)
SELECT scope, {ERROR_METRICS}
FROM (SELECT unnest(['Low', 'Moderate', 'High', 'All']) AS scope) LEFT JOIN compared USING (scope) GROUP BY scope
"""

PREDICT_READINGS_SAVED_MODEL = f"""
WITH encoded AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, {CYCLIC_HOUR_EXPRESSIONS}, vehicles::DOUBLE * time_slot AS vehicles_timeslot
    FROM ({history_sql(LABELLED_READINGS)})
)
SELECT reading_id, model_name, density AS observed, predicted, {density_band_sql("predicted")} AS band
FROM encoded JOIN ({_predictions_sql("encoded", "row_id", "FROM saved_models")}) USING (row_id)
"""

SAVED_MODEL_BAND_CONFUSION = f"""
WITH cells AS (
    SELECT *, unnest(['Low', 'Moderate', 'High']) AS predicted_band
    FROM (SELECT model_name, unnest(['Low', 'Moderate', 'High']) AS observed_band FROM saved_models)
)
SELECT model_name, observed_band, predicted_band, count(observed) AS n, avg(abs(predicted - observed)) AS mae
FROM cells LEFT JOIN (
    SELECT *, {density_band_sql("observed")} AS observed_band, band AS predicted_band FROM ({PREDICT_READINGS_SAVED_MODEL})
) USING (model_name, observed_band, predicted_band)
GROUP BY ALL
"""

SAVED_MODEL_IMPORTANCE = """
WITH used AS (
    SELECT model_name, feature, count(gain) AS splits, coalesce(avg(gain), 0) AS mean_gain
    FROM (SELECT model_name, unnest(features).name AS feature FROM saved_models)
    LEFT JOIN model_nodes USING (model_name, feature) GROUP BY model_name, feature
)
SELECT *, coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_name), 0), 0) AS importance,
       (row_number() OVER (PARTITION BY model_name ORDER BY splits DESC, feature))::INT AS split_rank,
       (row_number() OVER (PARTITION BY model_name ORDER BY mean_gain DESC, feature))::INT AS gain_rank
FROM used
"""
