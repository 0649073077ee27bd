"""The results of :mod:`roadpulse.plans.diagnostics` that need no least-squares fit, in DuckDB's SQL."""

from roadpulse.plans.density_sql import LABELLED_READINGS
from roadpulse.plans.features_sql import FEATURE_TABLE_FULL
from roadpulse.plans.history_sql import LAGS_AND_AVERAGES, correlation_sql
from roadpulse.plans.splitting_sql import split_label_sql


def _unpivot_sql(columns: str, name_col: str, value_col: str) -> str:
    return f"unnest({columns.split(', ')}) AS {name_col}, unnest([{columns}]::DOUBLE[]) AS {value_col}"


def _leakage_audit_sql(columns: str) -> str:
    return f"""
    SELECT '{columns}' AS feature_set, {columns == "density"} AS names_label, count(*) AS n_groups,
           coalesce(sum(n) FILTER (labels = 1), 0)::BIGINT AS determined_rows,
           determined_rows = coalesce(sum(n), 0) AS determines_label,
           1 - sum(n * spread) / (SELECT count(*) * var_pop(density) FROM labelled
                                  HAVING count(DISTINCT density) > 1) AS explained
    FROM (SELECT count(*) AS n, count(DISTINCT density) AS labels, var_pop(density) AS spread
          FROM labelled GROUP BY {columns})
    """


_AUDITED_FEATURE_SETS = (
    "density",
    "vehicles",
    "junction,time_slot",
    "junction,vehicles",
    "time_slot,vehicles_timeslot",
    "junction,time_slot,vehicles_timeslot",
)

LABEL_LEAK_AUDIT = f"""
WITH labelled AS (
    SELECT *, vehicles::HUGEINT * time_slot AS vehicles_timeslot FROM ({LABELLED_READINGS}) WHERE density IS NOT NULL
)
{"UNION ALL".join(map(_leakage_audit_sql, _AUDITED_FEATURE_SETS))}
"""

_CORRELATION_FEATURES = (
    "junction, vehicles, hour, day_of_week, month, is_weekend, time_slot"
)

BASE_LABEL_CORRELATIONS = f"""
WITH measured AS (
    SELECT feature, count(x) FILTER (density IS NOT NULL) AS pairs, {correlation_sql("x", "density")} AS corr
    FROM (SELECT density, {_unpivot_sql(_CORRELATION_FEATURES, "feature", "x")} FROM ({LABELLED_READINGS})
          WHERE {split_label_sql(0.3)} = 'train')
    GROUP BY feature
)
SELECT feature, coalesce(pairs, 0) AS pairs, corr,
       (row_number() OVER (ORDER BY corr DESC NULLS LAST, feature))::INT AS rank
FROM (SELECT unnest({_CORRELATION_FEATURES.split(", ")}) AS feature) LEFT JOIN measured USING (feature)
"""

_CANDIDATE_FEATURES = (
    f"junction, vehicles, hour, is_weekend, time_slot, {LAGS_AND_AVERAGES}, "
    "vehicles_timeslot, vehicles_weekend, density"
)

FEATURE_CORRELATION_MATRIX = f"""
WITH padded AS (FROM ({FEATURE_TABLE_FULL}) UNION ALL BY NAME SELECT NULL AS reading_id),
paired AS (
    SELECT column_a, a, {_unpivot_sql(_CANDIDATE_FEATURES, "column_b", "b")}
    FROM (SELECT *, {_unpivot_sql(_CANDIDATE_FEATURES, "column_a", "a")} FROM padded)
),
measured AS (SELECT column_a, column_b, {correlation_sql("a", "b")} AS corr FROM paired GROUP BY column_a, column_b)
SELECT *, (row_number() OVER (PARTITION BY column_a ORDER BY round(corr, 9) DESC NULLS LAST, column_b))::INT AS rank
FROM measured
"""
