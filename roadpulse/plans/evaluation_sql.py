"""The results of :mod:`roadpulse.plans.evaluation`, stated in DuckDB's SQL over the input tables."""

from roadpulse.plans.density_sql import LABELLED_READINGS
from roadpulse.plans.splitting_sql import split_label_sql

ERROR_METRICS = """
count(label) AS n, avg(abs(prediction - label)) AS mae, avg(pow(prediction - label, 2)) AS mse, sqrt(mse) AS rmse,
CASE WHEN min(label) = max(label) THEN (mse = 0)::DOUBLE ELSE 1 - mse / var_pop(label) END AS r2
"""
FINITE_SCORES = "FROM score_log WHERE isfinite(label) AND isfinite(prediction)"

_GRADE = """
CASE WHEN mae < 0.01 THEN 'Excellent' WHEN mae < 0.03 THEN 'Good' WHEN mae <= 0.05 THEN 'Moderate' ELSE 'Poor' END
"""


def _format_decimal_sql(value: str, decimals: int) -> str:
    return f"round({value}, {decimals})::DECIMAL(38, {decimals})"


REGRESSION_METRICS_BY_RUN = f"""
SELECT *, {_GRADE} AS grade,
       concat('MAE: ', {_format_decimal_sql("mae", 4)}, ', MSE: ', {_format_decimal_sql("mse", 4)}, ', RMSE: ', {_format_decimal_sql("rmse", 4)},
              ', R2: ', {_format_decimal_sql("r2", 4)}) AS report
FROM (SELECT run_name, {ERROR_METRICS} FROM ({FINITE_SCORES}) WHERE split = 'test' GROUP BY run_name)
"""

TRAIN_TEST_REPORT = f"""
WITH sides AS (SELECT run_name, split, {ERROR_METRICS} FROM ({FINITE_SCORES}) GROUP BY run_name, split)
SELECT run_name, coalesce(train.n, 0) AS train_n, coalesce(test.n, 0) AS test_n,
       train.mae AS train_mae, test.mae AS test_mae, train.mse AS train_mse, test.mse AS test_mse,
       train.rmse AS train_rmse, test.rmse AS test_rmse, train.r2 AS train_r2, test.r2 AS test_r2
FROM (SELECT DISTINCT run_name FROM score_log)
LEFT JOIN (FROM sides WHERE split = 'train') AS train USING (run_name)
LEFT JOIN (FROM sides WHERE split = 'test') AS test USING (run_name)
"""

CV_FOLD_SUMMARY = f"""
WITH folds AS (
    SELECT run_name, {ERROR_METRICS} FROM ({FINITE_SCORES}) WHERE split = 'cv' AND fold IS NOT NULL GROUP BY run_name, fold
)
SELECT run_name, metric, count(*) AS folds, avg(score) AS mean_score, stddev_pop(score) AS std_score,
       concat({_format_decimal_sql("mean_score", 5)}, ' ± ', {_format_decimal_sql("std_score", 5)}) AS report
FROM (UNPIVOT folds ON mae, rmse, r2 INTO NAME metric VALUE score) GROUP BY run_name, metric
"""

JUNCTION_ERROR_GRADES = f"""
SELECT run_name, junction, n, mae, rmse, {_GRADE} AS grade
FROM (SELECT run_name, junction, {ERROR_METRICS} FROM ({FINITE_SCORES})
      WHERE split IN ('test', 'cv') AND junction IS NOT NULL GROUP BY run_name, junction)
"""

SLOT_MEAN_BASELINE = f"""
WITH predicted AS (
    SELECT split, density AS label,
           coalesce(avg(density) FILTER (split = 'train') OVER (PARTITION BY junction, time_slot),
                    avg(density) FILTER (split = 'train') OVER ()) AS prediction
    FROM (SELECT *, {split_label_sql(0.2)} AS split FROM ({LABELLED_READINGS}) WHERE density IS NOT NULL)
)
SELECT split, {ERROR_METRICS} FROM predicted WHERE prediction IS NOT NULL GROUP BY split
"""
