"""Tests comparing quantiles, distributions and collinearity with NumPy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from roadpulse.operators.quantiles import describe, value_counts
from roadpulse.plans import density, density_sql, features_sql, splitting_sql
from roadpulse.sources.tables import create_small_df
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def gappy() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(1e6, 1, 400),
            "b": rng.integers(0, 9, 400),
            "flat": 0.1,
            "void": np.nan,
        }
    )
    pdf["c"] = pdf["b"] + rng.normal(size=400)
    return pdf.mask(rng.random(pdf.shape) < 0.2)


def make_value_counts(spark, values):
    return value_counts(create_small_df(spark, zip(values), "x double"), [], "x")


def compute_least_squares_vif(pdf: pd.DataFrame, centered: bool) -> dict[str, float]:
    pdf = pdf.dropna().astype(float)
    pdf = pdf - pdf.mean() if centered else pdf
    vifs = {}
    for name in pdf:
        predictors = pdf.drop(columns=name)
        ss_residual = (
            (
                pdf[name]
                - predictors @ np.linalg.lstsq(predictors, pdf[name], rcond=1e-12)[0]
            )
            ** 2
        ).sum()
        ss_total = (pdf[name] ** 2).sum()
        vifs[name] = (
            ss_total / ss_residual if ss_total <= 1e9 * ss_residual else math.inf
        )
    return vifs


def training_rows(data_dir: str) -> pd.DataFrame:
    sql = f"""
    SELECT *, {features_sql.CYCLIC_HOUR_EXPRESSIONS} FROM ({features_sql.FEATURE_TABLE_FULL})
    WHERE {splitting_sql.split_label_sql(0.2)} = 'train'
    """
    pdf = run_sql(sql, data_dir).to_pandas()
    return pdf.assign(junction=pdf["junction"] / pdf["junction"].max())


def test_describe_matches_pandas_when_values_span_many_chunks(stressed, gappy):
    actual = (
        describe(stressed.createDataFrame(gappy), list(gappy))
        .toPandas()
        .set_index("column_name")
    )
    np.testing.assert_allclose(
        actual.loc[list(gappy)].drop(columns="missing"), gappy.describe().T, atol=1e-9
    )


def test_approximate_density_curve(spark, data_dir):
    exact = (
        run_sql(density_sql.DENSITY_CURVE, data_dir)
        .to_pandas()
        .sort_values("point", ignore_index=True)
    )
    approx = density.density_curve_approx(spark, data_dir).orderBy("point").toPandas()
    np.testing.assert_allclose(approx["x"], exact["x"], atol=1e-12)
    assert approx["estimate"].min() >= 0
    assert (approx["estimate"] - exact["estimate"]).abs().max() <= 0.01 * exact[
        "estimate"
    ].max()


def assert_quantile_rank_within_tolerance(
    values: pd.Series, estimate: float, p: float
) -> None:
    assert (values < estimate).sum() <= (p + 0.001) * values.count() + 1
    assert (values <= estimate).sum() >= (p - 0.001) * values.count() - 1


def test_approximate_quartiles(spark, data_dir):
    pdf = run_sql(density_sql.LABELLED_READINGS, data_dir).to_pandas()
    pdf["vehicles_timeslot"] = pdf["vehicles"] * pdf["time_slot"]
    quartiles = density.feature_quartiles_approx(spark, data_dir).collect()
    assert len({(row.column_name, row.percent) for row in quartiles}) == 9
    for name, percent, n, estimate in quartiles:
        assert n == pdf[name].count()
        assert_quantile_rank_within_tolerance(pdf[name], estimate, percent / 100)


def test_approximate_median_fill(spark, data_dir):
    pdf = density.median_fill_approx(spark, data_dir).toPandas()
    has_density = pdf["density"].notna()
    assert pdf["filled"][has_density].equals(pdf["density"][has_density])
    (median,) = pdf["filled"][~has_density].unique()
    assert_quantile_rank_within_tolerance(pdf["density"], median, 0.5)
