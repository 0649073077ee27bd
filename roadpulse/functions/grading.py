"""Human-readable labels and report formatting for densities and error metrics."""

from __future__ import annotations

from fractions import Fraction
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traffic bands, and the inclusive lower density bounds of Moderate and High.
BANDS = ("Low", "Moderate", "High")
MODERATE_FROM = Fraction("0.6")
HIGH_FROM = Fraction("0.8")

# Mean absolute error thresholds between the grades Excellent, Good, Moderate and Poor.
EXCELLENT_BELOW = 0.01
GOOD_BELOW = 0.03
MODERATE_UP_TO = 0.05


def density_band(density: Column) -> Column:
    """Classify a density as Low, Moderate or High. Return null for null input."""
    return _band_label(density < float(MODERATE_FROM), density < float(HIGH_FROM))


def classify_ratio(numerator: Column, denominator: Column) -> Column:
    """Classify a ratio of integers into a band using exact arithmetic. Return null if the denominator is 0."""

    def is_below(threshold: Fraction) -> Column:
        left = numerator * threshold.denominator
        right = denominator * threshold.numerator
        return F.when(denominator > 0, left < right).when(denominator < 0, left > right)

    return _band_label(is_below(MODERATE_FROM), is_below(HIGH_FROM))


def _band_label(below_moderate: Column, below_high: Column) -> Column:
    low, moderate, high = BANDS
    return (
        F.when(below_moderate, low).when(below_high, moderate).when(~below_high, high)
    )


def mae_grade(mae: Column) -> Column:
    """Return a heuristic grade for the mean absolute error of density predictions, or null for null input."""
    return (
        F.when(mae < EXCELLENT_BELOW, "Excellent")
        .when(mae < GOOD_BELOW, "Good")
        .when(mae <= MODERATE_UP_TO, "Moderate")
        .when(mae > MODERATE_UP_TO, "Poor")
    )


def format_decimal(value: Column, decimals: int) -> Column:
    """Format to exactly ``decimals`` decimal places, rounding half away from zero, without thousands separators."""
    return F.when(
        value.isNotNull(),
        F.format_string(f"%.{decimals}f", F.round(value.cast("double"), decimals)),
    )


def format_report(template: str) -> Column:
    """Render a template from columns: ``{name}`` inserts the value as is, ``{name:4}`` with four decimal places.

    The result is null if any referenced column is null.
    """
    parts = []
    for literal, col_name, decimals, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if col_name:
            parts.append(
                format_decimal(F.col(col_name), int(decimals))
                if decimals
                else F.col(col_name).cast("string")
            )
    return F.concat(*parts)
