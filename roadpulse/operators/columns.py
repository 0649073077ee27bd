"""Select, drop and derive columns, with validation of column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.calendar import cycle_cos, cycle_sin


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    missing_columns = [name for name in columns if name not in rows.columns]
    if missing_columns:
        raise ValueError(
            f"Unknown columns {missing_columns}; the table has {rows.columns}"
        )


def select_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order."""
    require_columns(rows, columns)
    return rows.select(*columns)


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``. Raise on unknown names, since a typo would silently leave a feature in."""
    require_columns(rows, columns)
    return rows.drop(*columns)


def drop_if_present(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``, ignoring any that do not exist. Use for optional columns such as an id."""
    return rows.drop(*columns)


def label_in_features(features: Iterable[str], label: str) -> bool:
    """Return whether ``features`` contains the label. Case-insensitive, like Spark's column resolution."""
    return label.lower() in {name.lower() for name in features}


def select_features_and_label(
    rows: DataFrame,
    label: str,
    keys: Sequence[str] = (),
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Select ``keys``, features and label for training, in that order. Features default to all other columns."""
    if features is None:
        features = [name for name in rows.columns if name != label and name not in keys]
    if label_in_features(features, label):
        raise ValueError(f"The label {label!r} cannot be one of the features")
    return select_columns(rows, [*keys, *features, label])


def add_interactions(
    rows: DataFrame, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add the product of each named pair of columns, as doubles so that fault counts cannot overflow."""
    return rows.withColumns(
        {
            name: F.col(a).cast("double") * F.col(b) + 0.0
            for name, (a, b) in pairs.items()
        }
    )


def cyclic_encode(rows: DataFrame, column: str, period: int) -> DataFrame:
    """Replace ``column`` with its sine and cosine encoding, so the end of a cycle is adjacent to its start.

    The input is returned unchanged if the column is absent, which makes the encoding idempotent.
    """
    if column not in rows.columns:
        return rows
    encoded = {
        f"{column}_sin": cycle_sin(F.col(column), period),
        f"{column}_cos": cycle_cos(F.col(column), period),
    }
    return rows.withColumns(encoded).drop(column)
