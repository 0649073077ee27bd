"""Numeric encoding of scoring form fields."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_labels(label: Column, codes: Mapping[str, int]) -> Column:
    """Map a label to its code by exact match. Unknown labels map to null."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in codes.items() for item in pair)), label
    )


def flag_to_int(flag: Column) -> Column:
    """Return 1 if ``flag`` is true and 0 if it is false or null."""
    return F.when(flag, 1).otherwise(0)


def junction_number(code: Column) -> Column:
    """Parse the number from a code such as ``J12``. Return null unless it is J followed by digits that fit a bigint."""
    return F.regexp_extract(code, r"\AJ([0-9]+)\z", 1).try_cast("bigint")


def junction_code(number: Column) -> Column:
    return F.concat(F.lit("J"), number.cast("string"))


def request_hour(sent_at: Column, fallback: time | None = None) -> Column:
    """Return the hour of ``sent_at``. If it is null, use the hour of ``fallback`` (default: the current time)."""
    return F.coalesce(
        F.hour(sent_at),
        F.hour(F.localtimestamp()) if fallback is None else F.lit(fallback.hour),
    )
