"""Build coordinates for routing service requests and parse durations from stored responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON path to the duration of the route's first segment in a GeoJSON response.
DURATION_PATH = "features[0].properties.segments[0].duration"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def latitude(coords: Column) -> Column:
    return F.get(coords, 0)


def longitude(coords: Column) -> Column:
    return F.get(coords, 1)


def route_endpoints(coords: Column) -> Column:
    """Return the origin and destination of a route from a junction to itself, each as [longitude, latitude].

    Both are null unless ``coords`` is a [latitude, longitude] pair with no nulls.
    """
    is_pair = (
        (F.size(coords) == 2)
        & latitude(coords).isNotNull()
        & longitude(coords).isNotNull()
    )
    return F.array_repeat(F.when(is_pair, F.reverse(coords)), 2)


def route_duration(response: Column) -> Column:
    """Extract the number at ``DURATION_PATH``. Return null if there is none or the response is not valid JSON.

    Spark's JSON parser ignores trailing content after the first value, so the response is parsed twice: wrapped in
    an object and wrapped in an array. Only a single complete value is valid in both. Duplicate keys are allowed; the
    first one on the path that leads to a duration is used. Spark supports at most 1,000 levels of nesting.
    """
    wrapped_json = F.concat(F.lit('{"response":'), response, F.lit(',"is_whole":true}'))
    is_complete = F.from_json(wrapped_json, "is_whole boolean", _STRICT_JSON)[
        "is_whole"
    ]
    # A wildcard path preserves the quotes around strings, so only JSON numbers cast successfully.
    raw_duration = F.get_json_object(
        F.concat(F.lit("["), response, F.lit("]")), f"$[*].{DURATION_PATH}"
    )
    return F.when(is_complete, raw_duration.try_cast("double"))
