"""Parsing and validation of the JSON body of a quote response.

The body is validated as a variant, which distinguishes three cases that ``from_json`` conflates:
a missing key, a null and a value of the wrong type. Bars are parsed with an explicit schema, which
is much faster than extracting them from the variant. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from barmill.functions.numeric import finite
from barmill.functions.times import epoch_to_local
from barmill.schemas import MEASURES, SERIES_COLUMNS

# Schema of the part of the API response that contains the bars. Dates are UTC epoch seconds.
BAR_SCHEMA = "struct<date: double, open: double, high: double, low: double, close: double, volume: double>"
BODY_SCHEMA = f"results array<struct<historicalDataPrice: array<{BAR_SCHEMA}>>>"

_FIRST_RESULT_PATH = "$.sealed[0].results[0]"
_HISTORY_PATH = f"{_FIRST_RESULT_PATH}.historicalDataPrice"
_CHECKSUM_PATH = "$.sealed[1].checksum"

_ENVELOPE_SCHEMA = (
    f"sealed array<struct<{BODY_SCHEMA.replace('double', 'variant')}, checksum bigint>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse(body: Column) -> Column:
    """Parse the body and its checksum into the variant that other functions take as ``parsed``."""
    checksum = xxhash64(body).cast("string")
    envelope = concat(
        lit('{"sealed":['), body, lit(',{"checksum":'), checksum, lit("}]}")
    )
    # Variants reject duplicate keys, so such bodies are reserialized with only the schema's fields.
    record = from_json(
        envelope, f"{_ENVELOPE_SCHEMA}, damaged string", _STRICT_JSON_OPTIONS
    )
    reserialized = when(
        record["damaged"].isNull(), to_json(record, {"ignoreNullFields": "true"})
    )
    return coalesce(try_parse_json(envelope), try_parse_json(reserialized))


def is_single_json_object(parsed: Column, body: Column) -> Column:
    """Check whether the body is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. Finding the checksum
    immediately after the body confirms that there is none.
    """
    checksum_matches = try_variant_get(parsed, _CHECKSUM_PATH, "bigint").eqNullSafe(
        xxhash64(body)
    )
    return checksum_matches & ltrim(body, lit(" \t\r\n")).startswith("{")


def has_result(parsed: Column) -> Column:
    """Check whether ``results`` is a non-empty array."""
    return _has_path(parsed, _FIRST_RESULT_PATH)


def has_history(parsed: Column) -> Column:
    """Check whether the first result's history is a non-empty array."""
    return _has_path(parsed, f"{_HISTORY_PATH}[0]")


def has_history_keys(parsed: Column) -> Column:
    """Check whether any history element has at least one key."""
    return exists(
        _history_elements(parsed), lambda element: array_size(map_keys(element)) > 0
    )


def has_measure_keys(parsed: Column) -> Column:
    """Check whether any history element has a measure key, even if its value is null."""
    measures = lit(list(MEASURES))
    has_any_measure = exists(
        _history_elements(parsed), lambda bar: arrays_overlap(map_keys(bar), measures)
    )
    # The first bar almost always has a close, which short-circuits the array scan.
    return _has_path(parsed, f"{_HISTORY_PATH}[0].close") | has_any_measure


def bars(parsed: Column, body: Column, time_zone: str) -> Column:
    """Extract the history as an array of bars in exchange time, one per element, in source order.

    A value that is missing, is not a JSON number or overflows a double becomes null without
    affecting the bar's other fields.
    """

    def parse_element(element: Column) -> Column:
        # to_json keeps the quotes around strings, so numeric strings fail the cast.
        numbers = [to_json(element[name]).try_cast("double") for name in SERIES_COLUMNS]
        return struct(*numbers).cast(BAR_SCHEMA)

    def normalize(bar: Column) -> Column:
        measures = [finite(bar[name]).alias(name) for name in MEASURES]
        return struct(epoch_to_local(bar["date"], time_zone).alias("date"), *measures)

    typed_history = get(from_json(body, BODY_SCHEMA)["results"], 0)[
        "historicalDataPrice"
    ]
    # from_json returns null for an array with a non-object element, so fall back to the variant.
    history = coalesce(
        typed_history, transform(_history_elements(parsed), parse_element)
    )
    return transform(history, normalize)


def _has_path(parsed: Column, path: str) -> Column:
    return try_variant_get(parsed, path, "variant").isNotNull()


def _history_elements(parsed: Column) -> Column:
    """Return the history elements as maps, with null for non-object elements."""
    return try_variant_get(parsed, _HISTORY_PATH, "array<map<string, variant>>")
