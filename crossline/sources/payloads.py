"""Decode the quote provider's JSON responses.

A valid body is a complete JSON object with a top-level array of bars. Bar fields that are not JSON
numbers become null. Spark's parser is both too lenient and too strict for these rules: it ignores
trailing content, and it rejects an entire array if one element has the wrong type. Each body is
therefore wrapped in an envelope ending in a sentinel (``_seal``), which the parser reaches only if
the body is exactly one JSON value. The few bodies that do not match the declared schema are then
reparsed element by element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.times import epoch_to_datetime
from crossline.functions.volumes import EXACT_DOUBLE_LIMIT, EXACT_TYPE, volume_to_bigint
from crossline.schemas import PRICE_COLUMNS, VALUE_COLUMNS
from crossline.settings import BAR_ARRAY_FIELD

_DATE_AND_PRICES = "date BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE"
# The provider sends volumes both as 500 and as 500.0.
RAW_BAR_SCHEMA = f"STRUCT<{_DATE_AND_PRICES}, volume DOUBLE>"
DECODED_BAR_SCHEMA = f"STRUCT<{_DATE_AND_PRICES}, volume BIGINT>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unfit",
}
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\(\\|"|u0022)'


def decode_payloads(
    payloads: DataFrame, array_field: str = BAR_ARRAY_FIELD
) -> DataFrame:
    """Add ``bars``, an array of :data:`DECODED_BAR_SCHEMA`, and a ``reason`` for payloads without bars.

    ``reason`` is the first match among ``request_failed``, ``malformed`` (the body is not a complete
    JSON object), ``missing`` (the array is absent) and ``empty``; otherwise it is null.
    """
    body = F.when(F.isnull("error"), F.col("body"))
    typed_envelope = F.col("_typed")
    raw_bars = F.get(typed_envelope["values"], 0)[array_field]
    max_abs_volume = F.greatest(
        F.array_max(raw_bars["volume"]), -F.array_min(raw_bars["volume"]), F.lit(0)
    )
    matches_schema = F.col("_fits")
    is_object = matches_schema | _is_single_json_object(F.col("_untyped"), body)
    bars = F.when(matches_schema, raw_bars.cast(f"ARRAY<{DECODED_BAR_SCHEMA}>")).when(
        is_object, _parse_bars_individually(body, array_field)
    )
    reason = (
        F.when(F.isnotnull("error"), "request_failed")
        .when(~is_object, "malformed")
        .when(F.isnull("bars"), "missing")
        .when(F.size("bars") == 0, "empty")
    )
    return (
        payloads.withColumn(
            "_typed",
            _parse_with_envelope(body, f"`{array_field}` ARRAY<{RAW_BAR_SCHEMA}>,"),
        )
        .withColumn(
            "_fits",
            _is_single_json_object(typed_envelope, body)
            & (max_abs_volume < EXACT_DOUBLE_LIMIT),
        )
        .withColumn("_untyped", F.when(~matches_schema, _parse_with_envelope(body)))
        .withColumn("bars", bars)
        .select(*payloads.columns, "bars", reason.alias("reason"))
    )


def explode_bars(decoded: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``bars`` into rows of ``passthrough_columns``, 1-based ``bar_no``, ``datetime`` and values."""
    bar = F.col("_bar")
    # An inner explode makes Catalyst add a filter on the array, which would parse each body again.
    exploded = decoded.select(
        *passthrough_columns, F.posexplode_outer("bars").alias("_index", "_bar")
    )
    return exploded.where(F.isnotnull("_index")).select(
        *passthrough_columns,
        (F.col("_index") + 1).alias("bar_no"),
        epoch_to_datetime(bar["date"]).alias("datetime"),
        *[bar[name].alias(name) for name in VALUE_COLUMNS],
    )


def parse_quotes(payloads: DataFrame, array_field: str = BAR_ARRAY_FIELD) -> DataFrame:
    """Parse valid payloads into one row per bar, keeping the request metadata columns."""
    metadata_columns = [
        name for name in payloads.columns if name not in ("body", "error")
    ]
    return explode_bars(decode_payloads(payloads, array_field), *metadata_columns)


def _seal(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def _parse_with_envelope(body: Column, fields_ddl: str = "") -> Column:
    envelope = F.concat(
        F.lit('{"values":['), body, F.lit(',{"_seal":"'), _seal(body), F.lit('"}]}')
    )
    schema = f"values ARRAY<STRUCT<{fields_ddl} _seal STRING>>, _unfit STRING"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _is_single_json_object(envelope: Column, body: Column) -> Column:
    values = envelope["values"]
    is_valid = (
        envelope["_unfit"].isNull()
        & F.get(values, 0).isNotNull()
        & (F.get(values, 1)["_seal"] == _seal(body))
    )
    return F.coalesce(is_valid, F.lit(False))


def _parse_bars_individually(body: Column, array_field: str) -> Column:
    # Elements are extracted as text. Replace escaped quotes so a JSON string cannot be parsed as a bar.
    sanitized_body = F.regexp_replace(body, _ESCAPED_QUOTE_OR_BACKSLASH, "_")
    json_elements = F.from_json(
        sanitized_body, f"`{array_field}` ARRAY<STRING>", _STRICT_JSON_OPTIONS
    )[array_field]
    parsed = F.transform(
        json_elements,
        lambda text: F.struct(
            F.from_json(text, RAW_BAR_SCHEMA, _STRICT_JSON_OPTIONS).alias("sent"),
            text.alias("text"),
        ),
    )

    def decode_bar(element: Column) -> Column:
        raw_bar = element["sent"]
        exact_volume = F.from_json(
            element["text"], f"volume {EXACT_TYPE}", _STRICT_JSON_OPTIONS
        )["volume"]
        return F.struct(
            *[raw_bar[name].alias(name) for name in ("date", *PRICE_COLUMNS)],
            volume_to_bigint(raw_bar["volume"], exact_volume).alias("volume"),
        )

    return F.transform(parsed, decode_bar)
