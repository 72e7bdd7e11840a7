"""Strict JSON parsing into Spark's variant type, with results independent of session config."""

import json
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_END_SENTINEL = "end of text"

# Prefix for numbers encoded as strings. Randomized to avoid collisions with input data.
_NUMBER_MARKER = uuid.uuid4().hex[-16:]
# Matches text that parsing preserves (strings, short integers and non-numeric tokens), followed by
# a well-formed number in a value position.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d{0,17}+)(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)


def preserve_number_literals(text: Column) -> Column:
    """Protect JSON number literals from normalization (12.50 to 12.5, or 1e3 to 1000.0).

    They are encoded as prefixed strings, so read parsed values with ``as_sent`` and ``is_string``.
    Malformed JSON remains malformed.
    """
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def as_sent(value: Column) -> Column:
    """Return a string's text or any other value's JSON, restoring preserved number literals."""
    text = F.try_variant_get(value, "$", "string")
    restored = F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]++)"?', "$1")
    return F.when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def is_string(value: Column) -> Column:
    """Check whether a value was a string in the original JSON."""
    is_encoded_number = F.try_variant_get(value, "$", "string").startswith(
        _NUMBER_MARKER
    )
    return (F.schema_of_variant(value) == "STRING") & ~is_encoded_number


def with_json_value(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Parse the JSON column ``text`` into the variant column ``output_col``; null if malformed.

    Duplicate keys resolve to the last value. Spark only accepts them with ``allowDuplicateKeys``
    enabled; otherwise, the few well-formed objects it rejects are deduplicated and parsed again.
    """
    # Generators stop Spark from inlining the parse expression into later projections and filters.
    parsed_df = df.withColumn(output_col, F.explode(_parse_json(F.col(text))))
    if df.sparkSession.conf.get("spark.sql.variant.allowDuplicateKeys") == "true":
        return parsed_df
    rejected_json = F.when(
        F.isnull(output_col) & F.json_object_keys(text).isNotNull(), F.col(text)
    )
    reparsed = _parse_json(
        F.arrow_udf(_deduplicate_keys_batch, StringType())(rejected_json)
    )
    return parsed_df.withColumn(
        output_col, F.explode(F.nvl2(output_col, F.array(output_col), reparsed))
    )


def _parse_json(text: Column) -> Column:
    """Return a single-element array containing the parsed value or null."""
    # The parser ignores trailing text, so wrap the input in an array and check for an end sentinel.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def extract_value(pair: Column) -> Column:
        is_fully_parsed = F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return F.when(is_fully_parsed, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(F.array(wrapped), extract_value)


def _deduplicate_keys_batch(texts: pa.Array) -> pa.Array:
    rewritten = pa.array(
        map(_deduplicate_json_keys, texts.drop_null().to_pylist()), texts.type
    )
    return pc.replace_with_mask(texts, texts.is_valid(), rewritten)


def _deduplicate_json_keys(text: str) -> str | None:
    def to_json(value: object) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(f"{json.dumps(k)}:{to_json(v)}" for k, v in value.items())
                + "}"
            )
        if isinstance(value, list):
            return f"[{','.join(map(to_json, value))}]"
        return value.decode() if isinstance(value, bytes) else json.dumps(value)

    # Pass number literals through as raw bytes to avoid rounding.
    try:
        return to_json(json.loads(text, parse_float=str.encode, parse_int=str.encode))
    except (ValueError, RecursionError):
        return None
