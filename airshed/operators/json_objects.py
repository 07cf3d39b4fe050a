"""Strict parsing of JSON objects with Spark's built-in parser.

On its own, ``from_json`` is too permissive in two ways. It ignores trailing content after the first
object, and it reformats numbers that are read as strings (``1.50`` becomes ``1.5``). The input is
therefore parsed as the first element of an array that must end in a random marker, and unquoted
numbers are quoted wherever their original formatting matters.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from airshed.functions.text import PADDING
from airshed.operators.frames import with_columns_no_pushdown

# The marker value is randomised on each run so that input data cannot spoof it.
_END_MARKER = "_end_of_text"
_END_VALUE = secrets.token_hex(8)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VALUE_END_LOOKAHEAD = r"(?=\s*+[,}\]])"
# Skips strings and punctuation from the end of the last match, then captures one unquoted number.
_NEXT_BARE_NUMBER = (
    rf'\G((?:{_STRING}|[^"\dNI-]++)*+)({_NUMBER}|NaN|-?Infinity){_VALUE_END_LOOKAHEAD}'
)
# As above, but also skips numbers within the parser's length limit.
_MAX_NUMBER_LENGTH = 1000
_SHORT_NUMBER = rf"[\d.eE+-]{{1,{_MAX_NUMBER_LENGTH}}}+(?![\d.eE+-])"
_NEXT_LONG_NUMBER = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_SHORT_NUMBER})*+)({_NUMBER}){_VALUE_END_LOOKAHEAD}'
)
# Matches values that the parser may have produced by reformatting an unquoted number.
_MAYBE_REFORMATTED_NUMBER = r'\A(?:0|-?\d++\.\d++(?:E-?\d++)?|"NaN"|"-?Infinity")\z'


def starts_with_brace(line: Column) -> Column:
    """Check whether the first character after any padding is an opening brace."""
    return line.rlike(rf"\A[{PADDING}]*+\{{")


def with_json_fields(
    rows: DataFrame,
    text: Column,
    text_keys: Sequence[str],
    number_keys: Sequence[str] = (),
    quoted_numbers: bool = True,
) -> DataFrame:
    """Add a ``fields`` struct of top-level keys, null unless ``text`` is exactly one JSON object.

    ``text_keys`` keep their original formatting. ``number_keys`` are returned as numerically equal
    strings or, if ``quoted_numbers`` is false, as doubles that are null unless the value is an
    unquoted number.
    """
    number_type = StringType() if quoted_numbers else VariantType()
    # Quote oversized numbers, since a single one makes the parser reject the whole object.
    rows = rows.withColumn("_json", text)
    text = col("_json")
    is_long = octet_length(text) > _MAX_NUMBER_LENGTH
    sanitised_json = when(
        is_long, regexp_replace(text, _NEXT_LONG_NUMBER, '$1"$2"')
    ).otherwise(text)
    parsed_df = _with_parsed_object(
        rows,
        sanitised_json,
        _build_json_schema(text_keys, number_keys, number_type),
        "fields",
    )

    # Text fields rarely contain unquoted numbers, so reparse only the rows that might.
    fields = col("fields")
    needs_reparse = lit(False)
    for key in text_keys:
        needs_reparse |= fields[key].rlike(_MAYBE_REFORMATTED_NUMBER)
    verbatim_fields = get(
        _parse_with_marker(_quote_numbers(text), _build_json_schema(text_keys)), 0
    )
    merged_fields = struct(
        *[coalesce(col("spelled")[key], fields[key]).alias(key) for key in text_keys],
        *[
            (fields[k] if quoted_numbers else _variant_to_double(fields[k])).alias(k)
            for k in number_keys
        ],
    )
    reparsed_df = parsed_df.withColumn("spelled", when(needs_reparse, verbatim_fields))
    merged_df = with_columns_no_pushdown(
        reparsed_df, fields=when(fields.isNotNull(), merged_fields)
    )
    return merged_df.drop("spelled", "_json")


def with_json_text(rows: DataFrame, text: Column, keys: Sequence[str]) -> DataFrame:
    """Parse only text keys, like :func:`with_json_fields` but faster when most values are numbers."""
    return _with_parsed_object(
        rows, _quote_numbers(text), _build_json_schema(keys), "fields"
    )


def with_json_entries(rows: DataFrame, text: Column) -> DataFrame:
    """Explode each valid object into one row per top-level ``json_key`` and variant ``json_value``.

    If an object has duplicate keys, the last occurrence is kept.
    """
    parsed_df = _with_parsed_object(
        rows, text, MapType(StringType(), VariantType()), "object"
    )
    keys = col("keys")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    entries = map_entries("object")
    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    distinct_entries = when(
        has_duplicate_keys, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    return parsed_df.withColumn("keys", map_keys("object")).select(
        *rows.columns, inline(distinct_entries).alias("json_key", "json_value")
    )


def _with_parsed_object(
    rows: DataFrame, text: Column, object_type: DataType, output_col: str
) -> DataFrame:
    elements = col(output_col)
    marker = get(elements, 1)[_END_MARKER].cast("string")
    is_single_object = (size(elements) == 2) & (marker == _END_VALUE)
    parsed_df = with_columns_no_pushdown(
        rows, **{output_col: _parse_with_marker(text, object_type)}
    )
    return parsed_df.withColumn(output_col, when(is_single_object, get(elements, 0)))


def _parse_with_marker(text: Column, object_type: DataType) -> Column:
    wrapped = concat(lit("["), text, lit(f',{{"{_END_MARKER}":"{_END_VALUE}"}}]'))
    return from_json(wrapped, ArrayType(object_type), {"allowSingleQuotes": "false"})


def _variant_to_double(value: Column) -> Column:
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _quote_numbers(text: Column) -> Column:
    return regexp_replace(text, _NEXT_BARE_NUMBER, '$1"$2"')


def _build_json_schema(
    text_keys: Sequence[str],
    number_keys: Sequence[str] = (),
    number_type: DataType | None = None,
) -> StructType:
    return StructType(
        [StructField(key, StringType()) for key in (*text_keys, _END_MARKER)]
        + [StructField(key, number_type) for key in number_keys]
    )
