"""Message serialization and parsing: one UTF-8 JSON object per order.

Parsing is permissive. A missing, null or invalid field becomes null without affecting the other
fields, and fields that are not in the schema are ignored:

* integers must be unquoted, have no fractional part, and fit the target type;
* decimals may be quoted, are rounded half away from zero, and must then fit the target type;
* timestamps must be an ISO-8601 date and time, and default to UTC if there is no offset;
* strings are kept as is, and an unquoted integer in a string field is read as its digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    make_valid_utf8,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from orderflow.functions.columns import ColumnOrName, as_column, first_match
from orderflow.schema import build_schema

MILLISECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DATE_HOUR_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Limit the exponent length because scaling by 1e-999999999 would stall a task.
_DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?\z"

_CORRUPT_RECORD_COLUMN = "_fault"
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def encode_record(
    columns: Sequence[str], timestamp_format: str = MILLISECOND_FORMAT
) -> Column:
    """Serialize the columns as a compact JSON object, omitting null fields."""
    return to_json(
        struct(*columns), {"timestampFormat": timestamp_format, "timeZone": "UTC"}
    )


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode the payload as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(as_column(payload).cast("string"))


def parse_string_map(json_col: ColumnOrName) -> Column:
    """Parse a JSON object's top-level fields into a string map. Return null for non-objects."""
    return from_json(json_col, "map<string,string>", _READ_OPTIONS)


def parse_variant_map(json_col: ColumnOrName) -> Column:
    """Parse like ``parse_string_map``, but into variant values that preserve their JSON type."""
    return try_variant_get(try_parse_json(json_col), "$", "map<string,variant>")


def json_type(variant: ColumnOrName) -> Column:
    """Return the JSON type name of a variant."""
    variant_schema = schema_of_variant(variant)
    cases = {
        "string": variant_schema == "STRING",
        "null": variant_schema.isNull() | (variant_schema == "VOID"),
        "boolean": variant_schema == "BOOLEAN",
        "object": variant_schema.startswith("OBJECT"),
        "array": variant_schema.startswith("ARRAY"),
    }
    return first_match(cases, otherwise="number")


def parse_raw_record(json_col: ColumnOrName, schema: StructType) -> Column:
    """Parse the fields of ``schema`` into raw values for ``to_typed_record`` to convert.

    Decimals are read as variants, which preserve up to 38 digits, and timestamps as strings.
    """
    type_overrides = {DecimalType: VariantType(), TimestampType: StringType()}
    fields = {f.name: type_overrides.get(type(f.dataType), f.dataType) for f in schema}
    return from_json(
        json_col,
        build_schema(**fields, **{_CORRUPT_RECORD_COLUMN: StringType()}),
        _READ_OPTIONS,
    )


def to_typed_record(
    raw_record: Column, json_col: ColumnOrName, schema: StructType
) -> Column:
    """Cast a raw record to ``schema``, or return null if the message is not a JSON object.

    Spark flags both a single invalid field and malformed JSON as a corrupt record. Only the
    flagged messages are parsed again to distinguish the two cases.
    """
    is_object = raw_record.isNotNull() & (
        raw_record[_CORRUPT_RECORD_COLUMN].isNull()
        | parse_string_map(json_col).isNotNull()
    )
    fields = [
        _cast_field(raw_record[f.name], f, json_col).alias(f.name) for f in schema
    ]
    return when(is_object, struct(*fields))


def _cast_field(
    raw_value: Column, field: StructField, json_col: ColumnOrName
) -> Column:
    if isinstance(field.dataType, DecimalType):
        return _parse_decimal(
            try_variant_get(raw_value, "$", "string"), field, json_col
        )
    if isinstance(field.dataType, TimestampType):
        return _parse_timestamp(raw_value)
    return raw_value


def _parse_decimal(
    decimal_text: Column, field: StructField, json_col: ColumnOrName
) -> Column:
    """Parse a decimal, guarding against precision loss in the variant representation.

    Variants store numbers of more than 38 digits as doubles, which can shift a value onto a
    rounding tie. If the value is a tie or has an exponent, it is reparsed exactly from the message.
    """
    may_be_inexact = decimal_text.rlike(rf"\.\d{{{field.dataType.scale}}}5\z|E")
    exact_value = from_json(json_col, StructType([field]), _READ_OPTIONS)[field.name]
    value = coalesce(
        when(may_be_inexact, exact_value), decimal_text.try_cast(field.dataType)
    )
    return when(decimal_text.rlike(_DECIMAL_PATTERN), value)


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC.

    A plain Spark cast is too permissive and treats a missing offset as local time.
    """
    with_seconds = regexp_replace(text, f"({_DATE_HOUR_MINUTE_PATTERN})(?!:)", "$1:00")
    with_offset = regexp_replace(
        with_seconds, rf"({_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN})\z", "$1Z"
    )
    is_full_format = text.rlike(
        rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
    )
    is_short_format = text.rlike(
        rf"{_DATE_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?{_UTC_OFFSET_PATTERN}?\z"
    )
    return (
        when(is_full_format, text)
        .when(is_short_format, with_offset)
        .try_cast("timestamp")
    )
