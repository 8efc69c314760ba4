"""Order messages: JSON encoding, typed decoding and validation outcomes.

Decoding is Spark's permissive ``from_json`` against the declared message
schema, never an inferred one. Its rules, which the whole library relies on:

- NULL, empty or non-object payloads (plain text, truncated JSON, a
  top-level array, an object followed by stray text) give NULL for all
  fields.
- Each field reads the member of exactly its name (case-sensitive); an
  unreadable member nulls that field only and unknown members are ignored.
- ``order_id`` must be an integer JSON number within 32-bit range; a quoted
  number or a larger value is NULL.
- ``amount`` accepts a number or numeric string, rounded half up to cents;
  values of 100000000 or more do not fit decimal(10,2) and are NULL.
- Text fields take JSON strings as they are and numbers as written; true,
  false, objects and arrays are NULL.
- ``created_at`` accepts ISO 8601 text with date and time, ``T`` or a space
  between them, with or without an offset (no offset means UTC),
  microseconds kept, or a JSON number of epoch seconds.

The parser reads every member but the key as text; explicit patterns then
decide what counts as a number or a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflow.schemas import AMOUNT_TYPE, MESSAGE_SCHEMA

# Written timestamp pattern: ISO 8601 in UTC with microseconds, e.g. 2026-03-01T04:10:10.334512Z.
MICROS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The pattern Spark writes by default, which keeps only milliseconds.
MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

_DECODE_OPTIONS = {"timeZone": "UTC"}


def payload_text(value: Column | str = "value") -> Column:
    """The binary message payload read as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def encode_json(*cols: str, micros: bool = True) -> Column:
    """One JSON object per row with the given columns as members.

    Amounts are written as numbers with their two decimals and timestamps as
    ISO 8601 UTC text, with microseconds unless ``micros`` is False. NULL
    members are omitted.
    """
    pattern = MICROS_PATTERN if micros else MILLIS_PATTERN
    fields = F.struct(*cols) if cols else F.struct("*")
    return F.to_json(fields, {"timestampFormat": pattern, "timeZone": "UTC"})


# JSON's insignificant white space.
_JSON_SPACE = " \t\r\n"


def ends_as_object(text: Column) -> Column:
    """The text ends with ``}`` after trailing white space, which rules most stray text out without parsing."""
    # Most payloads end with the brace itself, which skips the trim.
    return text.endswith("}") | F.rtrim(text, F.lit(_JSON_SPACE)).endswith("}")


# The message's own object, and the member behind it by which the parser shows that it read all of the message.
OBJECT, END = "message", "end of message"


def _wrapped_object(text: Column, schema: T.StructType) -> Column:
    """The text parsed as a member of an object that ends with one more member.

    Spark's parser stops at the end of the first value. Whatever follows the
    text's own object breaks the syntax around it or keeps the last member
    out of reach.
    """
    around = T.StructType([T.StructField(OBJECT, schema), T.StructField(END, T.IntegerType())])
    return F.from_json(F.concat(F.lit(f'{{"{OBJECT}":'), text, F.lit(f',"{END}":1}}')), around, _DECODE_OPTIONS)


def decode_json(text: Column, fields: Sequence[str] | None = None) -> Column:
    """Parse message text (see module rules) into a struct of ``OBJECT`` and ``END``.

    The object counts only where ``END`` is 1. Its members but the key stay
    text until ``read_amount``, ``read_time`` and ``read_text``.

    ``fields`` limits the struct to some members: the parser then skips the
    others without converting them, with the same values for those kept.
    """
    chosen = [f for f in MESSAGE_SCHEMA.fields if fields is None or f.name in fields]
    schema = T.StructType([f if f.name == "order_id" else T.StructField(f.name, T.StringType()) for f in chosen])
    return F.when(ends_as_object(text), _wrapped_object(text, schema))


# A JSON number, also when written as text.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_amount(amount: Column) -> Column:
    """Amount text in cents, rounded half up; NULL when it is not a number or too large."""
    return F.when(amount.rlike(_NUMBER), amount.try_cast(AMOUNT_TYPE))


_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
# Epoch seconds of the years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799


def _is_string(message: Column, field: str) -> Column:
    """The member is a JSON string; parses the message again, for values that look like something else."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(message), f"$.{field}", "variant"))
    return F.coalesce(kind, F.lit("STRING")) == "STRING"


def read_time(value: Column, message: Column, field: str = "created_at") -> Column:
    """Time from ISO 8601 text or a JSON number of epoch seconds; NULL for anything else."""
    zoned = F.when(value.rlike(_OFFSET), value).otherwise(F.concat(value, F.lit("Z")))
    seconds = value.try_cast("decimal(38,6)")
    number = value.rlike(_NUMBER) & seconds.between(_FIRST_SECOND, _LAST_SECOND) & ~_is_string(message, field)
    return F.when(value.rlike(_TIME), zoned.try_cast("timestamp")).when(number, F.timestamp_micros((seconds * 1_000_000).cast("long")))


def read_text(value: Column, message: Column, field: str) -> Column:
    """Text from a JSON string or number; NULL for true, false, objects and arrays."""
    other = value.isin("true", "false") | value.startswith("{") | value.startswith("[")
    # The parser shortens fractions and exponents, so they are taken from the message as written.
    fraction = value.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$") & value.rlike("[.eE]")
    written = F.regexp_extract(message, rf'"{field}"\s*:\s*(-?[0-9.eE+-]+)', 1)
    return F.when(fraction & ~_is_string(message, field), written).when(~other | _is_string(message, field), value)


def message_keys(text: Column) -> Column:
    """Top-level member names of a complete JSON object; NULL for anything else."""
    complete = _wrapped_object(text, T.StructType([MESSAGE_SCHEMA["order_id"]]))[END] == 1
    return F.when(ends_as_object(text) & complete, F.json_object_keys(text))


def reject_reason(value: Column, order_id: Column, amount: Column, text: Column) -> Column:
    """Why a message is dropped by cleaning, or NULL when it is kept.

    Reasons, first that applies: ``empty`` (NULL or zero-length payload),
    ``malformed`` (not one complete JSON object), ``null_key``,
    ``bad_amount`` (absent, not numeric or too large) and
    ``non_positive_amount``. The object check runs only when the key did not
    decode, so well-formed messages are parsed once.
    """
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty"))
        .when(order_id.isNull() & message_keys(text).isNull(), F.lit("malformed"))
        .when(order_id.isNull(), F.lit("null_key"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .when(amount <= 0, F.lit("non_positive_amount"))
    )


def validation_warning(reason: Column, created_at: Column, text: Column) -> Column:
    """For kept messages without a usable created_at: missing or unreadable."""
    return F.when(
        reason.isNull() & created_at.isNull(),
        F.when(F.get_json_object(text, "$.created_at").isNull(), F.lit("missing_created_at")).otherwise(
            F.lit("bad_created_at")
        ),
    )
