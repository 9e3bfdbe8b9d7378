"""Decode payload bytes into typed messages. All operators support both batch and streaming DataFrames."""

from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from windrow.functions.wire import (
    is_blank,
    is_plain_wire,
    plain_wire_fields,
    decode_utf8,
)
from windrow.schemas import MESSAGE_SCHEMA, QUARANTINE_SCHEMA

OK, EMPTY, MALFORMED, MISSING_UID = STATUSES = (
    "ok",
    "empty",
    "malformed",
    "missing_uid",
)
UNUSABLE_POLICIES = ("fail", "drop", "keep")

# Raise the parser's limits so payloads are not rejected for number length, string length or nesting depth.
JSON_OPTIONS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)

_CORRUPT_RECORD_COLUMN = "_rejected_text"


def decode_text(records: DataFrame) -> DataFrame:
    """Add the key and payload as text, plus the payload's UTF-8 validity flag and length in bytes."""
    payload = F.col("payload")
    return records.withColumns(
        {
            "key_text": decode_utf8(F.col("msg_key")),
            "payload_text": decode_utf8(payload),
            "valid_utf8": F.is_valid_utf8(payload.cast("string")),
            "payload_bytes": F.octet_length(payload).cast("long"),
        }
    )


def decode_json(
    df: DataFrame, json_col: str, schema: StructType, status: str = "status"
) -> DataFrame:
    """Parse a JSON string column, adding the fields of ``schema`` and a status column named by ``status``.

    The status is ``empty`` for null or blank text, ``malformed`` for anything but an object whose
    fields match the schema's types, and ``ok`` otherwise. Fields are null unless the status is ``ok``.
    """
    new_cols = [*schema.fieldNames(), status]
    output_cols = [name.lower() for name in [*df.columns, *new_cols]]
    if duplicate_cols := sorted(
        {name for name in new_cols if output_cols.count(name.lower()) > 1}
    ):
        raise ValueError(
            f"these names would occur twice in the result: {', '.join(duplicate_cols)}"
        )
    return df.select(
        "*", F.inline(_parse_json_with_status(F.col(json_col), schema)).alias(*new_cols)
    )


def decode_records(records: DataFrame, on_unusable: str = "fail") -> DataFrame:
    """Add each record's ``raw`` text, ``message``, ``uid`` and ``status``.

    A record is usable if its payload is a JSON object with a uid and a message that is a 64-bit
    integer, null or absent. ``on_unusable`` controls how other records are handled: ``fail`` the job with
    an error that identifies the record, ``drop`` them, or ``keep`` them with their status.
    """
    if on_unusable not in UNUSABLE_POLICIES:
        raise ValueError(
            f"on_unusable must be one of {UNUSABLE_POLICIES}, not {on_unusable!r}"
        )

    # ``inline`` blocks predicate pushdown, so each payload is parsed once instead of once per field reference.
    parse_expr, column_exprs = _build_record_decoder()
    parsed_df = records.withColumn("_parsed", parse_expr).select(
        "*", F.inline_outer("_parsed")
    )
    decoded_df = parsed_df.drop("_parsed").withColumns(column_exprs)

    status = F.col("status")
    if on_unusable == "keep":
        return decoded_df
    if on_unusable == "drop":
        return decoded_df.filter(status == OK)
    # Validate in a filter so the check runs even if no decoded column is used; a projection would be pruned.
    error_message = F.format_string(
        "Unusable record in topic %s, partition %d, offset %d: %s",
        "topic",
        "partition_id",
        "msg_offset",
        status,
    )
    return decoded_df.filter(
        F.when(status == OK, True).otherwise(F.raise_error(error_message))
    )


def get_usable_messages(records: DataFrame) -> DataFrame:
    """Decode the records and drop the unusable ones."""
    return decode_records(records, "drop")


def get_unusable_records(records: DataFrame) -> DataFrame:
    """Return the unusable records unchanged, with their ``status``."""
    return (
        decode_records(records, "keep")
        .filter(F.col("status") != OK)
        .select(*QUARANTINE_SCHEMA.fieldNames())
    )


@cache
def parsed_message(payload: str) -> Column:
    """Parse the named payload column into an array holding one (``message``, ``uid``, ``status``) struct."""
    return _parse_json_with_status(decode_utf8(F.col(payload)), MESSAGE_SCHEMA)


@cache
def _build_record_decoder() -> tuple[Column, dict[str, Column]]:
    """Build the expressions for :func:`decode_records`, cached to avoid rebuilding them for every micro-batch.

    Nearly all payloads are in the producer's exact wire format. These take a fast path that skips the JSON
    parser and extracts fields by position, only when they are used.
    """
    payload = F.col("payload")
    status = F.col("status")
    message, uid = plain_wire_fields(payload)
    is_fast_path = status.isNull()
    return F.when(is_plain_wire(payload), None).otherwise(parsed_message("payload")), {
        "raw": F.when(is_fast_path, payload.cast("string")).otherwise(
            decode_utf8(payload)
        ),
        "message": F.when(is_fast_path, message).otherwise(F.col("message")),
        "uid": F.when(is_fast_path, uid).otherwise(F.col("uid")),
        "status": F.when(is_fast_path, OK)
        .when((status == OK) & F.isnull("uid"), MISSING_UID)
        .otherwise(status),
    }


def _parsed(text: Column, schema: StructType) -> Column:
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    return F.from_json(
        text,
        parse_schema,
        JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def _parse_json_with_status(text: Column, schema: StructType) -> Column:
    """Parse JSON text into an array holding one struct with the schema's fields and a status.

    ``transform`` over a single-element array binds the parse result to a lambda variable, so it is evaluated once.
    """
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )

    def is_well_formed(parsed: Column) -> Column:
        return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()

    def matches_last_values(parsed: Column) -> Column:
        # Spark marks an object as corrupt on a type mismatch, even if a later duplicate key overrides the value.
        # It still returns a partial result, so check whether that holds the last value of every key.
        def all_fields_match(last_values: Column) -> Column:
            matches = [
                last_values[name].eqNullSafe(parsed[name].cast("string"))
                for name in schema.fieldNames()
            ]
            return reduce(and_, matches, is_well_formed(last_values))

        has_value = reduce(
            or_,
            [parsed[name].isNotNull() for name in schema.fieldNames()],
            text.contains("null"),
        )
        return has_value & F.exists(
            F.array(_parsed(text, string_schema)), all_fields_match
        )

    def add_status(parsed: Column) -> Column:
        values = [parsed[field.name].alias(field.name) for field in schema]
        nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        error_status = F.when(is_blank(text), EMPTY).otherwise(MALFORMED)
        is_ok = is_well_formed(parsed) | (
            parsed.isNotNull() & matches_last_values(parsed)
        )
        return F.when(is_ok, F.struct(*values, F.lit(OK).alias("status"))).otherwise(
            F.struct(*nulls, error_status.alias("status"))
        )

    # The parser reports errors through expensive exceptions, so skip text that cannot be a JSON object.
    return F.transform(
        F.array(F.when(text.contains("}"), _parsed(text, schema))), add_status
    )
