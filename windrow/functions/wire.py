"""Column expressions for the producers' JSON wire format and the canonical JSON that consumers emit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wire format is {"message": 17, "uid":"<UUID>"}, with exactly these two spaces.
_MESSAGE_PREFIX = '{"message": '
_UID_PREFIX = ', "uid":"'
_UID_SUFFIX = '"}'
_UUID_LENGTH = 36


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether a string is null or contains only JSON whitespace."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def canonical_json(message: Column, uid: Column) -> Column:
    """Serialize a message as compact JSON in field order, with minimal escaping and null fields omitted."""
    return F.to_json(
        F.struct(message.alias("message"), uid.alias("uid")),
        {"ignoreNullFields": "true"},
    )


def wire_json(message: Column, uid: Column) -> Column:
    """Serialize a message in the wire format with a JSON-escaped uid. Return null if the uid is null."""
    uid_field = F.substr(F.to_json(F.struct(uid.alias("uid"))), F.lit(2))
    number = F.coalesce(message.cast("string"), F.lit("null"))
    return F.when(
        uid.isNotNull(),
        F.concat(F.lit(_MESSAGE_PREFIX), number, F.lit(", "), uid_field),
    )


def plain_wire_json(message: Column, uid: Column) -> Column:
    """Serialize a generated message faster than :func:`wire_json`, assuming a non-null number and nothing to escape."""
    return F.concat(
        F.lit(_MESSAGE_PREFIX),
        message.cast("string"),
        F.lit(_UID_PREFIX),
        uid,
        F.lit(_UID_SUFFIX),
    )


def is_plain_wire(payload: Column) -> Column:
    """Check whether a payload exactly matches the wire format, with a message number and a UUID-like uid.

    These byte comparisons take half the time of the equivalent regular expression.
    """
    text = payload.cast("string")
    digits, uid_prefix, uid = _plain_wire_parts(payload)
    return (
        text.startswith(_MESSAGE_PREFIX)
        & text.endswith(_UID_SUFFIX)
        & (uid_prefix == _UID_PREFIX)
        & (digits.try_cast("long").cast("string") == digits)
        & F.unhex(F.replace(uid, F.lit("-"))).isNotNull()
    )


def plain_wire_fields(payload: Column) -> tuple[Column, Column]:
    """Extract the message number and uid from a payload that passes :func:`is_plain_wire`."""
    digits, _, uid = _plain_wire_parts(payload)
    return digits.try_cast("long"), uid


def _plain_wire_parts(payload: Column) -> list[Column]:
    suffix_length = len(_UID_PREFIX) + _UUID_LENGTH + len(_UID_SUFFIX)
    byte_ranges = [
        (
            len(_MESSAGE_PREFIX) + 1,
            F.octet_length(payload) - len(_MESSAGE_PREFIX) - suffix_length,
        ),
        (-suffix_length, len(_UID_PREFIX)),
        (len(_UID_PREFIX) - suffix_length, _UUID_LENGTH),
    ]
    return [
        F.substring(payload, start, length).cast("string")
        for start, length in byte_ranges
    ]


def byte_count(payload: Column | str) -> Column:
    """Return the payload size in bytes, or 0 for null."""
    return F.zeroifnull(F.octet_length(payload)).cast("long")
