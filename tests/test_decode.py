"""Tests for payload decoding and encoding. The corrupted payloads are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import (
    LONG_MAX,
    LONG_MIN,
    escaped_wire_payload,
    make_df,
    make_record,
    records,
    sorted_rows,
    wire_payload,
)
from windrow.functions.wire import canonical_json, is_plain_wire, wire_json
from windrow.jobs.messages import message_validate, record_text_decode
from windrow.operators.decode import (
    decode_json,
    decode_records,
    decode_text,
    parsed_message,
)
from windrow.operators.quality import profile_fields
from windrow.schemas import POSITION_KEY
from windrow.sources.tables import as_struct, read_table

UUID = "0123abcd-0000-4000-8000-00000000000f"
UTF8_EDGE_BYTES = b"\x00a\x80\x90\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4\xff"
MALFORMED = None, None, "malformed"
JSON_NAMES = st.sampled_from(['"message"', '"uid"', '"u\\u0069d"', '"Message"'])
JSON_VALUES = st.sampled_from(
    [
        "null",
        "7",
        "-0",
        "0.5",
        "1e999",
        "9" * 50,
        "true",
        '""',
        '"a}"',
        "[]",
        '[{"uid":1}]',
        '{"message":1}',
    ]
)

PAYLOADS = {
    wire_payload(17, UUID): (17, UUID, "ok"),
    wire_payload(LONG_MAX, UUID): (LONG_MAX, UUID, "ok"),
    wire_payload(LONG_MIN, UUID): (LONG_MIN, UUID, "ok"),
    wire_payload("null", UUID): (None, UUID, "ok"),
    wire_payload(LONG_MAX + 1, UUID): MALFORMED,
    wire_payload("007", UUID): MALFORMED,
    wire_payload("+7", UUID): MALFORMED,
    wire_payload("1.5", UUID): MALFORMED,
    wire_payload('"seven"', UUID): MALFORMED,
    b'{"uid":"a","message":2}': (2, "a", "ok"),
    b'{"x":{"uid":"b","uid":"c"},"uid":"a"}': (None, "a", "ok"),
    b'{"message":6,"uid":""}': (6, "", "ok"),
    b'{"message":14,"uid":42}': (14, "42", "ok"),
    b"{'message':15,'uid':'a'}": (15, "a", "ok"),
    b'{"uid":"\\u00e9\\"x"}': (None, 'é"x', "ok"),
    b'{"uid":"zo\xc3"}': (None, "zo�", "ok"),
    b'{"uid":"a","_rejected_text":"x"}': (None, "a", "ok"),
    b'{"message":1,"message":19,"uid":"a"}': (19, "a", "ok"),
    b'{"message":"x","message":19,"uid":"a"}': (19, "a", "ok"),
    b'{"message":19,"message":"x","uid":"a"}': MALFORMED,
    b'{"message":{"a":1,"a":2},"message":3,"uid":"a"}': (3, "a", "ok"),
    b'{"message":"null","uid":"a"}': MALFORMED,
    b'{"message":12.0,"uid":"a"}': MALFORMED,
    b'{"uid":' + b"9" * 2400 + b"}": (None, "9" * 2400, "ok"),
    b'{"uid":"a","message":' + b'{"a":' * 990 + b"1" + b"}" * 991: MALFORMED,
    b'{"message":[],"message":null}': (None, None, "missing_uid"),
    b'{"uid":"a","uid":null}': (None, None, "missing_uid"),
    b'{"message":20,"UID":"a"}': (20, None, "missing_uid"),
    b'{"message":1.5}': MALFORMED,
    b'{"message":7,"uid":': MALFORMED,
    b'{"uid":"bare\ttab"}': MALFORMED,
    b'[{"message":17,"uid":"a"}]': MALFORMED,
    b"null": MALFORMED,
    b"\x0c": MALFORMED,
    b" \t\r\n": (None, None, "empty"),
    b"": (None, None, "empty"),
    None: (None, None, "empty"),
}


def records_with_payloads(spark, payloads):
    return records(
        spark,
        *[make_record(offset, 0, payload) for offset, payload in enumerate(payloads)],
    )


def test_decodes_fields_and_status(spark):
    decoded = decode_records(records_with_payloads(spark, PAYLOADS), "keep")
    assert {
        row[0]: row[1:]
        for row in sorted_rows(decoded, "payload", "message", "uid", "status")
    } == PAYLOADS


def test_fast_path_matches_parser_on_corrupted_payloads(spark):
    valid_payload = wire_payload(1234, UUID)
    corrupted_payloads = [
        valid_payload[:position] + byte + valid_payload[position + dropped :]
        for position in range(len(valid_payload) + 1)
        for dropped in (0, 1)
        for byte in (
            b"",
            b'"',
            b"\\",
            b"\n",
            b" ",
            b"0",
            b"-",
            b"e",
            b"G",
            b"}",
            b"\x00",
            b"\xc3",
        )
    ]
    decoded = decode_records(records_with_payloads(spark, corrupted_payloads), "keep")
    parsed = parsed_message("payload")[0]
    assert decoded.filter(is_plain_wire(F.col("payload"))).count() > 100
    matches_parser = F.col("message").eqNullSafe(parsed["message"]) & F.col(
        "uid"
    ).eqNullSafe(parsed["uid"])
    assert sorted_rows(decoded.filter(~matches_parser), "payload") == []


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(JSON_NAMES, JSON_VALUES), max_size=5), min_size=60))
def test_validation_uses_last_value_of_duplicate_json_keys(spark, objects):
    texts = [
        "{" + ",".join(f"{name}:{value}" for name, value in fields) + "}"
        for fields in objects
    ]
    decoded = decode_records(
        records_with_payloads(spark, map(str.encode, texts)), "keep"
    )
    for raw, status, message in sorted_rows(decoded, "raw", "status", "message"):
        number, uid = map(json.loads(raw).get, ("message", "uid"))
        if number is not None and not (
            type(number) is int and LONG_MIN <= number <= LONG_MAX
        ):
            assert status == "malformed", raw
        elif uid is None or type(uid) in (str, int):
            assert (status, message) == (
                "missing_uid" if uid is None else "ok",
                number,
            ), raw


def test_strict_mode_is_default_and_raises_even_on_count(spark):
    records_df = records(
        spark, make_record(0, 0), make_record(41, 1, b'{"message": 2}', "orders", 3)
    )
    with pytest.raises(
        SparkRuntimeException, match="topic orders, partition 3, offset 41: missing_uid"
    ):
        decode_records(records_df).count()
    assert decode_records(records_df, "drop").count() == 1
    assert decode_records(records_df, "keep").count() == 2
    with pytest.raises(ValueError):
        decode_records(records_df, "ignore")


def test_decodes_json_with_custom_schema(spark):
    texts = [
        '{"a.b": 1.5, "tags": ["x"], "at": {"n": 2}}',
        '{"tags": 3, "a.b": 1}',
        "{}",
        None,
    ]
    schema = as_struct("`a.b` double, tags array<string>, at struct<n: long>")
    decoded = decode_json(
        make_df(spark, "id long, text string", enumerate(texts)), "text", schema
    )
    assert sorted_rows(decoded.drop("text")) == [
        (0, 1.5, ["x"], (2,), "ok"),
        (1, None, None, None, "malformed"),
        (2, None, None, None, "ok"),
        (3, None, None, None, "empty"),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.integers(LONG_MIN, LONG_MAX), st.text()), min_size=30
    )
)
def test_encode_decode_round_trip(spark, messages):
    messages_df = make_df(spark, "message long, uid string", messages)
    payloads = messages_df.select(
        wire_json(F.col("message"), F.col("uid")).cast("binary").alias("payload")
    )
    decoded = decode_records(payloads, "drop").withColumn(
        "compact", canonical_json(F.col("message"), F.col("uid"))
    )
    assert sorted_rows(decoded, "message", "uid") == sorted_rows(messages_df)
    for message, uid, raw, compact in sorted_rows(
        decoded, "message", "uid", "raw", "compact"
    ):
        fields = {"uid": uid} if message is None else {"message": message, "uid": uid}
        assert raw.lower() == escaped_wire_payload(message, uid).decode().lower()
        assert (
            compact.lower()
            == json.dumps(fields, ensure_ascii=False, separators=(",", ":")).lower()
        )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(UTF8_EDGE_BYTES)).map(bytes), min_size=50))
def test_invalid_utf8_is_replaced_as_unicode_recommends(spark, payloads):
    for payload, text, is_valid in sorted_rows(
        decode_text(records_with_payloads(spark, payloads)),
        "payload",
        "payload_text",
        "valid_utf8",
    ):
        assert text == payload.decode(errors="replace")
        assert is_valid == (text.encode() == payload)


def test_text_decode_job_preserves_all_rows(spark, rough_dir):
    def decode_utf8(data):
        return None if data is None else data.decode(errors="replace")

    def get_validity_and_size(data):
        return (
            (None, None)
            if data is None
            else (decode_utf8(data).encode() == data, len(data))
        )

    source_rows = sorted_rows(
        read_table(spark, rough_dir, "topic_records"),
        *POSITION_KEY,
        "msg_key",
        "payload",
    )
    expected = [
        (
            *position,
            decode_utf8(key),
            decode_utf8(payload),
            *get_validity_and_size(payload),
        )
        for *position, key, payload in source_rows
    ]
    assert sorted_rows(record_text_decode(spark, rough_dir)) == expected


def test_quarantine_preserves_original_bytes(spark, rough_dir, folder):
    statuses = message_validate(spark, rough_dir, output=folder)
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    assert sorted_rows(quarantine, *POSITION_KEY, "status") == sorted_rows(
        statuses.filter("status != 'ok'")
    )
    assert (
        quarantine.drop("status")
        .exceptAll(read_table(spark, rough_dir, "topic_records"))
        .isEmpty()
    )


def test_field_profile_reports_original_json_types(spark):
    payloads = [
        b'{"uid":"a","n":"x","n":7,"\\u006f":{"k":1,"k":2},"":"true"}',
        b"""{'uid':'it"s',"n":"it's \\\\","o":[null],"long":"%s"}"""
        % (b"\\n" * 40_000),
        wire_payload(1, UUID),
    ]
    assert sorted_rows(
        profile_fields(records_with_payloads(spark, payloads)),
        "field_name",
        "json_type",
        "records",
    ) == [
        ("", "string", 1),
        ("long", "string", 1),
        ("message", "number", 1),
        ("n", "number", 1),
        ("n", "string", 1),
        ("o", "array", 1),
        ("o", "object", 1),
        ("uid", "string", 3),
    ]


def test_accepts_deeply_nested_unknown_fields(spark):
    nested_payloads = [
        b'{"extra": %b1%b, "uid": "u"}' % (b"[" * depth, b"]" * depth)
        for depth in (1_001, 40_000)
    ]
    decoded = decode_records(
        records(spark, *[make_record(0, 0, payload) for payload in nested_payloads]),
        "keep",
    )
    assert sorted_rows(decoded, "uid", "status") == [("u", "ok")] * 2


def test_status_column_collision_requires_custom_name(spark):
    df = spark.range(1).select(F.lit('{"status": 7}').alias("text"))
    schema = as_struct("status long")
    with pytest.raises(ValueError, match="status"):
        decode_json(df, "text", schema)
    assert sorted_rows(
        decode_json(df, "text", schema, status="outcome"), "status", "outcome"
    ) == [(7, "ok")]
