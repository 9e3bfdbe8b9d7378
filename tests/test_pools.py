"""Tests for recovering producer uid pools. The uids and payloads are synthetic."""

import hashlib
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_record, records, sorted_rows, wire_payload
from windrow.operators.decode import get_usable_messages
from windrow.operators.users import recover_pools
from windrow.plans.joins import BROADCAST_LIMIT_SETTING
from windrow.plans.lineage import written
from windrow.session import default_settings
from windrow.sources.folders import get_content_size


def test_edge_storage_stays_small_for_long_uids(spark, monkeypatch):
    sizes = []

    def write_and_record_size(df, path):
        stored_df = written(df, path)
        sizes.append(get_content_size(spark, path))
        return stored_df

    monkeypatch.setattr("windrow.plans.components.written", write_and_record_size)
    pool = [
        hashlib.shake_128(str(number).encode()).hexdigest(250) for number in range(1000)
    ]
    uids = [*pool, *Random(1).choices(pool, k=4000)]
    records_df = records(
        spark,
        *[
            make_record(offset, 0, wire_payload(offset, uid))
            for offset, uid in enumerate(uids)
        ],
    )
    assert sorted_rows(recover_pools(get_usable_messages(records_df))) == [
        (uid, "t", min(pool), 1000) for uid in sorted(pool)
    ]
    assert 0 < sum(sizes) < 40 * len(uids)


@pytest.mark.parametrize(("copies", "broadcast_bytes"), [(2, "100000"), (10_001, "1")])
def test_uid_hash_collisions_do_not_merge_pools(
    spark, monkeypatch, copies, broadcast_bytes
):
    monkeypatch.setattr(
        "windrow.operators.users._uid_hash", lambda: F.length("uid").cast("long")
    )
    messages = [(1, "a"), (2, "b"), (3, "long"), (4, "x"), (5, "d"), (6, "c"), (9, "e")]
    rows = [
        make_record(offset, 0, wire_payload(*message))
        for offset, message in enumerate(messages)
    ]
    records_df = records(
        spark,
        *rows,
        *[rows[1]] * copies,
        make_record(0, 0, wire_payload(1, "x"), topic="other"),
    )
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        pools = sorted_rows(
            recover_pools(get_usable_messages(records_df)),
            "uid",
            "pool_id",
            "pool_uids",
        )
    assert pools == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "c", 2),
        ("d", "c", 2),
        ("e", "e", 1),
        ("long", "a", 3),
    ]
