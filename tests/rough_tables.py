"""Generate fuzz tables with many ties, boundary values, extreme values and duplicates.

All data is synthetic, including the deliberately corrupted payloads and log lines.
"""

from collections.abc import Iterator
from pathlib import Path
from random import Random

from tests.builders import (
    LONG_MAX,
    LONG_MIN,
    time_at,
    escaped_wire_payload,
    write_tables,
)

_TOPICS = ["orders", "Orders", "a/b=c %é", ""]
_GROUPS = ["report-live", "audit", "idle"]
_UIDS = ["0123abcd-0000-4000-8000-00000000000" + suffix for suffix in "01"] + [
    "",
    " ",
    'q"\\\t',
    "é",
    "é",
    "Ａ",
    "🐝",
]
_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \r\n",
    b"null",
    b"{}",
    b"\xff\x00",
    b'{"message": 3',
    b'[{"uid":"a"}]',
    b'{"message": 3, "UID":"a"}',
    b'{"message": 1.5, "uid":"a"}',
    b'{"message": 9223372036854775808, "uid":"0123abcd-0000-4000-8000-000000000000"}',
    b'{"uid":42}',
    b'{"in":{"uid":"x"},\n"uid":"a","on":true,"n":"7","all":[1],"no":null,"message":2}',
]
# Time increments in seconds that fall on the jobs' thresholds or one microsecond either side.
_GAPS = [0] * 8 + [
    0.000001,
    0.0005,
    1,
    1,
    4.999999,
    5,
    5,
    10,
    59.999999,
    60,
    60.000001,
    120,
    120.000001,
    400,
]
_DELAYS = [-5.000001, -5, -0.0005, 0, 0, 0.25, 0.25, 10, 10.000001, 600, 600.000001]


def write_fuzz_tables(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    records, outbound_messages = _generate_traffic(rng)
    tables = {
        "topic_records": records,
        "outbound_messages": outbound_messages,
        "offset_commits": _generate_commits(rng, records),
        "console_lines": _generate_console_lines(rng),
        "events": _generate_events(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return write_tables(
        output_dir,
        **tables,
        subscriptions=_generate_subscriptions(rng),
        fetch_ranges=_generate_fetches(rng, records),
        producer_plans=_generate_plans(rng),
        bench_runs=_generate_bench_runs(rng),
    )


def _generate_traffic(rng: Random) -> tuple[list, list]:
    records, outbound_messages = [], []
    for topic in _TOPICS:
        uids = _UIDS[: rng.randint(2, 9)] * 6 + [f"{topic}-{n}" for n in range(40)]
        for partition, offset, seconds, sequence_no in _logs(rng):
            message_no, uid = rng.choice([sequence_no] * 20 + [None]), rng.choice(uids)
            is_edge_case = partition != 1 and rng.random() < 0.06
            payload = (
                rng.choice(_EDGE_CASE_PAYLOADS)
                if is_edge_case
                else escaped_wire_payload(message_no, uid)
            )
            records.append(
                (
                    topic,
                    partition,
                    offset,
                    time_at(seconds),
                    rng.choice([None, b"\xfek"]),
                    payload,
                )
            )
            for _ in range(rng.choice([0, 1, 1, 1, 2]) if topic != "Orders" else 0):
                sender_uid = rng.choice([uid] * 8 + ["never-arrives", None])
                outbound_messages.append(
                    (
                        rng.randint(1, 3),
                        topic,
                        message_no,
                        sender_uid,
                        time_at(seconds - rng.choice(_DELAYS)),
                    )
                )
    outbound_messages += [
        (4, "orders", message_no, "lost", time_at(5))
        for message_no in [*range(65_400, 65_700), LONG_MIN, LONG_MAX]
    ]
    outbound_messages += [
        (5, "unread", 20_000, "lost", time_at(5)),
        (6, "unread", None, None, time_at(5)),
    ]
    return records, outbound_messages


def _logs(rng: Random) -> Iterator[tuple[int, int, float, int]]:
    """Yield (partition, offset, seconds, sequence number) for one topic, with offset gaps, bursts and out-of-order timestamps."""
    for partition in range(rng.randint(1, 3)):
        offset = rng.choice([0, 65_400, 2**40 - 100])
        clock_seconds = -3000.0
        sequence_no = 0
        for _ in range(rng.choice([3, 250, 250])):
            offset += rng.choice([0] * 30 + [1, 63, 70_000, 2**41])
            clock_seconds += rng.choice(_GAPS)
            for _ in range(rng.choice([1] * 80 + [140])):
                offset = offset + 1
                sequence_no = _next_message(rng, sequence_no)
                yield partition, offset, clock_seconds - rng.choice(
                    [0] * 16 + [10, 20, 35, 910]
                ), sequence_no


def _next_message(rng: Random, sequence_no: int) -> int:
    if rng.random() < 0.8:
        return sequence_no + 1 if sequence_no < LONG_MAX else LONG_MIN
    return rng.choice(
        [1, 1, 1, 1, 0, -3, sequence_no, sequence_no, 9_999, LONG_MAX - 1, LONG_MIN]
    )


def _generate_subscriptions(rng: Random) -> list:
    reset_policies = ["largest", "largest", "smallest", "LARGEST"]
    return [
        (
            group,
            topic,
            rng.choice(reset_policies),
            time_at(rng.randrange(-3200, 1500, 5)),
        )
        for group in _GROUPS
        for topic in [*rng.sample(_TOPICS, 3), "unwritten"]
    ]


def _sample_nearby_offset(rng: Random, records: list) -> tuple:
    topic, partition, offset, *_ = rng.choice(records)
    group = rng.choice(["report-live", "audit", "unsubscribed"])
    return (
        group,
        topic,
        partition + (rng.random() < 0.05),
        offset + rng.choice([0, 0, 0, 1, -1, -70_000, 2**50]),
    )


def _generate_commits(rng: Random, records: list) -> list:
    timestamps = [row[3] for row in rng.sample(records, 25)] + [time_at(-9000)]
    return [
        (*_sample_nearby_offset(rng, records), rng.choice(timestamps))
        for _ in range(150)
    ]


def _generate_fetches(rng: Random, records: list) -> list:
    start_positions = [_sample_nearby_offset(rng, records) for _ in range(200)]
    lengths = [-2, 0, 1, 1, 3, 20, 64, 200, 2**42, 2**45]
    timestamps = [
        time_at(base + step * 2.5)
        for base in (0, 82.5, 164.999999, 400.0007)
        for step in range(10)
    ]
    return [
        (fetch_id, *start, start[-1] + rng.choice(lengths), rng.choice(timestamps))
        for fetch_id, start in enumerate(start_positions)
    ]


def _generate_plans(rng: Random) -> list:
    end_values = [LONG_MIN, 0, 1, 2, 9, 9, 600]
    pool_sizes = [None, -1, 0, 1, 3, 2**40]
    stop_values = [None, -1, 0, 1, 7, 8, 300]
    return [
        (
            plan_id,
            rng.choice(_TOPICS),
            rng.choice(end_values),
            rng.choice(pool_sizes),
            rng.choice(stop_values),
        )
        for plan_id in [*range(-2, 40), LONG_MAX]
    ]


def _generate_bench_runs(rng: Random) -> list:
    setting_choices = [[None, "small"], [1, 4], [0, 100], [True, False], [None, 10_000]]
    return [
        (bench_id, time_at(-86_400 * 2 * bench_id), *map(rng.choice, setting_choices))
        for bench_id in range(1, 22)
    ]


def _generate_console_lines(rng: Random) -> list:
    corrupt_lines = [
        None,
        "WARN made-up log line",
        "*" * 76,
        "*" * 75,
        "Processing time: 12x",
        "Expected time: ١٢",
    ]
    corrupt_lines += [
        "Message example: ",
        "Processed messages: 1234567890123",
        "Processing time: 5\n",
        "Recovered json: x",
    ]
    rows = []
    for bench_id in range(20):
        report_lines = []
        for _ in range(rng.randint(0, 12)):
            report_lines += [
                "*" * 75,
                f"Processing time: {rng.choice([0, 10_000, 10_001, 25_000]) * (bench_id != 3):03}",
                f"Expected time: {10_000 * (bench_id != 4)}",
                f"Processed messages: {rng.randint(0, 10**6)}",
                'Message example:  {"uid":"é"}',
                "Recovered json: two\nlines",
            ]
        line_ending = rng.choice(["", " ", "\r", " \r "])
        for line_no, text in enumerate(report_lines, start=65_500):
            if rng.random() < 0.98:
                rows.append(
                    (
                        bench_id,
                        line_no,
                        (
                            text + line_ending
                            if rng.random() < 0.95
                            else rng.choice(corrupt_lines)
                        ),
                    )
                )
    return rows


def _generate_events(rng: Random) -> list:
    props = [
        None,
        " ",
        "{}",
        '{"k": 7}',
        '{"k": null}',
        '{"K": 7}',
        '{"k": 1.5}',
        '{"k": "x"}',
        "[1]",
        '{"k":',
    ]
    timestamps = [
        None,
        time_at(0),
        time_at(9.999999),
        time_at(10),
        time_at(10.0015),
        time_at(35),
    ]
    return [
        (rng.randrange(9), *map(rng.choice, (timestamps, [None, 1, 2, 3], props)))
        for _ in range(120)
    ]
