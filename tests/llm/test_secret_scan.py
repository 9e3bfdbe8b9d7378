"""Tests for secret detection, redaction and false-positive filtering. All credentials are synthetic."""

import hashlib
import re

import pytest

from tests.builders import make_df, sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from windrow.llm.secret_scan import REDACTION, SecretScanner, train_scanner
from windrow.llm.stages import redact_secrets
from windrow.llm.starter_findings import generate_synthetic_findings
from windrow.sources.tables import read_table

HEX = hashlib.sha1(b"made up").hexdigest()
MIXED_CASE_TOKEN = "q7Lw0ZxT4nVb82KdRy5HfGp1sMc9EuJa63Xo"
KEY_KIND = "RSA PRIVATE KEY"
# Line template -> secret to substitute for its placeholder.
SECRETS = {
    "Grüße, nimm {} dafür.": "AKIA" + "Q3ZV7XW2KD5RT6NB",
    "log in with password={} today": HEX[:18],
    'token = "{}"': HEX,
    '"api_key": "{}",': MIXED_CASE_TOKEN,
    "export DB_PASSWORD={}": "Tarnfeld42!",
    "see {}.": f"ghp_{MIXED_CASE_TOKEN}",
    "mysql://root:{}@db.example.com": MIXED_CASE_TOKEN[:14],
    "my key\n{}\nbye": f"-----BEGIN {KEY_KIND}-----\n{MIXED_CASE_TOKEN}\n{MIXED_CASE_TOKEN[::-1]}\n-----END {KEY_KIND}-----",
}
FALSE_POSITIVES = [
    f"fixed in commit {HEX}",
    f"checksum: {HEX[:32]}",
    "request_id=123e4567-e89b-42d3-a456-426614174000",
    "api_key = your_api_key_here",
    "password: ${DATABASE_PASSWORD}",
    "class DefaultConnectionManagerFactory",
    "die DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "order 4000123412341234 was shipped",
]


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    return train_scanner(generate_synthetic_findings(spark))


def test_classifies_held_out_findings_accurately(spark, scanner):
    held_out = sorted_rows(
        scanner.score(generate_synthetic_findings(spark, rows=2000, seed=1)),
        "label",
        "is_secret",
    )
    assert sum(label == is_secret for label, is_secret in held_out) > 0.97 * len(
        held_out
    )


def test_reports_secret_spans_and_rejects_false_positives(spark, scanner):
    texts = [
        template.format(secret) for template, secret in SECRETS.items()
    ] + FALSE_POSITIVES
    findings = sorted_rows(
        scanner.findings(documents(spark, texts)),
        "doc_id",
        "start",
        "length",
        "is_secret",
    )
    assert [
        texts[doc_id][start : start + length]
        for doc_id, start, length, is_secret in findings
        if is_secret
    ] == list(SECRETS.values())
    assert {doc_id for doc_id, *_ in findings} == set(range(len(texts)))


def test_file_path_distinguishes_test_passwords_from_real_secrets(spark, scanner):
    rows = [
        (1, "password=Belaunch12", "tests/test_users.py"),
        (2, "password=Belaunch12", "deploy/.env"),
    ]
    findings_df = scanner.findings(
        make_df(spark, "doc_id long, text string, file string", rows), path="file"
    )
    assert sorted_rows(findings_df, "doc_id", "is_secret") == [(1, False), (2, True)]


def test_detects_all_corpus_secrets_without_false_positives(spark, scanner, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    secret_pattern = re.compile(r'AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+')
    expected = [
        (doc_id, match.start())
        for doc_id, text in sorted_rows(docs, "doc_id", "text")
        for match in secret_pattern.finditer(text)
    ]
    assert (
        sorted_rows(
            scanner.findings(docs, "source").filter("is_secret"), "doc_id", "start"
        )
        == expected
        != []
    )


def test_redaction_changes_only_secrets_in_edge_case_rows(spark, scanner):
    def make_rows(secret: str) -> list[tuple]:
        secret_text = f'{LONG_TEXT} token = "{secret}" in commit {HEX}\npwd={secret}'
        rows = [
            *enumerate([*EDGE_CASE_TEXTS, "z" * 100_000]),
            (None, f"secret: {secret}"),
            (0, secret_text),
            (0, secret_text),
        ]
        return [
            (doc_id, text, None, None, None if text is None else len(text))
            for doc_id, text in rows
        ]

    input_df, expected_df = (
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, make_rows(secret)), "path"
        )
        for secret in (HEX, REDACTION)
    )
    assert sorted_rows(redact_secrets(input_df, scanner)) == sorted_rows(expected_df)


def test_training_requires_both_classes(spark):
    schema = "value string, before string, after string, path string, label long"
    with pytest.raises(ValueError, match="both"):
        train_scanner(
            make_df(
                spark, schema, [(None, None, None, None, 1), ("x", "", "", "", None)]
            )
        )


def test_reloaded_scanner_returns_same_findings(spark, scanner, folder):
    scanner.save(spark, folder)
    docs = documents(
        spark,
        [template.format(secret) for template, secret in SECRETS.items()]
        + FALSE_POSITIVES,
    )
    assert sorted_rows(SecretScanner.load(spark, folder).findings(docs)) == sorted_rows(
        scanner.findings(docs)
    )
