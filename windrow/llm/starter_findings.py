"""Synthetic labelled findings for bootstrapping a secret scanner until a team has its own triaged findings.

Every value is generated from a hash of the row number. None is a real credential.
"""

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.secret_candidates import DICTIONARY

_HEX = "0123456789abcdef"
_CAPITALS = string.ascii_uppercase
_BASE32 = _CAPITALS + "234567"
_BASE62 = string.ascii_letters + string.digits

_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "DB_PASSWORD",
    "secret",
    "client_secret",
    "token",
    "access_token",
    "authToken",
    "api_key",
    "apiKey",
    "SECRET_KEY",
    "credentials",
)
_SECRET_PHRASES = (
    "Authorization: Bearer ",
    "the password is ",
    "use the token ",
    "postgres://admin:",
    "--api-key ",
)
_HARMLESS_NAMES = (
    "commit",
    "revision",
    "sha256",
    "md5",
    "checksum",
    "ETag",
    "integrity",
    "request_id",
    "uuid",
    "order",
    "build",
    "name",
    "class",
    "href",
    "data",
)
_ASSIGNMENTS = ("=", " = ", ": ", '="', ' = "', " = '", '": "')
_PLACEHOLDERS = (
    "your_api_key_here",
    "YOUR-TOKEN-HERE",
    "changeme",
    "password",
    "required",
    "undefined",
    "string",
    "REDACTED",
    "[REDACTED]",
    "xxxxxxxxxxxxxxxxxxxx",
    "********",
    "0000000000000000",
    "insert-secret-here",
)
_KEY_BLOCK = "-----BEGIN %1$s-----\n%2$s\n-----END %1$s-----"
_REFERENCES = ("${%s}", "<%s>", "{{%s}}", "settings.%s", "%s()", "$%s")
_NUMBER_GROUPS = ("2024", "0815", "4711", "12", "07")
_LIVE_PATHS = (
    "",
    "",
    "",
    "web",
    "forum",
    "src/main.py",
    "lib/client.js",
    ".env",
    "config/settings.yaml",
    "deploy.ini",
)
_EXAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "README.md",
    "spec/fixtures/user.json",
)
_GENERATED_PATHS = ("yarn.lock", "go.sum", "dist/app.min.js", "logo.svg")


class _RowSampler:
    """Draws independent pseudo-random samples that depend only on the row's ``id`` and the seed."""

    def __init__(self, seed: int):
        self._streams = count(seed << 16)

    def number(self, low: int, high: int) -> Column:
        return F.expr(
            f"int({low} + pmod(xxhash64(id, {next(self._streams)}), {high - low + 1}))"
        )

    def run(
        self,
        options: Sequence[str],
        min_count: int = 1,
        max_count: int | None = None,
        separator: str = "",
    ) -> Column:
        """Sample ``min_count`` to ``max_count`` options with replacement and join them with ``separator``."""
        choices = F.split(F.lit("\t".join(options)), "\t")
        stream = F.lit(next(self._streams))
        positions = F.sequence(F.lit(1), self.number(min_count, max_count or min_count))
        samples = F.transform(
            positions,
            lambda position: choices[
                F.pmod(F.hash("id", stream, position), len(options))
            ],
        )
        return F.array_join(samples, separator)

    def either(self, *options: Column) -> Column:
        return F.elt(self.number(1, len(options)), *options)


def generate_synthetic_findings(
    spark: SparkSession, rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``rows`` findings of (``value``, ``before``, ``after``, ``path``, ``label``); label 1 is a secret.

    Positives are provider-format keys in any context, and random strings or passwords after a secret-like name.
    Negatives are digests, IDs, numbers, identifiers, long words, placeholders, and dummy values in tests and docs.
    """
    sampler = _RowSampler(seed)
    # Each scenario is (label, value, preceding context, following context, path).
    scenarios = [
        (1, "issued", "prose", "rest", "any_path"),
        (1, "issued", "prose", "rest", "live_path"),
        (1, "issued", "any_name", "rest", "any_path"),
        (1, "random", "secret_name", "rest", "live_path"),
        (1, "random", "secret_name", "rest", "any_path"),
        (1, "random", "secret_phrase", "rest", "live_path"),
        (1, "weak_password", "secret_name", "rest", "live_path"),
        (0, "weak_password", "secret_name", "rest", "example_path"),
        (0, "random", "secret_name", "disclaimer", "example_path"),
        (0, "placeholder", "secret_name", "rest", "any_path"),
        (0, "identifier", "any_name", "rest", "any_path"),
        (0, "identifier", "prose", "rest", "any_path"),
        (0, "random", "harmless_name", "rest", "any_path"),
        (0, "random", "prose", "rest", "any_path"),
        (0, "number", "prose", "rest", "any_path"),
        (0, "long_word", "prose", "rest", "any_path"),
    ]
    output_columns = ("value", "before", "after", "path")
    choices = [
        F.struct(
            *(
                F.col(source).alias(name)
                for source, name in zip(source_columns, output_columns)
            ),
            F.lit(label).alias("label"),
        )
        for label, *source_columns in scenarios
    ]
    samples = spark.range(rows, numPartitions=2).withColumns(
        _generate_values(sampler) | _generate_contexts(sampler)
    )
    return samples.select(
        F.inline(F.slice(F.array(*choices), sampler.number(1, len(choices)), 1))
    )


def _generate_values(sampler: _RowSampler) -> dict[str, Column]:
    def sample_words(separator: str) -> Column:
        return sampler.run(DICTIONARY, 3, 5, separator)

    prefixes = (
        "",
        "b",
        "ch",
        "g",
        "l",
        "m",
        "n",
        "pf",
        "qu",
        "r",
        "sch",
        "st",
        "t",
        "th",
        "v",
        "z",
    )
    syllables = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ("a", "au", "e", "ei", "er", "ich", "on", "ung", "")
    ]
    long_word = sampler.run(syllables, 5, 10)
    token_body = sampler.run(_BASE62, 36)
    identifier = sampler.either(
        sample_words("_"),
        F.upper(sample_words("_")),
        sample_words("-"),
        F.replace(F.initcap(sample_words(" ")), F.lit(" ")),
    )
    return {
        "issued": sampler.either(
            F.format_string("AKIA%s", sampler.run(_BASE32, 16)),
            F.format_string(
                "ASIA%s",
                sampler.either(
                    sampler.run(_CAPITALS + string.digits, 16),
                    sampler.run(_CAPITALS, 16),
                ),
            ),
            F.concat(
                sampler.run(
                    ("ghp_", "gho_", "glpat-", "sk_live_", "sk-", "AIza", "xoxb-1024-")
                ),
                token_body,
            ),
            sampler.either(
                F.format_string(
                    "eyJ%s.eyJ%s.%s",
                    token_body,
                    sampler.run(_BASE62, 30, 90),
                    F.reverse(token_body),
                ),
                F.format_string(
                    _KEY_BLOCK, F.lit("PRIVATE KEY"), F.repeat(token_body, 8)
                ),
            ),
        ),
        "random": sampler.either(
            sampler.run(_HEX, 12, 40),
            sampler.run(_HEX, 32, 64),
            sampler.run(_BASE62, 12, 48),
            F.concat(sampler.run(_BASE62 + "+/", 22, 86), F.lit("==")),
            F.concat_ws("-", *(sampler.run(_HEX, size) for size in (8, 4, 4, 4, 12))),
        ),
        "weak_password": F.concat(
            F.initcap(sampler.run(syllables, 2, 4)),
            sampler.run(string.digits, 2, 4),
            sampler.run(("", "", "!", "#", "@")),
        ),
        "placeholder": sampler.either(
            sampler.run(_PLACEHOLDERS),
            F.printf(sampler.run(_REFERENCES), sampler.run(DICTIONARY, 2, 3, "_")),
        ),
        "identifier": sampler.either(identifier, identifier, sample_words("/")),
        "number": sampler.either(
            sampler.run(string.digits, 16, 20), sampler.run(_NUMBER_GROUPS, 5, 6, "-")
        ),
        "long_word": sampler.either(
            long_word, F.initcap(long_word), F.upper(long_word)
        ),
    }


def _generate_contexts(sampler: _RowSampler) -> dict[str, Column]:
    def sample_prose() -> Column:
        return sampler.either(
            F.lit(""),
            F.concat(
                sampler.run(DICTIONARY, 1, 6, " "), sampler.run((" ", " ", ", ", ". "))
            ),
        )

    def sample_assignment(names: Sequence[str]) -> Column:
        return F.concat(sample_prose(), sampler.run(names), sampler.run(_ASSIGNMENTS))

    return {
        "prose": sample_prose(),
        "secret_name": sample_assignment(_SECRET_NAMES),
        "secret_phrase": sampler.run(_SECRET_PHRASES),
        "harmless_name": sample_assignment(_HARMLESS_NAMES),
        "any_name": sample_assignment(_SECRET_NAMES + _HARMLESS_NAMES),
        "rest": F.concat(F.lit(" "), sample_prose()),
        "disclaimer": sampler.run(
            ('" # example only', " (dummy value)", '", // fake', " is a sample")
        ),
        "live_path": sampler.run(_LIVE_PATHS),
        "example_path": sampler.run(_EXAMPLE_PATHS),
        "any_path": sampler.run(_LIVE_PATHS + _EXAMPLE_PATHS + _GENERATED_PATHS),
    }
