"""License detection by hashing normalized text, using only Spark SQL functions.

Texts that differ only in case, punctuation, layout, list numbering, copyright lines or equivalent spellings have
the same canonical form. Any other edit, such as an added "not", changes the digest and prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.batches import text_or_empty
from windrow.llm.known_licenses import known_digests, known_licenses
from windrow.plans.joins import Lookup

# Maps spelling variants to their canonical form. Applied to lowercase text with whitespace removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "+": "orlater",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
# Require a copyright symbol, year or placeholder, so a wrapped line starting with "copyright notice" does not match.
_COPYRIGHT_LINE = (
    r"(?:(?:portions )?copyright:?[ \t]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)[ \t]*+\d{4})[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved)?"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]+\S)"


def normalize_license_text(text: Column) -> Column:
    """Lowercase the text and strip copyright lines, list numbering, punctuation and whitespace except newlines."""
    stripped_text = F.regexp_replace(
        F.lower(text), rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    return F.regexp_replace(stripped_text, r"[^a-z\n&+\p{L}\p{N}]++|(?<!\d)\+", "")


def read_license_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a (``license``, ``text``) catalog from a directory with one file per license, such as the SPDX list.

    The license name is the file name without ``.txt``. A license with an appendix after its terms gets a second
    row that excludes the appendix.
    """
    files_df = spark.read.text(path, wholetext=True)
    # Spark returns a URI-encoded file name. Escape "+" so url_decode does not turn it into a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    terms = F.regexp_replace("value", r"(?s)(?<=END OF TERMS AND CONDITIONS).*", "")
    return files_df.select(
        F.regexp_replace(file_name, r"\.txt$", "").alias("license"),
        F.explode(F.array_distinct(F.array("value", terms))).alias("text"),
    )


def license_digests(catalog: DataFrame) -> DataFrame:
    """Return distinct (``digest``, ``license``) rows for a (``license``, ``text``) catalog, skipping empty texts."""
    full_text = F.replace(normalize_license_text(text_or_empty()), F.lit("\n"))
    normalized_df = (
        catalog.select("license", full_text.alias("entire"))
        .dropna()
        .filter(F.col("entire") != "")
    )
    return normalized_df.select(
        _digest(F.col("entire")).alias("digest"), "license"
    ).distinct()


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match (``doc_id``, ``text``) rows against a (``license``, ``text``) ``catalog``, by default the built-in one.

    Returns each document's full-text digest as ``canonical_sha256`` and the license matching the full text, if
    any, as ``whole_text_license``. An embedded notice is detected if it spans an entire paragraph or line;
    ``licenses`` is the sorted list of all matches. If several licenses share a text, all are listed and
    ``whole_text_license`` is the first by name.

    Null or empty texts match nothing, and long texts are not truncated. Rows are deduplicated by id and canonical
    text, null ids are treated like any other id, and empty input returns no rows. Other columns are ignored.
    Only digests are shuffled, never texts.
    """
    digest_lookup = Lookup(
        _built_in_digests(documents.sparkSession)
        if catalog is None
        else license_digests(catalog)
    )
    lines = F.col("lines")
    full_text = F.replace("lines", F.lit("\n"))
    paragraphs = F.transform(
        F.split(lines, "\n\n+"), lambda paragraph: F.replace(paragraph, F.lit("\n"))
    )
    spans = F.concat(
        F.split(lines, "\n"),
        F.when(lines.contains("\n\n"), paragraphs).otherwise(F.array()),
    )

    digests_df = (
        documents.select(
            "doc_id", normalize_license_text(text_or_empty()).alias("lines")
        )
        .select(
            "doc_id",
            F.transform(
                F.array_prepend(F.array_remove(spans, ""), full_text), _digest
            ).alias("digests"),
        )
        .withColumn("canonical_sha256", F.col("digests")[0])
        .select(
            "doc_id", "canonical_sha256", F.explode_outer("digests").alias("digest")
        )
    )
    is_full_text = F.col("digest") == F.col("canonical_sha256")
    return (
        digest_lookup.join(digests_df, ["digest"], "left")
        .filter(is_full_text | F.col("license").isNotNull())
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(F.when(is_full_text, F.col("license"))).alias("whole_text_license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )


def _built_in_digests(spark: SparkSession) -> DataFrame:
    return license_digests(known_licenses(spark)).union(known_digests(spark))


def _digest(unit: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        unit = F.replace(unit, F.lit(variant), F.lit(canonical))
    return F.sha2(unit, 256)
