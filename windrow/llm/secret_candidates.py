"""Finding strings that might be credentials, and describing them by numbers. SQL functions alone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.batches import text_or_empty

# Common words of prose, code and placeholders. A string that they cover was written by a person.
DICTIONARY = tuple("""
    about access account action add admin after all and api app application array auth base before bucket buffer
    build cache call change check class client code config connection content context control count create current
    data database default delete demo description dev document dummy element email enter env environment error event
    example factory fake false field file filter find first for format from function get group handler header here
    home host image index info input insert instance interface item key last length line link list load local log
    login main manager master message method model module name network new none not null number object option order
    output page parse pass password path place placeholder private process project property provider public query
    read redacted remove replace report request required resource response result sample search secret secure server
    service session set setting source start state status store string system table template test text the this time
    token true type undefined update url user util value version view window with word write your
    """.split())

_SECRET_NAME = r"pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer"
_HARMLESS_NAME = r"commit|revision|sha\d*|md5|hash|checksum|digest|etag|integrity|u?uid|id|version|order|trace|build"
_EXAMPLE_WORD = r"example|sample|dummy|fake|placeholder|mock"
# Published prefixes and shapes of access keys, web tokens and private keys.
_ISSUED_FORMAT = (
    r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[oprsu]_\w{30}|github_pat_\w{30}|glpat-[\w-]{20}|xox[abprs]-\d|[rs]k_live_\w{16}"
    r"|sk-[\w-]{32}|AIza[\w-]{35}|eyJ[\w-]++\.[\w-]++\.|-----BEGIN )"
)

_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]++(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_ASSIGNED = (
    rf"""(?<=(?i:{_SECRET_NAME})["' ]{{0,3}}[:=])["' ]{{0,4}}+[^\s"'`,;&]{{6,}}+"""
)
_IN_URL = r"(?<=://[^\s/:@]{1,64}:)[^\s/@]{4,}+(?=@)"
_WEB_TOKEN = r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+"
_LONG_TOKEN = r"[\w+/-]{16,}+(?!\p{L})={0,2}+"
# Every candidate follows a character that is no part of a token, which rules out most places at once.
CANDIDATE = rf"(?<![\w+/\p{{L}}-])(?:(?<=[:=])(?:{_IN_URL}|{_ASSIGNED})|{_PRIVATE_KEY}|{_WEB_TOKEN}|{_LONG_TOKEN})"

_CONTEXT_CHARS = 48


def row_key(path: Column) -> Column:
    """Tells rows apart even where ``doc_id`` is null or repeated. Rows that agree in it are copies."""
    return F.struct("doc_id", F.xxhash64(path, text_or_empty()).alias("content"))


def find_candidates(documents: DataFrame, path: Column) -> DataFrame:
    """One row for every candidate in each whole ``text``: generous rules, for a classifier to narrow down.

    A candidate is a private key, a password in a URL, a value assigned to a name such as "token", or any run of 16
    token characters. It has its ``number`` in the text, ``start`` in characters from 0, ``value``, ``path``, the
    text ``before`` and ``after`` it on its line, and in ``lead`` the quotes and spaces that were matched with it.
    """
    text = F.col("text")
    pattern = F.lit(CANDIDATE)
    matches = F.col("matches")
    gaps = F.col("gaps")
    gap = F.col("part.gaps")
    match = F.col("part.matches")
    lead = F.regexp_extract(match, """^["' ]*""", 0)
    parts = F.arrays_zip(
        matches, gaps, F.slice(gaps, 2, F.size(matches)).alias("following")
    )
    reach = F.lit(_CONTEXT_CHARS)
    found = (
        documents.select(
            row_key(path).alias("row_key"),
            path.alias("path"),
            text_or_empty().alias("text"),
        )
        .withColumn("matches", F.regexp_extract_all(text, pattern, 0))
        .withColumn("gaps", F.when(F.size(matches) > 0, F.split(text, CANDIDATE)))
        # Unlike a plain explode, the outer one puts no filter before it that would search the text once more.
        .select("row_key", "path", F.posexplode_outer(parts).alias("number", "part"))
        .filter(match.isNotNull())
        .select(
            "row_key",
            "number",
            "path",
            lead.alias("lead"),
            F.substr(match, F.length(lead) + 1).alias("value"),
            F.substring_index(F.concat(F.right(gap, reach), lead), "\n", -1).alias(
                "before"
            ),
            F.substring_index(F.left("part.following", reach), "\n", 1).alias("after"),
            (F.length(gap) + F.length(match)).alias("advance"),
        )
    )
    so_far = Window.partitionBy("row_key").orderBy("number")
    start = F.sum("advance").over(so_far) - F.length("value")
    return found.distinct().withColumn("start", start).drop("advance")


def candidate_features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Numbers over ``value``, ``path``, ``before`` and ``after``, in which null counts as empty."""
    value = text_or_empty("value")
    path, before, after = (
        F.lower(text_or_empty(name)) for name in ("path", "before", "after")
    )
    size = F.greatest(F.length(value), F.lit(1))
    words = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )

    def rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    def word(pattern: str) -> str:
        return rf"(?<![a-z])(?:{pattern})(?![a-z])"

    features = {
        "length": size,
        "class_transitions": rate(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1 / size,
        "letter_digit_transitions": rate(r"[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "case_transitions": rate(r"[a-z](?=[A-Z])"),
        "vowel_transitions": rate(r"(?i)[aeiouy](?=[a-z&&[^aeiouy]])"),
        "repeat_transitions": rate(r"(.)(?=\1)"),
        "digit_share": rate(r"[0-9]"),
        "issued_format": value.rlike(_ISSUED_FORMAT),
        "is_expression": value.rlike(r"^[$<{%]|[(\[]|^[A-Za-z_]++\.[A-Za-z_.]++$"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(value), rf"{words}|[_./-]", "")) / size,
        "path_is_example": path.rlike(
            word(rf"(?:{_EXAMPLE_WORD}|test|spec|fixture|doc)s?|readme")
        ),
        "path_is_settings": path.rlike(
            word(r"env|conf|config|settings|credentials|ya?ml|ini|properties|pem")
        ),
        "path_is_generated": path.rlike(word(r"lock|sum|min|map|svg")),
        "named_secret": before.rlike(rf"(?:{_SECRET_NAME})(?: is)?\W*$|://[^\s/:@]+:$"),
        "assigned": before.rlike(r"""[:=]["' ]*$"""),
        "secret_word_near": F.concat_ws(" ", before, after).rlike(word(_SECRET_NAME)),
        "harmless_word_before": before.rlike(word(_HARMLESS_NAME) + r"\W*$"),
        "example_word_near": F.concat_ws(" ", before, F.lower(value), after).rlike(
            _EXAMPLE_WORD
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
