"""Convert email and forum messages into chat conversations by matching quoted text.

Quoted passages are hashed and joined to their source messages, which identifies each message's parent without
relying on headers. Replies are grouped into conversations, and each turn contains only its author's original text.

Messages are parsed once and materialized. Threading reads only IDs and hashes; text is shuffled in the final join.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from windrow.llm.batches import Batches, drop_null_ids, map_batches, text_or_empty
from windrow.llm.linked_groups import linked_groups
from windrow.llm.quote_levels import parse_message
from windrow.plans.joins import join_large, join_lookup, join_salted
from windrow.plans.lineage import materialize_compressed
from windrow.plans.ordered import (
    RANGE_BLOCKS,
    max_before,
    with_row_index,
    with_running_aggregates,
    with_sort_position,
)
from windrow.sources.folders import prepare_output_folder, scratch_folder
from windrow.sources.tables import as_struct

_RESULT_COLUMNS = ["conversation_id", "turn", "parent_id", "quote_level"]
_TEMP_COLUMNS = ["_order", "_passages", "_version", "_latest"]
_PARTS_SCHEMA = (
    "text string, _passages array<struct<hash long, level int, weight long>>"
)
_MIN_SENT_ORDER = -(1 << 63)


def thread_messages(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Thread messages given their ``message_id``, ``text`` and an integer ``sent_order`` such as a timestamp.

    Returns each message with quotes and their attribution lines removed from ``text``, plus these columns:

    - ``parent_id``: the earlier message quoted at the shallowest level, preferring the one with the most quoted text.
      A passage found in several messages is attributed to the latest before the quote. Ties also go to the latest.
    - ``quote_level``: the parent's quote level, above 1 if the direct parent is missing. Both are null for a root.
    - ``conversation_id``: the root's ID, and ``turn``: the zero-based position, always greater than the parent's.

    If ``scope`` names a column, messages are linked only when they share its value. Null text is treated as empty,
    a null order sorts first, and IDs break ties. Only the latest row per ID is kept, and null IDs are dropped.
    Text is never truncated, and empty input returns no rows. Other columns are preserved unless their names
    conflict with an output column.
    """
    spark = messages.sparkSession
    output_dir = prepare_output_folder(spark, "quotations")
    versions = _parsed(
        drop_null_ids(messages, "message_id").drop(*_RESULT_COLUMNS, *_TEMP_COLUMNS),
        scope,
    )
    parsed = _get_latest_versions(
        materialize_compressed(versions, f"{output_dir}/messages")
    )
    with scratch_folder(spark, "quotations") as scratch_dir:
        sources = _sources(
            parsed.select("message_id", "_order", F.inline("_passages")), scratch_dir
        )
        parents = materialize_compressed(
            _find_parents(sources), f"{scratch_dir}/parents"
        )
        turns = materialize_compressed(
            _assign_turns(parsed.select("message_id", "_order"), parents, scratch_dir),
            f"{output_dir}/turns",
        )
    return join_large(turns, parsed.drop(*_TEMP_COLUMNS), ["message_id"])


def build_chat_transcripts(
    turns: DataFrame, role: str = "role", turns_per_part: int = 256
) -> DataFrame:
    """Aggregate turns into rows of ``conversation_id``, ``part`` and ``messages``, an array of (role, content).

    Conversations longer than ``turns_per_part`` are split into multiple parts to bound the row size.
    """
    message = F.struct(F.col(role).alias("role"), F.col("text").alias("content"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", message.alias("message")))
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    return turns.groupBy("conversation_id", part).agg(
        sorted_turns["message"].alias("messages")
    )


def _parsed(messages: DataFrame, scope: str | None) -> DataFrame:
    """Strip quotes from ``text`` and add ``_order``, ``_passages`` and a unique ``_version`` to each row."""
    parts_schema = as_struct(_PARTS_SCHEMA)
    parts_type = to_arrow_type(parts_schema)

    def parse_batches(batches: Batches) -> Batches:
        for batch in batches:
            parts = map(
                parse_message, batch["text"].to_pylist(), batch["_scope"].to_pylist()
            )
            unquoted_text, passages = pa.array(list(parts), parts_type).flatten()
            yield batch.drop_columns(["text", "_scope"]).append_column(
                "text", unquoted_text
            ).append_column("_passages", passages)

    normalized = messages.withColumns(
        {
            "text": F.make_valid_utf8(text_or_empty()),
            "_scope": F.make_valid_utf8(text_or_empty(scope) if scope else F.lit("")),
            "_order": F.coalesce(
                F.col("sent_order").cast("long"), F.lit(_MIN_SENT_ORDER)
            ),
        }
    )
    parsed = map_batches(
        normalized,
        parse_batches,
        StructType([*normalized.drop("text", "_scope").schema, *parts_schema]),
    )
    content_hash = F.xxhash64("text", "_passages")
    row_id = F.monotonically_increasing_id()
    return parsed.withColumn(
        "_version", F.struct(content_hash.alias("content"), row_id.alias("row"))
    )


def _get_latest_versions(parsed: DataFrame) -> DataFrame:
    """Return the latest row per ID. Only duplicate IDs are looked up, to avoid shuffling the other rows' text."""
    latest_version = F.max(F.struct("_order", "_version"))["_version"].alias("_latest")
    duplicate_ids = (
        parsed.groupBy("message_id")
        .agg(latest_version, F.count("*").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    joined = join_lookup(parsed, duplicate_ids, ["message_id"], "left")
    return joined.where(
        F.isnull("_latest") | (F.col("_latest.row") == F.col("_version.row"))
    )


def _sources(passages: DataFrame, scratch_dir: str) -> DataFrame:
    """Match each quoted passage to its ``source``: the order and ID of the latest prior message with it unquoted."""
    message_key = F.struct("_order", "message_id")
    is_unquoted = F.col("level") == 0
    unquoted = passages.where(is_unquoted)
    quoted = passages.where(~is_unquoted)
    source_key = F.struct(
        F.min("_order").alias("_order"), F.min("message_id").alias("message_id")
    )
    sources_by_hash = unquoted.groupBy("hash").agg(
        F.when(F.min("message_id") == F.max("message_id"), source_key).alias("source")
    )
    matched = materialize_compressed(
        join_salted(quoted, sources_by_hash, ["hash"]), f"{scratch_dir}/matched"
    )

    # For passages with multiple sources, find the latest in one ordered pass to avoid a many-to-many join.
    ambiguous_quotes = matched.where(F.isnull("source")).drop("source")
    candidate_sources = join_lookup(
        unquoted, ambiguous_quotes.select("hash").distinct(), ["hash"], "left_semi"
    )
    events = ambiguous_quotes.unionByName(candidate_sources).withColumn(
        "own_last", is_unquoted
    )
    events = with_sort_position(
        events, ["hash", "_order", "message_id", "own_last"], "place"
    )
    aggregates = {"source": max_before(F.when(is_unquoted, message_key))}
    resolved = with_running_aggregates(
        events, ["hash"], F.col("place"), aggregates, block_bits=RANGE_BLOCKS
    )
    return matched.unionByName(resolved.drop("own_last", "place")).where(
        ~is_unquoted & (F.col("source") < message_key)
    )


def _find_parents(sources: DataFrame) -> DataFrame:
    """Return the ``parent_id`` and ``quote_level`` of each message that quotes an earlier one."""
    # Both aggregations share one shuffle. Rows per message are bounded by the number of passages in its text.
    by_message = sources.drop("hash", "_order").repartition("message_id")
    source_weights = by_message.groupBy("message_id", "level", "source").agg(
        F.sum("weight").alias("weight")
    )
    best_match = F.max(F.struct((-F.col("level")).alias("height"), "weight", "source"))
    return source_weights.groupBy("message_id").agg(
        best_match["source"]["message_id"].alias("parent_id"),
        (-best_match["height"]).alias("quote_level"),
    )


def _assign_turns(
    message_keys: DataFrame, parents: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return each message's parent, quote level, conversation ID (the root of its reply tree) and turn index."""
    components = linked_groups(
        parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b"))
    )
    linked = join_large(message_keys, parents, ["message_id"], "left")
    linked = join_large(
        linked, components.toDF("message_id", "component"), ["message_id"], "left"
    )
    linked = materialize_compressed(
        linked.withColumn("component", F.coalesce("component", "message_id")),
        f"{scratch_dir}/linked",
    )
    roots = linked.where(F.isnull("parent_id")).select(
        "component", F.col("message_id").alias("conversation_id")
    )
    threads = join_salted(linked, roots, ["component"]).drop("component")
    turns = with_row_index(
        threads, ["conversation_id"], ["_order", "message_id"], "turn"
    )
    return turns.select("message_id", *_RESULT_COLUMNS)
