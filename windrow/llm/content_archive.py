"""A content-addressed web archive that deduplicates payloads by SHA-256 and stores headers verbatim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.warc import content_address
from windrow.plans.joins import join_large, join_lookup, join_salted
from windrow.plans.lineage import materialize_compressed
from windrow.sources import folders
from windrow.sources.tables import empty_table

_SCHEMAS = {
    "headers": "warc_header binary, http_header binary, inline boolean, address binary",
    "payloads": "address binary, payload binary",
}


class ContentArchive:
    """Stores WARC records as ``headers`` and ``payloads`` tables in a shared folder. Supports one writer at a time.

    Each :meth:`add` writes one segment, which becomes visible to readers only after it is validated and committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def add(self, records: DataFrame) -> None:
        """Append all headers, and any payloads that are not already in the archive.

        Only byte-identical payloads are deduplicated; a hash collision raises ``ValueError``.
        Null headers and payloads are treated as empty. Duplicate records are preserved, and empty input writes an
        empty segment. Extra columns are stored with the headers, except ``address``, which is overwritten.
        """
        filled_columns = {
            name: F.coalesce(name, F.lit(b""))
            for name in ("warc_header", "http_header", "payload")
        }
        records = records.withColumns(
            filled_columns | {"inline": F.coalesce("inline", F.lit(True))}
        )
        records = records.withColumn("address", content_address(F.col("payload")))
        segment_ids = folders.list_partition_numbers(self._spark, self._path, "segment")
        segment_path = f"{self._path}/segment={max(segment_ids, default=0) + 1}"
        records.drop("payload").write.parquet(
            f"{segment_path}/headers", compression="zstd"
        )

        new_payloads = records.select("address", "payload").distinct()
        stored_payloads = self.payloads()
        if self._segments():
            addresses = (
                self._table("headers", [segment_path]).select("address").distinct()
            )
            matched_payloads = join_lookup(
                stored_payloads, addresses, ["address"], "left_semi"
            )
            new_payloads = join_large(
                new_payloads, matched_payloads, ["address", "payload"], "left_anti"
            )

        address_counts = (
            materialize_compressed(new_payloads, f"{segment_path}/payloads")
            .unionByName(stored_payloads)
            .groupBy("address")
            .count()
        )
        if address_counts.filter(F.col("count") > 1).count():
            raise ValueError(
                "different payloads have the same address; nothing was added"
            )
        folders.make_marker(self._spark, f"{segment_path}/_COMMITTED")

    def records(self) -> DataFrame:
        """Reconstruct all records, resolving revisit records to the full payload they reference.

        A payload that is missing, or whose hash no longer matches its address, fails the job that reads it.
        """
        payload = F.col("payload")
        address_hex = F.lower(F.hex("address"))
        valid_payload = F.when(content_address(payload) == F.col("address"), payload)
        joined = join_salted(
            self.headers(),
            self.payloads().withColumn("payload", valid_payload),
            ["address"],
            "left",
        )
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), address_hex)
        )
        return joined.withColumn("payload", F.coalesce(payload, integrity_error)).drop(
            "address"
        )

    def headers(self) -> DataFrame:
        """Return the records with each payload replaced by its ``address``."""
        return self._table("headers", self._segments())

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``."""
        return self._table("payloads", self._segments())

    def _segments(self) -> list[str]:
        segment_ids = folders.list_partition_numbers(self._spark, self._path, "segment")
        paths = (f"{self._path}/segment={segment_id}" for segment_id in segment_ids)
        return [
            path for path in paths if folders.exists(self._spark, f"{path}/_COMMITTED")
        ]

    def _table(self, name: str, segments: list[str]) -> DataFrame:
        if not segments:
            return empty_table(self._spark, _SCHEMAS[name])
        return self._spark.read.parquet(
            *(f"{path}/{name}" for path in segments), mergeSchema=len(segments) > 1
        )
