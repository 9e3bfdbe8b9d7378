"""Tests for the corpus jobs: parity with reference SQL, empty input and physical plans."""

import re

import pytest

from tests.comparison import assert_matches_sql
from windrow.llm import jobs
from windrow.llm.__main__ import main
from windrow.llm.sql import load_statement
from windrow.llm.text_statistics import STATISTICS
from windrow.sources.tables import read_table

# Reference SQL statement name -> (job, output columns that can be computed in SQL).
STATEMENTS = {
    "exact_copies": (jobs.exact_dedup, ["*"]),
    "page_records": (
        jobs.warc_archive,
        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
    ),
    "text_statistics": (jobs.line_quality, ["doc_id", *STATISTICS, "base_failed"]),
}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus", "empty_corpus"])
def test_job_matches_reference_sql(spark, request, tables, name):
    data_dir, (job, columns) = request.getfixturevalue(tables), STATEMENTS[name]
    assert_matches_sql(
        job(spark, data_dir).select(*columns), load_statement(name), data_dir
    )


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (jobs.license_scan, "Python|Pandas|Arrow"),
        (jobs.secret_scan, "Python|Pandas|Arrow"),
        (jobs.line_quality, "Exchange"),
        (jobs.bpe_round_trip, "Exchange"),
        (jobs.toxicity_scores, "Exchange"),
        (jobs.sequence_packing, "Join"),
        (jobs.simhash_dedup, "Cartesian|NestedLoop"),
    ],
)
def test_empty_corpus_returns_no_rows_and_plan_avoids_expensive_operators(
    spark, empty_corpus, job, absent
):
    result_df = job(spark, empty_corpus)
    assert not re.search(
        absent, result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert result_df.collect() == []


def test_cli_writes_job_result(spark, small_dir, folder):
    main(["line_quality", "--data", small_dir, "--result", f"{folder}/result"])
    assert (
        spark.read.parquet(f"{folder}/result").count()
        == read_table(spark, small_dir, "documents").count()
    )
