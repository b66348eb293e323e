"""Tests for query plan scalability: predicate pushdown, column pruning and minimal shuffles."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from postlens.operators import curation
from postlens.operators.messages import parse_messages
from postlens.operators.ordering import with_running_totals
from postlens.plans.inspection import examine_dataset
from postlens.queries import accounts, scoring, text
from postlens.queries import curation as curation_queries
from postlens.sources.archive import read_archive_lines
from postlens.sources.csv_files import read_csv
from postlens.sources.filesystem import FileSystem
from tests.support import make_dump_text, get_physical_plan, make_post_line, write_files


def assert_narrow_jvm_plan(plan: str) -> None:
    assert not re.search("Exchange|Python|MapInArrow|Join", plan)


@pytest.mark.parametrize(
    "query",
    [
        curation_queries.label_union,
        text.normalize_text,
        text.embed_normalized,
        scoring.score_posts,
    ],
    ids=lambda query: query.__name__,
)
def test_per_post_queries_avoid_shuffles_and_python_udfs(
    spark, small_data, monkeypatch, query
):
    # Tables too small to use every core are repartitioned first, so mock a large input size.
    monkeypatch.setattr(FileSystem, "measure", lambda *_: (1, 2**40))
    assert_narrow_jvm_plan(get_physical_plan(query(spark, small_data)))


def test_curation_from_files_parses_each_line_once(spark, tmp_path):
    root = write_files(
        tmp_path, {"02/06/a.json.bz2": make_post_line("a"), "a.csv": make_dump_text({})}
    )
    plan = get_physical_plan(
        curation.build_text_records(parse_messages(read_archive_lines(spark, root)))
    )
    assert plan.count("from_json(") == 1
    assert_narrow_jvm_plan(plan)
    corpus = curation.build_flagged_corpus(read_csv(spark, f"{root}/a.csv"))
    assert_narrow_jvm_plan(get_physical_plan(corpus))


def test_csv_scans_prune_columns_and_push_down_filters(spark, tmp_path):
    crlf_dump = make_dump_text({"tweet_text": "a"})
    dumps_dir = write_files(
        tmp_path, {"crlf.csv": crlf_dump, "lf.csv": crlf_dump.replace("\r\n", "\n")}
    )
    counts_plan = get_physical_plan(examine_dataset(spark, dumps_dir, dumps_dir).counts)
    assert set(re.findall("ReadSchema: struct<(.*)>", counts_plan)) == {
        "",
        "userid:string,account_creation_date:string",
    }
    corpus_plan = get_physical_plan(
        curation.build_flagged_lines(read_csv(spark, dumps_dir))
    )
    assert (
        corpus_plan.count("EqualTo(tweet_language,tr), EqualTo(is_retweet,false)") == 2
    )


def test_scoring_hashes_once_with_filter_pushdown_and_schema_pruning(spark, small_data):
    plan = get_physical_plan(scoring.score_authors(spark, small_data))
    assert plan.count("md5(") == 1
    assert "EqualTo(lang,tr)" in plan and "user:struct<id:bigint>" in plan


def test_counts_are_partially_aggregated_before_shuffle(spark, small_data):
    plan = get_physical_plan(accounts.posts_per_account(spark, small_data))
    assert (
        "partial_count" in plan
        and "struct<userid:string,account_creation_date:string>" in plan
    )


def test_running_totals_use_balanced_range_partitions(spark):
    df = spark.range(80_000).selectExpr("id", "id % 3 = 0 AS hot", "1 AS one")
    totals = with_running_totals(df, ["hot"], ["id"], ["one"], slices=8)
    partition_sizes = (
        totals.groupBy(spark_partition_id()).agg(count("one_running")).collect()
    )
    assert len(partition_sizes) == 8 and all(
        7000 < row[1] < 13_000 for row in partition_sizes
    )
    assert "hashpartitioning(_slice" not in get_physical_plan(totals)


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, small_data):
    assert "20, Partial" in get_physical_plan(
        scoring.top_scored_posts(spark, small_data)
    )
