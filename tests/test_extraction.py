"""Tests for canonical corpus extraction and input data reports. All posts are synthetic."""

import pytest

from postlens.plans import extraction, inspection
from postlens.plans.extraction import ExtractionReport, PeriodReport
from postlens.sources.csv_files import read_canonical, read_csv
from tests.support import (
    make_dump_text,
    make_post_line,
    rows,
    snapshot_files,
    write_files,
)


def read_corpus_texts(spark, corpus_path) -> list:
    return [
        text
        for (text,) in rows(
            read_canonical(spark, str(corpus_path)).select("tweet_text")
        )
    ]


def test_flagged_extraction_counts_filters_and_overwrites(spark, tmp_path):
    dump = make_dump_text(
        {
            "tweet_text": ' a "q",\r\nb\\ ',
            "follower_count": " 7",
            "following_count": "12.0",
        },
        {"tweet_text": "x", "tweet_language": "TR"},
        {"tweet_text": "x", "is_retweet": "False"},
        {"tweet_text": "x", "tweet_time": "2020-02-01"},
    )
    dumps = write_files(tmp_path / "dumps", {"a.csv": dump})
    target = str(tmp_path / "corpus")
    for _ in range(2):
        assert extraction.extract_flagged_posts(
            spark, dumps, target
        ) == ExtractionReport(4, 1)
    assert rows(read_canonical(spark, target)) == [
        (None, 7, None, None, 'a "q",\r\nb\\', "2020-01-05 10:00")
    ]
    assert extraction.extract_flagged_posts(
        spark, dumps, target, "en"
    ) == ExtractionReport(4, 0)
    assert read_corpus_texts(spark, target) == []


def test_extraction_refuses_to_overwrite_input(spark, tmp_path):
    dumps = write_files(tmp_path, {"a.csv": make_dump_text({})})
    with pytest.raises(ValueError, match="would overwrite"):
        extraction.extract_flagged_posts(spark, f"{dumps}/*.csv", f"file:{dumps}/")
    assert (tmp_path / "a.csv").exists()


def test_verified_extraction_accepts_missing_optional_fields(spark, tmp_path):
    lines = (
        make_post_line("a")
        + make_post_line("b", verified=False)
        + make_post_line("c", verified=None)
        + "{}\n"
    )
    source = write_files(tmp_path / "json", {"a.json": lines})
    target = tmp_path / "corpus"
    assert extraction.extract_verified_posts(
        spark, source, str(target)
    ) == ExtractionReport(4, 1)
    assert read_corpus_texts(spark, target) == ["a"]


def test_reduced_and_raw_archives_produce_same_corpus(spark, tmp_path):
    lines = [
        make_post_line("short", extended_tweet={"full_text": "full"}),
        make_post_line("short", extended_tweet={"full_text": ""}),
        make_post_line("short", extended_tweet={}),
        make_post_line("repost", retweeted_status={}),
    ]
    archive = write_files(tmp_path / "archive", {"02/06/a.json.bz2": "".join(lines)})
    report = extraction.archive_to_verified_posts(
        spark, archive, str(tmp_path / "shrunk"), str(tmp_path / "indirect")
    )
    extraction.extract_verified_posts(spark, archive, str(tmp_path / "direct"))
    assert report == ExtractionReport(3, 3)
    assert read_corpus_texts(spark, tmp_path / "indirect") == [None, "full", "short"]
    assert read_corpus_texts(spark, tmp_path / "direct") == [None, "full", "short"]


def test_backfill_partitions_late_arriving_posts_by_event_month(spark, tmp_path):
    december = {"tweet_time": "2019-12-31"}
    both_months = {"tweet_time": "2019-12 2020-01"}
    posts = [
        {"tweet_text": "a"},
        december | {"tweet_text": "b"},
        both_months | {"tweet_text": "c"},
    ]
    dumps = write_files(
        tmp_path / "dumps", {"posts_2020_01.csv": make_dump_text(*posts)}
    )
    target = tmp_path / "months"
    records_df = read_csv(spark, dumps, "source_file")
    periods = extraction.months_between("2019-12", "2020-02")
    assert extraction.backfill_flagged_corpus(records_df, str(target), periods) == [
        PeriodReport("2019-12", 2, 2),
        PeriodReport("2020-01", 2, 0),
        PeriodReport("2020-02", 0, 0),
    ]
    assert [read_corpus_texts(spark, target / f"period={p}") for p in periods] == [
        ["b", "c"],
        ["a", "c"],
        [],
    ]

    december_snapshot = snapshot_files(target / "period=2019-12")
    extraction.backfill_flagged_corpus(
        records_df, str(target), ["2020-01"], language="en"
    )
    assert read_corpus_texts(spark, target / "period=2020-01") == []
    assert snapshot_files(target / "period=2019-12") == december_snapshot


def test_every_record_is_either_valid_or_quarantined(spark, tmp_path, awkward_data):
    records_df = spark.read.parquet(f"{awkward_data}/flagged_posts.parquet")
    valid_path = str(tmp_path / "valid")
    invalid_df = inspection.quarantine_records(
        records_df, valid_path, str(tmp_path / "quarantine")
    )
    assert 0 < invalid_df.count() < records_df.count()
    assert rows(
        spark.read.parquet(valid_path).union(invalid_df.drop("reasons"))
    ) == rows(records_df)


def test_account_reports(spark, tmp_path):
    accounts_csv = 'userid,account_creation_date\n1,2019-03-07\n1,2019-03-09\n2,\n3,""\n4,2009-01-01\n'
    dates = ("x", None, "x")
    posts_csv = make_dump_text(
        *[{"userid": "1", "account_creation_date": date} for date in dates]
    )
    write_files(tmp_path, {"accounts.csv": accounts_csv, "dumps/a.csv": posts_csv})

    report = inspection.account_creation_report(spark, f"{tmp_path}/accounts.csv")
    assert report.schema == "struct<userid:string,account_creation_date:string>"
    assert report.n_rows == 5
    assert report.months.collect() == [
        ("2009-01", 1, 1),
        ("2019-03", 2, 2),
        ("null", 2, 3),
    ]
    dataset_report = inspection.examine_dataset(
        spark, f"{tmp_path}/accounts.csv", f"{tmp_path}/dumps"
    )
    assert (
        rows(dataset_report.counts) == [(5, 2)]
        and "hashtags:string" in dataset_report.posts_schema
    )
