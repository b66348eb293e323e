"""Tests for the jobs that write and merge text corpora. All test data is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from postlens.plans import corpora
from postlens.plans.corpora import CorpusReport, CoverageReport
from postlens.sources.text_folders import read_hour_folders
from tests.support import (
    make_dump_text,
    make_post_line,
    rows,
    snapshot_files,
    read_output_lines,
    write_files,
)


def test_flagged_corpus_commits_output_and_rejects_existing_path(spark, tmp_path):
    records = [{"tweet_text": text} for text in ("\t a\r\n\tb  c\n", " ", None)]
    dump = write_files(tmp_path / "dump", {"a.csv": make_dump_text(*records)})
    target = tmp_path / "lines"
    assert corpora.flagged_text_corpus(spark, dump, str(target)) == CorpusReport(2)
    assert (
        read_output_lines(target) == ["", "a b  c"] and (target / "_SUCCESS").exists()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        corpora.flagged_text_corpus(spark, dump, str(target))


def test_dumps_to_corpus_is_idempotent_and_excludes_padded_flags(spark, tmp_path):
    records = {"tweet_text": "a"}, {"tweet_text": "b", "is_retweet": "false\r"}
    dumps = write_files(tmp_path / "dumps", {"a.csv": make_dump_text(*records)})
    for _ in range(2):
        corpora.dumps_to_corpus(spark, dumps, f"{tmp_path}/parts", f"{tmp_path}/corpus")
    assert read_output_lines(tmp_path / "corpus") == ["a"]


def test_merges_only_part_files_from_committed_folders(spark, tmp_path):
    files = {
        "done/_SUCCESS": "",
        "done/part-00000": "a\r\n\na\n",
        "done/part-00001": "b\u2028c",
        "done/preview.txt": "stray\n",
        "done/.part-00002.tmp": "hidden\n",
        "done/_temporary/part-00003": "unfinished\n",
        "failed/._SUCCESS.crc": "",
        "failed/part-00000": "uncommitted\n",
    }
    root = write_files(tmp_path, files)
    target = tmp_path / "merged"
    # The second run must not read the first run's output, even though the glob matches it.
    for _ in range(2):
        assert corpora.consolidate_corpus(
            spark, f"{root}/*", str(target), 1
        ) == CorpusReport(4)
    assert read_output_lines(target) == ["", "a", "a", "b\u2028c"]
    assert len(list(target.glob("part-*"))) == 1


def test_merges_dumps_into_one_corpus(spark, tmp_path):
    files = {
        name: make_dump_text({"tweet_text": "a,\nb"}) for name in ("1.csv", "2.csv")
    }
    dumps = write_files(tmp_path / "dumps", files)
    target = tmp_path / "corpus"
    report = corpora.dumps_to_corpus(spark, dumps, f"{tmp_path}/parts", str(target))
    assert report == CorpusReport(2)
    assert read_output_lines(target) == ["a, b", "a, b"]


def test_commits_one_folder_per_input_hour(spark, tmp_path):
    incomplete_post = make_post_line(None, extended_tweet={"full_text": "only full"})
    files = {
        "02/06/a.json.bz2": make_post_line(" a,\nb ", verified=False) + incomplete_post,
        "02/07/a.json.bz2": make_post_line("x", lang="en"),
        "03/00/a.json.bz2": make_post_line("other day"),
    }
    archive = write_files(tmp_path / "archive", files)
    target = tmp_path / "records"
    assert corpora.archive_text_records(spark, archive, str(target)) == [
        ("02", "06"),
        ("02", "07"),
    ]
    assert {folder.name: read_output_lines(folder) for folder in target.iterdir()} == {
        "02_06": ["a, b,10,20,false"],
        "02_07": [],
    }
    assert all((folder / "_SUCCESS").exists() for folder in target.iterdir())
    with pytest.raises(FileExistsError):
        corpora.archive_text_records(spark, archive, str(target))


def test_resume_skips_committed_hours_and_rebuilds_the_rest(spark, tmp_path):
    files = {
        f"02/{hour}/a.json.bz2": make_post_line(hour)
        for hour in ("00", "01", "02", "04")
    }
    partial_output = {
        "02_00/_SUCCESS": "",
        "02_00/part-00000": "old,1,2,true\n",
        "02_01/_SUCCESS": "",
        "02_02/part-00007": "leftover\n",
        "02_03/part-00000": "leftover without a source\n",
    }
    archive = write_files(tmp_path / "archive", files)
    target = tmp_path / "records"
    write_files(target, partial_output)
    committed_snapshot = snapshot_files(target / "02_00") | snapshot_files(
        target / "02_01"
    )

    rebuilt_hours = corpora.resume_text_records(spark, archive, str(target))
    assert rebuilt_hours == [("02", "02"), ("02", "03"), ("02", "04")]
    assert {folder.name: read_output_lines(folder) for folder in target.iterdir()} == {
        "02_00": ["old,1,2,true"],
        "02_01": [],
        "02_02": ["02,10,20,true"],
        "02_03": [],
        "02_04": ["04,10,20,true"],
    }
    final_snapshot = snapshot_files(target)
    assert committed_snapshot.items() <= final_snapshot.items()
    assert corpora.resume_text_records(spark, archive, str(target)) == []
    assert snapshot_files(target) == final_snapshot


def test_failed_run_commits_nothing(spark, tmp_path):
    archive = write_files(
        tmp_path / "archive", {"02/06/a.json.bz2": make_post_line("a")}
    )
    # Add a truncated copy so that the job fails during the write.
    compressed_bytes = (tmp_path / "archive/02/06/a.json.bz2").read_bytes()
    (tmp_path / "archive/02/06/b.json.bz2").write_bytes(compressed_bytes[:40])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        corpora.archive_text_records(spark, archive, str(tmp_path / "records"))
    assert snapshot_files(tmp_path / "records") == {}


def test_batched_run_preserves_hours_committed_before_failure(spark, tmp_path):
    files = {f"02/{hour}/a.json.bz2": make_post_line(hour) for hour in ("05", "06")}
    archive = write_files(tmp_path / "archive", files)
    target = str(tmp_path / "records")
    # Truncate the later hour's file to force a failure, then restore it before resuming.
    corrupt_path = tmp_path / "archive/02/06/a.json.bz2"
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:40])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        corpora.resume_text_records(spark, archive, target, commit_bytes=1)
    write_files(tmp_path / "archive", files)
    assert corpora.resume_text_records(spark, archive, target) == [("02", "06")]
    expected = [("02", "05", "05,10,20,true"), ("02", "06", "06,10,20,true")]
    assert rows(read_hour_folders(spark, target)) == expected


def test_coverage_counts_empty_hours_and_only_complete_days(spark, tmp_path):
    hours = [f"{day:02d}_{hour:02d}" for day in (1, 2) for hour in range(24)]
    files = {f"{hour}/_SUCCESS": "" for hour in hours[:47]} | {
        f"{hours[0]}/part-00000": "a, b,1,2,true\r\n,1,2,true\nx,1,2,true,3,4,false\n\ncut,1\n",
        f"{hours[47]}/part-00000": "uncommitted,1,2,true\n",
    }
    records_dir = write_files(tmp_path / "records", files)
    target = tmp_path / "corpus"
    assert corpora.verified_text_corpus(
        spark, records_dir, str(target)
    ) == CoverageReport(2, 5, 47, 1)
    assert read_output_lines(target) == ["", "a, b"]


def test_pipeline_preserves_text_with_record_like_suffix(spark, tmp_path):
    lines = make_post_line("a,1,2,false") + make_post_line("b,1,2,true", verified=False)
    archive = write_files(tmp_path / "archive", {"02/06/a.json.bz2": lines})
    target = tmp_path / "corpus"
    report = corpora.archive_to_verified_corpus(
        spark, archive, f"{tmp_path}/records", str(target)
    )
    assert report == CoverageReport(1, 2, 1, 0) and read_output_lines(target) == [
        "a,1,2,false"
    ]
