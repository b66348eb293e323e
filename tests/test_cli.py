"""End-to-end tests for typical CLI workflows. All posts are synthetic."""

import pytest

from postlens.cli import COMMANDS, main
from tests.support import (
    make_dump_text,
    make_post_line,
    rows,
    read_output_lines,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the input directory and returns stdout without spaces."""
    post_fields = {"created_at": "Thu Jan 02 06:01:15 +0000 2020"}
    records = [{"userid": "u", "tweet_text": f"kırmızı {n}"} for n in range(40)]
    files = {
        "dumps/posts_2020_01.csv": make_dump_text(*records),
        "archive/02/06/a.json.bz2": "".join(
            make_post_line(f"mavi {n}", **post_fields) for n in range(30)
        ),
        "new.txt": "kırmızı\nmavi\n",
    }
    root = write_files(tmp_path, files)

    def execute(command_line: str) -> str:
        main([arg.replace("@", root) for arg in command_line.split()])
        return capsys.readouterr().out.replace(" ", "")

    return execute


@pytest.mark.parametrize("name", [job.__name__.replace("_", "-") for job in COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: postlens {name}" in capsys.readouterr().out


def test_end_to_end_from_raw_files_to_scores(spark, tmp_path, run):
    assert "n_kept:40" in run(
        "extract-flagged-posts @/dumps @/flagged --period 2020-01"
    )
    run("shrink-archive @/archive @/shrunk")
    assert "n_kept:30" in run("extract-verified-posts @/shrunk @/verified")
    report = run(
        "train-detector @/flagged @/verified @/model @/roc.txt --limit 25 --uncased"
    )
    assert "n_used:50" in report
    run("score-posts @/model @/new.txt @/scores --file-format text")
    scores_df = spark.read.parquet(f"{tmp_path}/scores").select(
        "tweet_text", "prediction"
    )
    assert rows(scores_df) == [("kırmızı", 1), ("mavi", 0)]
    assert "|1|02|06|30|0|" in run("score-archive @/model @/archive @/archive-scores")
    run("follow-scores @/model @/archive @/streamed @/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/streamed").count() == 30
    assert "n_used:60" in run("raw-to-detector @/dumps @/archive @/all-in-one")


def test_builds_and_consolidates_text_corpus(tmp_path, run):
    output = run("archive-text-records @/archive @/records --days 2 3 --hours 6")
    assert "day='02',hour='06'" in output
    assert "n_verified:30" in run("verified-text-corpus @/records @/corpus")
    assert "n_lines:30" in run("consolidate-corpus @/corpus @/one-file --n-files 1")
    assert read_output_lines(tmp_path / "one-file") == sorted(
        f"mavi {n}" for n in range(30)
    )


def test_commands_print_reports(run):
    assert "|user.verified|boolean|30|1|" in run("infer-archive-schema @/archive")
    assert "|02|06|0|0|0|0|30|" in run("validate-archive @/archive @/broken")
    assert "|reasons|count|" in run("validate-dumps @/dumps @/valid @/faulty")
    assert "|40|1|" in run("examine-dataset @/dumps @/dumps")
    assert "n_posts=40,n_late=0" in run(
        "backfill-flagged-posts @/dumps @/months 2019-12 2020-01"
    )


def test_output_option_writes_large_report_in_full(spark, tmp_path, run):
    dates = "".join(f"{year}-01-01\n" for year in range(1500))
    write_files(tmp_path, {"accounts.csv": f"account_creation_date\n{dates}"})
    assert "n_rows:1500" in run(
        "account-creation-report @/accounts.csv --output @/months"
    )
    assert spark.read.parquet(f"{tmp_path}/months").count() == 1500


def test_trains_from_text_lines_with_lexicon_and_exports_model(spark, tmp_path, run):
    training_files = {
        "red.txt": 'kırmızı, "a"\r\n' * 30 + " \n\n",
        "blue.txt": "mavi\n" * 20,
    }
    write_files(tmp_path, training_files | {"short.txt": "KRMZ\nmv\n"})
    lexicon_df = spark.createDataFrame(
        [("krmz", "kırmızı"), ("mv", "mavi")], ["variant", "standard"]
    )
    lexicon_df.write.parquet(f"{tmp_path}/lexicon")
    report = run(
        "train-detector @/red.txt @/blue.txt @/model @/roc --lines --lexicon @/lexicon"
    )
    assert "n_pos:31\nn_neg:20" in report
    run("score-posts @/model @/short.txt @/scores --file-format text")
    scores_df = spark.read.parquet(f"{tmp_path}/scores").select(
        "tweet_text", "prediction"
    )
    assert rows(scores_df) == [("KRMZ", 1), ("mv", 0)]
    run("export-model @/model @/exports")
    assert rows(spark.read.parquet(f"{tmp_path}/exports/1/encoder/lexicon")) == rows(
        lexicon_df
    )


def test_streaming_commands(spark, tmp_path, run):
    run("follow-archive @/archive @/shrunk @/c1")
    run("follow-dumps @/dumps @/flagged @/c2")
    run("follow-verified-posts @/archive @/verified @/c3")
    run("follow-hourly-counts @/archive @/hours @/c4")
    run("follow-account-counts @/dumps @/accounts @/c5")
    assert "n_kept:30" in run("extract-verified-posts @/shrunk @/from-stream")
    assert "n_pos:40\nn_neg:30" in run(
        "train-detector @/flagged @/verified @/model @/roc.txt"
    )
    run("read-hourly-counts @/hours --output @/all-hours")
    run("read-account-counts @/accounts --output @/all-accounts")
    assert rows(spark.read.parquet(f"{tmp_path}/all-hours"))[0][:2] == (
        "2020-01-02 06:00",
        30,
    )
    (account,) = rows(spark.read.parquet(f"{tmp_path}/all-accounts"))
    assert account[:4] == ("u", None, 40, "posts_2020_01.csv")
