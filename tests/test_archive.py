"""Tests for reading, parsing and shrinking the hourly archive. All test data is synthetic."""

import random
import shutil

import pytest
from pyspark.sql.functions import spark_partition_id

from postlens.operators.messages import (
    discover_fields,
    select_message_summary,
    parse_messages,
)
from postlens.plans.inspection import describe_archive_slice, quarantine_archive_lines
from postlens.plans.shrinking import (
    read_shrunk_posts,
    refresh_shrunk_archive,
    shrink_archive,
)
from postlens.sources.archive import expand_hours, read_archive_lines
from tests.awkward_tables import MALFORMED_LINES
from tests.support import (
    make_post_line,
    rows,
    setting,
    snapshot_files,
    read_output_text,
    values,
    write_files,
)


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        [("02", "06", line) for line in lines], ["day", "hour", "line"]
    )


def test_parses_only_complete_json_objects(spark):
    valid_line = make_post_line(
        'a "b" }]', entities={"tags": [{"at": [1, 2]}]}, retweeted_status={}
    ).strip()
    truncated_lines = [valid_line[:end] for end in range(len(valid_line))]
    messages_df = parse_messages(
        make_lines_df(spark, [*truncated_lines, *MALFORMED_LINES, valid_line])
    )
    assert rows(messages_df.select("line")) == [(valid_line,)]


def test_field_type_mismatch_does_not_drop_message(spark):
    messages_df = parse_messages(make_lines_df(spark, ['{"id": "x", "lang": "tr"}']))
    assert rows(messages_df.select("id", "lang")) == [(None, "tr")]


def test_summary_ignores_fields_of_embedded_posts(spark):
    embedded = make_post_line("inner").strip()
    lines = [
        f'{{"quoted_status": {embedded}}}',
        f'{{"id": 7, "retweeted_status": {embedded}}}',
    ]
    assert rows(
        select_message_summary(parse_messages(make_lines_df(spark, lines)), "day")
    ) == [
        ("02", None, *[None] * 7, False),
        ("02", 7, *[None] * 7, True),
    ]


def test_discovers_fields_at_any_depth(spark):
    nested_json = '{"d":' * 30 + "true" + "}" * 30
    lines = [
        nested_json,
        '{"a.b": 1, "a": {"b": 2.5, "c": null}, "A": [{"x": 1}]}',
        '{"a": ""}',
    ]
    fields = rows(discover_fields(make_lines_df(spark, 2 * lines)))
    assert fields[:4] == [
        ("A", "array", 2, 1),
        ("a", "object", 2, 1),
        ("a", "string", 2, 1),
        ("a.b", "number", 2, 1),
    ]
    assert len(fields) == 34 and fields[-1] == (".".join("d" * 30), "boolean", 2, 1)


def test_extracts_day_and_hour_from_file_path(spark, tmp_path):
    ignored_files = dict.fromkeys(
        ["02/06/notes.txt", "02/b.json.bz2", "02/07/.keep"], "x"
    )
    files = ignored_files | {"02/06/a.json.bz2": "{}\n\n"}
    root = write_files(tmp_path / "11" / "12", files)
    assert rows(read_archive_lines(spark, root)) == [
        ("02", "06", "a.json.bz2", ""),
        ("02", "06", "a.json.bz2", "{}"),
    ]


def test_prunes_files_outside_requested_slice(spark, tmp_path):
    root = write_files(
        tmp_path, {"02/06/a.json.bz2": make_post_line("a") + "12\n" + '{"delete":{}}\n'}
    )
    # These files are deliberately truncated so that reading either one fails the job.
    truncated_bytes = (tmp_path / "02/06/a.json.bz2").read_bytes()[:40]
    for hour_dir in ("02/07", "03/06"):
        (tmp_path / hour_dir).mkdir(parents=True)
        (tmp_path / hour_dir / "a.json.bz2").write_bytes(truncated_bytes)
    assert rows(describe_archive_slice(spark, root, days=[2, "09"], hours=[6])) == [
        ("02", "06", 1, 2, 1),
        ("09", "06", 0, 0, 0),
    ]
    assert read_archive_lines(spark, root, expand_hours([9])).count() == 0
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_archive_lines(spark, root).count()


def test_skewed_hour_is_split_across_tasks(spark, tmp_path):
    rng = random.Random(0)
    large_content = "".join(rng.randbytes(100).hex() + "\n" for _ in range(100_000))
    small_files = {
        f"{day}/{hour}/a.json.bz2": "{}\n" for day, hour in expand_hours(range(2, 14))
    }
    lines_df = read_archive_lines(
        spark, write_files(tmp_path, small_files | {"01/00/a.json.bz2": large_content})
    )
    with setting(spark, "spark.sql.leafNodeDefaultParallelism", 8):
        partition_sizes = values(
            lines_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert (
        sum(partition_sizes) == 100_000 + len(small_files)
        and max(partition_sizes) < 50_000
    )


def test_rejects_invalid_arguments(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_archive_lines(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ValueError):
        expand_hours([32])
    with pytest.raises(ValueError, match="would overwrite"):
        shrink_archive(spark, str(tmp_path / "archive"), str(tmp_path))


def test_shrink_preserves_raw_lines_and_overwrites_only_matching_partitions(
    spark, tmp_path
):
    matching_line = make_post_line("ş", rare={"field": [1]}, retweeted_status=None)
    excluded_lines = (
        make_post_line("a", lang="TR")
        + make_post_line("a", retweeted_status={})
        + '{"lang":"tr"\n'
    )
    first_batch = {
        "02/06/a.json.bz2": matching_line + excluded_lines + matching_line,
        "02/07/a.json.bz2": make_post_line("old"),
    }
    target = tmp_path / "shrunk"
    shrink_archive(spark, write_files(tmp_path / "first", first_batch), str(target))
    assert read_output_text(target / "day=02/hour=06") == 2 * matching_line

    partition_snapshot = snapshot_files(target / "day=02/hour=06")
    second_batch = {"02/07/a.json.bz2": make_post_line("new")}
    shrink_archive(spark, write_files(tmp_path / "second", second_batch), str(target))
    assert read_output_text(target / "day=02/hour=07") == make_post_line("new")
    shrink_archive(spark, str(tmp_path / "second"), str(target), language="en")
    assert read_output_text(target / "day=02/hour=07") == ""
    assert snapshot_files(target / "day=02/hour=06") == partition_snapshot


def test_refresh_reprocesses_only_partitions_with_new_or_modified_files(
    spark, tmp_path
):
    archive = tmp_path / "archive"
    target = tmp_path / "shrunk"

    def refresh():
        manifest = str(tmp_path / "manifest")
        return rows(refresh_shrunk_archive(spark, str(archive), str(target), manifest))

    write_files(
        archive,
        {
            "02/06/a.json.bz2": make_post_line("a"),
            "02/07/a.json.bz2": make_post_line("b"),
        },
    )
    assert refresh() == [("02", "06", 0, 1, True), ("02", "07", 0, 1, True)]
    partition_snapshot = snapshot_files(target / "day=02/hour=06")

    write_files(
        archive, {"02/07/b.json.bz2": make_post_line("c"), "03/00/a.json.bz2": "{}\n"}
    )
    assert refresh() == [
        ("02", "06", 1, 1, False),
        ("02", "07", 1, 2, True),
        ("03", "00", 0, 0, True),
    ]
    assert snapshot_files(target / "day=02/hour=06") == partition_snapshot
    posts_df = read_shrunk_posts(spark, str(target))
    assert rows(posts_df.select("hour", "text")) == [
        ("06", "a"),
        ("07", "b"),
        ("07", "c"),
    ]

    target_snapshot = snapshot_files(target)
    assert [row[2:] for row in refresh()] == [
        (1, 1, False),
        (2, 2, False),
        (0, 0, False),
    ]
    assert snapshot_files(target) == target_snapshot

    write_files(archive, {"02/06/a.json.bz2": "{}\n"})
    assert refresh()[0] == ("02", "06", 1, 0, True)


def test_refresh_counts_stored_rows_and_rebuilds_missing_partitions(spark, tmp_path):
    files = {
        "02/06/a.json.bz2": make_post_line("a"),
        "02/07/a.json.bz2": make_post_line("b"),
    }
    archive = write_files(tmp_path / "archive", files)
    target = tmp_path / "shrunk"

    def refresh():
        report_df = refresh_shrunk_archive(
            spark, archive, str(target), f"{tmp_path}/manifest"
        )
        return [row[2:] for row in rows(report_df)]

    refresh()
    shutil.rmtree(target / "day=02/hour=07")
    assert refresh() == [(1, 1, False), (0, 1, True)]
    shutil.rmtree(target)
    with pytest.raises(FileNotFoundError):
        read_shrunk_posts(spark, str(target))
    assert refresh() == [(0, 1, True), (0, 1, True)]
    assert rows(read_shrunk_posts(spark, str(target)).select("text")) == [
        ("a",),
        ("b",),
    ]


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    content = (
        make_post_line("a")
        + make_post_line(None)
        + ' \n{"limit":{}}\n {"cut\n {"cut\n12\n'
    )
    root = write_files(tmp_path / "archive", {"02/06/a.json.bz2": content})
    quarantine_path = str(tmp_path / "quarantine")
    counts_df = quarantine_archive_lines(
        read_archive_lines(spark, root), quarantine_path
    )
    assert rows(counts_df) == [("02", "06", 1, 3, 1, 1, 1)]
    assert rows(spark.read.parquet(quarantine_path)) == [
        ("02", "06", "a.json.bz2", line) for line in (' {"cut', ' {"cut', "12")
    ]
