"""Tests that streaming results match batch results regardless of arrival order, restarts and failures."""

import os
import random
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from postlens.ml import store
from postlens.ml.detector import Detector
from postlens.ml.encoders import NormalizingEncoder
from postlens.ml.encodings import Classifier
from postlens.operators.normalization import MAX_INLINE_ENTRIES, Normalizer
from postlens.operators.suspects import select_scorable_posts
from postlens.queries import streams
from postlens.sources.archive import read_hourly_json, stream_archive_lines
from postlens.sources.csv_files import read_canonical, stream_dumps
from postlens.sources.filesystem import LISTING_TASKS_SETTING
from postlens.sources.tables import read_table, stream_table
from postlens.streaming import corpora, counts
from tests.support import (
    assert_matches_sql,
    make_dump_text,
    make_post_line,
    rows,
    snapshot_files,
    write_files,
)

STREAMS = {
    streams.stream_verified_posts: ("archive_posts", streams.VERIFIED_CORPUS_SQL),
    streams.stream_score_posts: ("archive_posts", streams.POST_SCORES_SQL),
    streams.stream_hourly_counts: ("archive_posts", streams.HOURLY_COUNTS_SQL),
    streams.stream_posts_per_account: ("flagged_posts", streams.ACCOUNT_TOTALS_SQL),
}


def delete_checkpoint_commit(checkpoint, batch_id: int) -> None:
    """Delete a commit log entry to simulate a crash between writing a batch and committing it."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (checkpoint / "commits" / name).unlink()


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_handles_out_of_order_data_restarts_and_batch_replay(
    spark, tmp_path, awkward_data, query
):
    name, sql = STREAMS[query]
    table = pq.read_table(f"{awkward_data}/{name}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
    source_dir = tmp_path / "data" / f"{name}.parquet"
    stream_dir = tmp_path / "stream"
    source_dir.mkdir(parents=True)
    shutil.copy(f"{awkward_data}/saved_models.parquet", source_dir.parent)

    for batch_id in range(3):
        pq.write_table(
            table.take(shuffled_indices[batch_id::3]),
            source_dir / f"{batch_id}.parquet",
        )
        result_df = query(spark, str(source_dir.parent), str(stream_dir))
        if batch_id == 1:
            delete_checkpoint_commit(stream_dir / "checkpoint", batch_id)
    assert_matches_sql(result_df, sql, awkward_data)


def test_late_archive_file_is_written_to_its_hour_partition(spark, tmp_path):
    archive = tmp_path / "archive"
    target = str(tmp_path / "shrunk")

    def process_available_files():
        lines = stream_archive_lines(spark, str(archive))
        corpora.stream_shrink_archive(
            lines, target, f"{tmp_path}/checkpoint"
        ).awaitTermination()

    # The second line is intentionally truncated.
    content = make_post_line("a") + '{"lang":"tr"\n'
    write_files(
        archive, {"02/06/a.json.bz2": content, "02/06/x.txt": make_post_line("x")}
    )
    process_available_files()
    write_files(
        archive,
        {
            "02/06/b.json.bz2": make_post_line("a"),
            "09/00/a.json.bz2": make_post_line("b"),
        },
    )
    os.utime(archive / "02/06/b.json.bz2", (1, 1))
    process_available_files()
    assert rows(read_hourly_json(spark, target)) == [
        ("02", "06", make_post_line("a").strip()),
        ("02", "06", make_post_line("a").strip()),
        ("09", "00", make_post_line("b").strip()),
    ]


def test_running_stream_processes_each_new_dump_once(spark, tmp_path):
    dumps_dir = tmp_path / "dumps"
    target = str(tmp_path / "corpus")
    dumps_dir.mkdir()
    files = stream_dumps(spark, str(dumps_dir))
    checkpoint = f"{tmp_path}/checkpoint"
    query = corpora.stream_flagged_posts(files, target, checkpoint, every="1 second")
    try:
        for name in ("a.csv", "b.csv"):
            dump = make_dump_text(
                {"tweet_text": f'{name},\r\n"x"'}, {"is_retweet": "true"}
            )
            write_files(tmp_path, {name: dump})
            (tmp_path / name).rename(dumps_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    texts = rows(read_canonical(spark, target).select("tweet_text"))
    assert texts == [('a.csv,\r\n"x"',), ('b.csv,\r\n"x"',)]


def test_streamed_dump_is_parsed_using_its_own_header(spark, tmp_path):
    dump = make_dump_text(
        {"tweet_text": "a"}, {"tweet_text": "b", "is_retweet": "false\r"}
    )
    extra_column_dump = "".join(f"extra,{line}\r\n" for line in dump.split("\r\n")[:-1])
    dumps_dir = write_files(
        tmp_path / "dumps", {"[a] {1}.csv": extra_column_dump, "empty.csv": ""}
    )
    target = f"{tmp_path}/corpus"
    checkpoint = f"{tmp_path}/checkpoint"
    corpora.stream_flagged_posts(
        stream_dumps(spark, dumps_dir), target, checkpoint
    ).awaitTermination()
    assert rows(read_canonical(spark, target).select("tweet_text")) == [("a",)]


def test_small_dumps_do_not_create_one_task_per_file(spark, tmp_path):
    n_files = 40 + 4 * spark.sparkContext.defaultParallelism
    contents = {
        f"{n}.csv": make_dump_text({"tweet_text": f"{n}.csv"}) for n in range(n_files)
    }
    files = stream_dumps(spark.newSession(), write_files(tmp_path / "dumps", contents))
    target = f"{tmp_path}/corpus"
    checkpoint = f"{tmp_path}/checkpoint"
    query = corpora.stream_flagged_posts(files, target, checkpoint)
    query.awaitTermination()
    texts = rows(read_canonical(spark, target).select("tweet_text"))
    assert sorted(text for (text,) in texts) == sorted(contents)

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < n_files / 2


def test_stream_dumps_preserves_configured_listing_parallelism(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(LISTING_TASKS_SETTING, 77)
    stream_dumps(session, str(tmp_path))
    assert session.conf.get(LISTING_TASKS_SETTING) == "77"


@pytest.mark.parametrize("kind", ["many models", "large lexicon"])
def test_streaming_scores_match_batch_with_many_models_or_large_lexicon(
    spark, tmp_path, awkward_data, kind
):
    models_path = f"{tmp_path}/models"
    if kind == "many models":
        model_df = read_table(spark, awkward_data, "saved_models").filter(
            "model_id = 1"
        )
        model_ids_expr = f"explode(sequence(0L, {store.MODELS_PER_PAGE})) AS model_id"
        model_df.drop("model_id").selectExpr(model_ids_expr, "*").write.parquet(
            models_path
        )
    else:
        entry_exprs = "if(id = 0, 'düz', string(id)) AS variant", "'yassı' AS standard"
        normalizer = Normalizer(
            lexicon=spark.range(MAX_INLINE_ENTRIES + 1).selectExpr(*entry_exprs)
        )
        classifier = Classifier(0.0, tuple(n / 768 for n in range(768)))
        store.save_detector(
            spark, Detector(NormalizingEncoder(normalizer), classifier), models_path
        )

    table = pq.read_table(f"{awkward_data}/archive_posts.parquet")
    (source_dir := tmp_path / "archive_posts.parquet").mkdir()
    target = f"{tmp_path}/scores"
    checkpoint = f"{tmp_path}/checkpoint"
    for start in (0, 30):
        pq.write_table(table.slice(start, 30), source_dir / f"{start}.parquet")
        messages = stream_table(spark, str(tmp_path), "archive_posts")
        corpora.stream_scores(
            messages, models_path, target, checkpoint
        ).awaitTermination()
    posts = select_scorable_posts(read_table(spark, str(tmp_path), "archive_posts"))
    expected = rows(
        store.score_with_saved_models(posts, models_path).drop("tweet_text")
    )
    assert expected and rows(spark.read.parquet(target).drop("batch")) == expected


def test_backlog_is_committed_in_multiple_micro_batches(spark, tmp_path, awkward_data):
    records = read_table(spark, awkward_data, "flagged_posts")
    records.repartition(3).write.parquet(f"{tmp_path}/flagged_posts.parquet")
    backlog = stream_table(spark, str(tmp_path), "flagged_posts", batch_bytes=1)
    target = f"{tmp_path}/counts"
    checkpoint = tmp_path / "checkpoint"
    counts.stream_posts_per_account(backlog, target, str(checkpoint)).awaitTermination()
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == 3
    result_df = counts.account_counts_table(target).read(spark)
    assert_matches_sql(result_df, streams.ACCOUNT_TOTALS_SQL, awkward_data)


def test_updates_write_only_deltas_until_deltas_exceed_snapshot_size(spark, tmp_path):
    table = replace(counts.account_counts_table(str(tmp_path)), min_changes=1)

    def add_batch(batch_id: int, n_accounts: int) -> int:
        """Increment the post count of `n_accounts` accounts and return the number of rows written."""
        before = snapshot_files(tmp_path)
        key_exprs = (
            "string(nullif(id, 0)) AS userid",
            "string(null) AS account_creation_date",
        )
        value_exprs = (
            "1L AS n_posts",
            f"'{batch_id}' AS first_file",
            f"'{batch_id}' AS last_file",
        )
        table.add(
            spark.range(n_accounts).selectExpr(*key_exprs, *value_exprs), batch_id
        )
        new_files = [
            name
            for name in snapshot_files(tmp_path).keys() - before
            if name.endswith(".parquet")
        ]
        return sum(pq.read_metadata(name).num_rows for name in new_files)

    add_batch(0, 100_000)
    # Repeated batch IDs simulate replays of batches written but not committed before a crash.
    assert [add_batch(1, 100), add_batch(1, 100), add_batch(2, 200_000)] == [
        100,
        100,
        400_000,
    ]
    add_batch(2, 200_000)
    result_df = table.read(spark).groupBy("n_posts", "first_file", "last_file").count()
    assert rows(result_df) == [
        (1, "2", "2", 100_000),
        (2, "0", "2", 99_900),
        (3, "0", "2", 100),
    ]
