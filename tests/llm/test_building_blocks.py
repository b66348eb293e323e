"""Tests for word tokenization, salted joins and connected components."""

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from postlens.llm import skew
from postlens.llm.components import connected_components
from postlens.llm.words import tokenize_normalized, tokenize_on_whitespace
from tests.llm.brute_force import smallest_relatives
from tests.support import sort_nulls_first, rows, setting


def decode_words(words) -> list[list[str]]:
    return [
        words.vocabulary.take(codes).to_pylist() for codes in words.by_text(words.codes)
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\naBÉç1,'’—\u00a0😀", max_size=12), min_size=1))
def test_tokenizers_match_regex_reference(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    filled = [text or "" for text in texts]
    assert decode_words(tokenize_on_whitespace(sliced)) == [
        regex.findall(r"[^ \t\n]+", t) for t in filled
    ]
    assert decode_words(tokenize_normalized(sliced)) == [
        regex.findall(r"\w+", t.lower()) for t in filled
    ]


def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    members_df = spark.range(9000).selectExpr("id", key_expr)
    groups_df = (
        members_df.dropna()
        .groupBy("key")
        .agg(F.min("id").alias("first"), skew.group_size())
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined_df = skew.skew_join(members_df, groups_df, "key", "id", "left")
        assert rows(joined_df) == rows(
            members_df.join(groups_df.drop("size"), "key", "left")
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("first"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 2500


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_filter_by_ids_with_and_without_broadcast(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_IDS", max_broadcast)
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "doc_id long")
    assert rows(skew.filter_by_ids(df, spark.range(2, 4), keep=True)) == [(2,), (2,)]
    assert rows(skew.filter_by_ids(df, spark.range(2, 4), keep=False)) == [
        (None,),
        (1,),
    ]


def test_components_handle_chains_stars_and_random_edges_across_partitions(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1400), 400)
    edges = [(n, n + 1) for n in range(-200, 200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2999)]
    edges += [
        (rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(600)
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (7, None), (9999, 9999)], "a long, b long"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        actual = rows(connected_components(edges_df))
    assert actual == sort_nulls_first(
        (a, b) for a, b in smallest_relatives(edges).items() if a > b
    )


def test_components_converge_with_one_edge_per_chunk(spark):
    edges_df = spark.createDataFrame([(9, 1), (9, 2), (9, 3), (8, 3)], "a long, b long")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        assert rows(connected_components(edges_df, chunk_bytes=1)) == [
            (n, 1) for n in (2, 3, 8, 9)
        ]


def test_components_handle_string_ids_and_empty_input(spark):
    edges_df = spark.createDataFrame(
        [("é", "z"), ("z", "😀"), ("b", "")], "a string, b string"
    )
    assert rows(connected_components(edges_df)) == [("b", ""), ("é", "z"), ("😀", "z")]
    assert rows(connected_components(edges_df.limit(0))) == []
