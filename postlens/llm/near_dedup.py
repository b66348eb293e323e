"""Near-duplicate document detection using LSH banding of DartMinHash signatures.

Documents that share a band are candidates, and every link is verified on the full texts. Recall is
at least that of an all-pairs comparison within each bucket, without generating all those pairs:

1. Exact duplicates are collapsed into one text. Each text gets a surrogate key, so the cost does
   not depend on how many rows share an id.
2. Each text is verified against one bucket center, which resolves a cluster of near duplicates in
   linear time.
3. Texts in buckets that still span multiple groups go through an exact prefix filter (Xiao et al.,
   2008): two texts can only reach the threshold if they share one of their rarest shingles. This
   prunes texts that only share boilerplate or a common source.
4. The remaining cross-group pairs are generated in tiles of bounded size and verified.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
)

from postlens.llm import arrays
from postlens.llm.components import connected_components
from postlens.llm.darts import dart_signature, weights_to_strips
from postlens.llm.runtime import map_batches, sanitize_utf8
from postlens.llm.skew import filter_by_ids, group_size, skew_join
from postlens.llm.words import tokenize_normalized
from postlens.workspace import store

_TILE_SIDE = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    Similarity is the Jaccard index of word shingles, weighted by frequency. With the default
    bands, the false negative rate for a pair exactly at the threshold is 1 in 17,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes that share ``overlap`` items meet the threshold."""
        return (
            overlap
            >= self.threshold / (1 + self.threshold) * (size + other_size)
            - _ROUNDING_TOLERANCE
        )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its group) and a ``kept`` flag per row.

    Case, punctuation and whitespace are ignored. A text shorter than the shingle size forms one
    shingle. A text with no words matches only exact duplicates, and null text is treated as empty.
    Rows that share an id are treated as one document, linked through any of its texts. A row with
    a null id is never compared; it gets a null ``class_id`` and is kept. Other columns are ignored.
    """
    components = _find_duplicate_components(documents, similarity).toDF(
        "doc_id", "component"
    )
    ids = documents.select(col("doc_id").cast("long"))
    return ids.join(components, "doc_id", "left").select(
        "doc_id",
        coalesce("component", "doc_id").alias("class_id"),
        isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, with all their columns.

    Rows that share an id are deduplicated to one with the lexicographically smallest text.
    """
    retained = filter_by_ids(
        documents,
        _find_duplicate_components(documents, similarity).select("node"),
        keep=False,
    )
    id_counts = retained.groupBy("doc_id").agg(group_size())
    duplicate_ids = store(
        id_counts.filter("size > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated"
    )
    if duplicate_ids.isEmpty():
        return retained
    min_text_row = min_by(struct("*"), coalesce("text", lit(""))).alias("row")
    deduplicated = (
        filter_by_ids(retained, duplicate_ids, keep=True)
        .groupBy("doc_id")
        .agg(min_text_row)
    )
    return filter_by_ids(retained, duplicate_ids, keep=False).union(
        deduplicated.select("row.*")
    )


def compute_shingle_strips(
    texts: pa.Array, shingle_words: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Apply `weights_to_strips` to each text's hashed shingles, weighted by frequency."""
    words = tokenize_normalized(texts)
    multipliers = arrays.mix64(
        np.arange(1, shingle_words + 1, dtype=np.uint64)
    ) | np.uint64(1)
    strips_per_text = []
    for text_idx, hashes in enumerate(words.by_text(words.hashes())):
        if not len(hashes):
            hashes = arrays.hash_strings(texts[text_idx : text_idx + 1].fill_null(""))
        windows = np.lib.stride_tricks.sliding_window_view(
            hashes, min(shingle_words, len(hashes))
        )
        strips_per_text.append(
            weights_to_strips(
                *np.unique(
                    windows @ multipliers[: windows.shape[1]], return_counts=True
                )
            )
        )
    return strips_per_text


def _find_duplicate_components(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), sanitize_utf8("text"))
    texts = texts.filter(isnotnull("doc_id"))
    sketches = store(_compute_sketches(texts, similarity), "sketches")
    by_fingerprint = sketches.groupBy("fingerprint", "bands")
    distinct = by_fingerprint.agg(F.min("doc_id").alias("original"), group_size())
    unique_sketches = store(
        distinct.withColumn("text_id", monotonically_increasing_id()), "originals"
    )
    duplicated = unique_sketches.filter("size > 1").drop("bands", "text_id")
    exact_edges = skew_join(sketches, duplicated, "fingerprint", "doc_id").select(
        "doc_id", "original"
    )

    members = store(_find_bucket_members(unique_sketches), "members")
    id_mapping = unique_sketches.selectExpr(
        "text_id", "original AS doc_id", "fingerprint"
    )
    candidates = store(
        id_mapping.join(members.select("text_id").distinct(), "text_id"), "candidates"
    )
    shingles = store(
        _compute_candidate_shingles(texts, candidates, similarity), "shingles"
    )

    center_edges = _verified(_pair_with_bucket_centers(members), shingles, similarity)
    groups = connected_components(exact_edges.union(center_edges))
    with_groups = candidates.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    text_groups = with_groups.select(
        "text_id", coalesce("group", "doc_id").alias("group")
    )
    prefixes = _select_prefix_shingles(
        members.join(text_groups, "text_id"), shingles, similarity
    )
    cross_group_pairs = _generate_cross_group_pairs(prefixes, similarity)
    return connected_components(
        groups.union(_verified(cross_group_pairs, shingles, similarity))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shape = (similarity.bands, similarity.band_rows)
    multipliers = arrays.mix64(
        np.arange(1, np.prod(shape) + 1, dtype=np.uint64)
    ) | np.uint64(1)

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        strips_per_text = compute_shingle_strips(
            batch["text"], similarity.shingle_words
        )
        signatures = np.stack(
            [dart_signature(*strips, len(multipliers)) for strips in strips_per_text]
        )
        bands = (arrays.mix64(signatures) * multipliers).reshape(-1, *shape).sum(axis=2)
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": _compute_fingerprints(strips_per_text),
            "bands": arrays.matrix_rows(bands.view(np.int64)),
        }

    return map_batches(
        texts, sketch_batch, "doc_id long, fingerprint binary, bands array<long>"
    )


def _compute_fingerprints(
    strips_per_text: list[tuple[np.ndarray, np.ndarray]],
) -> list[bytes]:
    return [xxhash.xxh3_128_digest(strips.tobytes()) for strips, _ in strips_per_text]


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one ``text_id, doc_id, shingles`` row per candidate, even for duplicate input rows."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        strips_per_text = compute_shingle_strips(
            batch["text"], similarity.shingle_words
        )
        hashes = [strips.view(np.int64) for strips, _ in strips_per_text]
        return {
            "fingerprint": _compute_fingerprints(strips_per_text),
            "shingles": hashes,
        }

    candidate_texts = filter_by_ids(texts, candidates.select("doc_id"), keep=True)
    shingled = map_batches(
        candidate_texts, shingle_batch, "fingerprint binary, shingles array<long>"
    )
    distinct = shingled.dropDuplicates(["fingerprint"])
    return distinct.join(candidates, "fingerprint").select(
        "text_id", "doc_id", "shingles"
    )


def _find_bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain more than one text.

    ``company`` is the total size of a text's shared buckets, which is high at a cluster's center.
    """
    entries = unique_sketches.selectExpr("text_id", "explode(bands) AS bucket")
    shared_buckets = store(
        entries.groupBy("bucket").agg(group_size()).filter("size > 1"), "buckets"
    )
    members = skew_join(
        entries, shared_buckets.withColumn("company", col("size")), "bucket", "text_id"
    )
    return members.withColumn(
        "company", F.sum("company").over(Window.partitionBy("text_id"))
    )


def _pair_with_bucket_centers(members: DataFrame) -> DataFrame:
    """Pair each text with the most frequent center among its buckets, excluding itself."""
    center_agg = F.max(struct("company", "text_id")).alias("leader")
    centers = store(members.groupBy("bucket").agg(center_agg, group_size()), "leaders")
    with_centers = skew_join(members, centers, "bucket", "text_id").filter(
        "leader.text_id != text_id"
    )
    center_counts = (
        with_centers.repartition("text_id").groupBy("text_id", "leader").count()
    )
    return center_counts.groupBy("text_id").agg(
        F.max(struct("count", "leader"))["leader"]["text_id"]
    )


def _select_prefix_shingles(
    members: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the prefix-filter shingles of each text in a bucket that spans multiple groups.

    The prefix holds enough of a text's rarest shingles that any match must share one. Only shingles
    that also occur in another group are considered. ``n_left`` counts a text's shingles from the
    current one onward, which bounds its overlap with any text that shares no rarer shingle.
    """
    cross_group_texts = (
        _filter_cross_group_keys(members, "bucket")
        .select("text_id", "group")
        .distinct()
    )
    with_sizes = shingles.withColumn("n_shingles", F.size("shingles"))
    candidates = with_sizes.join(store(cross_group_texts, "mixed"), "text_id")
    postings = candidates.select(
        "text_id", "group", "n_shingles", explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("text_id").orderBy(desc("n_uses"), "shingle")
    shared_postings = _filter_cross_group_keys(postings, "shingle")
    ranked = shared_postings.withColumn("n_left", row_number().over(frequency_window))
    in_prefix = similarity.reached(col("n_left"), col("n_shingles"), col("n_left"))
    return store(ranked.filter(in_prefix).drop("n_uses"), "prefixes")


def _filter_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple groups, adding its row count as ``n_uses``."""
    is_cross_group = (F.min("group") < F.max("group")).alias("several")
    keys = (
        df.groupBy(key)
        .agg(is_cross_group, group_size())
        .filter("several")
        .select(key, "size")
    )
    return skew_join(
        df, store(keys, key).withColumn("n_uses", col("size")), key, "text_id"
    )


def _generate_cross_group_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each shingle, pair the texts outside its largest group with texts from other groups."""
    group_stats = prefixes.groupBy("shingle", "group").agg(
        count("*").alias("count"), F.min("n_shingles").alias("fewest")
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max(struct("count", "group")).alias("largest"),
        F.min("fewest").alias("fewest"),
        F.sum("count").alias("size"),
    )
    tile_layouts = shingle_stats.filter("largest.count < size").selectExpr(
        "* EXCEPT (largest)",
        "largest.group AS largest",
        f"int(ceil((size - largest.count) / {_TILE_SIDE})) AS n_rows",
        f"int(ceil(size / {_TILE_SIDE})) AS n_columns",
    )
    postings = skew_join(prefixes, store(tile_layouts, "layouts"), "shingle", "text_id")
    postings = postings.filter(
        similarity.reached(*map(col, ("n_left", "n_shingles", "fewest")))
    )

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, alias: str
    ) -> DataFrame:
        return df.select(
            "shingle",
            pmod(F.hash("text_id"), col(f"n_{hash_axis}s")).alias(hash_axis),
            explode(sequence(lit(0), col(f"n_{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
            struct("text_id", "group", "n_shingles", "n_left").alias(alias),
        )

    minority_tiles = replicate_to_tiles(
        postings.filter("group != largest"), "row", "column", "a"
    )
    pairs = minority_tiles.join(
        replicate_to_tiles(postings, "column", "row", "b"), ["shingle", "row", "column"]
    )
    max_overlap = least("a.n_left", "b.n_left")
    can_match = similarity.reached(
        max_overlap, col("a.n_shingles"), col("b.n_shingles")
    )
    pair_ids = greatest("a.text_id", "b.text_id"), least("a.text_id", "b.text_id")
    return (
        pairs.filter(can_match & expr("a.group != b.group"))
        .select(*pair_ids)
        .distinct()
    )


def _verified(
    pairs: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the document ids of the text pairs whose exact similarity meets the threshold."""
    joined = pairs = store(pairs.toDF("a", "b"), "pairs")
    for side, other_side in ("ab", "ba"):
        side_shingles = filter_by_ids(
            shingles, pairs.select(side), keep=True, on="text_id"
        )
        side_shingles = side_shingles.toDF(side, f"id_of_{side}", f"of_{side}")
        sizes = pairs.groupBy(side).agg(group_size())
        joined = skew_join(joined, side_shingles, side, other_side, sizes=sizes)
    overlap = F.size(array_intersect("of_a", "of_b"))
    is_similar = similarity.reached(overlap, F.size("of_a"), F.size("of_b"))
    return joined.filter(is_similar).select("id_of_a", "id_of_b")
