"""Downsampling, class balancing and train/test splitting for labelled posts.

Sampling is based on a seeded hash of each row's key, so it is deterministic across runs and task
retries, regardless of input order or partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    get,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from postlens.defaults import SEED, TRAIN_SHARE
from postlens.functions.hashing import is_sampled, seeded_hash
from postlens.schemas import FLAGGED, LABELS, VERIFIED
from postlens.workspace import get_shuffle_partitions

TRAIN, TEST, UNUSED = "train", "test", "unused"

_HASH_BITS = 64
_BITS_PER_PASS = 10
_MAX_COLLECTED_HASHES = 10_000


def drop_null_text(posts: DataFrame) -> DataFrame:
    """Drop posts with null text. Empty and blank texts are kept because they can be encoded."""
    return posts.filter(isnotnull("tweet_text"))


def class_counts(posts: DataFrame) -> DataFrame:
    """Return one row with each class's non-null text count, their minimum and the null count."""
    has_text = isnotnull("tweet_text")
    n_pos = count_if(has_text & (col("label") == FLAGGED))
    n_neg = count_if(has_text & (col("label") == VERIFIED))
    return posts.agg(
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
        least(n_pos, n_neg).alias("n_min"),
        count_if(~has_text).alias("n_dropped"),
    )


def assign_split(
    key: Column | str, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Assign ``train`` or ``test`` by hash. Key on text or account to keep each in one split."""
    return when(is_sampled(key, train_share, "split", seed), TRAIN).otherwise(TEST)


@dataclass(frozen=True)
class _CutoffBucket:
    """The hash bucket where a class reaches its quota, and the number of rows to take from it."""

    bucket: int
    size: int
    wanted: int


class ClassSampler:
    """Takes an exact-size stratified random sample without sorting or shuffling the posts.

    The posts with the lowest hashes are kept, so only the cutoff hash is needed. A histogram of the
    leading hash bits locates the bucket containing it, and later scans refine only that bucket.
    Ten million posts take two scans and ten trillion take four; no scan collects more than about
    ten thousand counts per class. ``key`` must be unique within a class.
    """

    def __init__(self, posts: DataFrame, key: str = "post_id", seed: int = SEED):
        self._posts, self._key = posts, key
        self._draw = seeded_hash(key, "sample", seed)
        self._coarse = self._histograms(lit(True), _HASH_BITS - _BITS_PER_PASS)
        self.sizes = {label: sum(self._coarse[label].values()) for label in LABELS}

    def balanced_size(self, limit: int = 0) -> int:
        """Return the minority class size, capped at ``limit`` (0 means no limit)."""
        return min(self.capped_size(label, limit) for label in LABELS)

    def capped_size(self, label: int, limit: int = 0) -> int:
        """Return the size of one class, capped at ``limit`` (0 means no limit)."""
        if limit < 0:
            raise ValueError(f"a limit cannot be negative, got {limit}")
        return min(self.sizes[label], limit or self.sizes[label])

    def keep(self, quota: int) -> Column:
        """Return a predicate selecting ``quota`` posts per class, or all if a class has fewer."""
        if quota == 0:
            return lit(False)
        predicate = lit(True)
        shift = _HASH_BITS - _BITS_PER_PASS
        histograms = self._coarse
        remaining = {label: quota for label in LABELS if self.sizes[label] > quota}
        while remaining:
            bucket = shiftright(self._draw, shift)
            needs_refinement = lit(False)
            max_bucket_size = 0
            for label in list(remaining):
                cutoff = _find_cutoff_bucket(histograms[label], remaining.pop(label))
                in_class = col("label") == label
                if cutoff.wanted == cutoff.size:
                    predicate &= ~in_class | (bucket <= cutoff.bucket)
                elif shift == 0:
                    raise ValueError(
                        f"cannot cut between rows that share a {self._key}"
                    )
                else:
                    remaining[label], max_bucket_size = cutoff.wanted, max(
                        max_bucket_size, cutoff.size
                    )
                    needs_refinement |= in_class & (bucket == cutoff.bucket)
            if remaining:
                shift = (
                    max(shift - _BITS_PER_PASS, 0)
                    if max_bucket_size > _MAX_COLLECTED_HASHES
                    else 0
                )
                histograms = self._histograms(needs_refinement, shift)
        return predicate

    def _histograms(self, predicate: Column, shift: int) -> dict[int, dict[int, int]]:
        counts = (
            self._posts.filter(predicate)
            .groupBy("label", shiftright(self._draw, shift))
            .count()
        )
        histograms = {label: {} for label in LABELS}
        for label, bucket, count in counts.filter(col("label").isin(*LABELS)).collect():
            histograms[label][bucket] = count
        return histograms


def _find_cutoff_bucket(histogram: dict[int, int], remaining: int) -> _CutoffBucket:
    for bucket, size in sorted(histogram.items()):
        if remaining <= size:
            return _CutoffBucket(bucket, size, remaining)
        remaining -= size
    raise RuntimeError("the posts changed between two scans")


def limit_classes(
    posts: DataFrame, limit: int, key: str = "post_id", seed: int = SEED
) -> DataFrame:
    """Flag up to ``limit`` posts per class (all if 0) as ``kept``, with the count in ``n_kept``."""
    sampler = ClassSampler(posts, key, seed)
    sizes = [sampler.capped_size(label, limit) for label in LABELS]
    n_kept = get(lit(sizes), col("label")).cast("bigint")
    return posts.withColumns({"n_kept": n_kept, "kept": sampler.keep(max(sizes))})


def balance_classes(
    posts: DataFrame, key: str = "post_id", seed: int = SEED
) -> DataFrame:
    """Add the minority class size as ``n_min`` and flag that many posts per class as ``kept``."""
    sampler = ClassSampler(posts, key, seed)
    n_min = sampler.balanced_size()
    return posts.withColumns(
        {"n_min": lit(n_min).cast("bigint"), "kept": sampler.keep(n_min)}
    )


def with_post_ids(
    posts: DataFrame, by: Sequence[str] = (), copies_per_block: int = 10_000
) -> DataFrame:
    """Add a surrogate key, ``post_id``, by hashing each row and its index among its duplicates.

    Unlike a row number, it does not depend on file order. Duplicates are counted before the shuffle
    and expanded again in blocks spread across tasks, which avoids partition skew.
    If given, ``by`` lists columns that determine all the others, and only those are hashed.
    """
    columns = posts.columns
    n_copies = col("_copies")
    block_start = col("_first")
    block_end = least(block_start + copies_per_block - 1, n_copies)
    post_id = xxhash64(to_json(struct(*(by or columns))), "_copy")
    return (
        posts.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", explode(sequence(lit(1), n_copies, lit(copies_per_block)))
        )
        .repartition(get_shuffle_partitions(posts.sparkSession), "_first", *columns)
        .withColumn("_copy", explode(sequence(block_start, block_end)))
        .select(post_id.alias("post_id"), *columns)
    )
