"""Normalise informal text before encoding."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    isnotnull,
    lit,
    map_from_entries,
    md5,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    struct,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from postlens.functions.planning import nested_literal
from postlens.functions.strings import (
    collapse_whitespace,
    transform_tokens,
    join_segments,
    sentences,
    split_segments,
)
from postlens.functions.unicode import (
    casefold,
    check_normal_form,
    strip_combining,
    unicode_normalize,
)
from postlens.operators.lookup import lookup_join
from postlens.workspace import materialize

MAX_INLINE_ENTRIES = 20_000
_MAX_INLINE_ENTRY_BYTES = 256


def split_sentences(posts: DataFrame, text_col: str = "tweet_text") -> DataFrame:
    """Replace ``text_col`` with one row per ``sentence`` and its zero-based index, ``pos``."""
    return posts.select(
        "*", posexplode(sentences(text_col)).alias("pos", "sentence")
    ).drop(text_col)


class Lexicon:
    """A lookup table of ``variant, standard`` spellings, matched to tokens case-insensitively.

    Entries with a null in either column are dropped, and duplicate variants resolve to the minimum
    ``standard``. A lexicon of up to ``max_inline_entries`` short entries is inlined in the query
    plan as a literal to avoid a shuffle. Larger lexicons use a join, with the same result.
    """

    def __init__(
        self,
        entries: DataFrame,
        turkish: bool = True,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self._fold = partial(casefold, turkish=turkish)
        self._max_inline_entries = max_inline_entries
        self._standards = (
            entries.dropna(subset=["variant", "standard"])
            .select(self._fold("variant").alias("variant"), "standard")
            .groupBy("variant")
            .agg(F.min("standard").alias("standard"))
        )

    def correct(
        self,
        posts: DataFrame,
        text_col: str,
        output_col: str,
        count_col: str | None = None,
    ) -> DataFrame:
        """Replace matching tokens in a single pass, leaving the rest of the text unchanged.

        If ``count_col`` is set, add that column with the number of replacements.
        """
        if self._buckets is None:
            posts, lookup_standard = self._join_standards(posts, text_col)
        else:
            lookup_standard = self._inline_standard
        matches = transform(transform_tokens("_pieces", self._fold), lookup_standard)

        def replace_token(segment: Column, index: Column) -> Column:
            standard = when(index % 2 == 1, get("_found", shiftright(index, 1)))
            return coalesce(standard, segment)

        output_exprs = {output_col: join_segments(transform("_pieces", replace_token))}
        if count_col:
            n_matches = array_size(array_compact("_found"))
            output_exprs[count_col] = coalesce(n_matches, lit(0)).cast("bigint")
        return (
            posts.withColumn("_pieces", split_segments(text_col))
            .withColumn("_found", matches)
            .withColumns(output_exprs)
            .drop("_pieces", "_found", "_standards")
        )

    @cached_property
    def _buckets(self) -> list[dict[str, str]] | None:
        """The lexicon split into hash buckets, or None if it is too large to inline.

        Spark map lookups are linear scans, so each bucket is a very small map.
        """
        within_size_limit = (
            octet_length(concat("variant", "standard")) <= _MAX_INLINE_ENTRY_BYTES
        )
        entry = when(within_size_limit, array("variant", "standard"))
        hashed_entries = self._standards.select(F.hash("variant"), entry)
        rows = hashed_entries.limit(self._max_inline_entries + 1).collect()
        if len(rows) > self._max_inline_entries or any(
            entry is None for _, entry in rows
        ):
            return None
        buckets = [{} for _ in range(len(rows) + 1)]
        for variant_hash, (variant, standard) in rows:
            buckets[variant_hash % len(buckets)][variant] = standard
        return buckets

    def _inline_standard(self, variant: Column) -> Column:
        buckets = nested_literal(self._buckets, "array<map<string, string>>")
        bucket = get(buckets, pmod(F.hash(variant), lit(len(self._buckets))))
        return try_element_at(bucket, variant)

    def _join_standards(
        self, posts: DataFrame, text_col: str
    ) -> tuple[DataFrame, Callable[[Column], Column]]:
        """Join each post to a map containing only the corrections for its own tokens."""
        keyed = posts.withColumn("_text_id", md5(text_col))
        variants = explode(transform_tokens(split_segments(text_col), self._fold))
        words = keyed.select("_text_id", variants.alias("variant")).distinct()
        correction_map = map_from_entries(collect_list(struct("variant", "standard")))
        corrections_by_text = (
            lookup_join(words, materialize(self._standards), ["variant"])
            .filter(isnotnull("standard"))
            .groupBy("_text_id")
            .agg(correction_map.alias("_standards"))
        )
        joined = lookup_join(
            keyed, materialize(corrections_by_text), ["_text_id"]
        ).drop("_text_id")
        return joined, lambda variant: try_element_at("_standards", variant)


@dataclass(frozen=True)
class Normalizer:
    """Prepares text for an uncased model. Options are validated before any data is read.

    The steps run in this order: collapse whitespace, apply the Unicode ``form``, remove combining
    marks, correct spelling from ``lexicon`` if provided, and fold case. The order matters: under
    NFKC ``ş`` is one character and is preserved, while under NFKD it loses its cedilla.
    """

    collapse: bool = True
    form: str = "NFKC"
    lexicon: DataFrame | None = None
    fold: bool = True
    turkish: bool = True

    def __post_init__(self):
        check_normal_form(self.form)
        for option in ("collapse", "fold", "turkish"):
            if not isinstance(getattr(self, option), bool):
                raise ValueError(
                    f"{option} must be True or False, got {getattr(self, option)!r}"
                )
        if self.lexicon is not None and not {"variant", "standard"} <= set(
            self.lexicon.columns
        ):
            raise ValueError("a lexicon needs the columns variant and standard")

    def apply(
        self,
        posts: DataFrame,
        text_col: str = "tweet_text",
        output_col: str = "normalized",
    ) -> DataFrame:
        """Add the normalised text, falling back to the raw text on failure (e.g. invalid UTF-8)."""
        cleaned = try_validate_utf8(text_col)
        if self.collapse:
            cleaned = collapse_whitespace(cleaned)
        posts = posts.withColumn("_draft", cleaned)
        posts = posts.withColumn(
            "_draft", strip_combining(unicode_normalize("_draft", self.form))
        )
        if self.lexicon is not None:
            posts = self._spelling.correct(posts, "_draft", "_draft")
        normalized = casefold("_draft", self.turkish) if self.fold else col("_draft")
        return posts.withColumn(output_col, coalesce(normalized, text_col)).drop(
            "_draft"
        )

    @cached_property
    def _spelling(self) -> Lexicon:
        return Lexicon(self.lexicon, self.turkish)
