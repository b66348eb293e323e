"""Fuzzy matching of short license notices in full document texts.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle, every
match contains at least one seed unchanged. An Aho-Corasick automaton finds all seeds in a single
pass, so the much slower fuzzy matching only runs on the few characters around each seed.
"""

import functools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
    transform,
)

from postlens.llm.runtime import map_batches, sanitize_utf8

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_FOLDED_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_MATCH_FIELDS = {
    "label": "string",
    "phrase": "string",
    "edits": "long",
    "word": "long",
    "start": "long",
    "end": "long",
}


def _fold(text: str) -> str:
    """Normalize text by lowercasing ASCII letters and joining its words with single spaces."""
    return b" ".join(text.encode().translate(_FOLDED_BYTES).split()).decode()


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if not 0 <= self.max_edits < len(_fold(self.phrase)) / 2:
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")


# Common notices. Short ones must match exactly, since one edit would turn them into ordinary words.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 2),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1.0"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("reserved", "all rights reserved", 2),
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``matches``, sorted ``labels`` and ``score`` per row.

    ASCII case, punctuation and whitespace are ignored. A match is a sequence of whole words within
    Levenshtein distance ``max_edits`` of a notice's phrase. Each match has the notice's ``label``
    and ``phrase``, the number of ``edits``, the index of its first ``word``, and its character span
    ``[start, end)`` in the original text. All indices are zero-based. Exact matches are always
    reported; fuzzy matches are dropped if they overlap a better match of the same notice.

    ``score`` is the best match's fraction of unedited characters, or 0 if there are no matches.
    Null text is treated as empty. Null and duplicate ids pass through, and other columns are
    ignored. No shuffle is required.
    """
    notices = tuple(dict.fromkeys(notices))
    arrow_types = {"string": pa.string(), "long": pa.int64()}
    match_type = pa.struct(
        {name: arrow_types[dtype] for name, dtype in _MATCH_FIELDS.items()}
    )

    def scan_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].fill_null("").to_numpy(zero_copy_only=False)
        n_words, matches = zip(*map(_get_scanner(notices).scan, texts))
        return {
            "doc_id": batch["doc_id"],
            "n_words": pa.array(n_words, pa.int64()),
            "matches": pa.array(matches, pa.list_(match_type)),
        }

    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in _MATCH_FIELDS.items())
    texts = documents.select(col("doc_id").cast("long"), sanitize_utf8("text"))
    scanned = map_batches(
        texts, scan_batch, f"doc_id long, n_words long, matches array<struct<{fields}>>"
    )
    match_scores = transform(
        "matches", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": coalesce(array_max(match_scores), lit(0.0)),
        }
    )


class NoticeScanner:
    """Scans one text at a time for a fixed list of notices."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = notices
        self._phrases = [_fold(notice.phrase) for notice in notices]
        self._patterns = []
        locations_by_seed: dict[str, list[tuple[int, int]]] = {}
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * n // n_seeds for n in range(n_seeds + 1)
            ):
                locations_by_seed.setdefault(phrase[start:end], []).append(
                    (notice_idx, end - 1)
                )
            fuzzy_patterns = [
                f"(?:{regex.escape(phrase)}){{e<={edits}}}" for edits in range(n_seeds)
            ]
            self._patterns.append(list(map(regex.compile, fuzzy_patterns)))
        self._seeds = ahocorasick.Automaton()
        for seed, locations in locations_by_seed.items():
            self._seeds.add_word(seed, locations)
        self._seeds.make_automaton()
        self._edits = functools.lru_cache(maxsize=2**16)(self._count_edits)

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """Return the text's word count and its matches, ordered by position."""
        normalized = _fold(text)
        candidates = set()
        for seed_end, locations in (
            self._seeds.iter(normalized) if self._notices else ()
        ):
            candidates.update(
                (notice_idx, seed_end - offset) for notice_idx, offset in locations
            )
        verified = {
            match
            for candidate in candidates
            for match in self._verify(normalized, *candidate)
        }
        matches = sorted(_resolve_overlapping_matches(verified))
        return normalized.count(" ") + bool(normalized), list(
            self._describe(text, normalized, matches)
        )

    def _verify(
        self, normalized: str, notice_idx: int, expected_start: int
    ) -> Iterator[tuple]:
        """Yield ``(edits, start, end, notice_idx)`` per whole-word match near ``expected_start``."""
        max_edits = self._notices[notice_idx].max_edits
        length = len(self._phrases[notice_idx])
        for start in range(
            max(expected_start - max_edits, 0),
            min(expected_start + max_edits + 1, len(normalized)),
        ):
            if start and normalized[start - 1] != " ":
                continue
            for end in range(
                start + length - max_edits,
                min(start + length + max_edits, len(normalized)) + 1,
            ):
                if end == len(normalized) or normalized[end] == " ":
                    edits = self._edits(notice_idx, normalized[start:end])
                    if edits is not None:
                        yield edits, start, end, notice_idx

    def _count_edits(self, notice_idx: int, candidate: str) -> int | None:
        patterns = enumerate(self._patterns[notice_idx])
        return next(
            (edits for edits, pattern in patterns if pattern.fullmatch(candidate)), None
        )

    def _describe(
        self, text: str, normalized: str, matches: list[tuple]
    ) -> Iterator[dict]:
        """Map sorted matches in the normalized text to word and character offsets in ``text``."""
        word_idx = normalized_offset = text_offset = 0
        for start, end, notice_idx, edits in matches:
            n_skipped = normalized.count(" ", normalized_offset, start)
            n_matched = normalized.count(" ", start, end) + 1
            words = list(
                islice(
                    _WORD.finditer(text, text_offset), n_skipped, n_skipped + n_matched
                )
            )
            word_idx = word_idx + n_skipped
            normalized_offset = start
            text_offset = words[0].start()
            notice = self._notices[notice_idx]
            values = (
                notice.label,
                notice.phrase,
                edits,
                word_idx,
                text_offset,
                words[-1].end(),
            )
            yield dict(zip(_MATCH_FIELDS, values))


@functools.lru_cache(maxsize=1)
def _get_scanner(notices: tuple[LicenseNotice, ...]) -> NoticeScanner:
    return NoticeScanner(notices)


def _resolve_overlapping_matches(matches: set[tuple]) -> Iterator[tuple]:
    """Drop fuzzy matches that overlap a better match of the same notice.

    Yields ``(start, end, notice_idx, edits)``. Exact matches are always kept.
    """
    covered_by_notice: dict[int, set[int]] = {}
    for edits, start, end, notice_idx in sorted(matches):
        covered = covered_by_notice.setdefault(notice_idx, set())
        if not edits or covered.isdisjoint(range(start, end)):
            covered.update(range(start, end))
            yield start, end, notice_idx, edits
