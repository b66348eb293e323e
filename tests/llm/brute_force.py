"""Naive reference implementations of the corpus operators."""

from collections import Counter, defaultdict
from itertools import combinations

import regex


def smallest_relatives(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return component_ids


def shingle_counts(text: str | None) -> Counter:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()) or [text or ""]
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def duplicate_classes(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each document ID to its near-duplicate class, comparing all pairs that share a shingle."""
    counts = {doc_id: shingle_counts(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in counts.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }

    def is_near_duplicate(a: Counter, b: Counter) -> bool:
        overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
        return 5 * overlap >= 4 * (a.total() + b.total() - overlap)

    component_ids = smallest_relatives(
        (a, b) for a, b in candidate_pairs if is_near_duplicate(counts[a], counts[b])
    )
    return {doc_id: component_ids.get(doc_id, doc_id) for doc_id in texts}


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]
