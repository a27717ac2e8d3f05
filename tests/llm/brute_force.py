"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations, groupby

Texts = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    run_positions = [[position for _, position in group] for _, group in grouped]
    return [(run[0], run[-1] + 1) for run in run_positions]


def get_covered_positions(
    items: Sequence, width: int, predicate: Callable[[Sequence], bool]
) -> set[int]:
    starts = [
        start
        for start, window in enumerate(sliding_windows(items, width))
        if predicate(window)
    ]
    return {pos for start, end in runs(starts) for pos in range(start, end + width - 1)}


def find_repeated_bytes(texts: Texts, width: int) -> dict[int, tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        window for data in encoded.values() for window in sliding_windows(data, width)
    )
    results = {}
    for doc_id, data in encoded.items():
        removed = get_covered_positions(data, width, lambda window: counts[window] > 1)
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        results[doc_id] = (len(data), len(removed), runs(removed), deduplicated)
    return results


def find_seen_passages(texts: Texts, width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens = tuple(words(texts[doc_id]))
        removed = get_covered_positions(tokens, width, seen.__contains__)
        seen.update(sliding_windows(tokens, width))
        deduplicated = " ".join(
            token for pos, token in enumerate(tokens) if pos not in removed
        )
        results[doc_id] = (len(tokens), len(removed), runs(removed), deduplicated)
    return results


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(get_covered_positions(tokens, 5, lambda window: ngram_counts[window] > 1)),
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = tuple(words((text or "").encode().lower().decode()))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def find_connected_components(
    ids: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    roots = {doc_id: doc_id for doc_id in ids}
    for left, right in combinations(list(roots), 2):
        if roots[left] != roots[right] and has_edge(left, right):
            low, high = sorted((roots[left], roots[right]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return roots


def find_near_duplicates(
    texts: Texts, width: int, threshold_pct: int
) -> dict[int, tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_near_duplicate(a: int, b: int) -> bool:
        intersection = shingle_sets[a] & shingle_sets[b]
        union = shingle_sets[a] | shingle_sets[b]
        return bool(intersection) and 100 * len(intersection) >= threshold_pct * len(
            union
        )

    roots = find_connected_components(shingle_sets, is_near_duplicate)
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }
