"""Naive reference implementations used to verify the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_spans(
    rows: Sequence[tuple], min_length: int = 50
) -> Iterator[tuple]:
    """Yield (doc_id, n_bytes, removed span starts, removed span ends, remaining bytes) for each document."""
    seen = set()
    for doc_id, group in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)), lambda row: row[0]
    ):
        texts = [(text or "").encode() for _, text in group]
        for text in texts:
            removal_mask = bytearray(len(text))
            for start in range(len(text) - min_length + 1):
                if doc_id is not None and text[start : start + min_length] in seen:
                    removal_mask[start : start + min_length] = b"\1" * min_length
            spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
            remaining = bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            )
            yield doc_id, len(text), [start for start, _ in spans], [
                end for _, end in spans
            ], remaining
        seen.update(
            text[start : start + min_length]
            for text in texts
            for start in range(len(text) - min_length + 1)
        )


def near_copy_groups(
    rows: Sequence[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Group near-duplicates by Jaccard similarity, returning (doc_id, n_shingles, component_id, kept) per row."""
    inverted_index = defaultdict(list)
    neighbours = defaultdict(set)
    shingle_sets = []
    for row_index, (doc_id, text) in enumerate(rows):
        tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
                if tokens
            }
        )
        if doc_id is None:
            continue
        for candidate, n_shared in Counter(
            candidate
            for shingle in shingle_sets[-1]
            for candidate in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= threshold_percent * (
                len(shingle_sets[-1]) + len(shingle_sets[candidate]) - n_shared
            ):
                neighbours[doc_id].add(rows[candidate][0])
                neighbours[rows[candidate][0]].add(doc_id)
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_index)
    roots = smallest_reachable(neighbours)
    return [
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for (i, _), shingles in zip(rows, shingle_sets)
    ]


def smallest_reachable(neighbours: dict[int, set[int]]) -> dict[int, int]:
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots
