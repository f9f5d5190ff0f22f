"""Per-document word, symbol and repetition counts, computed as SQL expressions without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from larkspur.llm.documents import WORD_PATTERN

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

_POSITION_MASK = (1 << 31) - 1


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for non-null text.

    `word_chars` counts the code points in words. Of those, `n_symbols` are in `SYMBOLS`, `n_capitals` are uppercase
    letters and `n_non_letters` are not letters. `n_dup_lines` counts lines that contain a word and duplicate an earlier
    line. `n_repeat_words` counts words covered by a repeated 5-gram, including its first occurrence, and `n_stutters`
    counts words identical to the previous word.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        def count_matching_chars(pattern: str) -> Column:
            return length(
                array_join(regexp_extract_all(text, lit(f"{pattern}+"), 0), "")
            )

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matching_chars(f"[{SYMBOLS}]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_covered_words(_find_repeated_windows(words)),
            "n_lines": size(lines),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
            "n_non_letters": count_matching_chars(r"[^a-z\s\p{L}\p{M}]"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def tokenize_and_count(text: Column) -> Column:
        words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return _let(
            words,
            lambda words: _let(lines, lambda lines: build_counts(text, words, lines)),
        )

    return _let(text, tokenize_and_count)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it at each use inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _find_repeated_windows(words: Column) -> Column:
    """Return the sorted, zero-based start positions of word windows that occur more than once.

    Window hashes are sorted as integers, with the start position packed into the low bits, which rules out nearly all
    windows. The few candidates that share a hash are then compared by their exact text.
    """

    def hash_window(_: Column, start: Column) -> Column:
        window_hash = xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return window_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def extract_window(key: Column) -> Column:
        start = key.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    keys = transform(
        array_repeat(lit(0), size(words) - (WINDOW_WORDS - 1)), hash_window
    )
    candidates = _filter_to_duplicates(keys, lambda key: shiftright(key, 31))
    repeated = _filter_to_duplicates(
        transform(candidates, extract_window), lambda window: window["words"]
    )
    return sort_array(repeated["start"])


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must order them by key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return _let(sort_array(items), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def sum_coverage(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new_words, lit(0), lambda acc, x: acc + x)

    return _let(starts, sum_coverage)
