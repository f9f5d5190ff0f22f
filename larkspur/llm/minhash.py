"""MinHash signatures of word shingles, with Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from larkspur.llm.batches import (
    lengths_to_offsets,
    run_start_mask,
    mix64,
    window_hashes,
    word_hashes,
)

SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are ASCII-lowercased and compared as sets of shingles of `shingle_words` consecutive words; a shorter text is
    a single shingle. Two texts are near-duplicates if their Jaccard similarity is at least `percent`. LSH banding
    misses a pair at that threshold with probability at most `miss_probability`, and pruning drops a pair only if its
    posterior probability of reaching the threshold is below `miss_probability`.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    n_hashes: int = 192
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.n_hashes % self.batch_hashes
        ):
            raise ValueError(
                "shingles need a word, the threshold is a percentage, and batches must divide the hashes"
            )
        if not self.band_hashes:
            raise ValueError("too few hashes for this threshold and miss probability")

    @cached_property
    def band_hashes(self) -> int:
        """The largest band size whose false negative rate at the threshold is at most `miss_probability`."""
        miss_rates = {
            n: (1 - (self.percent / 100) ** n) ** (self.n_hashes // n)
            for n in range(1, self.n_hashes + 1)
        }
        return max(
            (n for n, rate in miss_rates.items() if rate <= self.miss_probability),
            default=0,
        )

    @property
    def n_bands(self) -> int:
        """The number of complete bands in a signature."""
        return self.n_hashes // self.band_hashes

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative number of matching hashes a pair needs after each batch to avoid being pruned.

        Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior for the similarity. Its
        mass above t equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        t = self.percent / 100
        sample_sizes = range(self.batch_hashes, self.n_hashes + 1, self.batch_hashes)

        def compute_min_matches(n: int) -> int:
            cdf = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(
                probability < self.miss_probability / len(sample_sizes)
                for probability in cdf
            )

        return list(map(compute_min_matches, sample_sizes))

    def sketch(
        self, texts: pa.Array
    ) -> tuple[list[int], list[bytes | None], np.ndarray]:
        """Return the size, 128-bit digest (None if empty) and MinHash signature of each text's shingle set."""
        words, offsets = word_hashes(pc.ascii_lower(texts))
        width = self.shingle_words
        n_words = np.diff(offsets)
        # Pad each text with zeros so that a short text still produces one full shingle.
        shingles = window_hashes(
            np.insert(words, np.repeat(offsets[1:], width - 1), 0), width
        )
        starts = lengths_to_offsets(n_words + width - 1)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        )
        shingle_sets = [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]
        sizes = list(map(len, shingle_sets))

        flat_hashes = np.concatenate(shingle_sets).astype(np.uint32)
        set_starts = lengths_to_offsets(sizes)[:-1][n_words > 0]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_hashes, dtype=np.uint32
            )
            | 1
        )
        minima = np.array(
            [
                np.minimum.reduceat(flat_hashes * multiplier, set_starts)
                for multiplier in multipliers
            ]
        )
        signatures = np.zeros((len(texts), self.n_hashes), SIGNATURE_DTYPE)
        signatures[n_words > 0] = minima.T.astype(SIGNATURE_DTYPE)
        return (
            sizes,
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            signatures,
        )

    def band_keys(self, signatures: np.ndarray, n_bands: int) -> np.ndarray:
        """Hash the first `n_bands` bands of each signature, returning one row per band."""
        bands = signatures[:, : n_bands * self.band_hashes].reshape(
            len(signatures), n_bands, self.band_hashes
        )
        return (
            bands @ mix64(mix64(np.arange(1, self.band_hashes + 1, dtype=np.uint64)))
        ).T

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass every batch of hashes. Most dissimilar pairs are pruned by the first batch."""
        n_matches = np.zeros(len(left), int)
        for batch_index, min_matches in enumerate(self.least_agreements):
            if not len(left):
                break
            batch = signatures[
                :,
                batch_index * self.batch_hashes : (batch_index + 1) * self.batch_hashes,
            ]
            n_matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            left, right, n_matches = (
                column[n_matches >= min_matches] for column in (left, right, n_matches)
            )
        return left, right

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a text as tuples of words."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def is_link(self, intersection_size: int, left_size: int, right_size: int) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, given their sizes and intersection size."""
        return (
            100 * intersection_size
            >= self.percent * (left_size + right_size - intersection_size)
            > 0
        )
