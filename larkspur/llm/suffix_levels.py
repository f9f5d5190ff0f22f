"""Log-structured suffix array index for one shard, using the logarithmic method (Bentley and Saxe, 1980).

The suffix arrays are sparse. Each window is indexed by the suffix starting at its anchor or, if the anchor is late in
the window, at an offset of half the window's anchor positions before it. Identical windows select the same offset,
and at least the first `seed` bytes of the suffix fall inside the window. Suffixes with different seeds therefore
cannot share a window, so a scan only has to extend seed matches.

Each entry stores enough context around its suffix to cover its windows. This allows levels to be scanned and merged
without the source texts, which are stored on other machines.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from larkspur.llm.batches import concat_ranges, run_start_mask, to_bytes
from larkspur.llm.fragments import Fragments, WindowSizes, min_doc_per_code

# Parallel arrays of document ids, start offsets and lengths.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]

_EXTENSION_BATCH_SIZE = 1 << 14


class SuffixLevels:
    """Suffix arrays covering 1, 2, 4, ... batches, plus `stored_levels` from previous runs that are only scanned."""

    def __init__(self, window_sizes: WindowSizes, stored_levels: Sequence[bytes] = ()):
        self._length = window_sizes.length
        self._leads = (window_sizes.anchor_places + 1) // 2
        # An entry represents the windows that start between `near` and `far` bytes before its suffix.
        key = [
            ("suffix", "u1", self._length),
            ("before", "u1", self._leads - 1),
            ("near", "u1"),
            ("far", "u1"),
        ]
        self._fields = np.dtype([*key, ("doc", "<i8"), ("place", "<i8")])
        self._entry = np.dtype(f"S{self._fields.itemsize}")
        self._key = np.dtype(f"S{np.dtype(key).itemsize}")
        self._seed = np.dtype(f"S{self._length - self._leads + 1}")
        self.levels = [np.frombuffer(level, self._entry) for level in stored_levels]
        self.n_batches = [0] * len(stored_levels)

    def add(self, fragments: Fragments) -> Iterator[Spans]:
        """Index a batch and yield the newly detected spans that duplicate an earlier document.

        Batches may arrive in any order. If the new document is the earlier one, the indexed document's span is yielded.
        """
        batch = self._suffix_array(fragments)
        seeds = batch.astype(self._seed)
        is_first = run_start_mask(seeds)
        matches = [self._merge_scan(seeds[is_first], level) for level in self.levels]
        seed_ids = np.cumsum(is_first) - 1
        is_shared = np.any(
            [np.bincount(seed_ids) > 1, *(found for found, _ in matches)], axis=0
        )

        arrays, rows = [*self.levels, batch], [
            *(rows for _, rows in matches),
            np.flatnonzero(is_shared[seed_ids]),
        ]
        matched = np.concatenate(
            [array[indices] for array, indices in zip(arrays, rows)]
        )
        source_level = np.repeat(np.arange(len(arrays)), list(map(len, rows)))
        fields = matched.view(self._fields)
        codes = _encode_strings(matched.astype(self._key))
        is_duplicate = fields["doc"] > min_doc_per_code(codes, fields["doc"])[codes]
        yield self._spans(
            fields[is_duplicate],
            fields["far"][is_duplicate],
            fields["near"][is_duplicate],
        )
        yield from self._extend(
            matched[~is_duplicate], source_level[~is_duplicate] == len(self.levels)
        )

        # An exact duplicate can never be the earliest occurrence, so drop it from the index.
        duplicate_rows = (
            indices[is_duplicate[source_level == i]] for i, indices in enumerate(rows)
        )
        self.levels = [
            np.delete(array, idx) if len(idx) else array
            for array, idx in zip(arrays, duplicate_rows)
        ]
        self.n_batches.append(1)
        del arrays, batch
        while len(self.levels) > 1 and self.n_batches[-1] == self.n_batches[-2]:
            self.merge_from(len(self.levels) - 2)

    def merge_from(self, start_level: int) -> np.ndarray:
        """Merge all levels from `start_level` onward and return the merged level."""
        self.levels[start_level:] = [
            np.concatenate([np.empty(0, self._entry), *self.levels[start_level:]])
        ]
        self.n_batches[start_level:] = [sum(self.n_batches[start_level:])]
        # A stable sort detects the sorted runs and merges them in linear time.
        self.levels[-1] = self.levels[-1][np.argsort(self.levels[-1], kind="stable")]
        return self.levels[-1]

    def _suffix_array(self, fragments: Fragments) -> np.ndarray:
        length, max_lead = self._length, self._leads - 1
        row = np.tile(np.arange(len(fragments.doc)), 2)
        start = np.concatenate([fragments.anchor, fragments.anchor - self._leads])
        near, far = np.maximum(start - fragments.n_windows[row] + 1, 0), np.minimum(
            start, max_lead
        )
        row, start, near, far = (
            column[near <= far] for column in (row, start, near, far)
        )

        data, offsets = to_bytes(fragments.text)
        context = sliding_window_view(
            np.pad(data, (max_lead, length)), max_lead + length
        )[offsets[row] + start]
        entries = np.empty(len(row), self._fields)
        entries["suffix"] = (
            context[:, max_lead:]
            * np.tri(length + 1, length, -1, np.uint8)[length - near]
        )
        entries["before"] = (
            context[:, :max_lead]
            * np.tri(max_lead + 1, max_lead, -1, np.uint8)[:, ::-1].copy()[far]
        )
        entries["near"], entries["far"] = near, far
        entries["doc"], entries["place"] = (
            fragments.doc[row],
            fragments.place[row] + start,
        )
        entries = entries.view(self._entry)
        return entries[np.argsort(entries)]

    def _merge_scan(
        self, seeds: np.ndarray, level: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted, distinct seeds in a level. Return a mask of the seeds found and the matching row indices."""
        low = np.searchsorted(level, seeds.astype(self._entry))
        found = low < len(level)
        found[found] = level[low[found]].astype(self._seed) == seeds[found]
        upper_bounds = seeds[found].astype(self._entry)
        upper_bounds.view(np.uint8).reshape(-1, self._entry.itemsize)[
            :, self._seed.itemsize :
        ] = 255
        return found, concat_ranges(
            low[found], np.searchsorted(level, upper_bounds) - low[found]
        )

    def _extend(self, entries: np.ndarray, is_new: np.ndarray) -> Iterator[Spans]:
        """Yield duplicate spans by comparing each window of entries that share a seed but differ in context."""
        order = np.argsort(entries, kind="stable")
        is_first = run_start_mask(entries.astype(self._seed)[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        order = order[is_shared]
        seed_starts = np.flatnonzero(is_first[is_shared])
        for start, stop in pairwise(
            [
                *seed_starts[run_start_mask(seed_starts // _EXTENSION_BATCH_SIZE)],
                len(order),
            ]
        ):
            fields = entries[order[start:stop]].view(self._fields)
            is_new_entry = is_new[order[start:stop]]
            n_windows = fields["far"].astype(int) - fields["near"] + 1
            row = np.repeat(np.arange(len(fields)), n_windows)
            lead = concat_ranges(fields["near"], n_windows)
            windows = sliding_window_view(
                np.hstack([fields["before"], fields["suffix"]]), self._length, axis=1
            )
            codes = _encode_strings(
                windows[row, self._leads - 1 - lead].view(f"S{self._length}").ravel()
            )

            docs = fields["doc"][row]
            prev_min_doc = min_doc_per_code(
                codes, np.where(is_new_entry[row], docs.max(), docs)
            )[codes]
            is_new_dup = (docs > min_doc_per_code(codes, docs)[codes]) & (
                is_new_entry[row] | (docs == prev_min_doc)
            )
            row, lead = row[is_new_dup], lead[is_new_dup]
            is_run_start = run_start_mask(row, lead - np.arange(len(lead)))
            yield self._spans(
                fields[row[is_run_start]],
                lead[np.roll(is_run_start, -1)],
                lead[is_run_start],
            )

    def _spans(self, fields: np.ndarray, far: np.ndarray, near: np.ndarray) -> Spans:
        return (
            fields["doc"].copy(),
            fields["place"] - far,
            self._length + far.astype(int) - near,
        )


def _encode_strings(strings: np.ndarray) -> np.ndarray:
    """Dictionary-encode byte strings, assigning one integer code per distinct value."""
    column = pa.Array.from_buffers(
        pa.binary(strings.itemsize), len(strings), [None, pa.py_buffer(strings)]
    )
    return column.dictionary_encode().indices.to_numpy()
