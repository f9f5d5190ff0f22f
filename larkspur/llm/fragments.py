"""Split texts into fragments so that identical byte windows are always routed to the same shard.

A window's anchor is its 12-byte substring with the smallest hash (a minimizer), which depends only on the window's
content. Consecutive windows usually share an anchor and together form a fragment. The anchor determines the shard.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from larkspur.llm.batches import (
    Batches,
    from_bytes,
    lengths_to_offsets,
    reduce_windows,
    concat_ranges,
    run_start_mask,
    mix64,
    to_bytes,
    window_hashes,
)

ANCHOR_BYTES = 12

# Sentinel anchor for a fragment that is known to duplicate an earlier document's text and has had its bytes dropped.
SETTLED = 255

# Texts are split one chunk of windows at a time. Every offset in a chunk, including those in its last window, must fit
# in this many bits.
_CHUNK_BITS = 16
_CHUNK_WINDOWS = (1 << _CHUNK_BITS) - 256


@dataclass(frozen=True)
class WindowSizes:
    """Sizes derived from the window `length`."""

    length: int

    def __post_init__(self):
        if not 16 <= self.length <= 256:
            raise ValueError("windows must be 16 to 256 bytes long")

    @property
    def anchor_places(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.length - ANCHOR_BYTES + 1


class Fragments(NamedTuple):
    """A columnar batch of fragments: document ID, position in the document, window count, anchor offset and bytes.

    `route` initially holds the anchor hash, and holds the shard ID once a shard is assigned.
    """

    doc: np.ndarray
    place: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    route: np.ndarray
    text: pa.Array

    def take(self, rows: np.ndarray | slice) -> Self:
        """Return the fragments at the given row indices."""
        text = self.text[rows] if isinstance(rows, slice) else self.text.take(rows)
        return Fragments(*(column[rows] for column in self[:-1]), text)

    def is_repeat(self) -> np.ndarray:
        """Flag fragments that are marked `SETTLED` or duplicate a fragment of an earlier document in this batch."""
        codes = self.text.dictionary_encode().indices.to_numpy()
        return (self.anchor == SETTLED) | (
            self.doc > min_doc_per_code(codes, self.doc)[codes]
        )

    def settled(self) -> Self:
        """Return the windows marked `SETTLED` and routed by document, with bytes dropped and adjacent ranges merged."""
        window_offsets = lengths_to_offsets(self.n_windows)
        group_starts = np.flatnonzero(
            run_start_mask(self.doc, self.place - window_offsets[:-1])
        )
        doc = self.doc[group_starts]
        n_windows = np.diff(window_offsets[group_starts], append=window_offsets[-1])
        route = (mix64(doc.astype(np.uint64)) >> _CHUNK_BITS).astype(np.int64)
        empty_text = pa.repeat(pa.scalar(b""), len(doc))
        return Fragments(
            doc,
            self.place[group_starts],
            n_windows,
            np.full(len(doc), SETTLED),
            route,
            empty_text,
        )

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        """Concatenate batches of fragments."""
        *numeric_columns, texts = zip(*parts)
        return cls(*map(np.concatenate, numeric_columns), pa.concat_arrays(texts))

    def single_windows(self, window_sizes: WindowSizes) -> Self:
        """Explode into one fragment per window, routed by the hash of the whole window."""
        data, offsets = to_bytes(self.text)
        rows = np.repeat(np.arange(len(self.doc)), self.n_windows)
        starts = concat_ranges(offsets[:-1], self.n_windows)
        shifts = starts - offsets[rows]
        ones = np.ones_like(starts)
        route = (
            window_hashes(data.astype(np.uint64), window_sizes.length)[starts]
            >> _CHUNK_BITS
        ).astype(np.int64)
        text = _extract_substrings(data, starts, ones * window_sizes.length)
        return Fragments(
            self.doc[rows],
            self.place[rows] + shifts,
            ones,
            self.anchor[rows] - shifts,
            route,
            text,
        )

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Compress the numeric columns and the text. Numbers are stored as byte planes, most of which are zero."""
        numeric_data = np.stack(
            [np.diff(self.doc, prepend=0), *self[1:-1]], axis=1
        ).astype("<i8")
        return compressor.compress(
            numeric_data.view(np.uint8).T.tobytes()
        ), compressor.compress(to_bytes(self.text)[0])

    @classmethod
    def unpack(
        cls,
        numeric_data: bytes,
        text: bytes,
        window_sizes: WindowSizes,
        decompressor: zstandard.ZstdDecompressor,
    ) -> Self:
        """Rebuild fragments from the output of `pack`."""
        n_columns = len(cls._fields) - 1
        planes = np.frombuffer(decompressor.decompress(numeric_data), np.uint8).reshape(
            8 * n_columns, -1
        )
        doc_deltas, position, n_windows, anchor, route = planes.T.copy().view("<i8").T
        offsets = lengths_to_offsets(
            np.where(anchor == SETTLED, 0, n_windows + window_sizes.length - 1)
        )
        data = np.frombuffer(decompressor.decompress(text), np.uint8)
        return cls(
            np.cumsum(doc_deltas),
            position,
            n_windows,
            anchor,
            route,
            from_bytes(data, offsets),
        )


def cut(batches: Batches, window_sizes: WindowSizes) -> Iterator[Fragments]:
    """Split each `text` into fragments covering every window exactly once. Positions start at the row's `origin`."""
    for batch in batches:
        data, offsets = to_bytes(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        origins = batch["origin"].to_numpy()
        for base in range(0, len(data) - window_sizes.length + 1, _CHUNK_WINDOWS):
            chunk = data[base : base + _CHUNK_WINDOWS + window_sizes.length - 1]
            start, stop, anchor, route = _find_anchor_runs(chunk, window_sizes)
            # The texts are concatenated, so clip each run to the text that contains its anchor.
            row = np.searchsorted(offsets, base + anchor, "right") - 1
            start = np.maximum(start, offsets[row] - base)
            n_windows = (
                np.minimum(stop, offsets[row + 1] - base - window_sizes.length + 1)
                - start
            )
            row, start, n_windows, anchor, route = (
                c[n_windows > 0] for c in (row, start, n_windows, anchor, route)
            )
            text = _extract_substrings(
                chunk, start, n_windows + window_sizes.length - 1
            )
            position = origins[row] + base + start - offsets[row]
            yield Fragments(
                doc_ids[row], position, n_windows, anchor - start, route, text
            )


def batch_fragments(parts: Iterable[Fragments], batch_size: int) -> Iterator[Fragments]:
    """Combine fragments into batches of approximately `batch_size` rows."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part.doc)
        if n_buffered >= batch_size:
            batch = Fragments.joined(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield Fragments.joined(buffer)


def min_doc_per_code(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document ID for each code."""
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids


def _find_anchor_runs(
    chunk: np.ndarray, window_sizes: WindowSizes
) -> tuple[np.ndarray, ...]:
    """Return the start, stop, anchor position and anchor hash of each run of windows sharing an anchor."""
    words64 = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
    hashes = mix64(mix64(words64[: 8 - ANCHOR_BYTES]) + words64[ANCHOR_BYTES - 8 :])
    position_mask = np.uint64((1 << _CHUNK_BITS) - 1)
    packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minima = reduce_windows(packed_keys, window_sizes.anchor_places, np.minimum)
    starts = np.flatnonzero(run_start_mask(minima))
    anchor = (minima[starts] & position_mask).astype(np.int64)
    route = (minima[starts] >> _CHUNK_BITS).astype(np.int64)
    return starts, np.append(starts[1:], len(minima)), anchor, route


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    width = lengths.max(initial=1)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return from_bytes(
        rows[np.tri(width + 1, width, -1, bool)[lengths]], lengths_to_offsets(lengths)
    )
