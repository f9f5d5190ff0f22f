"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Token ids and offsets are packed as little-endian unsigned 32-bit integers in one binary value per document, which is
the layout that training data loaders memory-map. Use `unpack` to convert them to arrays.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from larkspur.errors import TooManyValuesError
from larkspur.functions.quoting import quote
from larkspur.llm.batches import (
    Batches,
    from_bytes,
    map_arrow_partitions,
    lengths_to_offsets,
    run_start_mask,
    split_batches,
    to_bytes,
)
from larkspur.llm.documents import as_bytes, select_id_and_text, as_id
from larkspur.llm.pretokenizer import Pretokenizer
from larkspur.plans.layout import spread

_MAX_RANK_FILE_BYTES = 32 << 20
_NO_MERGE = np.iinfo(np.int32).max
_MAX_CACHED_PIECES = 150_000
_MAX_CACHED_BYTES = 16 << 20

# Longer pieces are merged individually with a heap, since vectorised merging needs one pass per merge.
_SHORT_PIECE_BYTES = 48


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id (which is also their rank), and a merge table from id pairs to merged token ids."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a local rank file with a Base64 token and its rank on each line. Only the driver needs the file."""
        if Path(path).stat().st_size > _MAX_RANK_FILE_BYTES:
            raise TooManyValuesError(
                f"{path} is too large to broadcast as a vocabulary"
            )
        fields = Path(path).read_bytes().split()
        return cls.from_ranks(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            )
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Self:
        """Build a vocabulary from `ranks`, which must include all 256 single-byte tokens."""
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        return cls(
            tokens,
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pairs,
            merged,
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token id for each pair, or `_NO_MERGE` if there is none."""
        pair_keys = left << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged[indices], _NO_MERGE
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, packed token `ids` and packed starting byte `offsets`.

    With `round_trip`, the `decoded` column of `decode` is added in the same pass.

    Texts are encoded in full, without special tokens and without a shuffle. Null or empty text has no tokens. Rows
    with null or duplicate ids are encoded normally, and other columns are ignored.
    """
    # Broadcast only the fields: unlike a task closure, a broadcast does not serialize the classes it references.
    broadcast_fields = docs.sparkSession.sparkContext.broadcast(
        (vars(vocabulary), vars(Pretokenizer.build()))
    )

    def encode_partition(batches: Batches) -> Iterator[list]:
        vocab = Vocabulary(**broadcast_fields.value[0])
        pretokenizer = Pretokenizer(**broadcast_fields.value[1])
        cache = _PieceCache(vocab)
        token_lengths = pc.binary_length(vocab.tokens).fill_null(0).to_numpy()
        for batch in split_batches(batches, "text"):
            data, text_offsets = to_bytes(batch["text"])
            ids = cache.encode(
                from_bytes(data, pretokenizer.boundaries(data, text_offsets))
            )
            starts = lengths_to_offsets(token_lengths.take(ids))
            bounds = np.searchsorted(starts, text_offsets)
            offsets = starts[:-1] - np.repeat(text_offsets[:-1], np.diff(bounds))
            packed = [
                from_bytes(values.astype("<u4"), bounds) for values in (ids, offsets)
            ]
            yield [
                batch["doc_id"],
                np.diff(bounds),
                *packed,
                _decode_ids(vocab.tokens, *packed) if round_trip else None,
            ]

    text_df = spread(select_id_and_text(docs, id_column, text_column))
    encoded_df = map_arrow_partitions(
        text_df,
        encode_partition,
        "doc_id long, n_tokens long, ids binary, offsets binary, decoded binary",
    )
    return encoded_df if round_trip else encoded_df.drop("decoded")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's packed token ids, returning `doc_id`, `ids` and the `decoded` bytes.

    Null `ids` decode to empty bytes. `decoded` is null for a corrupt row: one with an out-of-vocabulary id or, if the
    input has the `offsets` column from `encode`, with a token that does not start at its recorded offset.
    """
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_partition(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "ids", 4 << 20):
            yield [
                batch["doc_id"],
                batch["ids"],
                _decode_ids(broadcast_tokens.value, batch["ids"], batch["offsets"]),
            ]

    offsets = (
        col("offsets")
        if ("offsets", "binary") in encoded_df.dtypes
        else lit(None).cast("binary")
    )
    input_df = encoded_df.select(
        as_id("doc_id").alias("doc_id"),
        as_bytes("ids").alias("ids"),
        offsets.alias("offsets"),
    )
    return map_arrow_partitions(
        input_df, decode_partition, "doc_id long, ids binary, decoded binary"
    )


def unpack(column: str) -> Column:
    """Convert a packed binary column to an array of integers."""
    packed = quote(column)
    uint32_sql = " + ".join(
        f"bigint(conv(hex(substr({packed}, 4 * i + {n + 1}, 1)), 16, 10)) * {256**n}"
        for n in range(4)
    )
    return expr(
        f"transform(array_repeat(0, int(length({packed}) / 4)), (_, i) -> {uint32_sql})"
    )


def _decode_ids(tokens: pa.Array, packed_ids: pa.Array, offsets: pa.Array) -> pa.Array:
    data, byte_bounds = to_bytes(packed_ids)
    if (byte_bounds % 4).any():
        raise ValueError("packed ids take four bytes each")
    ids, bounds = data.view("<u4"), byte_bounds // 4
    pieces = tokens.take(pa.array(ids, mask=ids >= len(tokens)))
    text, starts = to_bytes(pieces)
    actual_offsets = from_bytes(
        (starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))).astype("<u4"),
        bounds,
    )
    all_in_vocab = (
        np.diff(np.searchsorted(pc.indices_nonzero(pieces.is_null()), bounds)) == 0
    )
    is_valid = pc.and_(
        pa.array(all_in_vocab), pc.equal(actual_offsets, offsets).fill_null(True)
    )
    return pc.if_else(is_valid, from_bytes(text, starts[bounds]), None)


class _PieceCache:
    """Per-task cache of token ids by piece. Seeded with the vocabulary, so a piece that is a token is never split."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pieces = vocabulary.tokens
        self._ids = from_bytes(
            np.arange(len(self._pieces), dtype=np.int32),
            np.arange(len(self._pieces) + 1),
        )

    def encode(self, pieces: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of all pieces."""
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode(
            null_encoding="encode"
        )
        codes = encoded.indices.to_numpy()
        cached = np.unique(codes[: len(self._pieces)], return_index=True)[1]
        ids = pa.concat_arrays(
            [
                self._ids.take(cached),
                _merge_pieces(encoded.dictionary[len(cached) :], self._vocabulary),
            ]
        )
        # Frequent pieces appear early, so a full cache stops growing instead of evicting entries.
        if (
            len(self._pieces) < len(self._vocabulary.tokens) + _MAX_CACHED_PIECES
            and ids.nbytes < _MAX_CACHED_BYTES
        ):
            self._pieces, self._ids = encoded.dictionary, ids
        return to_bytes(ids.take(codes[len(codes) - len(pieces) :]))[0].view(np.int32)


def _merge_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each piece as packed ids: start from bytes and keep merging the lowest-rank pair, leftmost on ties."""
    data, offsets = to_bytes(pieces)
    lengths = np.diff(offsets)
    ids = vocabulary.byte_ids[data]
    piece_indices = np.repeat(np.arange(len(pieces)), lengths)
    is_short = (lengths <= _SHORT_PIECE_BYTES)[piece_indices]
    results = [
        (ids[:0], piece_indices[:0]),
        *_merge_vectorised(ids[is_short], piece_indices[is_short], vocabulary),
    ]
    for piece_index in np.flatnonzero(lengths > _SHORT_PIECE_BYTES):
        merged = _merge_by_heap(
            ids[offsets[piece_index] : offsets[piece_index + 1]], vocabulary
        )
        results.append((merged, np.full(len(merged), piece_index)))
    ids, piece_indices = map(np.concatenate, zip(*results))
    ordered_ids = ids[np.argsort(piece_indices, kind="stable")].astype(np.int32)
    return from_bytes(
        ordered_ids,
        lengths_to_offsets(np.bincount(piece_indices, minlength=len(pieces))),
    )


def _merge_vectorised(
    ids: np.ndarray, piece_indices: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple]:
    """Apply one merge per piece in each pass, yielding the token ids and piece indices of fully merged pieces."""
    merges = vocabulary.merge_of(ids, np.roll(ids, -1))
    merges[np.roll(run_start_mask(piece_indices), -1)] = _NO_MERGE
    while len(ids):
        starts = np.flatnonzero(run_start_mask(piece_indices))
        ends = np.append(starts[1:], len(ids))
        best_pos = (
            np.minimum.reduceat(merges << 32 | np.arange(len(ids)), starts) & 0xFFFFFFFF
        )
        can_merge = merges[best_pos] != _NO_MERGE
        is_active = np.repeat(can_merge, ends - starts)
        yield ids[~is_active], piece_indices[~is_active]

        pos = best_pos[can_merge]
        ids[pos], merges[pos], is_active[pos + 1] = merges[pos], _NO_MERGE, False
        pos_with_prev = pos[pos > starts[can_merge]]
        pos_with_next = pos[pos + 2 < ends[can_merge]]
        merges[pos_with_prev - 1] = vocabulary.merge_of(
            ids[pos_with_prev - 1], ids[pos_with_prev]
        )
        merges[pos_with_next] = vocabulary.merge_of(
            ids[pos_with_next], ids[pos_with_next + 2]
        )
        ids = ids[is_active]
        merges = merges[is_active]
        piece_indices = piece_indices[is_active]


def _merge_by_heap(piece: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge a single piece in O(n log n) time using a heap and a linked list of its tokens."""
    ids, size = piece.tolist(), len(piece)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    merges = [*vocabulary.merge_of(piece[:-1], piece[1:]).tolist(), _NO_MERGE]
    heap = sorted((merged_id, pos) for pos, merged_id in enumerate(merges))
    while heap[0][0] != _NO_MERGE:
        merged_id, pos = heapq.heappop(heap)
        if merges[pos] != merged_id:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos] = merged_id, None
        merges[pos] = merges[removed_pos] = _NO_MERGE
        next_pos[pos] = next_pos[removed_pos]
        prev_pos[next_pos[pos]] = pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if left >= 0 and right < size:
                merges[left] = int(vocabulary.merge_of(ids[left], ids[right]))
                heapq.heappush(heap, (merges[left], left))
    return np.array([token for token in ids if token is not None])
