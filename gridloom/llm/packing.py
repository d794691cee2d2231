"""Serialize rows of small integers into one binary block per destination shard for shuffling.

A Spark row takes about 20 bytes in a shuffle even if it only holds three small numbers. Encoded as
varints, the same values take about five.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridloom.llm import ragged

BLOCK_SCHEMA = "shard INT, kind INT, width INT, block BINARY"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "kind": pa.int32(), "width": pa.int32(), "block": pa.binary()}
)


class Chunk(NamedTuple):
    """A matrix of decoded rows that share the same shard and record kind."""

    shard: int
    kind: int
    rows: np.ndarray


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints and return the bytes and their offsets.

    Each byte holds seven bits, low bits first. The high bit is set on all but a value's last byte.
    """
    limits = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
    sizes = np.uint8(1) + (values >= limits[0]) + (values >= limits[1])
    is_large = values >= limits[2]
    sizes[is_large] = np.searchsorted(limits, values[is_large], side="right") + 1
    offsets = ragged.lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) | 0x80
        pending = np.flatnonzero(values > 0x7F)
        positions = positions[pending] + 1
        values = values[pending] >> np.uint64(7)
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints and return the values and the byte offset at which each starts."""
    starts = np.flatnonzero(np.roll(data, 1) < 0x80)
    byte = data[starts]
    values = (byte & 0x7F).astype(np.uint64)
    pending = np.flatnonzero(byte > 0x7F)
    byte_index = 1
    while len(pending):
        byte = data[starts[pending] + byte_index]
        values[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
        pending = pending[byte > 0x7F]
        byte_index = byte_index + 1
    return values.view(np.int64), starts


def pack(kind: int, shards: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Pack `rows` into one block per destination shard, delta-encoding the first column."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    rows = rows.take(order, axis=0)
    block_offsets = ragged.run_offsets(shards)
    width = rows.shape[1]
    previous = np.roll(rows[:, 0], 1)
    previous[block_offsets[:-1]] = 0
    rows[:, 0] -= previous
    data, offsets = _encode_varints(rows.ravel().view(np.uint64))
    shards = shards[block_offsets[:-1]]
    metadata = [shards, np.full(len(shards), kind), np.full(len(shards), width)]
    return pa.record_batch(
        [*metadata, ragged.binary_array(data, offsets[block_offsets * width])],
        _BLOCK_ARROW_SCHEMA,
    )


def unpack(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = 1 << 21
) -> Iterator[Chunk]:
    """Decode blocks into chunks of rows, in order, reading about `batch_bytes` bytes at a time."""
    for batch in ragged.slice_batches(batches, "block", batch_bytes):
        shards, kinds, widths = (
            batch[name].to_numpy() for name in ("shard", "kind", "width")
        )
        for start, end in pairwise(ragged.run_offsets(shards, kinds)):
            data, offsets = ragged.flatten_bytes(batch["block"][start:end])
            values, value_starts = _decode_varints(data)
            rows = values.reshape(-1, widths[start])
            block_offsets = np.searchsorted(value_starts, offsets) // widths[start]
            prefix_sums = ragged.lengths_to_offsets(rows[:, 0])
            rows[:, 0] = prefix_sums[1:] - np.repeat(
                prefix_sums[block_offsets[:-1]], np.diff(block_offsets)
            )
            yield Chunk(shards[start], kinds[start], rows)
