"""BPE encoding and decoding that produces the same ids and texts as the SentencePiece library.

Each operation is a single map over Arrow batches, with no shuffle. BPE merges are vectorized in
NumPy over each batch's distinct words. Only the vocabulary is broadcast, so executors do not need
the model file.
"""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm import ragged
from gridloom.llm.frames import add_columns
from gridloom.llm.piece_merges import MergeTable
from gridloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

SPACE = ord(" ")


class PieceCodec:
    """Encode and decode Arrow arrays using a model's lookup tables."""

    def __init__(
        self, model: PieceModel, add_begin: bool = False, add_end: bool = False
    ) -> None:
        self._before = [model.begin_id] * add_begin
        self._after = [model.end_id] * add_end
        if None in self._before + self._after:
            raise ValueError(
                "the model lacks the begin or end piece that was asked for"
            )
        if any(re.search("[^ ] ", piece) for piece in model.pieces):
            raise ValueError("the model's pieces must not span words")
        self._merges = MergeTable(model)
        self._kinds = np.array(model.kinds, np.int8)
        self._prefix = " " if model.dummy_prefix else ""
        special_surfaces = {CONTROL: b"", UNKNOWN: model.unknown_surface}
        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece.encode())
            )
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        byte_ids = np.flatnonzero(self._kinds == BYTE).tolist()
        self._byte_ids = np.array(sorted(byte_ids, key=surfaces.__getitem__), np.int32)
        # The second half of the table is for a text's first piece, with the dummy prefix stripped.
        stripped_surfaces = [
            surface.removeprefix(self._prefix.encode()) if kind == NORMAL else surface
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + stripped_surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as an empty string."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        data, text_offsets = ragged.flatten_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = ragged.binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return self._framed(encoded.flatten().to_numpy(), offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the text for each id list, or null if it contains a null or out-of-range id."""
        offsets = ragged.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_invalid = (ids < 0) | (ids >= len(self._kinds))
        ids = np.where(is_invalid, 0, ids)
        kinds = self._kinds[ids]
        non_control = np.append(np.flatnonzero(kinds != CONTROL), len(ids))
        first_piece = non_control[np.searchsorted(non_control, offsets[:-1])]
        ids[first_piece[first_piece < offsets[1:]]] += len(self._kinds)
        data, piece_offsets = ragged.flatten_bytes(self._surfaces.take(ids))
        raw_texts = ragged.binary_array(data, piece_offsets[offsets]).to_pylist()

        def find_rows(token_mask: np.ndarray) -> set[int]:
            return set(
                np.searchsorted(offsets, np.flatnonzero(token_mask), side="right") - 1
            )

        texts = [text.decode(errors="replace") for text in raw_texts]
        split_byte_rows = find_rows((kinds[:-1] == CONTROL) & (kinds[1:] == BYTE))
        for row in split_byte_rows | {
            row for row, text in enumerate(texts) if "�" in text
        }:
            row_slice = slice(offsets[row], offsets[row + 1])
            texts[row] = self._decode_broken(ids[row_slice], kinds[row_slice])
        for row in find_rows(is_invalid):
            texts[row] = None
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = ragged.flatten_bytes(words)
        char_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        offsets = ragged.lengths_to_offsets(
            pc.utf8_length(words.view(pa.large_string())).to_numpy()
        )
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        symbols = self._merges.merge(self._merges.symbols_of(code_points), offsets[:-1])
        # Byte fallback: an out-of-vocabulary character is encoded as one id per UTF-8 byte.
        unknown = np.flatnonzero(symbols >= self._merges.n_pieces)
        n_ids = (symbols >= 0).astype(np.int64)
        n_ids[unknown] = char_starts[unknown + 1] - char_starts[unknown]
        ids = np.repeat(symbols, n_ids)
        fallback_bytes = data[
            ragged.concat_ranges(char_starts[unknown], n_ids[unknown])
        ]
        ids[ids >= self._merges.n_pieces] = self._byte_ids[fallback_bytes]
        return ragged.list_array(ragged.lengths_to_offsets(n_ids)[offsets], ids)

    def _framed(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        offset_shifts = np.arange(len(offsets))
        for special_id in self._before:
            ids = np.insert(ids, offsets[:-1], special_id)
            offsets = offsets + offset_shifts
        for special_id in self._after:
            ids = np.insert(ids, offsets[1:], special_id)
            offsets = offsets + offset_shifts
        return ragged.list_array(offsets, ids)

    def _decode_broken(self, ids: np.ndarray, kinds: np.ndarray) -> str:
        """Decode each run of byte pieces separately, replacing each invalid byte with U+FFFD."""
        pieces = zip(self._surfaces.take(ids).to_pylist(), kinds == BYTE)
        runs = (
            b"".join(p[0] for p in run)
            for _, run in groupby(pieces, lambda piece: piece[1])
        )
        escaped = "".join(run.decode(errors="surrogateescape") for run in runs)
        return re.sub(r"[\udc80-\udcff]", "�", escaped)


def encode(
    docs: DataFrame, model: PieceModel, add_begin: bool = False, add_end: bool = True
) -> DataFrame:
    """Tokenize each full `text` into a `token_ids` column, overwriting it if it exists.

    A null or empty text produces only the requested begin and end ids. Invalid UTF-8 bytes are
    treated as U+FFFD. All rows, including duplicates, and all other columns are preserved.
    """
    codec = PieceCodec(model, add_begin, add_end)
    text = F.make_valid_utf8("text")
    return add_columns(
        docs, text, "token_ids ARRAY<INT>", lambda texts: [codec.encode(texts)]
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` column, overwriting it if it exists.

    A null or empty list decodes to an empty string. A list containing a null or out-of-range id
    decodes to null. All rows, including duplicates, and all other columns are preserved.
    """
    codec = PieceCodec(model)
    ids = F.col("token_ids").cast("ARRAY<BIGINT>")
    return add_columns(
        df, ids, "decoded STRING", lambda id_lists: [codec.decode(id_lists)]
    )


def round_trip(
    docs: DataFrame, model: PieceModel, add_begin: bool = False, add_end: bool = True
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    codec = PieceCodec(model, add_begin, add_end)
    text = F.make_valid_utf8("text")

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return add_columns(
        docs, text, "token_ids ARRAY<INT>, decoded STRING", encode_and_decode
    )
