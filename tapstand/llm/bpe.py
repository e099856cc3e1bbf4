"""Byte-level byte-pair encoding and decoding, with the ``tokenizers`` library over Arrow batches.

The library operates on characters, so its vocabulary maps each byte to a printable character.
Decoding inverts that mapping. Neither operation requires a shuffle.
"""

import base64
import codecs
import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Tokenizer, models, pre_tokenizers

from tapstand.functions import column
from tapstand.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    slice_by_size,
    with_struct_fields,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_ID_FIELDS = {"token_ids": "array<int>"}
_OFFSET_FIELDS = {"token_starts": "array<int>", "token_ends": "array<int>"}
_DECODED_FIELDS = {
    "decoded_bytes": "binary",
    "decoded_text": "string",
    "split_head": "binary",
    "split_tail": "binary",
}

_WORDS_PER_CALL = 256
_IDS_PER_SLICE = 1 << 20
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next unused one from U+0100."""
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


def load_tokenizer(ranks_path: str | None = None) -> Tokenizer:
    """Build a tokenizer from a local file with one base64 token and its rank per line.

    Defaults to ``DEFAULT_RANKS`` in the ``TOKENIZER_DIR`` directory. The library's standard
    byte-level pre-tokenizer splits text into contractions, letters, digits, other symbols and
    whitespace. There are no special tokens.
    """
    path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
    byte_to_char = bytes_to_unicode()
    ranks = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in batched(path.read_bytes().split(), 2)
    }
    # Adjacent tokens can merge if their concatenation is in the vocabulary, lowest rank first.
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def encode(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text", offsets: bool = True
) -> DataFrame:
    """Add ``token_ids`` for each full text, and optionally ``token_starts`` and ``token_ends``.

    Offsets are zero-based, end-exclusive code point indices. If a character is split across tokens,
    each token's span includes it. Null and empty texts produce no tokens. Existing columns with
    the same names are overwritten.
    """
    codec = _Codec(tokenizer)
    fields = _ID_FIELDS | (_OFFSET_FIELDS if offsets else {})
    result = apply_text_udf(
        lambda texts: _to_struct_array(codec.encode(texts, offsets), fields),
        text_col,
        _to_ddl(fields),
    )
    return with_struct_fields(df, result, fields)


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into ``decoded_bytes``, with the complete characters in ``decoded_text``.

    A token window may start or end mid-character. Those bytes are excluded from the text and
    returned as ``split_head`` and ``split_tail``, to be concatenated with the adjacent window's.
    Other invalid sequences, and null or unknown IDs, become U+FFFD. A null array is treated as
    empty. Existing columns with the same names are overwritten.
    """
    codec = _Codec(tokenizer)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(
                pc.list_value_length(batch).to_numpy(), _IDS_PER_SLICE
            ):
                yield _to_struct_array(
                    codec.decode(batch[batch_slice]), _DECODED_FIELDS
                )

    decoded = arrow_udf(decode_batches, _to_ddl(_DECODED_FIELDS))(
        coalesce(column(ids_col), array())
    )
    return with_struct_fields(df, decoded, _DECODED_FIELDS)


def round_trip(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text", offsets: bool = True
) -> DataFrame:
    """Encode and then decode text to verify the IDs, using a single Python worker per task."""
    codec = _Codec(tokenizer)
    fields = _ID_FIELDS | (_OFFSET_FIELDS if offsets else {}) | _DECODED_FIELDS

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoded = codec.encode(texts, offsets)
        return _to_struct_array(encoded + codec.decode(encoded[0]), fields)

    result = apply_text_udf(encode_and_decode, text_col, _to_ddl(fields))
    return with_struct_fields(df, result, fields)


class _Codec:
    """Encodes and decodes slices of an Arrow batch."""

    def __init__(self, tokenizer: Tokenizer):
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        rank_to_token = {rank: token for token, rank in tokenizer.get_vocab().items()}
        token_strings = (
            rank_to_token.get(rank, "") for rank in range(max(rank_to_token) + 1)
        )
        tokens = [
            token.translate(char_to_byte).encode("latin-1") for token in token_strings
        ]
        self.tokenizer = tokenizer
        self.token_bytes = pa.array([*tokens, "\N{REPLACEMENT CHARACTER}".encode()])
        self.token_sizes = np.array(list(map(len, tokens)), np.int32)

    def encode(self, texts: pa.Array, offsets: bool) -> list[pa.Array]:
        data, text_offsets = _flatten_text_bytes(texts)
        is_boundary = _word_boundaries(data)
        is_boundary[text_offsets] = True
        words = _cut(data, np.flatnonzero(is_boundary)).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices).flatten()
        token_offsets = sizes_to_offsets(self.token_sizes[ids.to_numpy()])
        row_offsets = np.searchsorted(token_offsets, text_offsets).astype(np.int32)
        spans = _character_spans(data, token_offsets, row_offsets) if offsets else []
        return [
            pa.ListArray.from_arrays(row_offsets, values) for values in [ids, *spans]
        ]

    def decode(self, rows: pa.ListArray) -> list[pa.Array]:
        ids = rows.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.token_sizes)
        tokens = self.token_bytes.take(
            np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
        )
        row_offsets = sizes_to_offsets(pc.list_value_length(rows).to_numpy()).astype(
            np.int32
        )
        row_bytes = pc.binary_join(pa.ListArray.from_arrays(row_offsets, tokens), b"")
        return [
            row_bytes,
            *map(pa.array, zip(*map(_decode_partial_utf8, row_bytes.to_pylist()))),
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating those the pre-tokenizer will split again for a 2x speedup."""
        # Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, word_offsets = _flatten_text_bytes(words)
        split_mask = ~_word_boundaries(data)[word_offsets]
        split_mask[::_WORDS_PER_CALL] = True
        texts = _cut(data, word_offsets[split_mask]).to_pylist()
        encoded = (self.tokenizer.encode_batch_fast([text])[0].ids for text in texts)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        list_offsets = np.searchsorted(
            sizes_to_offsets(self.token_sizes[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), ids)


def _to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def _to_struct_array(columns: list[pa.Array], fields: dict[str, str]) -> pa.StructArray:
    return pa.StructArray.from_arrays(columns, list(fields))


def _flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their byte offsets."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def _cut(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space or newline follows a visible ASCII character.

    Pre-tokenizer matches never cross these boundaries, so each distinct word is encoded only once.
    """
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ((after == 0x20) | (after == 0x0A)) & (before > 0x20) & (before < 0x7F)
    )
    return is_boundary


def _character_spans(
    data: np.ndarray, token_offsets: np.ndarray, row_offsets: np.ndarray
) -> list[np.ndarray]:
    is_continuation = (data & 0xC0) == 0x80
    cumulative_chars = np.zeros(len(data) + 1, np.int32)
    np.cumsum(~is_continuation, out=cumulative_chars[1:])
    char_offsets = cumulative_chars[token_offsets]
    row_char_starts = np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
    starts = char_offsets[:-1] - is_continuation[token_offsets[:-1]]
    return [starts - row_char_starts, char_offsets[1:] - row_char_starts]


def _decode_partial_utf8(data: bytes) -> tuple[str, bytes, bytes]:
    start = len(data[:3]) - len(data[:3].lstrip(_CONTINUATION_BYTES))
    text, consumed = codecs.utf_8_decode(data[start:], "replace", False)
    return text, data[:start], data[start + consumed :]
