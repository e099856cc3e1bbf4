"""Normalise text to lower-case letters and single word separators, encoded as 16-bit symbols."""

import sys
from functools import cache

import numpy as np
import regex

from tapstand.llm.batches import sizes_to_offsets

WORD_SEPARATOR = 0
SYMBOL_BITS = 16

# Surrogate and private-use code points are never letters, so letters beyond 16 bits hash into them.
_SPARE_CODES = range(0xD800, 0xF900)


@cache
def symbol_table() -> np.ndarray:
    """Map code points to symbols: lower case for letters and marks, else ``WORD_SEPARATOR``."""
    table = np.full(sys.maxunicode + 1, WORD_SEPARATOR, np.uint16)
    all_characters = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    for letter in regex.findall(r"[\p{L}\p{M}]", all_characters):
        code = ord(letter.lower()[0])
        table[ord(letter)] = (
            _SPARE_CODES[code % len(_SPARE_CODES)] if code >> SYMBOL_BITS else code
        )
    return table


def encode_symbols(
    texts: list[str], symbol_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols, with one separator after each word, and the text offsets."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    symbols = symbol_lookup.take(code_points)
    is_letter = symbols != WORD_SEPARATOR
    keep_mask = is_letter | np.roll(is_letter, 1)
    starts = sizes_to_offsets([len(text) + 1 for text in texts])[:-1]
    return symbols[keep_mask], sizes_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )
