"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

A text is parsed as in LZ78 compression: each phrase is the shortest string that is not yet in the
dictionary. Texts that compress well together have similar dictionaries, so the Jaccard index of two
phrase sets is a proxy for compression distance. A fingerprint keeps the smallest hashes of the set
(a bottom-k sketch), from which that index can be estimated.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    greatest,
    lit,
    lower,
    sort_array,
    struct,
    transform,
)

from tapstand.functions.columns import ColumnOrName, column
from tapstand.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    slice_by_size,
    sanitize_text,
)

SIGNATURE_SIZE = 128


def phrases_of(text: str) -> set[str]:
    """Return a text's LZ78 dictionary. An incomplete final phrase is already in the set."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def with_fingerprints(
    df: DataFrame, texts: Mapping[str, ColumnOrName], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add a column per entry in ``texts`` with the full text's ``size`` smallest phrase hashes.

    Null and empty texts get an empty fingerprint. Columns with the same names are replaced. No
    shuffle is needed, and a text repeated across rows or columns of a batch slice is parsed once.
    """
    fields = [f"text_{i}" for i in range(len(texts))]

    def fingerprint_text(text: str) -> np.ndarray:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, phrases_of(text)), np.uint64)
        ordered = np.sort(hashes.astype(np.int32))
        return np.delete(ordered, np.flatnonzero(ordered[1:] == ordered[:-1]))[:size]

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_bytes = sum(
                pc.binary_length(field).to_numpy() for field in batch.flatten()
            )
            for rows in (
                batch[chunk] for chunk in slice_by_size(row_bytes, SLICE_BYTES)
            ):
                encoded = pa.concat_arrays(rows.flatten()).dictionary_encode()
                sketches = to_list_array(
                    [fingerprint_text(t) for t in encoded.dictionary.to_pylist()],
                    pa.int32(),
                )
                indices = encoded.indices.to_numpy().reshape(len(fields), -1)
                yield pa.StructArray.from_arrays(
                    [sketches.take(idx) for idx in indices], fields
                )

    schema = ", ".join(f"{field} array<int>" for field in fields)
    input_cols = [
        sanitize_text(text).alias(field) for field, text in zip(fields, texts.values())
    ]
    fingerprints = arrow_udf(fingerprint_batches, schema)(struct(*input_cols))
    return df.withColumns(
        {name: fingerprints[field] for name, field in zip(texts, fields)}
    )


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard index of two phrase sets from their fingerprints of ``size`` hashes.

    The smallest hashes of the union are a uniform sample of it. Two empty fingerprints give 1, and
    a null fingerprint gives null.
    """
    left, right = column(left), column(right)
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection = array_intersect(sample, array_intersect(left, right))
    return 1 - (F.size(sample) - F.size(intersection)) / greatest(
        F.size(sample), lit(1)
    )


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as colon-separated hexadecimal hashes."""
    return lower(array_join(transform(column(fingerprint), _unsigned_hex), ":"))


def _unsigned_hex(value: Column) -> Column:
    return F.hex(value.cast("long").bitwiseAND(0xFFFFFFFF))
