"""Process text with NumPy and Arrow in small batches to limit Python worker memory usage."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tapstand.functions.columns import ColumnOrName, column
from tapstand.operators.selection import compute_once

SLICE_BYTES = 2 << 20
TEXT_CHUNK_CHARS = 1 << 19

_END_OF_WORD = re.compile(r"(?<=\S)[ \n]")


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column(text)), lit(""))


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: Iterable[int], target_size: int) -> list[slice]:
    """Split items into contiguous slices that may exceed ``target_size`` by less than one item."""
    offsets = sizes_to_offsets(sizes)[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*slice_starts, len(offsets)])]


def to_list_array(rows: list[np.ndarray], element_type: pa.DataType) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array."""
    offsets = pa.array(sizes_to_offsets([len(row) for row in rows]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(rows), element_type)
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield batches of row indices and text chunks. Only long texts are split, at word boundaries.

    Split points depend only on the text itself, so results are independent of partitioning.
    """
    row_indices, chunks = [], []
    for row_index, text in enumerate(texts.to_pylist()):
        chunk_starts = [0]
        while boundary := _END_OF_WORD.search(
            text, chunk_starts[-1] + TEXT_CHUNK_CHARS
        ):
            chunk_starts.append(boundary.start())
        row_indices += [row_index] * len(chunk_starts)
        chunks += [
            text[start:stop] for start, stop in pairwise([*chunk_starts, len(text)])
        ]
    for batch_slice in slice_by_size(
        [len(chunk) for chunk in chunks], TEXT_CHUNK_CHARS
    ):
        yield np.array(row_indices[batch_slice]), chunks[batch_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: ColumnOrName, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, a few megabytes at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield func(texts[batch_slice])
                _release_memory()

    return arrow_udf(apply, return_type)(sanitize_text(text))


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add an expensive struct's fields as columns. It is evaluated once, even if filtered on."""
    first, *rest = names
    fields = {name: column(first)[name] for name in [first, *rest]}
    return compute_once(df, first, struct).withColumns(fields)


def map_text_batches(
    func: Callable[[pa.RecordBatch], pa.Table], df: DataFrame, schema: str
) -> DataFrame:
    """Map ``func`` over record batches of a few megabytes of ``text``, which must be non-null."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                yield from func(batch[batch_slice]).to_batches()
                _release_memory()

    return df.mapInArrow(apply, schema)


def _release_memory() -> None:
    """Release unused Arrow memory, which Spark's idle Python workers would otherwise retain."""
    pa.default_memory_pool().release_unused()
