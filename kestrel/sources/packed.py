"""Packed float16 series <-> ARRAY<DOUBLE> columns, one Arrow batch at a time.

Each batch is decoded with one vectorised NumPy call; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

N_DAYS = 365
# Series that are worked on at a time: a batch holds thousands, and every step makes several copies of them.
SERIES_AT_ONCE = 512


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch, a few at a time, so that a task's memory does not depend on the size of its batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, SERIES_AT_ONCE):
            yield batch.slice(start, SERIES_AT_ONCE)


def _decode_column(col: pa.Array, n: int) -> pa.Array:
    """BINARY values of 2n bytes -> list<double> of n values (NaN -> null)."""
    col = col.cast(pa.binary()) if col.type != pa.binary() else col
    n_rows = len(col)
    good = np.zeros(n_rows, dtype=bool)
    if n_rows:
        lengths = np.array([-1 if v is None else len(v) for v in col.to_pylist()]) if col.null_count else None
        if lengths is None:
            offsets = np.frombuffer(col.buffers()[1], dtype=np.int32)[col.offset: col.offset + n_rows + 1]
            lengths = np.diff(offsets)
        good = lengths == 2 * n
    kept = col.filter(pa.array(good)) if not good.all() else col
    if len(kept):
        data = np.frombuffer(b"".join(kept.to_pylist()), dtype="<f2").astype(np.float64) if kept.null_count \
            else _contiguous(kept)
    else:
        data = np.zeros(0, dtype=np.float64)
    values = pa.array(data, mask=np.isnan(data), type=pa.float64())
    counts = np.where(good, n, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    mask = pa.array(~good)
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=mask)


def _contiguous(col: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(col.buffers()[1], dtype=np.int32)[col.offset: col.offset + len(col) + 1]
    raw = np.frombuffer(col.buffers()[2], dtype=np.uint8)[offsets[0]: offsets[-1]]
    return raw.view("<f2").astype(np.float64)


def unpack_series(df: DataFrame, col: str = "vector", out: str = "values", n: int = N_DAYS) -> DataFrame:
    """Replace a packed little-endian float16 column with ARRAY<DOUBLE>.

    A value that is not exactly ``2n`` bytes becomes NULL; NaN becomes NULL.
    """
    fields = [f for f in df.schema.fields if f.name != col]
    schema = StructType(fields + [StructField(out, ArrayType(DoubleType()), True)])
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            arrays = [b.column(b.schema.get_field_index(c)) for c in names]
            arrays.append(_decode_column(b.column(b.schema.get_field_index(col)), n))
            yield pa.RecordBatch.from_arrays(arrays, names=names + [out])

    return df.mapInArrow(run, schema)


def _encode_column(col: pa.Array, n: int) -> pa.Array:
    """list<double> -> BINARY of float16 values, vectorised over the batch."""
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    missing = np.isnan(flat)
    bits = flat.astype("<f2").view("<u2").copy()
    bits[missing] = 0x7E00
    offs = np.asarray(col.offsets, dtype=np.int64)
    offs = ((offs - offs[0]) * 2).astype(np.int32)
    validity = pa.py_buffer(np.packbits(np.asarray(col.is_valid()), bitorder="little").tobytes())
    return pa.Array.from_buffers(pa.binary(), len(col), [validity, pa.py_buffer(offs.tobytes()),
                                                          pa.py_buffer(bits.tobytes())])


def pack_series(df: DataFrame, col: str = "values", out: str = "vector", n: int = N_DAYS) -> DataFrame:
    """Replace an ARRAY<DOUBLE> column with packed little-endian float16 bytes.

    Values round to the nearest float16 (ties to even); NULL becomes 0x7E00.
    """
    fields = [f for f in df.schema.fields if f.name != col]
    schema = StructType(fields + [StructField(out, BinaryType(), True)])
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            arrays = [b.column(b.schema.get_field_index(c)) for c in names]
            arrays.append(_encode_column(b.column(b.schema.get_field_index(col)), n))
            yield pa.RecordBatch.from_arrays(arrays, names=names + [out])

    return df.mapInArrow(run, schema)
