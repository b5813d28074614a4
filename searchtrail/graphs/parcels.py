"""Pack integer rows into compressed blocks to reduce shuffle size.

Shuffled individually, a row of a few small integers takes several times as many bytes as it does
in a sorted, packed block. This matters for jobs that shuffle every edge of a graph many times.
Within a task, the data is held as a matrix of shape (columns, rows).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

PACKED_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), "rows": pa.int64(), "data": pa.binary()}
)

_ROWS_PER_BATCH = 1_000_000


def pack_rows(block_ids: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Pack rows into one compressed record per block id, each sorted by the first column."""
    order = np.lexsort((columns[0], block_ids))
    unique_ids, starts = np.unique(block_ids[order], return_index=True)
    packed = []
    for block_id, indices in zip(unique_ids.tolist(), np.split(order, starts[1:])):
        matrix = np.array([column[indices] for column in columns], np.int64)
        matrix[0] = np.diff(matrix[0], prepend=0)
        # Group bytes by significance (byte shuffle) so that unused high-order bytes compress away.
        data = (
            matrix.view(np.uint8).reshape(len(columns), -1, 8).swapaxes(1, 2).tobytes()
        )
        packed.append(
            {
                "block": block_id,
                "rows": len(indices),
                "data": pa.compress(data, "zstd", True),
            }
        )
    return pa.Table.from_pylist(packed, PACKED_BLOCK_SCHEMA)


def unpack_rows(packed: pa.Table | pa.RecordBatch, num_cols: int) -> np.ndarray:
    """Decompress packed blocks into a single matrix of shape (`num_cols`, total rows)."""
    matrices = [np.empty((num_cols, 0), np.int64)]
    for num_rows, data in zip(packed["rows"].to_pylist(), packed["data"].to_pylist()):
        planes = np.frombuffer(
            pa.decompress(data, 8 * num_cols * num_rows, "zstd"), np.uint8
        )
        matrix = (
            planes.reshape(num_cols, 8, num_rows)
            .swapaxes(1, 2)
            .copy()
            .view(np.int64)[..., 0]
        )
        matrix[0] = matrix[0].cumsum()
        matrices.append(matrix)
    return np.hstack(matrices)


def to_packed_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Pack rows into blocks by their first column modulo `num_blocks`. Nulls are not supported."""

    def pack_matrices(matrices: list[np.ndarray]) -> list[pa.RecordBatch]:
        columns = np.hstack(matrices)
        return pack_rows(columns[0] % num_blocks, *columns).to_batches()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(
                np.array([column.to_numpy() for column in batch.columns], np.int64)
            )
            if (num_rows := num_rows + len(batch)) >= _ROWS_PER_BATCH:
                yield from pack_matrices(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield from pack_matrices(buffer)

    return df.mapInArrow(pack, from_arrow_schema(PACKED_BLOCK_SCHEMA))


def from_packed_blocks(packed: DataFrame, *names: str) -> DataFrame:
    """Unpack blocks into a DataFrame with the given column names."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for idx in range(len(batch)):
                yield pa.record_batch(
                    list(unpack_rows(batch.slice(idx, 1), len(names))), list(names)
                )

    return packed.mapInArrow(unpack, ", ".join(f"{name} long" for name in names))


def apply_per_block(
    func: Callable[..., pa.Table],
    *inputs: DataFrame,
    schema: pa.Schema = PACKED_BLOCK_SCHEMA,
) -> DataFrame:
    """Cogroup inputs by block and call `func` with the block id and one packed table per input."""
    sides = range(len(inputs))

    def apply(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
        return func(
            key[0].as_py(), *(packed.filter(pc.equal(packed["side"], n)) for n in sides)
        )

    tagged = [
        inputs[n].select(*PACKED_BLOCK_SCHEMA.names, lit(n).alias("side"))
        for n in sides
    ]
    grouped = reduce(lambda left, right: left.union(right), tagged).groupBy("block")
    return grouped.applyInArrow(apply, from_arrow_schema(schema))
