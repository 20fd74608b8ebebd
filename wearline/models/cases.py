"""Numeric training data, stored in blocks for iterative algorithms.

Serialising rows from Spark to Python costs far more per value than the computation itself. Each block packs a matrix of
many rows into one binary value, so that cost is paid once, at packing time, rather than on every pass.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wearline.models.summation import sum_over_partitions
from wearline.operators.splits import SPLIT, TRAIN, in_split
from wearline.operators.windows import BatchStep
from wearline.storage import create_scratch_folder

# A block's split name and its matrix, projected to the requested columns.
Block = tuple[str, np.ndarray]

# Small enough for intermediate results to fit in the CPU cache.
_ROWS_PER_BLOCK = 1_024
_BLOCKS_SCHEMA = f"{SPLIT} string, n bigint, sums array<double>, matrix binary"
_CODEC = "zstd"
# Spark reads thousands of blobs per batch, but never more than a row group. The blobs are already compressed.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
}


@dataclass(frozen=True, eq=False)
class Cases:
    """A dataset stored as `blocks`. Each holds `n` rows of one split as a `matrix`, plus the `sums` of its `columns`."""

    blocks: DataFrame
    columns: list[str]

    @classmethod
    def of(cls, data: "DataFrame | Cases", columns: Sequence[str]) -> "Cases":
        """Pack and store the given columns, unless already packed. Without a split column, all rows are `TRAIN`."""
        if isinstance(data, Cases):
            return data
        columns = list(dict.fromkeys(columns))
        data = (
            data.dropna(subset=SPLIT)
            if SPLIT in data.columns
            else data.withColumn(SPLIT, lit(TRAIN))
        )
        return cls(
            store_blocks(data.select(SPLIT, *columns).mapInArrow(*packing(columns))),
            columns,
        )

    def only(self, *splits: str) -> "Cases":
        """Filter the dataset to the given splits."""
        return replace(self, blocks=self.blocks.where(in_split(*splits)))

    def means(self, column: str) -> dict[str, tuple[int, float]]:
        """Return the row count and the mean of `column` for each non-empty split."""
        mean = F.sum(col("sums")[self.columns.index(column)]) / F.sum("n")
        return {
            split: (n, value)
            for split, n, value in self.blocks.groupBy(SPLIT)
            .agg(F.sum("n"), mean)
            .collect()
        }

    def reader(
        self, columns: Sequence[str]
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Block]]:
        """Return an executor-side function that unpacks the given columns from batches of `blocks`."""
        num_columns = len(self.columns)
        column_indices = [self.columns.index(name) for name in columns]

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                for split, n, blob in zip(
                    batch[SPLIT].to_pylist(), batch["n"].to_pylist(), batch["matrix"]
                ):
                    values = np.frombuffer(
                        pa.decompress(blob.as_buffer(), 8 * num_columns * n, _CODEC)
                    )
                    yield split, values.reshape(num_columns, n)[column_indices].T

        return unpack

    def first(self, columns: Sequence[str]) -> np.ndarray:
        """Return the given columns of an arbitrary row. The dataset must not be empty."""
        _, values = next(
            self.reader(columns)(
                [pa.RecordBatch.from_pylist([self.blocks.first().asDict()])]
            )
        )
        return values[0].copy()

    def total(
        self, columns: Sequence[str], block_fn: Callable[[str, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply `block_fn` to each block's split and matrix, and sum the resulting vectors."""
        unpack = self.reader(columns)
        return sum_over_partitions(
            self.blocks,
            lambda batches: sum(block_fn(*block) for block in unpack(batches)),
        )


def packing(columns: Sequence[str]) -> BatchStep:
    """Return the batch step that packs the given columns into `Cases` blocks, grouped by split."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [batch[name].to_numpy(zero_copy_only=False) for name in columns],
                np.float64,
            )
            for split in batch[SPLIT].unique().to_pylist():
                split_values = values.compress(
                    pc.equal(batch[SPLIT], split).to_numpy(zero_copy_only=False), axis=1
                )
                chunks = np.split(
                    split_values,
                    range(_ROWS_PER_BLOCK, split_values.shape[1], _ROWS_PER_BLOCK),
                    axis=1,
                )
                yield pa.RecordBatch.from_pylist(
                    [_pack_block(split, chunk) for chunk in chunks]
                )

    return pack, _BLOCKS_SCHEMA


def store_blocks(blocks: DataFrame) -> DataFrame:
    """Write rows with large compressed blobs to Parquet in a scratch folder, and read them back."""
    path = f"{create_scratch_folder(blocks.sparkSession)}/blocks"
    blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def _pack_block(split: str, column_values: np.ndarray) -> dict[str, object]:
    matrix = pa.compress(column_values.tobytes(), _CODEC, asbytes=True)
    return {
        SPLIT: split,
        "n": column_values.shape[1],
        "sums": column_values.sum(axis=1),
        "matrix": matrix,
    }
