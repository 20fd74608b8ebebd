"""Pack documents into fixed-length training sequences, each mixing the sources in their target proportions.

Each source is a queue of documents ordered by hash. Queues are split into hash ranges with similar token counts, so a
source of any size is distributed across tasks, and cumulative sums give each document's token offset in its queue.
`RoundRobin` maps that offset alone to output positions. Texts are tokenised once and token ids are shuffled once.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    array_sort,
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wearline.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from wearline.llm.frames import materialise
from wearline.llm.round_robin import RoundRobin
from wearline.llm.tokens import TOKEN_ID_DTYPE, default_tokenizer, tokenise
from wearline.operators.frames import create_small_dataframe
from wearline.session import shuffle_partitions

_RANGES_PER_TASK = 8
_CHUNK_BYTES = 8 << 20
_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class MixturePacker:
    """Packs sequences of `window` tokens using deficit round-robin over the sources.

    `shares` sets the fraction of each sequence for selected sources. The remainder is split among the other sources in
    proportion to size, so by default each sequence matches the corpus mixture. Tokens are never dropped or repeated:
    once a source is exhausted, its share is redistributed. Sources emit multiples of `grain` tokens, so a larger grain
    gives longer pieces, but the mixture holds across several sequences rather than within each one. With more than
    `max_queues` sources, the smallest ones without an explicit share go into a single overflow queue.
    """

    window: int = 2048
    shares: Mapping[str, float] = field(default_factory=dict)
    grain: int = 1
    max_queues: int = 256
    tokenizer_file: str = field(default_factory=default_tokenizer)
    end_id: int = 1
    pad_id: int = 0

    def __post_init__(self) -> None:
        if min(self.window, self.grain) < 1 or self.max_queues < len(self.shares):
            raise ValueError(
                "window and grain must be at least 1, and max_queues at least the number of shares"
            )
        if (
            any(share <= 0 for share in self.shares.values())
            or math.fsum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must be positive and add up to at most 1")

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Split (doc_id, source, text) rows into pieces that completely fill every sequence except the last.

        Each piece has its document's doc_id, source and doc_tokens, its start and length in that document, its
        sequence_id and offset, and its `ids` in the binary format of `tokenise`. A null text is treated as empty and
        yields only `end_id`, a null source is treated as "", and a long text spans multiple sequences. Rows with null
        or duplicate ids are all packed, other columns are ignored, and empty input produces empty output. The result
        does not depend on partitioning.
        """
        source = coalesce(col("source").cast("string"), lit("")).alias("source")
        hashed = docs.select(
            col("doc_id").cast("long"),
            source,
            xxhash64("doc_id", "text").alias("draw"),
            "text",
        )
        tokens = materialise(tokenise(hashed, self.tokenizer_file, self.end_id))
        sources, queue_sizes = self._queues(tokens)
        schedule = RoundRobin(
            queue_sizes, self._weights(sources, queue_sizes), self.window, self.grain
        )
        queued = _with_queue_offsets(tokens, sources, queue_sizes)
        return queued.mapInArrow(
            partial(_split_batches, schedule=schedule, window=self.window),
            _PIECES_SCHEMA,
        )

    def sequences(self, pieces: DataFrame) -> DataFrame:
        """Assemble pieces into sequences with sequence_id, n_tokens, per-piece doc_ids and offsets, and `input_ids`.

        A short sequence is padded to `window` tokens with `pad_id`, unless its length is a power of two.
        """
        grouped = pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
        )
        pad_length = (
            when(bit_count("n_tokens") == 1, 0)
            .otherwise(self.window - col("n_tokens"))
            .cast("int")
        )
        token_ids = arrow_udf(_concat_token_ids, "array<int>")("parts.ids")
        return grouped.select(
            "sequence_id",
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            concat(token_ids, array_repeat(lit(self.pad_id), pad_length)).alias(
                "input_ids"
            ),
        )

    def _queues(self, tokens: DataFrame) -> tuple[list[str], list[int]]:
        """Return the sources with a dedicated queue and the token count of each queue, with the overflow queue last."""
        sizes = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
        has_share = col("source").isin(list(self.shares))
        dedicated = dict(
            sizes.orderBy(has_share.desc(), desc("size"), "source")
            .limit(self.max_queues)
            .collect()
        )
        total_tokens = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
        return list(dedicated), [
            *dedicated.values(),
            total_tokens - sum(dedicated.values()),
        ]

    def _weights(self, sources: list[str], sizes: list[int]) -> list[float]:
        shares = [self.shares.get(source, 0.0) for source in sources] + [0.0]
        # Even if the explicit shares sum to 1, the other sources need a positive weight so they are packed afterwards.
        remainder = max(1 - sum(shares), 1e-9)
        other_size = sum(
            size for share, size in zip(shares, sizes, strict=True) if not share
        )
        return [
            share or remainder * size / max(other_size, 1)
            for share, size in zip(shares, sizes, strict=True)
        ]


def _with_queue_offsets(
    tokens: DataFrame, sources: list[str], sizes: list[int]
) -> DataFrame:
    """Add each document's `queue` index and its token offset within that queue (`place`)."""
    max_ranges = _RANGES_PER_TASK * shuffle_partitions(tokens.sparkSession)
    n_ranges = lit([1 + max_ranges * size // max(sum(sizes), 1) for size in sizes])
    queue = pmod(
        array_position(lit(sources).cast("array<string>"), col("source")) - 1,
        lit(len(sizes)),
    )
    tokens = tokens.withColumn("queue", queue.cast("int"))
    tokens = tokens.withColumn(
        "range", floor((col("draw") / 2.0**64 + 0.5) * get(n_ranges, "queue"))
    )

    # Collects at most `max_ranges` rows plus two per queue, regardless of corpus size.
    range_totals = sorted(
        tokens.groupBy("queue", "range").agg(F.sum("doc_tokens")).collect()
    )
    base_offsets = []
    running_totals = [0] * len(sizes)
    for queue_id, hash_range, n_tokens in range_totals:
        base_offsets.append((queue_id, hash_range, running_totals[queue_id]))
        running_totals[queue_id] += n_tokens
    base_offsets = create_small_dataframe(
        tokens.sparkSession, base_offsets, "queue int, range long, base long"
    )
    tokens = tokens.join(broadcast(base_offsets), ["queue", "range"])
    range_window = Window.partitionBy("queue", "range").orderBy(
        "draw", "doc_id", "source", "ids"
    )
    offset = F.sum("doc_tokens").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("doc_tokens")
    return tokens.select(
        "doc_id",
        "source",
        "doc_tokens",
        "ids",
        "queue",
        (col("base") + offset).alias("place"),
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], schedule: RoundRobin, window: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["ids"], _CHUNK_BYTES)
    ):
        for queue_id in docs["queue"].unique().to_pylist():
            yield _split_documents(
                docs.filter(pc.equal(docs["queue"], queue_id)),
                queue_id,
                schedule,
                window,
            )


def _split_documents(
    docs: pa.RecordBatch, queue_id: int, schedule: RoundRobin, window: int
) -> pa.RecordBatch:
    """Split one queue's documents at round-robin turn boundaries, then at sequence boundaries."""
    token_ids, doc_bounds = unpack_binary(docs["ids"], TOKEN_ID_DTYPE)
    doc_idx, starts, global_starts = schedule.cut(
        queue_id, docs["place"].to_numpy(), np.diff(doc_bounds)
    )
    global_ends = global_starts + np.diff(
        doc_bounds[doc_idx] + starts, append=len(token_ids)
    )

    seq_counts = (global_ends - 1) // window - global_starts // window + 1
    seq_ids = concat_ranges(global_starts // window, seq_counts)
    doc_idx, global_starts, global_ends = (
        np.repeat(arr, seq_counts) for arr in (doc_idx, global_starts, global_ends)
    )
    offsets = np.maximum(global_starts - seq_ids * window, 0)
    lengths = np.minimum(global_ends - seq_ids * window, window) - offsets
    bounds = lengths_to_offsets(lengths)
    doc_cols = {
        name: docs[name].take(doc_idx) for name in ("doc_id", "source", "doc_tokens")
    }
    piece_cols = {
        "start": bounds[:-1] - doc_bounds[doc_idx],
        "length": lengths,
        "sequence_id": seq_ids,
        "offset": offsets,
    }
    return pa.record_batch(
        {**doc_cols, **piece_cols, "ids": pack_binary(token_ids, bounds)}
    )


def _concat_token_ids(parts: pa.Array) -> pa.Array:
    token_ids, bounds = unpack_binary(parts.flatten(), TOKEN_ID_DTYPE)
    offsets = bounds[lengths_to_offsets(parts.value_lengths().to_numpy())]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), token_ids.astype(np.int32)
    )
