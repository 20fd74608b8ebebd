"""Compute word shingles and find the ones that each document shares with other documents.

Most shingles occur only once in a corpus and cannot contribute to an overlap. To find the rest, each batch of documents
shuffles its distinct shingles into hash-range buckets and gets back those that occur at least twice, with their
document frequency. Counts are pre-aggregated per batch, so even a passage that makes up a third of the corpus causes
no bucket skew: each batch sends just one partial count per shingle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from wearline.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    pack_binary,
    run_start_mask,
    mix64,
    unpack_binary,
)
from wearline.session import shuffle_partitions

BATCH_BYTES = 8 << 20
_BUCKET_BYTES = 8 << 20
_DOCUMENT_SCHEMA = "doc_id long, text_hash long, n_shingles long"
_MESSAGE_SCHEMA = f"bucket long, batch long, shingles binary, holders binary, counts binary, roster array<struct<{_DOCUMENT_SCHEMA}>>"
_POSTING_TYPES = {"shingles": np.uint64, "holders": np.uint16, "counts": np.int64}


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `width` words produces one shingle,
    or none if it has no words.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    words = words.filter(is_nonempty).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]

    shingle_hashes = _hash_shingles(word_hashes, width)
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        is_short = stop - start < width
        shingles = (
            _hash_shingles(word_hashes[start:stop], stop - start)
            if is_short
            else np.sort(shingle_hashes[start : stop - width + 1])
        )
        shingle_sets.append(shingles[run_start_mask(shingles)])
    return shingle_sets


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingle_hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)]
    for offset in range(1, width):
        shingle_hashes = (
            mix64(shingle_hashes) + word_hashes[offset : offset + len(shingle_hashes)]
        )
    return shingle_hashes


def find_shared_shingles(
    docs: DataFrame, width: int, percent: int, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Map rows (doc_id, text_hash, text) to `doc_id`, `text_hash`, `n_shingles` and the columns for a similarity join.

    `profile` is null if a row shares less than `percent` percent of its shingles with the rest of the corpus, since it
    cannot reach that similarity with any row. Otherwise it is a fingerprint of the set size and shared shingles: rows
    with the same profile have the same overlap with every other row. At least one row per profile has `shared`, the
    packed hashes in ascending order of frequency, and `prefix`, enough of the leading hashes that the prefixes of any
    two similar sets intersect (prefix filtering).
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        4 * shuffle_partitions(docs.sparkSession), text_bytes // _BUCKET_BYTES
    )
    # Messages reference documents by their index within a batch, so a retried task must produce the same batches.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text_hash")
    postings = sorted_docs.mapInArrow(
        partial(_emit_postings, width=width, buckets=buckets, batch_bytes=batch_bytes),
        _MESSAGE_SCHEMA,
    )
    shared_postings = postings.groupBy("bucket").applyInArrow(
        _aggregate_frequencies, _MESSAGE_SCHEMA
    )
    output_schema = (
        f"{_DOCUMENT_SCHEMA}, profile binary, shared binary, prefix array<long>"
    )
    return shared_postings.groupBy("batch").applyInArrow(
        lambda messages: _build_profiles(messages, percent), output_schema
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each batch, emit one message per bucket with the first posting of each shingle.

    The remaining postings and the document metadata go in one extra message, under a negative bucket id unique to the
    batch.
    """
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], batch_bytes)
    )
    for batch_id, docs in enumerate(chunks, TaskContext.get().partitionId() << 32):
        shingle_sets = compute_shingle_sets(docs["text"], width)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        shingles, doc_indices = (
            shingles[order],
            np.repeat(np.arange(len(shingle_sets), dtype=np.uint16), sizes)[order],
        )
        is_first = run_start_mask(shingles)
        counts = np.diff(np.flatnonzero(is_first), append=len(is_first))

        doc_structs = (
            docs.select(["doc_id", "text_hash"])
            .append_column("n_shingles", pa.array(sizes))
            .to_struct_array()
        )
        doc_metadata = pa.ListArray.from_arrays([0, len(doc_structs)], doc_structs)
        local_postings = [
            pack_binary(values, [0, len(values)])
            for values in (shingles[~is_first], doc_indices[~is_first], counts[:0])
        ]
        yield _build_messages([-1 - batch_id], batch_id, local_postings, doc_metadata)

        bucket_ids = ((shingles[is_first] >> 32) * buckets >> 32).astype(np.int64)
        offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
        postings = [
            pack_binary(values, offsets)
            for values in (shingles[is_first], doc_indices[is_first], counts)
        ]
        yield _build_messages(
            bucket_ids[offsets[:-1]],
            batch_id,
            postings,
            pa.nulls(len(offsets) - 1, doc_metadata.type),
        )


def _build_messages(
    buckets: np.ndarray | list[int],
    batch_id: int,
    postings: list,
    doc_metadata: pa.Array,
) -> pa.RecordBatch:
    columns = [
        pa.array(buckets, pa.int64()),
        pa.repeat(batch_id, len(buckets)),
        *postings,
        doc_metadata,
    ]
    return pa.record_batch(
        columns, names=["bucket", "batch", *_POSTING_TYPES, "roster"]
    )


def _unpack_postings(messages: pa.Table) -> list[np.ndarray]:
    return [
        unpack_binary(messages[name], dtype)[0]
        for name, dtype in _POSTING_TYPES.items()
    ]


def _aggregate_frequencies(messages: pa.Table) -> pa.Table:
    """Replace a bucket's per-batch counts with corpus-wide document frequencies and drop shingles that occur once."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    shingles, doc_indices, counts = _unpack_postings(messages)
    _, inverse = np.unique(shingles, return_inverse=True)
    frequencies = np.bincount(inverse, counts).astype(np.int64)[inverse]
    is_shared = frequencies > 1
    offsets = lengths_to_offsets(is_shared)[
        unpack_binary(messages["holders"], np.uint16)[1]
    ]
    for name, values in zip(
        _POSTING_TYPES, (shingles, doc_indices, frequencies), strict=True
    ):
        messages = messages.set_column(
            messages.column_names.index(name),
            name,
            pack_binary(values[is_shared], offsets),
        )
    return messages.filter(np.diff(offsets) > 0)


def _build_profiles(messages: pa.Table, percent: int) -> pa.Table:
    """Build one batch's document profiles by merging the aggregated frequencies with its batch-local postings."""
    local_messages = messages.filter(pc.field("bucket") < 0)
    bucket_messages = messages.filter(pc.field("bucket") >= 0).sort_by("bucket")
    docs = pa.Table.from_struct_array(local_messages["roster"][0].values)
    sizes = docs["n_shingles"].to_numpy()
    (shingles, doc_indices, frequencies), (local_shingles, local_doc_indices, _) = (
        _unpack_postings(bucket_messages),
        _unpack_postings(local_messages),
    )
    frequencies = np.concatenate(
        [frequencies, frequencies[np.searchsorted(shingles, local_shingles)]]
    )
    shingles = np.concatenate([shingles, local_shingles])
    doc_indices = np.concatenate([doc_indices, local_doc_indices])

    order_by_doc = np.argsort(doc_indices, kind="stable")
    n_shared = np.bincount(doc_indices, minlength=len(docs))
    offsets = lengths_to_offsets(n_shared)
    prefix_sizes = n_shared - (percent * sizes + 99) // 100 + 1
    profiles = [None] * len(docs)
    shared = [None] * len(docs)
    prefixes = [None] * len(docs)
    seen = set()
    for doc in np.flatnonzero((prefix_sizes > 0) & (sizes > 0)):
        posting_indices = order_by_doc[offsets[doc] : offsets[doc + 1]]
        rarest_first = shingles[
            posting_indices[
                np.lexsort((shingles[posting_indices], frequencies[posting_indices]))
            ]
        ].view(np.int64)
        profiles[doc] = xxhash.xxh3_128_digest(
            np.append(rarest_first, sizes[doc]).tobytes()
        )
        if profiles[doc] not in seen:
            seen.add(profiles[doc])
            shared[doc], prefixes[doc] = (
                rarest_first.tobytes(),
                rarest_first[: prefix_sizes[doc]],
            )
    return (
        docs.append_column("profile", pa.array(profiles, pa.binary()))
        .append_column("shared", pa.array(shared, pa.binary()))
        .append_column("prefix", pa.array(prefixes, pa.list_(pa.int64())))
    )
