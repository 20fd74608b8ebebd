"""Rebuild conversations from their event log and render them for training, with a loss mask.

Each event has a `conv_id`, the `turn` (position) and `message_id` of its target message, a sequence number `seq`,
a `kind`, a `role` and a `text`. The event kinds are:

- `message` creates the message with its initial text, which may be empty;
- `delta` appends a streamed fragment;
- `edit` replaces the text;
- `regenerate` discards the current response and starts a new one;
- `delete` marks the message as deleted until a later `message` or `regenerate`.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length

from wearline.llm.batches import whole_text
from wearline.llm.chat_template import (
    Message,
    parse_transcript,
    render_transcript,
    unescape,
)
from wearline.llm.frames import materialise
from wearline.session import shuffle_partitions
from wearline.tasks import map_partition_rows

# A large conversation must exceed the total event size divided by this limit, which bounds the broadcast id list.
_MAX_LARGE_CONVERSATIONS = 1 << 22
_BYTES_PER_ROW = 64
_MESSAGE_KEY = ("conv_id", "turn", "message_id")
_EVENT_COLUMNS = ("seq", "kind", "role", "text")
_MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, message_id string"
)
_PARTS_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start long, end long>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_chats(
    events: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Render chat events as transcript parts with columns (conv_id, part, whole, text, loss_spans).

    A conversation's transcript is its `text` values concatenated in `part` order. Most conversations produce a single
    part with `whole` set. Those whose events exceed `part_bytes` are rebuilt per message and rendered in parts of
    about that size, so no task or row holds the full conversation, even if all its messages share one turn.

    Messages are ordered by turn (nulls first), role and text. Events are ordered by `seq` (nulls first), kind, role
    and text, and are deduplicated. Null texts and roles become empty strings, and null ids are valid grouping keys.
    Unknown event kinds and extra columns are ignored. Messages are never split across parts. A conversation with no
    remaining messages has an empty transcript, and empty input returns no rows.
    """
    events = events.select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *("message_id", "seq", "kind"),
        *(whole_text(name).alias(name) for name in ("role", "text")),
    )
    large_ids_df = _find_large_conversations(events, part_bytes)
    loss_roles = frozenset(loss_roles)
    if large_ids_df.isEmpty():
        return _format_single_part(events, loss_roles)
    join_condition = col("conv_id").eqNullSafe(col("large_id"))
    small_df, large_df = (
        events.join(broadcast(large_ids_df), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return _format_single_part(small_df, loss_roles).union(
        _format_multipart(large_df, loss_roles, part_bytes)
    )


def _find_large_conversations(events: DataFrame, part_bytes: int) -> DataFrame:
    size_expr = F.sum(octet_length("text") + _BYTES_PER_ROW).alias("bytes")
    sizes_df = materialise(
        events.groupBy(col("conv_id").alias("large_id")).agg(size_expr)
    )
    total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
    return sizes_df.where(
        col("bytes") > max(part_bytes, total_bytes // _MAX_LARGE_CONVERSATIONS)
    ).select("large_id")


def _format_single_part(events: DataFrame, loss_roles: Collection[str]) -> DataFrame:
    sorted_df = events.repartition("conv_id").sortWithinPartitions(
        *_MESSAGE_KEY, *_EVENT_COLUMNS
    )
    return _with_whole_flag(
        map_partition_rows(
            sorted_df,
            partial(_render_conversations, loss_roles=loss_roles),
            _PARTS_SCHEMA,
        ),
        whole=True,
    )


def _format_multipart(
    events: DataFrame, loss_roles: Collection[str], part_bytes: int
) -> DataFrame:
    partitioned_df = (
        events.distinct()
        .repartition(*_MESSAGE_KEY)
        .sortWithinPartitions(*_MESSAGE_KEY, *_EVENT_COLUMNS)
    )
    messages_df = materialise(
        map_partition_rows(partitioned_df, _fold_messages, _MESSAGES_SCHEMA)
    )
    num_partitions = shuffle_partitions(events.sparkSession)
    sort_columns = messages_df.columns
    sorted_df = messages_df.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    render_partition = partial(
        _render_range, loss_roles=loss_roles, part_bytes=part_bytes
    )
    return _with_whole_flag(
        map_partition_rows(sorted_df, render_partition, _PARTS_SCHEMA), whole=False
    )


def _with_whole_flag(parts: DataFrame, whole: bool) -> DataFrame:
    """Add `whole` as a literal, so Spark can prune the other union branch when a query filters on it."""
    return parts.select(
        "conv_id", "part", lit(whole).alias("whole"), "text", "loss_spans"
    )


def fold_events(events: Iterable[dict]) -> Message | None:
    """Replay a message's ordered events and return its final (role, text), or None if deleted or never created."""
    role, fragments, is_deleted = "", [], False
    for (_, kind, event_role, text), _ in groupby(events, itemgetter(*_EVENT_COLUMNS)):
        match kind:
            case "message" | "regenerate":
                fragments, is_deleted = [text], False
            case "edit":
                fragments = [text]
            case "delta":
                fragments.append(text)
            case "delete":
                is_deleted = True
            case _:
                continue
        role = event_role or role
    return (role, "".join(fragments)) if fragments and not is_deleted else None


def _render_conversations(
    events: Iterator[dict], loss_roles: Collection[str]
) -> Iterator[tuple]:
    for conv_id, conv_events in groupby(events, itemgetter("conv_id")):
        messages = []
        for _, turn_events in groupby(conv_events, itemgetter("turn")):
            turn_messages = (
                fold_events(message_events)
                for _, message_events in groupby(turn_events, itemgetter("message_id"))
            )
            messages += sorted(filter(None, turn_messages))
        yield conv_id, 0, *render_transcript(messages, loss_roles)


def _fold_messages(events: Iterator[dict]) -> Iterator[tuple]:
    """Yield one row per message. Deleted messages get a null role and text, so their conversation is not dropped."""
    for (conv_id, turn, message_id), message_events in groupby(
        events, itemgetter(*_MESSAGE_KEY)
    ):
        yield conv_id, turn, *(fold_events(message_events) or (None, None)), str(
            message_id
        )


def _render_range(
    rows: Iterator[dict], loss_roles: Collection[str], part_bytes: int
) -> Iterator[tuple]:
    """Render one range partition of sorted messages. Part numbers increase across partitions, with gaps."""
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        messages = (
            (row["role"], row["text"]) for row in conv_rows if row["text"] is not None
        )
        for part_number, chunk in enumerate(
            _chunk_messages(messages, part_bytes), TaskContext.get().partitionId() << 32
        ):
            yield conv_id, part_number, *render_transcript(chunk, loss_roles)


def _chunk_messages(
    messages: Iterable[Message], max_bytes: int
) -> Iterator[list[Message]]:
    chunk, chunk_bytes = [], 0
    for role, text in messages:
        if chunk and chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((role, text))
        chunk_bytes += len(text.encode()) + _BYTES_PER_ROW
    yield chunk


def compute_transcript_digests(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for auditing them against their source.

    Each conversation's row holds the turn count, the SHA-256 of every turn's role and text (each newline-terminated),
    the length and SHA-256 of the unescaped text in the loss spans, and the transcript length. Lengths are in code
    points. Hashing is sequential, so each multipart conversation streams through a single task; single-part
    conversations are not shuffled.
    """
    multipart_df = (
        parts.where(~col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_partition_rows(
        parts.where("whole"), _iter_digests, _DIGESTS_SCHEMA
    ).union(map_partition_rows(multipart_df, _iter_digests, _DIGESTS_SCHEMA))


def _iter_digests(parts: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conv_parts:
            formatted_chars += len(part["text"])
            for role, text in parse_transcript(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
