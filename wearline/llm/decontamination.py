"""Find documents that contain an exact or approximate match of a benchmark item.

The benchmark is sent to executors in blocks of bounded size, with one corpus scan per block. A single block needs no
shuffle of the corpus. Additional blocks materialise only their matches, which are joined back to the documents once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    length,
    sha2,
    size,
    struct,
)

from wearline.llm.batches import TextFunction, apply_text_udf, whole_text
from wearline.llm.edit_distance import PigeonholeMatcher
from wearline.llm.frames import materialise
from wearline.operators.frames import union_all

_MATCHES_TYPE = "array<struct<item_id long, distance int>>"

BenchmarkItem = tuple[int | None, str]


@dataclass(frozen=True)
class Decontaminator:
    """Match benchmark items (item_id, text) against full documents after normalising case and whitespace.

    A match allows an edit distance of up to `error_percent` percent of the item's length. Null items are skipped, as
    are items shorter than `min_chars`, which would match by chance. Items are deduplicated. `block_chars` limits how
    much of the benchmark a task holds in memory and does not affect the result.
    """

    error_percent: int = 8
    min_chars: int = 20
    block_chars: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.min_chars < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_chars at least 1"
            )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return doc_id, contaminated, n_items, sorted item_ids and min_distance for each (doc_id, text) row.

        Null or empty texts are reported as clean with a null distance, as are all texts if the benchmark is empty.
        Rows with null or duplicate ids are evaluated independently, and extra columns are ignored.
        """
        item_ids = array_sort(array_distinct("matches.item_id"))
        return self._matches(docs.select("doc_id", "text"), benchmark).select(
            "row.doc_id",
            (size("matches") > 0).alias("contaminated"),
            size(item_ids).cast("long").alias("n_items"),
            item_ids.alias("item_ids"),
            array_min("matches.distance").alias("min_distance"),
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the (doc_id, text) rows that match no benchmark item, preserving all input columns."""
        return (
            self._matches(docs, benchmark).where(size("matches") == 0).select("row.*")
        )

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        rows_df = docs.select(struct("*").alias("row"))
        matcher_factories = (
            partial(_finder, items, self.error_percent)
            for items in self._blocks(benchmark)
        )
        match_exprs = (
            apply_text_udf("row.text", factory, _MATCHES_TYPE)
            for factory in matcher_factories
        )
        empty_matches = array().cast(_MATCHES_TYPE)
        first_block_df = rows_df.withColumn("matches", next(match_exprs, empty_matches))

        # Include doc_id in the join key so that duplicate texts do not cause partition skew.
        join_key = sha2(
            format_string("%s %s", "row.doc_id", whole_text("row.text")), 256
        ).alias("key")
        block_match_dfs = [
            materialise(rows_df.select(join_key, explode(expr).alias("match")))
            for expr in match_exprs
        ]
        if not block_match_dfs:
            return first_block_df
        extra_matches_df = materialise(
            union_all(block_match_dfs)
            .groupBy("key")
            .agg(collect_set("match").alias("further"))
        )
        joined_df = first_block_df.withColumn("key", join_key).join(
            extra_matches_df, "key", "left"
        )
        return joined_df.select(
            "row",
            concat("matches", coalesce("further", empty_matches)).alias("matches"),
        )

    def _blocks(self, benchmark: DataFrame) -> Iterator[list[BenchmarkItem]]:
        items_df = benchmark.select(
            col("item_id").cast("long"), whole_text("text").alias("text")
        )
        total_chars = items_df.agg(F.sum(length("text"))).first()[0] or 0
        block, char_count = [], 0
        for item_id, text in (
            items_df.distinct()
            .repartition(total_chars // self.block_chars + 1)
            .toLocalIterator()
        ):
            if len(pattern := normalise_text(text)) < self.min_chars:
                continue
            if block and char_count + len(pattern) > self.block_chars:
                yield block
                block, char_count = [], 0
            block.append((item_id, pattern))
            char_count += len(pattern)
        if block:
            yield block


def normalise_text(text: str) -> str:
    """Case-fold and trim the text, collapsing each run of whitespace to a single space."""
    return " ".join(text.casefold().split())


def _finder(items: list[BenchmarkItem], error_percent: int) -> TextFunction:
    item_ids, patterns = zip(*items, strict=True)
    matcher = PigeonholeMatcher(patterns, error_percent)

    def find_matches(text: str) -> list[tuple]:
        return [
            (item_ids[index], distance)
            for index, distance in matcher.distances(normalise_text(text)).items()
        ]

    return lambda texts: [find_matches(text) for text in texts]
