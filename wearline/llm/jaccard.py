"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Shingles that occur once are only counted, and otherwise identical documents collapse into one profile (`shingles`).
2. The index is sharded by prefix filtering. Two similar profiles share a rare shingle in their prefixes, and each such
   shingle routes its profiles to the shard keyed by their minimum hash, so a near-duplicate cluster spans few shards.
3. A shard too large for one task is split into blocks. For each pair of blocks (a tile), a task indexes one block and
   queries it with the profiles of the other.
4. Tasks find links with DivideSkip (`divide_skip`) but emit only link counts and a spanning forest, never all pairs.

Counting links requires searching every pair of blocks in a shard. Computing only the components does not: adjacent
blocks are searched first, and profiles that end up in the shard's largest component are not compared with each other
again. The cost of a near-duplicate cluster is then linear in its size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    named_struct,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wearline.functions import named
from wearline.llm.batches import whole_text
from wearline.llm.components import connected_components
from wearline.llm.divide_skip import InvertedIndex
from wearline.llm.frames import salted_left_join, materialise
from wearline.llm.shingles import BATCH_BYTES, find_shared_shingles
from wearline.session import shuffle_partitions
from wearline.storage import create_scratch_folder, scratch_scope
from wearline.tasks import map_partition_rows

_MIN_BLOCK_SIZE = 100
_PROFILE_COLUMNS = ("profile", "copies", "n_shingles", "shared")
_TILE_KEY = ("shard", "indexed_block", "query_block")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles satisfy 100 * intersection >= `percent` * union.

    Shingles are compared by 64-bit hash. The remaining fields limit per-task memory and do not affect the result.
    """

    width: int = 5
    percent: int = 80
    block_profiles: int = 2048
    block_shingles: int = 1_000_000
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def components(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return doc_id, n_shingles, component_id and, if `count_links` is set, n_links for each (doc_id, text) row.

        component_id is the smallest non-null id in the connected component. Null or blank texts have no shingles or
        links, and long texts are never truncated. Rows with duplicate ids are treated as separate documents, and other
        columns are ignored. Empty input produces empty output.
        """
        columns = ["doc_id", "n_shingles", col("head.doc_id").alias("component_id")]
        return self._classes(docs, count_links).select(
            *columns, *["n_links"] if count_links else []
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns.

        Documents without words are deduplicated only when both id and text are identical.
        """
        canonical_keys = (
            self._classes(docs, count_links=False).select("head").distinct()
        )
        row_key = _row_key(col("doc_id").cast("long"), xxhash64(whole_text("text")))
        keyed_docs = docs.select(
            row_key.alias("head"), struct("*").alias("row")
        ).dropDuplicates(["head"])
        return keyed_docs.join(canonical_keys, "head", "left_semi").select("row.*")

    def _classes(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Materialise one row per document, with the smallest row key in its component as `head`."""
        spark = docs.sparkSession
        text = whole_text("text")
        docs = docs.select(
            col("doc_id").cast("long"),
            xxhash64(text).alias("text_hash"),
            text.alias("text"),
        )
        output_path = f"{create_scratch_folder(spark)}/classes"
        with scratch_scope(spark):
            shingled = materialise(
                find_shared_shingles(docs, self.width, self.percent, self.batch_bytes)
            )
            shingled = shingled.withColumn("identity", _row_key("doc_id", "text_hash"))
            first_aggs = [
                first(name, ignorenulls=True).alias(name)
                for name in ("n_shingles", "shared", "prefix")
            ]
            profiles = shingled.where(col("profile").isNotNull()).groupBy("profile")
            profiles = profiles.agg(
                count("*").alias("copies"),
                F.min("identity").alias("first"),
                *first_aggs,
            )
            profiles = materialise(
                profiles.withColumn("n_shared", expr("octet_length(shared) div 8"))
            )
            edges = (self._every_link if count_links else self._enough_links)(
                profiles, _route_to_shards(profiles)
            )
            result = salted_left_join(
                shingled.drop("shared", "prefix"),
                self._linked(profiles, edges),
                "profile",
                "identity",
            )
            result = result.withColumn("head", coalesce("head", "identity")).fillna(
                {"n_links": 0}
            )
            return materialise(
                result.select("doc_id", "n_shingles", "head", "n_links"), output_path
            )

    def _linked(self, profiles: DataFrame, edges: DataFrame) -> DataFrame:
        """Return (profile, head, n_links) for profiles whose documents have at least one link."""
        roots = connected_components(edges).withColumnRenamed("node", "profile")
        external_links = edges.groupBy(col("node").alias("profile")).agg(
            F.sum("links").alias("outside")
        )
        copies_match = 100 * col("n_shared") >= self.percent * (
            2 * col("n_shingles") - col("n_shared")
        )
        n_links = coalesce("outside", lit(0)) + when(
            copies_match, col("copies") - 1
        ).otherwise(0)
        linked = profiles.join(external_links, "profile", "left").join(
            roots, "profile", "left"
        )
        linked = linked.withColumns(
            {"root": coalesce("root", "profile"), "n_links": n_links}
        )
        linked = materialise(
            linked.where(col("n_links") > 0).select(
                "profile", "first", "root", "n_links"
            )
        )
        canonical_keys = linked.groupBy("root").agg(F.min("first").alias("head"))
        return salted_left_join(linked, canonical_keys, "root", "profile").select(
            "profile", "head", "n_links"
        )

    def _every_link(self, profiles: DataFrame, routes: DataFrame) -> DataFrame:
        """Search every pair of blocks in each shard, skipping pairs where both are `settled`."""
        n_tiles = when(col("settled"), col("open_blocks")).otherwise(col("blocks"))
        return self._search_tiles(
            profiles, self._in_blocks(routes).where(n_tiles > 0), lit(0), n_tiles - 1
        )

    def _enough_links(self, profiles: DataFrame, routes: DataFrame) -> DataFrame:
        """Return a subset of links that yields the same connected components as the full set."""
        assigned = materialise(self._in_blocks(routes))
        block = col("block")
        last_block = col("blocks") - 1
        edges = self._search_tiles(
            profiles,
            assigned,
            greatest(block - 1, lit(0)),
            least(block + 1, last_block),
        )
        pending = assigned.where(last_block > 1).select(*routes.columns)
        if pending.isEmpty():
            return edges
        roots = connected_components(edges).withColumnRenamed("node", "profile")
        members = materialise(
            pending.join(roots, "profile", "left").withColumn(
                "root", coalesce("root", "profile")
            )
        )
        component_sizes = members.groupBy("shard", "root").count()
        largest = component_sizes.groupBy("shard").agg(
            F.max(struct("count", "root"))["root"].alias("largest")
        )
        members = salted_left_join(members, largest, "shard", "profile")
        members = materialise(
            members.withColumn("settled", col("root") == col("largest"))
        )
        return edges.union(self._every_link(profiles, members))

    def _in_blocks(self, routes: DataFrame) -> DataFrame:
        """Assign each row a `block` out of its shard's `blocks`. The first `open_blocks` hold the unsettled rows."""
        # Larger blocks are replicated to fewer tiles, but a block should not exceed one task's share of the rows.
        rows_per_task = routes.count() / shuffle_partitions(routes.sparkSession)
        block_size = min(max(rows_per_task, _MIN_BLOCK_SIZE), self.block_profiles)

        def count_blocks(condition: Column) -> Column:
            n_shingles = F.sum(when(condition, col("n_shared")))
            return ceil(
                greatest(
                    count_if(condition) / block_size, n_shingles / self.block_shingles
                )
            )

        settled = col("settled")
        first_settled = col("open_blocks")
        route_hash = xxhash64("profile", "shard")
        counts = {
            "open_blocks": count_blocks(~settled),
            "blocks": count_blocks(~settled) + count_blocks(settled),
        }
        block = when(
            settled, first_settled + pmod(route_hash, col("blocks") - first_settled)
        )
        routes = salted_left_join(
            routes, routes.groupBy("shard").agg(*named(counts)), "shard", "profile"
        )
        return routes.withColumn(
            "block", block.otherwise(pmod(route_hash, first_settled))
        )

    def _search_tiles(
        self,
        profiles: DataFrame,
        assigned: DataFrame,
        min_block: Column,
        max_block: Column,
    ) -> DataFrame:
        """Search each row's block against blocks `min_block` to `max_block` and return (node, other, links) edges."""
        route = struct(
            "shard", "block", min_block.alias("lowest"), max_block.alias("highest")
        )
        routes = assigned.groupBy("profile").agg(collect_list(route).alias("routes"))
        tiles = (
            profiles.join(routes, "profile")
            .select(
                *_PROFILE_COLUMNS, col("routes.shard").alias("shards"), inline("routes")
            )
            .withColumn("partner", explode(sequence("lowest", "highest")))
            .withColumns(
                {
                    "indexed_block": least("block", "partner"),
                    "query_block": greatest("block", "partner"),
                }
            )
            .repartition(shuffle_partitions(profiles.sparkSession), *_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "block", "shared")
        )
        search = partial(_search, percent=self.percent)
        return materialise(
            map_partition_rows(tiles, search, "node binary, other binary, links long")
        )


def _route_to_shards(profiles: DataFrame) -> DataFrame:
    """Return (profile, n_shared, shard, settled) for each shard a profile's prefix maps to, with `settled` false."""
    prefixes = profiles.select(
        "profile", "n_shared", explode("prefix").alias("shingle")
    )
    shards = prefixes.groupBy("shingle").agg(
        F.min(xxhash64("profile")).alias("shard"), count("*").alias("n")
    )
    routes = salted_left_join(
        prefixes, shards.where(col("n") > 1), "shingle", "profile"
    ).dropna(subset="shard")
    return materialise(
        routes.select("profile", "n_shared", "shard").distinct()
    ).withColumn("settled", lit(False))


def _search(rows: Iterator[dict], percent: int) -> Iterator[tuple]:
    for _, tile_rows in groupby(rows, itemgetter(*_TILE_KEY)):
        yield from _search_tile(list(tile_rows), percent)


def _search_tile(rows: list[dict], percent: int) -> Iterator[tuple]:
    """Yield (profile, first profile of its component in the tile, linked document count) for each row with a link."""
    n_indexed = sum(row["block"] == row["indexed_block"] for row in rows)
    if not n_indexed:
        return
    sets = [np.frombuffer(row["shared"], np.int64) for row in rows]
    sizes, doc_counts = (
        np.array([row[name] for row in rows]) for name in ("n_shingles", "copies")
    )
    index = InvertedIndex(sets[:n_indexed])
    n_shared = np.array([len(shared) for shared in sets[:n_indexed]])
    earlier_shards = _group_by_earlier_shard(rows[:n_indexed])

    link_counts = np.zeros(len(rows), np.int64)
    labels = np.arange(len(rows))
    for query_idx, row in enumerate(rows):
        if row["block"] != row["query_block"]:
            continue
        min_overlap = -(
            -percent * (sizes[query_idx] + sizes[:n_indexed]) // (100 + percent)
        )
        is_candidate = min_overlap <= np.minimum(n_shared, len(sets[query_idx]))
        # Count each pair only once: from its first row, and in the lowest shard id that contains both profiles.
        if query_idx < n_indexed:
            is_candidate[: query_idx + 1] = False
        for shard in earlier_shards.keys() & row["shards"]:
            is_candidate[earlier_shards[shard]] = False
        if len(matches := index.search(sets[query_idx], min_overlap, is_candidate)):
            link_counts[query_idx] += doc_counts[matches].sum()
            link_counts[matches] += doc_counts[query_idx]
            labels_to_merge = labels[np.append(matches, query_idx)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    for row_idx in np.flatnonzero(link_counts):
        yield rows[row_idx]["profile"], rows[labels[row_idx]]["profile"], link_counts[
            row_idx
        ]


def _group_by_earlier_shard(rows: list[dict]) -> dict[int, np.ndarray]:
    indices_by_shard = defaultdict(list)
    for row_idx, row in enumerate(rows):
        for shard in row["shards"]:
            if shard < row["shard"]:
                indices_by_shard[shard].append(row_idx)
    return {shard: np.array(indices) for shard, indices in indices_by_shard.items()}


def _row_key(doc_id: Column | str, text_hash: Column | str) -> Column:
    """Build a composite key that distinguishes rows with duplicate ids and sorts by id with nulls last."""
    return named_struct(
        lit("no_id"), isnull(doc_id), lit("doc_id"), doc_id, lit("text_hash"), text_hash
    )
