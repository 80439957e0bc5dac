"""Exact Jaccard self-join of shingle sets, using a prefix tree sharded across tasks.

Every set is sorted in one global order, rarest shingles first. Shingles that occur in exactly the
same sets are merged into one weighted token. The sorted sets are then partitioned into *shards*,
each a subtree small enough for one task.

Prefix filtering limits the search: two similar sets must share a token among the first few
elements of both, their *prefixes*. A set therefore probes only the shards that contain one of its
prefix tokens, and each of those only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.llm.set_trie import all_links, spanning_links
from corater.operators.graph import find_component_roots
from corater.operators.numbering import add_global_row_number
from corater.operators.skew import (
    Stripes,
    cut_into_tiles,
    salted_join,
    estimate_task_count,
    compute_tile_salts,
    tiled_join,
)
from corater.workspace import pin, release_materialized

SETS_PER_SHARD = 128

# Number of sets with the same prefix token that may share a task while probes are planned.
PREFIXES_PER_STRIPE = 64

# Token budget for each side of a search tile, and the fixed overhead added for each set.
TOKENS_PER_TILE_SIDE = 100_000
TOKENS_PER_SET = 200


@dataclass(frozen=True)
class ShardedTrie:
    """Trie ``paths`` of all sets that could match another with at least ``percent`` Jaccard."""

    paths: DataFrame
    percent: int
    shard_stripes: Stripes

    @classmethod
    def build(
        cls, sets: DataFrame, percent: int, join: Callable[..., DataFrame] = salted_join
    ) -> "ShardedTrie":
        """Sort and shard a materialized table of distinct ``node``s with their ``shingles``.

        ``join`` is used to look up each set's shingles in the materialized token table.
        """
        postings = sets.select("node", F.explode("shingles").alias("shingle"))
        tokens = pin(_build_weighted_tokens(postings))
        suffix_window = Window.partitionBy("node").orderBy(F.desc("token"))
        path_entries = F.sort_array(F.collect_list(F.struct("token", "rest")))
        salts = Stripes.find(tokens, ["shingle"], SETS_PER_SHARD, F.col("frequency"))
        paths = (
            join(postings, tokens.drop("frequency"), ["shingle"], stripes=salts)
            .withColumn("rest", F.sum("weight").over(suffix_window))
            .groupBy("node")
            .agg(
                path_entries["token"].alias("tokens"),
                path_entries["rest"].alias("rests"),
            )
            .join(
                sets.select("node", F.size("shingles").cast("bigint").alias("size")),
                "node",
            )
            .filter(100 * F.col("rests")[0] >= percent * F.col("size"))
        )
        paths, _ = add_global_row_number(
            paths, [F.slice("tokens", 1, 4), "node"], "position"
        )
        release_materialized(tokens)
        paths = paths.withColumn("shard", F.expr(f"position div {SETS_PER_SHARD}"))
        paths = paths.withColumn("load", F.size("tokens") + TOKENS_PER_SET)
        return cls(paths, percent, _find_shard_stripes(paths))

    def pairs(self) -> DataFrame:
        """Return each similar pair once: ``node_a``, ``node_b``, ``n_common`` and ``n_union``."""
        prefixes, salts = self._prefixes()
        probes = self._visits(prefixes, salts, prefixes).filter("shard <= own_shard")
        schema = "node_a bigint, node_b bigint, n_common bigint, n_union bigint"
        return self._search(pin(probes), all_links, schema)

    def groups(self) -> DataFrame:
        """Map each non-root ``id`` to the smallest node (``group_id``) in its connected component.

        In the first pass, a set probes only the first shard of each of its prefix tokens. This
        connects most of any near-duplicate cluster at a cost linear in its size. In the second
        pass, only sets outside a token's largest component probe that token's other shards. If two
        similar sets are in different components, at least one is outside the largest, so no
        connection is missed.
        """
        prefixes, salts = self._prefixes()
        first_shards = prefixes.groupBy("token").agg(F.min("shard").alias("shard"))
        routed = salted_join(
            prefixes.drop("shard"), first_shards, ["token"], stripes=salts
        )
        initial_probes = pin(routed.select("node", "shard", "load").distinct())
        roots = find_component_roots(self._spanning_links(initial_probes))

        labelled = pin(
            prefixes.join(
                roots.withColumnRenamed("id", "node"), "node", "left"
            ).withColumn("group_id", F.coalesce("group_id", "node"))
        )
        largest_group = F.max_by("group_id", F.struct("count", "group_id")).alias(
            "largest"
        )
        by_token = labelled.groupBy("token", "group_id").count().groupBy("token")
        multi_group_tokens = by_token.agg(
            largest_group, F.count("*").alias("groups")
        ).filter("groups > 1")
        unmerged = salted_join(labelled, multi_group_tokens, ["token"], stripes=salts)
        unmerged = pin(unmerged.filter("group_id != largest").select(*prefixes.columns))
        if unmerged.isEmpty():
            return roots
        probes = self._visits(unmerged, salts, labelled)
        probes = pin(probes.join(initial_probes, ["node", "shard"], "left_anti"))
        if probes.isEmpty():
            return roots
        known_edges = roots.select(
            F.col("group_id").alias("id_a"), F.col("id").alias("id_b")
        )
        return find_component_roots(
            self._spanning_links(probes).union(known_edges).distinct()
        )

    def _prefixes(self) -> tuple[DataFrame, Stripes]:
        """Return each set's prefix tokens, and the salts for joining on them.

        A token is in the prefix if its suffix weight (``rest``) can still meet the threshold.
        """
        path_entries = F.inline(F.arrays_zip("tokens", "rests")).alias("token", "rest")
        tokens = self.paths.select("node", "shard", "size", "load", path_entries)
        prefixes = tokens.filter(self._reaches(F.col("rest"), F.col("size")))
        return prefixes, Stripes.find(prefixes, ["token"], PREFIXES_PER_STRIPE)

    def _visits(
        self, queries: DataFrame, salts: Stripes, prefixes: DataFrame
    ) -> DataFrame:
        """Return the shards to probe, where a prefix token could be the first shared with a match.

        A set's tokens mostly map to the same shards. These are deduplicated as bitmasks over
        blocks of 64 shards, which avoids producing a row per token and shard.
        """
        bit = F.expr("shiftleft(1L, int(shard % 64))").alias("bit")
        shard_index = pin(
            prefixes.groupBy("token", "shard")
            .agg(
                F.max("rest").alias("most_rest"),
                F.expr("min(size - rest)").alias("passed"),
            )
            .groupBy("token", F.expr("shard div 64").alias("block"))
            .agg(F.collect_list(F.struct(bit, "most_rest", "passed")).alias("shards"))
        )

        def set_candidate_bit(mask: Column, shard: Column) -> Column:
            overlap = F.least("rest", shard["most_rest"])
            union = F.col("size") + shard["passed"]
            return mask.bitwiseOR(
                F.when(self._reaches(overlap, union), shard["bit"]).otherwise(0)
            )

        queries = queries.withColumnRenamed("shard", "own_shard")
        shards_in_mask = "filter(sequence(64 * block, 64 * block + 63), no -> getbit(mask, no % 64) = 1)"
        return (
            tiled_join(
                queries,
                shard_index,
                ["token"],
                (salts, compute_tile_salts(shard_index, ["token"])),
            )
            .groupBy("node", "own_shard", "load", "block")
            .agg(
                F.bit_or(F.aggregate("shards", F.expr("0L"), set_candidate_bit)).alias(
                    "mask"
                )
            )
            .select(
                "node",
                "own_shard",
                "load",
                F.explode(F.expr(shards_in_mask)).alias("shard"),
            )
        )

    def _spanning_links(self, probes: DataFrame) -> DataFrame:
        return self._search(
            probes, spanning_links, "id_a bigint, id_b bigint"
        ).distinct()

    def _search(
        self, probes: DataFrame, search_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Run ``search_fn`` on each shard and the sets that probe it, in tiles of bounded size."""
        percent = self.percent
        queries = probes.select("node", "shard").join(self.paths.drop("shard"), "node")
        salts = _find_shard_stripes(probes), self.shard_stripes
        n_tasks = estimate_task_count(probes.sparkSession)
        queries, indexed, tile_keys = cut_into_tiles(
            queries, self.paths, ["shard"], salts, n_tasks
        )
        # Both sides derive from the paths, so re-alias the columns to avoid self-join ambiguity.
        indexed = indexed.select(*[F.col(name).alias(name) for name in indexed.columns])
        return (
            queries.groupBy(*tile_keys)
            .cogroup(indexed.groupBy(*tile_keys))
            .applyInArrow(
                lambda query_table, index_table: search_fn(
                    query_table, index_table, percent
                ),
                schema,
            )
        )

    def _reaches(self, overlap: Column, union: Column) -> Column:
        return 100 * overlap >= self.percent * union


def _build_weighted_tokens(postings: DataFrame) -> DataFrame:
    """Merge shingles that occur in the same two or more sets into one token.

    Each token has a representative ``shingle`` and the number of merged shingles as its ``weight``.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.bit_xor(F.xxhash64("node")).alias("holders")
    )
    by_posting_list = shingle_stats.filter("frequency > 1").groupBy(
        "frequency", "holders"
    )
    # The high bits order tokens by frequency, and the remaining bits distinguish them.
    token = F.expr(
        "shiftleft(floor(2 * log2(frequency)), 56) | shiftrightunsigned(holders, 8)"
    )
    tokens = by_posting_list.agg(
        F.min("shingle").alias("shingle"), F.count("*").alias("weight")
    )
    return tokens.select("shingle", token.alias("token"), "weight", "frequency")


def _find_shard_stripes(df: DataFrame) -> Stripes:
    return Stripes.find(df, ["shard"], TOKENS_PER_TILE_SIDE, F.col("load"))
