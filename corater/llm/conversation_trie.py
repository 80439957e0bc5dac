"""Build a prefix trie of conversations and measure the savings from sharing common prefixes.

Each distinct prefix of turns is a node, and the conversations that start with it are its
*members*. Turns are grouped into nodes by rolling hash, so no text is shuffled and no conversation
is collected into a single task. Subtree totals are aggregated by centroid decomposition.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.centroids import NODE, NODES_PER_STRIPE, compute_subtree_totals
from corater.llm.prefixes import PREFIX_HASH, with_positions_and_prefix_hashes
from corater.llm.tables import materialize_result
from corater.operators.skew import salted_join
from corater.workspace import pin

# The ids that end at a node are serialized in chunks, each covering an id range of this size.
IDS_PER_PIECE = 4_096

DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ConversationTrie:
    """A prefix trie stored as ``edges``, with one row per conversation (``path``) and ``depth``.

    Depths run from 0 to the conversation's length. A node is identified by its smallest member id
    and its depth; each row references its ``node`` and ``parent``.
    """

    edges: DataFrame

    @classmethod
    def build(
        cls, turns: DataFrame, conversations: DataFrame | None = None
    ) -> "ConversationTrie":
        """Build the trie from rows with an integer ``conv_id``, ``turn``, ``role`` and ``text``.

        ``conversations`` can supply additional ids; those without turns end at the root. Turns are
        equal if their roles and full texts match, with nulls treated as empty strings. Null turn
        numbers sort first, and ties are broken by role and then by text hash; a duplicate row
        counts as a separate turn. Rows with a null id are dropped, and other columns are ignored.
        With no conversations the trie has no nodes, not even a root.
        """
        return cls(
            materialize_result(
                turns.sparkSession, lambda: _edges(_prefixes(turns, conversations))
            )
        )

    def nodes(self) -> DataFrame:
        """Return ``conv_id``, ``depth``, ``parent_conv_id`` and four counts for each node.

        The counts are its members (``n_convs``), ``n_children``, the leaves of its subtree
        (``n_leaves``), and ``saved_tokens``: the characters saved by storing each turn of the
        subtree once instead of once per member.
        """
        return materialize_result(self.edges.sparkSession, self._nodes)

    def endings(self) -> DataFrame:
        """Return each conversation (``member``) with its last node's ``conv_id`` and ``depth``."""
        return self.edges.filter("is_end").selectExpr(
            "node AS conv_id", "depth", "path AS member"
        )

    def with_ending_digests(self, nodes: DataFrame) -> DataFrame:
        """Add ``ends_sha256``, the digest of the ascending, comma-joined ids that end at each node.

        A digest must be computed sequentially, so the ids are serialized into chunks in parallel
        and a single task then streams each node's chunks through the hash, one at a time.
        """
        node_keys = ["conv_id", "depth"]
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("member")).cast("array<string>"), ","
        )
        digests = (
            self.endings()
            .groupBy(*node_keys, F.expr(f"member div {IDS_PER_PIECE} AS piece"))
            .agg(joined_ids.cast("binary").alias("ids"))
            .repartition(*node_keys)
            .sortWithinPartitions(*node_keys, "piece")
            .mapInArrow(
                _compute_digests, "conv_id bigint, depth bigint, ends_sha256 string"
            )
        )
        empty_digest = hashlib.sha256().hexdigest()
        return nodes.join(digests.hint("merge"), node_keys, "left").fillna(
            empty_digest, "ends_sha256"
        )

    def _nodes(self) -> DataFrame:
        node_rows = self.edges.filter("path = node")
        children = node_rows.filter("depth > 0").groupBy(
            F.col("parent").alias("path"), (F.col("depth") - 1).alias("depth")
        )
        nodes = pin(
            node_rows.join(children.count().hint("merge"), NODE, "left").selectExpr(
                *[*NODE, "parent", "n_convs", "mass"],
                "zeroifnull(count) AS n_children",
                "bigint(count IS NULL) AS n_leaves",
                "(n_convs - 1) * n_chars AS saved_tokens",
            )
        )
        metric_cols = ["n_leaves", "saved_tokens"]
        totals = compute_subtree_totals(nodes, self.edges, metric_cols)
        rolled_up = nodes.drop("mass", *metric_cols).join(totals.hint("merge"), NODE)
        return rolled_up.withColumnsRenamed(
            {"path": "conv_id", "parent": "parent_conv_id"}
        )


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Hash each conversation's prefix at every position (``place``); 1 is the empty prefix."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.struct(role.alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"))
    conv_id = F.col("conv_id").cast("bigint")
    hashed_turns = pin(
        turns.select(
            conv_id, "turn", content.alias("content"), F.length(text).alias("n_chars")
        )
    )
    id_source = turns if conversations is None else conversations
    ids = hashed_turns.select(conv_id).union(id_source.select(conv_id)).distinct()
    rows = hashed_turns.unionByName(
        ids.withColumn("n_chars", F.lit(0)), allowMissingColumns=True
    )
    sort_keys = [F.isnotnull("content"), "turn", "content"]
    return pin(
        with_positions_and_prefix_hashes(rows.dropna(subset="conv_id"), sort_keys).drop(
            "turn", "content"
        )
    )


def _edges(prefixes: DataFrame) -> DataFrame:
    """Assign each prefix its node and parent. ``mass`` counts the prefixes in a node's subtree."""
    nodes = prefixes.groupBy(*PREFIX_HASH).agg(
        F.min("conv_id").alias("node"),
        F.count("*").alias("n_convs"),
        F.expr("sum(last_place - place + 1)").alias("mass"),
    )
    prefix_nodes = pin(
        salted_join(
            prefixes, pin(nodes), PREFIX_HASH, stripe_rows=NODES_PER_STRIPE
        ).selectExpr(
            *["conv_id AS path", "place - 1 AS depth", "place = last_place AS is_end"],
            *["node", "n_convs", "mass", "n_chars"],
        )
    )
    parents = prefix_nodes.selectExpr("path", "depth + 1 AS depth", "node AS parent")
    return prefix_nodes.join(parents.hint("merge"), NODE, "left")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digest_rows() -> Iterator[dict]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for (conv_id, depth), node_chunks in groupby(
            chunks, lambda row: (row["conv_id"], row["depth"])
        ):
            digest = hashlib.sha256(next(node_chunks)["ids"])
            for chunk in node_chunks:
                digest.update(b"," + chunk["ids"])
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    for rows in batched(iter_digest_rows(), DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))
