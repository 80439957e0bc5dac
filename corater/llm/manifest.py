"""A Merkle manifest of a corpus: one root digest, plus an inclusion proof for every document.

Each source has a tree with its documents as leaves. The roots of those trees, the *subroots*, are
the leaves of an upper tree. Trees are built level by level. Proofs are computed by pointer jumping:
every node starts with its own siblings and a pointer to its parent, and each self-join appends the
ancestor's proof segment and adopts its pointer. The distance covered doubles each time, so five
joins are enough for a trillion documents. Texts are hashed map-side and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corater.llm.tables import materialize_result
from corater.operators.numbering import add_global_row_number, add_group_row_number
from corater.operators.skew import salted_join
from corater.sources.literals import create_literal_table
from corater.workspace import pin, release_materialized

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3

# Nodes that may join to the same ancestor in one task. Near the root, all nodes share one hot key.
ASKERS_PER_STRIPE = 128

# Id of the tree built over the subroots. The per-source trees are numbered from 0.
_UPPER_TREE = -1

_HEADER = "root string, fields array<string>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields with SHA-256, each encoded as ``<byte length>:<text>``, or ``-`` if null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        byte_length = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(byte_length, F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""

    def hash_with_siblings(digest: Column, step: Column) -> Column:
        return F.sha2(
            F.concat(_to_hex(step["before"]), digest, _to_hex(step["after"])), 256
        )

    return F.aggregate(proof, leaf, hash_with_siblings)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's siblings, ordered bottom-up and left to right."""
    siblings = F.transform(
        proof, lambda step: _to_hex(F.concat(step["before"], step["after"]))
    )
    return F.sha2(F.array_join(siblings, ""), 256)


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root``, the ``leaves`` with their siblings, and inner nodes' ``paths`` to the root.

    Digests are lower-case hexadecimal, including when used as hash input. A ``proof`` has one step
    per level, with the siblings ``before`` and ``after`` the node as bytes.
    """

    root: str | None
    fields: Sequence[str]
    leaves: DataFrame
    paths: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, fields: Sequence[str] = FIELDS, arity: int = ARITY
    ) -> "Manifest":
        """Build a manifest with one leaf per row and one parent per ``arity`` consecutive nodes.

        A trailing partial group is hashed too, but a level with a single node is its tree's root.
        Leaves are sorted by ``doc_id`` and subroots by ``source``, bytewise ascending, nulls first.
        Rows with the same id are sorted by digest, and duplicate rows each get a leaf. Null and
        empty fields hash differently, and other columns are ignored. For empty input the root is
        None.
        """
        if arity < 2:
            raise ValueError(
                f"A node must have room for at least 2 children, not {arity}"
            )
        spark = documents.sparkSession
        digests = documents.select(
            "doc_id", "source", leaf_digest(fields).alias("digest")
        )
        links = materialize_result(
            spark,
            lambda: _build_parent_links(
                _build_merkle_trees(pin(digests), arity), arity
            ),
        )
        is_leaf = (F.col("node.level") == 0) & (F.col("node.tree") != _UPPER_TREE)
        inner_links = links.filter(~is_leaf).select(
            "node", "ancestor", "proof", "subroot"
        )
        root_row = links.filter("ancestor IS NULL").first()
        leaves = links.filter(is_leaf).drop("node").withColumnRenamed("digest", "leaf")
        return cls(
            root_row and root_row.digest,
            fields,
            leaves,
            materialize_result(spark, lambda: _run_pointer_jumping(inner_links)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by ``save``."""
        header, *tables = (
            spark.read.parquet(f"{path}/{name}.parquet")
            for name in ("header", "leaves", "paths")
        )
        return cls(*header.first(), *tables)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The header, which holds the root, is written last."""
        self.leaves.write.parquet(f"{path}/leaves.parquet")
        self.paths.write.parquet(f"{path}/paths.parquet")
        header = create_literal_table(
            self.leaves.sparkSession, [(self.root, list(self.fields))], _HEADER
        )
        header.write.parquet(f"{path}/header.parquet")

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and the full ``proof`` for every leaf."""
        return self._completed(self.leaves)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Check ``documents`` against the ``proofs``, adding ``folded_root`` and ``verified``.

        For each leaf, the root is recomputed from the row that matches its digest, falling back to
        the row with the same id and the smallest digest. If the id is missing from ``documents``,
        ``folded_root`` is null and ``verified`` is false.
        """
        id_key = F.struct("doc_id").alias("id")
        input_digests = pin(
            documents.select(id_key, leaf_digest(self.fields).alias("leaf"))
        )
        distinct_digests = input_digests.select(
            "leaf", F.col("leaf").alias("intact")
        ).distinct()
        fallback_digests = input_digests.groupBy("id").agg(
            F.min("leaf").alias("stand_in")
        )
        matched = salted_join(
            self.leaves.select("*", id_key), distinct_digests, ["leaf"], "left"
        )
        matched = salted_join(matched, fallback_digests, ["id"], "left")
        resolved = matched.withColumn("presented", F.coalesce("intact", "stand_in"))
        return (
            self._completed(resolved, "presented")
            .withColumn(
                "folded_root",
                compute_root_from_proof(F.col("presented"), F.col("proof")),
            )
            .withColumn("verified", F.expr("folded_root <=> root"))
            .drop("presented")
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` of rows not in the manifest, i.e. added or modified rows."""
        input_digests = documents.select(
            "doc_id", leaf_digest(self.fields).alias("leaf")
        )
        manifest_digests = self.leaves.select("leaf").distinct()
        return salted_join(
            pin(input_digests), manifest_digests, ["leaf"], "left_anti"
        ).select("doc_id", "leaf")

    def _completed(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        root = F.lit(self.root).cast("string").alias("root")
        parent_paths = _outgoing_links(self.paths).hint("merge")
        # A parent has few children, so this final join has no hot key.
        full_proofs = _extend_links(leaves.join(parent_paths, "ancestor"))
        return full_proofs.select(
            "doc_id", "leaf", "subroot", root, "proof", *extra_columns
        )


def _build_merkle_trees(digests: DataFrame, arity: int) -> DataFrame:
    """Build all trees' nodes: ``tree``, ``level``, ``place``, the level's ``width``, ``digest``."""
    source_key = F.struct("source").alias("group")
    source_counts = digests.groupBy(source_key).agg(F.count("*").alias("width"))
    sources, n_sources = add_global_row_number(source_counts, ["group.source"], "tree")
    numbered = add_group_row_number(digests, ["source"], ["doc_id", "digest"], "place")
    leaves = salted_join(
        numbered.select("*", source_key), sources, ["group"]
    ).selectExpr("tree - 1 AS tree", "place - 1 AS place", "width", "digest", "doc_id")
    source_trees = _build_tree_levels(leaves, arity)
    subroots = source_trees.filter("width = 1").selectExpr(
        f"{_UPPER_TREE}L AS tree", "tree AS place", f"{n_sources}L AS width", "digest"
    )
    return source_trees.unionByName(
        _build_tree_levels(subroots, arity), allowMissingColumns=True
    )


def _build_tree_levels(leaves: DataFrame, arity: int) -> DataFrame:
    """Build one or more trees bottom-up, returning the leaves and all levels above them."""
    levels = [pin(leaves.withColumn("level", F.lit(0)))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    child_digests = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
    while max_width > 1:
        parents = (
            levels[-1]
            .filter("width > 1")
            .groupBy("tree", "level", "width", F.expr(f"place div {arity} AS run"))
            .agg(F.sha2(F.array_join(child_digests, ""), 256).alias("digest"))
            .withColumns(
                {"level": F.col("level") + 1, "width": F.ceil(F.col("width") / arity)}
            )
        )
        levels.append(pin(parents.withColumnRenamed("run", "place")))
        max_width = -(-max_width // arity)
    return reduce(
        lambda acc, level: acc.unionByName(level, allowMissingColumns=True), levels
    )


def _build_parent_links(nodes: DataFrame, arity: int) -> DataFrame:
    """Link each ``node`` to its parent (``ancestor``), with its siblings as a one-step ``proof``.

    The root of a source's tree points to the corresponding leaf of the upper tree, with an empty
    proof. The overall root has a null ancestor.
    """

    def node_key(tree: str, level: str, position: str) -> Column:
        return F.expr(
            f"named_struct('tree', {tree}, 'level', {level}, 'place', {position})"
        )

    def concat_siblings(start: int, end: int) -> Column:
        window = Window.partitionBy(
            "tree", "level", F.expr(f"place div {arity}")
        ).orderBy("place")
        return F.unhex(
            F.array_join(
                F.collect_list("digest").over(window.rowsBetween(start, end)), ""
            )
        )

    has_parent = F.col("width") > 1
    in_source_tree = F.col("tree") != _UPPER_TREE
    step = F.struct(
        concat_siblings(-arity, -1).alias("before"),
        concat_siblings(1, arity).alias("after"),
    )
    return nodes.select(
        node_key("tree", "level", "place").alias("node"),
        F.when(has_parent, node_key("tree", "level + 1", f"place div {arity}"))
        .when(in_source_tree, node_key(f"{_UPPER_TREE}L", "0", "tree"))
        .alias("ancestor"),
        F.slice(F.array(step), 1, has_parent.cast("int")).alias("proof"),
        F.when(in_source_tree & ~has_parent, F.col("digest")).alias("subroot"),
        "digest",
        "doc_id",
    )


def _run_pointer_jumping(links: DataFrame) -> DataFrame:
    """Self-join the links, doubling each path's length, until every path includes the root."""
    while not (pending := links.filter("ancestor IS NOT NULL")).isEmpty():
        joined = salted_join(
            pending, _outgoing_links(links), ["ancestor"], stripe_rows=ASKERS_PER_STRIPE
        )
        links, previous_links = (
            pin(_extend_links(joined).unionByName(links.filter("ancestor IS NULL"))),
            links,
        )
        release_materialized(previous_links)
    return links


def _outgoing_links(links: DataFrame) -> DataFrame:
    """Pack each node's link into ``onward``, with the node as the ``ancestor`` join key."""
    outgoing = F.struct("ancestor", "proof", "subroot").alias("onward")
    return links.select(outgoing, "node").withColumnRenamed("node", "ancestor")


def _extend_links(joined: DataFrame) -> DataFrame:
    updated_columns = {
        "ancestor": F.col("onward.ancestor"),
        "proof": F.concat("proof", "onward.proof"),
        "subroot": F.coalesce("subroot", "onward.subroot"),
    }
    return joined.withColumns(updated_columns).drop("onward")


def _to_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))
