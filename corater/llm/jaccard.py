"""Find all documents whose word n-gram sets meet a Jaccard similarity threshold.

Identical texts are deduplicated into one *node*, identified by a hash of the text. A cheap
prefilter drops nodes that provably have no match, and the rest go through the prefix-tree join in
``trie_join``. Results are exact except for 64-bit hash collisions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.shingles import shingle_count, shingle_set
from corater.llm.tables import join_lookup_table, materialize_result
from corater.llm.trie_join import ShardedTrie
from corater.operators.skew import salted_join
from corater.workspace import pin, release_materialized

# The prefilter samples this multiple of the fraction of a node's shingles that a match may lack.
PREFILTER_MARGIN = 1.6

# Documents of one group that may share a task in the salted join that adds the group's label.
DOCUMENTS_PER_STRIPE = 512


@dataclass(frozen=True)
class JaccardConfig:
    """The shingle size (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"Need at least one word and 1 to 100 percent: {self}")


def find_candidate_nodes(
    texts: DataFrame, sizes: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Filter out nodes with too many unshared shingles to reach the similarity threshold.

    Only the shingles in one hash range are shuffled and counted. This can only undercount the
    unshared shingles, so no node with a match is dropped.
    """
    sample_fraction = PREFILTER_MARGIN * (100 - config.percent) / 100
    shingles = shingle_set(F.col("text"), config.words, max(sample_fraction, 0.05))
    postings = texts.select("node", shingles.alias("shingles"))
    unshared_counts = (
        postings.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter("node = last")
        .groupBy("node")
        .count()
    )
    max_overlap = F.col("n_shingles") - F.zeroifnull("count")
    return sizes.join(unshared_counts, "node", "left").filter(
        100 * max_overlap >= config.percent * F.col("n_shingles")
    )


def find_similarity_groups(
    documents: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Group documents into connected components by exact Jaccard similarity.

    Returns one materialized row per document: ``doc_id``, ``node``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` in its component.

    Null or empty texts have no shingles and are never linked, even to each other. The threshold is
    inclusive. Rows with duplicate ids are each compared by their own text, and null ids are never
    chosen as a component's id.
    """

    def compute() -> DataFrame:
        members = _assign_group_ids(documents, config)
        grouped = members.filter("n_shingles > 0").groupBy("group_id")
        component_ids = grouped.agg(F.min("doc_id").alias("component_id"))
        return _join_labels(members, component_ids, "group_id").select(
            "doc_id",
            "node",
            "n_shingles",
            F.expr("coalesce(component_id, doc_id) component_id"),
        )

    return materialize_result(documents.sparkSession, compute)


def find_similar_pairs(
    documents: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Find similar pairs of distinct texts: ``doc_a`` < ``doc_b``, ``n_common``, ``n_union``.

    Each text is represented by its smallest ``doc_id``. Unlike ``find_similarity_groups``, the
    output grows quadratically with the size of a near-duplicate group.
    """

    def compute() -> DataFrame:
        members, trie = _build_index(documents, config)
        min_doc_ids = pin(members.groupBy("node").agg(F.min("doc_id").alias("doc")))
        pairs = pin(trie.pairs())
        for side in "ab":
            pairs = salted_join(
                pairs, min_doc_ids.toDF(f"node_{side}", side), [f"node_{side}"]
            )
        return pairs.selectExpr(
            "least(a, b) doc_a", "greatest(a, b) doc_b", "n_common", "n_union"
        )

    return materialize_result(documents.sparkSession, compute)


def drop_near_duplicates(
    documents: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each similarity group, unchanged.

    Groups are as in ``find_similarity_groups``. Rows without words belong to no group and are all
    kept. Among rows with the same id and text, an arbitrary one is kept.
    """

    def find_duplicate_keys() -> DataFrame:
        members = _assign_group_ids(documents, config).filter("n_shingles > 0")
        row_counts = members.groupBy("group_id", "doc_id", "node").count()
        sort_key = F.struct(F.isnull("doc_id"), "doc_id", "node")
        first_rows = members.groupBy("group_id").agg(F.min(sort_key).alias("first"))
        return (
            _join_labels(row_counts, first_rows, "group_id")
            .withColumn("is_first", sort_key == F.col("first"))
            .filter("NOT is_first OR count > 1")
            .select(F.xxhash64("doc_id", "node").alias("key"), "is_first")
        )

    duplicate_keys = materialize_result(documents.sparkSession, find_duplicate_keys)
    join_key = F.xxhash64("doc_id", text_node_id())
    unique_docs = join_lookup_table(
        documents, join_key, duplicate_keys.select("key"), "left_anti"
    )
    exact_duplicate_keys = duplicate_keys.filter("is_first").select("key")
    if exact_duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = join_lookup_table(
        documents, join_key, exact_duplicate_keys, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated)


def text_node_id() -> Column:
    """Return a row's node id, the hash of its ``text``."""
    return F.xxhash64("text")


def materialize_shingle_sets(
    documents: DataFrame, nodes: DataFrame, shingle_size: int
) -> DataFrame:
    """Materialize ``node`` and ``shingles`` for each distinct text with a ``key`` in ``nodes``."""
    texts = documents.select(text_node_id().alias("node"), "text")
    matched_texts = join_lookup_table(
        texts, F.col("node"), nodes, "left_semi"
    ).dropDuplicates(["node"])
    return pin(
        matched_texts.select(
            "node", shingle_set(F.col("text"), shingle_size).alias("shingles")
        )
    )


def _build_index(
    documents: DataFrame, config: JaccardConfig
) -> tuple[DataFrame, ShardedTrie]:
    """Return each row's ``doc_id``, ``node`` and ``n_shingles``, and a trie of candidate nodes."""
    texts = documents.select("doc_id", text_node_id().alias("node"), "text")
    n_shingles = shingle_count(F.col("text"), config.words)
    members = pin(texts.select("doc_id", "node", n_shingles.alias("n_shingles")))
    sizes = members.filter("n_shingles > 0").select("node", "n_shingles").distinct()
    candidates = pin(
        find_candidate_nodes(texts, sizes, config).select(F.col("node").alias("key"))
    )
    shingle_sets = materialize_shingle_sets(documents, candidates, config.words)
    trie = ShardedTrie.build(shingle_sets, config.percent)
    release_materialized(candidates, shingle_sets)
    return members, trie


def _assign_group_ids(documents: DataFrame, config: JaccardConfig) -> DataFrame:
    members, trie = _build_index(documents, config)
    grouped = _join_labels(
        members, trie.groups().withColumnRenamed("id", "node"), "node"
    )
    return pin(grouped.withColumn("group_id", F.coalesce("group_id", "node")))


def _join_labels(df: DataFrame, labels: DataFrame, join_key: str) -> DataFrame:
    return salted_join(df, labels, [join_key], "left", stripe_rows=DOCUMENTS_PER_STRIPE)
