"""Find highly similar sparse vectors with MinHash LSH, then verify the candidates exactly.

A vector consists of the rows of one ``id``: a ``value`` for each of its ``via_id`` members. Two
vectors are compared only if they agree on all hashes of some band. When frequent members make such
a bucket large, prefix filtering also requires them to share one of their rarer members, as all
similar vectors do. Hashing can only cause false negatives; every reported value is exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.functions.measures import cosine
from corater.functions.numbers import round_half_up, unit_hash
from corater.operators.sampling import SEED
from corater.operators.similarity import SIMILARITY_DECIMALS
from corater.operators.skew import (
    ROWS_PER_TILE_SIDE,
    compute_lookup_salts,
    salted_join,
    hash_salt,
    estimate_task_count,
    tiled_join,
)
from corater.workspace import pin

_VECTOR_STAT_COLUMNS = ("id", "size", "squares")


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters.

    Vectors whose hashes agree with probability p share a bucket with probability
    1 - (1 - p^hashes)^bands.
    """

    bands: int
    hashes: int
    seed: int = SEED


# Finds over 99.5% of the pairs at a Jaccard index of 0.5, and under 5% of those at 0.1.
SET_BANDING = BandingConfig(bands=44, hashes=3)

# Rating vectors with a cosine of 0.6 agree on about 0.37 of their hashes; 99% of them are found.
COSINE_BANDING = BandingConfig(bands=96, hashes=3)


def find_similar_sets(
    members: DataFrame,
    min_jaccard: float,
    min_size: int,
    banding: BandingConfig = SET_BANDING,
) -> DataFrame:
    """Return similar pairs of sets with ``n_common`` and ``jaccard``. Identical sets are never missed."""
    jaccard = F.col("n_common") / (
        F.col("size_a") + F.col("size_b") - F.col("n_common")
    )
    vectors = members.withColumn("value", F.lit(1.0))
    min_norm_shares = min_jaccard, 2 * min_jaccard / (1 + min_jaccard)
    pairs = _find_similar_pairs(
        vectors, jaccard, min_jaccard, min_norm_shares, min_size, banding
    )
    return pairs.withColumnRenamed("similarity", "jaccard")


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float,
    min_size: int,
    banding: BandingConfig = COSINE_BANDING,
) -> DataFrame:
    """Return similar pairs of vectors with the cosine ``similarity`` of the full vectors."""
    similarity = cosine(F.col("product"), F.col("squares_a"), F.col("squares_b"))
    rounded = round_half_up(similarity, SIMILARITY_DECIMALS)
    min_norm_shares = min_cosine**2, min_cosine
    return _find_similar_pairs(
        vectors, rounded, min_cosine, min_norm_shares, min_size, banding
    ).drop("n_common")


def _find_similar_pairs(
    vectors: DataFrame,
    similarity: Column,
    threshold: float,
    min_norm_shares: tuple[float, float],
    min_size: int,
    banding: BandingConfig,
) -> DataFrame:
    """Deduplicate identical vectors, search the canonical ones, then expand pairs to the duplicates.

    To reach the threshold, common members must account for at least ``min_norm_shares[0]`` of the
    squared norm of both vectors, and ``min_norm_shares[1]`` of that of at least one.
    """
    vectors = pin(vectors.select("id", "via_id", "value"))
    id_mapping = pin(_with_canonical_ids(vectors, min_size))
    canonical_stats = id_mapping.filter(F.col("id") == F.col("original"))
    canonical_vectors = pin(
        salted_join(vectors, canonical_stats.select(*_VECTOR_STAT_COLUMNS), ["id"])
    )

    buckets = _compute_lsh_buckets(canonical_vectors, banding)
    # A frequent member would put all its vectors in one bucket. On its own it can make two vectors
    # similar only if it accounts for this share of each squared norm.
    can_reach_threshold = F.col("lone_weight") >= threshold**2 * F.col("squares")
    buckets = buckets.filter(F.col("lone_weight").isNull() | can_reach_threshold)
    buckets = pin(buckets.select("bucket", "id"))
    candidates = pin(
        _generate_candidate_pairs(
            buckets, canonical_vectors.select(*vectors.columns), min_norm_shares
        )
    )

    overlaps = _compute_overlaps(
        pin(_orient_pairs_by_size(candidates, canonical_stats)), vectors
    )
    self_pairs = canonical_stats.filter("has_copies").select(
        *_side_columns("a"),
        *_side_columns("b"),
        F.col("size").alias("n_common"),
        F.col("squares").alias("product"),
    )
    similar_pairs = (
        overlaps.unionByName(self_pairs)
        .select("id_a", "id_b", "n_common", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    return _expand_duplicate_pairs(pin(similar_pairs), id_mapping)


def _with_canonical_ids(vectors: DataFrame, min_size: int) -> DataFrame:
    """Return each vector's ``size``, ``squares`` and the smallest id with identical content."""
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "via_id", "value")) for seed in (0, 1)]
    vector_stats = pin(
        vectors.groupBy("id")
        .agg(
            F.count("*").alias("size"),
            F.sum(F.col("value") * F.col("value")).alias("squares"),
            F.struct(*digests).alias("digest"),
        )
        .filter((F.col("size") >= min_size) & (F.col("squares") > 0))
    )
    canonical_ids = vector_stats.groupBy("digest").agg(
        F.min("id").alias("original"), (F.count("*") > 1).alias("has_copies")
    )
    return salted_join(vector_stats, canonical_ids, ["digest"]).drop("digest")


def _generate_candidate_pairs(
    buckets: DataFrame, vectors: DataFrame, min_norm_shares: tuple[float, float]
) -> DataFrame:
    """Return the distinct candidate pairs, with ``id_a`` < ``id_b``.

    A bucket of two vectors is a pair. A larger one is split by member (prefix filtering): two
    similar vectors match on their rarest common member, where their suffixes still satisfy
    ``min_norm_shares``.
    """
    min_share_both, min_share_either = (share * (1 - 1e-8) for share in min_norm_shares)
    bucket_sizes = pin(buckets.groupBy("bucket").count().filter("count > 1"))
    collisions = pin(salted_join(buckets, bucket_sizes, ["bucket"]))
    prefixes = pin(
        _with_suffix_norm_share(vectors).filter(F.col("rest") >= min_share_both)
    )
    prefixes = prefixes.select(
        "id", "member", (F.col("rest") >= min_share_either).alias("leads")
    )
    key = ["bucket", "member"]
    is_hot_bucket = F.col("count") > ROWS_PER_TILE_SIDE

    pair_postings = collisions.filter("count = 2").withColumns(
        {"member": F.lit(0), "leads": F.lit(True)}
    )
    prefix_postings = tiled_join(
        collisions.filter("count > 2").filter(~is_hot_bucket), prefixes, ["id"]
    )
    pairs = _pair_within_groups(prefix_postings.unionByName(pair_postings), key)
    if not (hot_buckets := collisions.filter(is_hot_bucket)).isEmpty():
        hot_postings = pin(tiled_join(hot_buckets.drop("count"), prefixes, ["id"]))
        probes = hot_postings.filter("leads").selectExpr(*key, "id AS one")
        hot_pairs = tiled_join(
            probes, hot_postings.selectExpr(*key, "id AS other"), key
        )
        pairs = pairs.unionByName(hot_pairs.drop(*key))
    ordered_ids = "least(one, other) AS id_a", "greatest(one, other) AS id_b"
    return pairs.filter("one != other").selectExpr(*ordered_ids).distinct()


def _pair_within_groups(postings: DataFrame, key: list[str]) -> DataFrame:
    """Pair each id flagged ``leads`` (``one``) with every id in its group (``other``).

    Takes a single shuffle, but groups must be small.
    """
    keyed = postings.select(F.xxhash64(*key).alias("group"), "id", "leads")
    groups = keyed.repartition(
        estimate_task_count(postings.sparkSession), "group"
    ).groupBy("group")
    probe_ids = F.collect_list(F.when(F.col("leads"), F.col("id"))).alias("leaders")
    return (
        groups.agg(probe_ids, F.collect_list("id").alias("ids"))
        .filter(F.size("ids") > 1)
        .select(F.explode("leaders").alias("one"), "ids")
        .select("one", F.explode("ids").alias("other"))
    )


def _orient_pairs_by_size(pairs: DataFrame, vector_stats: DataFrame) -> DataFrame:
    """Add both vectors' ``size`` and ``squares`` to materialized pairs, with the shorter on side a."""
    joined = pairs
    stats_struct = F.struct("size", "id", "squares")
    for side in "ab":
        key = [f"id_{side}"]
        side_stats = vector_stats.select(
            F.col("id").alias(*key), stats_struct.alias(side)
        )
        joined = salted_join(
            joined, side_stats, key, stripes=compute_lookup_salts(pairs, key)
        )
    sides = {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    columns = [
        sides[side][name].alias(f"{name}_{side}")
        for side in sides
        for name in _VECTOR_STAT_COLUMNS
    ]
    return joined.select(*columns)


def _with_suffix_norm_share(vectors: DataFrame) -> DataFrame:
    """Compute, per vector and ``member``, the squared norm share of members at least as frequent.

    Frequencies are compared only by their log2 bucket, so no vector needs to be sorted.
    """
    frequency_levels = vectors.groupBy("via_id").agg(
        F.floor(F.log2(F.count("*"))).alias("level")
    )
    members = pin(salted_join(vectors, pin(frequency_levels), ["via_id"]))
    vector_window = Window.partitionBy("id")
    weight_sum = F.sum("weight")
    suffix_share = weight_sum.over(
        vector_window.orderBy(F.desc("level"))
    ) / weight_sum.over(vector_window)
    level_weights = members.groupBy("id", "level").agg(
        F.expr("sum(value * value)").alias("weight")
    )
    with_shares = salted_join(
        members, level_weights.withColumn("rest", suffix_share), ["id", "level"]
    )
    return with_shares.select("id", F.xxhash64("via_id").alias("member"), "rest")


def _compute_lsh_buckets(vectors: DataFrame, banding: BandingConfig) -> DataFrame:
    """Return one ``bucket`` per vector and band, using weighted MinHash (Moulton and Jiang, 2018).

    For each hash, every member gets an exponential variate that is shared by all vectors and divided
    by its squared value; the member with the minimum is the hash. With equal values this is plain
    MinHash. If one member is selected by all hashes of a band, ``lone_weight`` is its squared value.

    A short vector is hashed entirely in one task. Only long vectors are salted, at the cost of one
    shuffled row per band and salt.
    """
    n_partitions = estimate_task_count(vectors.sparkSession)
    is_long = F.col("size") > ROWS_PER_TILE_SIDE
    salt = hash_salt(F.ceil(F.col("size") / ROWS_PER_TILE_SIDE), "via_id")
    short_vectors = vectors.filter(~is_long).repartition(n_partitions, "id")
    long_vectors = vectors.filter(is_long).repartition(n_partitions, "id", salt)
    return _compute_minhash_buckets(short_vectors, banding).unionByName(
        _compute_minhash_buckets(long_vectors, banding)
    )


def _compute_minhash_buckets(vectors: DataFrame, banding: BandingConfig) -> DataFrame:
    banded_members = (
        vectors.withColumn("speed", F.col("value") * F.col("value"))
        .filter(F.col("speed") > 0)
        .sortWithinPartitions("id")
        .withColumn("member", F.xxhash64(F.lit(banding.seed), "via_id"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(banding.bands))))
    )
    variates = [
        -F.log(unit_hash(F.col("member"), F.col("band") * banding.hashes + i))
        / F.col("speed")
        for i in range(banding.hashes)
    ]
    minhashes = [F.min_by("member", variate) for variate in variates]
    is_single_member = F.array_min(F.array(*minhashes)) == F.array_max(
        F.array(*minhashes)
    )
    buckets = banded_members.groupBy(*_VECTOR_STAT_COLUMNS, "band").agg(
        F.xxhash64("band", *minhashes).alias("bucket"),
        F.when(is_single_member, F.min_by("speed", variates[0])).alias("lone_weight"),
    )
    return buckets.drop("band")


def _compute_overlaps(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute ``n_common`` and the dot ``product`` by looking up each member of side a in side b."""
    side_a, side_b = (
        vectors.withColumnsRenamed({"id": f"id_{side}", "value": f"value_{side}"})
        for side in "ab"
    )
    probes = tiled_join(candidates, side_a, ["id_a"])
    salts = compute_lookup_salts(candidates, ["id_b"])
    common_members = salted_join(probes, side_b, ["id_b", "via_id"], stripes=salts)
    return common_members.groupBy(*candidates.columns).agg(
        F.count("*").alias("n_common"),
        F.sum(F.col("value_a") * F.col("value_b")).alias("product"),
    )


def _expand_duplicate_pairs(
    canonical_pairs: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Expand each pair of canonical vectors to all their duplicates, with ``id_a`` < ``id_b``."""
    side_a, side_b = (
        id_mapping.select(
            F.col("original").alias(f"id_{side}"), F.col("id").alias(f"copy_{side}")
        )
        for side in "ab"
    )
    pairs = tiled_join(
        pin(tiled_join(side_a, canonical_pairs, ["id_a"])), side_b, ["id_b"]
    )
    return pairs.filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("copy_a") < F.col("copy_b"))
    ).select(
        F.least("copy_a", "copy_b").alias("id_a"),
        F.greatest("copy_a", "copy_b").alias("id_b"),
        "n_common",
        "similarity",
    )


def _side_columns(side: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_{side}") for name in _VECTOR_STAT_COLUMNS]
