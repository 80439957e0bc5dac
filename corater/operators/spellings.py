"""Standardise user and item ids that appear under several spellings."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.text import strip_padding
from corater.operators.matrix import Axis
from corater.operators.ranking import top_k_per_group
from corater.operators.skew import salted_join
from corater.workspace import pin


def normalize_id(raw_id: Column) -> Column:
    """Return an id's match key: its Unicode canonical caseless form, with padding stripped.

    For example, the German sharp s matches ``SS``, while accents, inner spaces, quotes and leading
    zeros remain significant. Spark has neither Unicode normalisation nor full case folding, so
    this runs as a Python UDF.
    """

    def casefold_bytes(raw: bytes) -> bytes:
        decomposed = unicodedata.normalize("NFD", raw.decode(errors="surrogateescape"))
        return unicodedata.normalize("NFD", decomposed.casefold()).encode(
            errors="surrogateescape"
        )

    def normalize_batch(raw_ids: pa.Array) -> pa.Array:
        return pa.array(
            [raw and casefold_bytes(raw) for raw in raw_ids.to_pylist()], pa.binary()
        )

    return F.arrow_udf(normalize_batch, "binary")(strip_padding(raw_id).cast("binary"))


def find_id_variants(ratings: DataFrame) -> DataFrame:
    """Return each non-standard ``spelling`` per ``axis`` with its ``standard`` and ``n_ratings``.

    The standard is the most frequent spelling, with ties going to the bytewise smallest. Rows are
    aggregated first, so the match key is computed once per distinct spelling.
    """
    id_structs = [
        F.struct(F.lit(axis.value).alias("axis"), F.col(axis.column).alias("spelling"))
        for axis in Axis
    ]
    spelling_counts = (
        ratings.select(F.inline(F.array(*id_structs)))
        .groupBy("axis", "spelling")
        .count()
    )
    keyed_counts = pin(
        spelling_counts.withColumn("key", normalize_id(F.col("spelling")))
    )
    match_key = ["axis", "key"]
    most_frequent = top_k_per_group(
        keyed_counts, match_key, [F.desc("count"), "spelling"], 1
    )
    standard_ids = pin(
        most_frequent.select(*match_key, F.col("spelling").alias("standard"))
    )
    variants = salted_join(keyed_counts, standard_ids, match_key).filter(
        "spelling <> standard"
    )
    return variants.select(
        "axis", "spelling", "standard", F.col("count").alias("n_ratings")
    )


def standardize_ids(ratings: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace id variants with their standard spelling and flag rows where either id ``changed``.

    ``variants`` is the materialised output of ``find_id_variants``.
    """
    result = ratings.withColumn("changed", F.lit(False))
    for axis in Axis:
        id_mapping = variants.filter(F.col("axis") == axis.value).select(
            "spelling", "standard"
        )
        joined = salted_join(
            result, id_mapping.toDF(axis.column, "_standard"), [axis.column], "left"
        )
        updated_columns = {
            axis.column: F.coalesce("_standard", axis.column),
            "changed": F.col("changed") | F.isnotnull("_standard"),
        }
        result = joined.withColumns(updated_columns).select(*result.columns)
    return result
