"""Prepare user profiles and the film catalogue for joining with ratings."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.operators.matrix import Axis, compute_rating_totals
from corater.operators.skew import salted_join
from corater.workspace import pin

UNKNOWN = "unknown"
GENDERS = ("F", "M", "X")


def unpivot_film_genres(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Return one row per ``item_id`` and ``genre`` whose flag is set."""
    flags = films.select(
        "item_id", F.posexplode("genre_flags").alias("flag_no", "flag")
    )
    # Broadcast the small, fixed genre list explicitly. Spark would otherwise estimate the size of
    # the exploded flags from the compressed films table.
    film_genres = flags.filter(F.col("flag") == 1).join(F.broadcast(genres), "flag_no")
    return film_genres.select("item_id", "genre")


def get_genre_names(genres: DataFrame) -> list[str]:
    """Return the sorted names from the fixed genre list."""
    return sorted(row.genre for row in genres.select("genre").collect())


def build_taste_profiles(
    cells: DataFrame, films: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return each user's ``n_ratings`` and a ``vector`` with one element per genre, in name order.

    Each element is the user's mean rating for the genre minus their overall mean, or 0 if they
    never rated that genre.
    """
    genre_names = get_genre_names(genres)
    mean = F.col("total") / F.col("n")
    genre_cells = salted_join(
        cells, pin(unpivot_film_genres(films, genres)), ["item_id"]
    )
    genre_means = (
        compute_rating_totals(genre_cells, Axis.USER, ["genre"])
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("genre", mean))).alias("means"))
    )
    deviations = [
        F.zeroifnull(F.try_element_at("means", F.lit(name)) - mean)
        for name in genre_names
    ]
    vector = F.array(*deviations or [F.lit(0.0)])
    users = compute_rating_totals(cells, Axis.USER).join(genre_means, "user_id", "left")
    return users.select(
        "user_id", F.col("n").alias("n_ratings"), vector.alias("vector")
    )


def has_complete_profile() -> Column:
    """Return a predicate for raters with a non-null age and non-blank gender, occupation and zip."""
    is_complete = F.col("age").isNotNull()
    for name in ("gender", "occupation", "zip"):
        is_complete &= F.trim(name) != ""
    return is_complete


def normalize_gender() -> Column:
    """Trim and upper-case ``gender``, mapping unrecognized values to ``UNKNOWN``."""
    gender = F.translate(
        F.trim("gender"), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.when(gender.isin(*GENDERS), gender).otherwise(UNKNOWN)


def normalize_occupation() -> Column:
    """Trim ``occupation`` and lower-case its ASCII letters."""
    return F.translate(
        F.trim("occupation"), string.ascii_uppercase, string.ascii_lowercase
    )


def normalize_demographics(raters: DataFrame, occupations: DataFrame) -> DataFrame:
    """Normalize each rater's ``gender`` and ``occupation``; unlisted values become ``UNKNOWN``."""
    normalized = raters.select(
        "user_id",
        normalize_gender().alias("gender"),
        normalize_occupation().alias("stated"),
    )
    joined = normalized.join(
        occupations, F.col("stated") == F.col("occupation"), "left"
    )
    return joined.select("user_id", "gender", "occupation").fillna(
        UNKNOWN, ["occupation"]
    )
