"""Top-N recommendation jobs for raw rating files and rating logs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.numbers import is_finite, ceil_as_double
from corater.functions.text import quote_csv_field
from corater.operators.catalog import unpivot_film_genres, get_genre_names
from corater.operators.matrix import Axis, aggregate_to_cells
from corater.operators.popularity import popular_fill
from corater.operators.ranking import top_k_per_group
from corater.operators.recommender import (
    SAMPLED_ITEM_SETTINGS,
    SAMPLED_USER_SETTINGS,
    MIN_SUPPORT_ITEM_SETTINGS,
    MIN_SUPPORT_USER_SETTINGS,
    Recommender,
    Settings,
)
from corater.operators.scoring import collect_item_lists
from corater.operators.similarity import Measure
from corater.operators.sizing import guard_broadcast
from corater.operators.skew import compute_lookup_salts, salted_join
from corater.sources.dataset import Dataset, read_events
from corater.sources.readers import read_log_ratings, read_rating_files
from corater.sources.sinks import (
    COMPACT_CODEC,
    new_quarantine_path,
    write_lines,
    write_table,
)
from corater.sources.tables import BatchFolders
from corater.workspace import new_temp_path, pin

# Top-N sizes: item-based job, user-based job, results page, per-genre list and item audience.
ITEM_BASED_LIST = 500
USER_BASED_LIST = 100
PAGE = 10
GENRE_SHELF = 3
AUDIENCE = 100

# Quantity of a part in a single order line that corresponds to one rating point.
UNITS_PER_RATING_STEP = 10


def item_based_recommend_job(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    settings: Settings = SAMPLED_ITEM_SETTINGS,
    n: int = ITEM_BASED_LIST,
    exclude_seen: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write each user's top-N items and scores, using an item-based model by default."""
    ratings = read_rating_files(spark, inputs, f"{output}/rejected.parquet", strict)
    return _write_recommendations(
        Recommender.fit(ratings, settings), n, exclude_seen, output
    )


def user_based_recommend_job(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    settings: Settings = SAMPLED_USER_SETTINGS,
    n: int = USER_BASED_LIST,
    exclude_seen: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write user-based top-N recommendations, both as scored rows and as lists of item IDs."""
    ratings = read_rating_files(spark, inputs, f"{output}/rejected.parquet", strict)
    top_items = _write_recommendations(
        Recommender.fit(ratings, settings), n, exclude_seen, output
    )
    collect_item_lists(top_items).write.parquet(f"{output}/lists.parquet")
    return top_items


def export_recommendation_lists_job(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    settings: Settings = SAMPLED_USER_SETTINGS,
    n: int = USER_BASED_LIST,
) -> DataFrame:
    """Publish one CSV record per user: the user ID, then the recommended items in rank order.

    Rerunning with the same output directory replaces the export atomically.
    ``get_current_export_path`` returns the previous export until the new one is complete.
    """
    ratings = read_rating_files(spark, inputs, new_quarantine_path(output))
    top_items = Recommender.fit(ratings, settings).recommend(n)
    quoted = collect_item_lists(
        top_items.withColumn("item_id", quote_csv_field(F.col("item_id")))
    )
    list_cols = {"n_items": F.size("items"), "item_list": F.array_join("items", ",")}
    item_lists = pin(quoted.withColumns(list_cols).drop("items"))
    record = F.concat_ws(",", quote_csv_field(F.col("user_id")), "item_list")
    exports = BatchFolders(spark, output)
    exports.publish(
        exports.next_id(), lambda folder: write_lines(item_lists, record, folder)
    )
    return item_lists


def get_current_export_path(spark: SparkSession, output: str) -> str:
    """Return the CSV directory last published by ``export_recommendation_lists_job``."""
    return BatchFolders(spark, output).latest()


def neighbor_mean_ranking_job(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    settings: Settings = SAMPLED_USER_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Write each user's neighbors, ranked by the neighbor's mean rating."""
    ratings = read_rating_files(spark, inputs, f"{output}/rejected.parquet", strict)
    ranking = Recommender.fit(ratings, settings).neighbors_by_mean()
    return write_table(ranking, f"{output}/ranking.parquet")


def train_model_job(
    spark: SparkSession,
    log: str,
    output: str,
    settings: Settings = MIN_SUPPORT_ITEM_SETTINGS,
) -> DataFrame:
    """Build neighbor lists from a rating log and save them to ``<output>/model`` for reuse."""
    ratings = read_log_ratings(spark, log, f"{output}/rejected.parquet")
    return Recommender.fit(ratings, settings).save(f"{output}/model")


def recommend_for_new_users_job(
    spark: SparkSession, model: str, log: str, feed: str, output: str, n: int = PAGE
) -> DataFrame:
    """Use a saved item-based model to recommend items to feed users who are not in the log."""
    known_users = (
        read_log_ratings(spark, log, f"{output}/rejected.parquet")
        .select("user_id")
        .distinct()
    )
    cells = pin(
        salted_join(
            aggregate_to_cells(read_events(spark, feed)),
            known_users,
            ["user_id"],
            "left_anti",
        )
    )
    return _write_recommendations(
        Recommender.load(model, cells), n, exclude_seen=True, output=output
    )


def train_and_store_log_model(data: Dataset) -> str:
    """Train the default item-based model on the rating log and return the saved model's path."""
    output = new_temp_path(data.spark, "log-model")
    train_model_job(data.spark, data.path("rating_log"), output)
    return f"{output}/model"


def derive_purchase_ratings(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Derive implicit ratings as ``ceil(max quantity / 10)`` per customer and part."""
    valid_items = line_items.filter(
        F.col("l_partkey").isNotNull() & is_finite(F.col("l_quantity"))
    )
    purchases = valid_items.select("l_orderkey", "l_partkey", "l_quantity")
    salts = compute_lookup_salts(purchases, ["l_orderkey"])
    if salts.needed:
        # Duplicate line items would share a salt. Pre-aggregating only pays off for large orders.
        max_quantity = F.max("l_quantity").alias("l_quantity")
        purchases = purchases.groupBy("l_orderkey", "l_partkey").agg(max_quantity)
    customer_orders = orders.filter(F.col("o_custkey").isNotNull()).withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    return (
        salted_join(purchases, customer_orders, ["l_orderkey"], stripes=salts)
        .groupBy(
            F.col("o_custkey").alias("user_id"), F.col("l_partkey").alias("item_id")
        )
        .agg(
            ceil_as_double(F.max("l_quantity") / UNITS_PER_RATING_STEP).alias("rating")
        )
    )


def item_based_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item-based job on the training data and return the top 500 items per user."""
    input_path = Dataset(spark, data_dir).path("train_lines")
    return item_based_recommend_job(
        spark, [input_path], new_temp_path(spark, "item-based")
    )


def user_based_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-based job on the training data and return the top 100 items per user."""
    input_path = Dataset(spark, data_dir).path("train_lines")
    return user_based_recommend_job(
        spark, [input_path], new_temp_path(spark, "user-based")
    )


def export_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user-based recommendations as one comma-separated list per user."""
    input_path = Dataset(spark, data_dir).path("train_lines")
    return export_recommendation_lists_job(
        spark, [input_path], new_temp_path(spark, "lists")
    )


def neighbor_mean_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's 50 nearest neighbors in the training data by descending mean rating."""
    input_path = Dataset(spark, data_dir).path("train_lines")
    return neighbor_mean_ranking_job(
        spark, [input_path], new_temp_path(spark, "neighbor-means")
    )


def item_based_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item-based predicted ratings for the log, including already rated items."""
    return Recommender.fit(
        Dataset(spark, data_dir).ratings(), MIN_SUPPORT_ITEM_SETTINGS
    ).scores()


def user_based_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user-based predicted ratings for the log, including already rated items."""
    return Recommender.fit(
        Dataset(spark, data_dir).ratings(), MIN_SUPPORT_USER_SETTINGS
    ).scores()


def top_n_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 items as an array, using a user-based model without sampling."""
    recommender = Recommender.fit(
        Dataset(spark, data_dir).ratings(), Settings(Axis.USER)
    )
    return collect_item_lists(recommender.recommend(USER_BASED_LIST))


def item_based_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen items per user, based on item similarity."""
    return _recommend_top_unseen(Dataset(spark, data_dir), MIN_SUPPORT_ITEM_SETTINGS)


def user_based_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen items per user, based on user similarity."""
    return _recommend_top_unseen(Dataset(spark, data_dir), MIN_SUPPORT_USER_SETTINGS)


def item_based_recommend_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen items per user, based on Pearson correlation between items.

    Negatively correlated items lower the score.
    """
    return _recommend_top_unseen(
        Dataset(spark, data_dir),
        replace(MIN_SUPPORT_ITEM_SETTINGS, measure=Measure.PEARSON),
    )


def user_based_recommend_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen items per user, based on Pearson correlation between users.

    Negatively correlated users lower the score.
    """
    return _recommend_top_unseen(
        Dataset(spark, data_dir),
        replace(MIN_SUPPORT_USER_SETTINGS, measure=Measure.PEARSON),
    )


def recommend_for_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 items to each new user in the feed, using a model trained only on the log."""
    data = Dataset(spark, data_dir)
    return recommend_for_new_users_job(
        spark,
        train_and_store_log_model(data),
        data.path("rating_log"),
        data.path("rating_feed"),
        new_temp_path(spark, "new-users"),
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unseen items with the rated item contributing most to each."""
    recommender = Recommender.fit(
        Dataset(spark, data_dir).ratings(), MIN_SUPPORT_ITEM_SETTINGS
    )
    return recommender.explain(pin(recommender.recommend(PAGE, exclude_seen=True)))


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 items per registered user, padding personalized results with popular items."""
    data = Dataset(spark, data_dir)
    users = data.table("raters").select("user_id")
    recommender = Recommender.fit(data.ratings(), MIN_SUPPORT_ITEM_SETTINGS)
    top_items = recommender.recommend(PAGE, exclude_seen=True)
    personalized = pin(top_items.join(guard_broadcast(users), "user_id", "left_semi"))
    popular = popular_fill(users, personalized, recommender.cells, PAGE)
    return personalized.withColumn("source", F.lit("personal")).unionByName(
        popular.withColumn("source", F.lit("popular")), allowMissingColumns=True
    )


def recommend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 3 unseen films per user and genre."""
    data = Dataset(spark, data_dir)
    # Encode genres as integer IDs during scoring, as they are much smaller than the names.
    genre_names = F.lit(get_genre_names(data.table("genres"))).cast("array<string>")
    genre_ids = F.collect_list(
        F.array_position(genre_names, F.col("genre")).cast("smallint")
    )
    genres_by_film = unpivot_film_genres(
        data.table("films"), data.table("genres")
    ).groupBy("item_id")
    recommender = Recommender.fit(data.ratings(), MIN_SUPPORT_ITEM_SETTINGS)
    top_items = recommender.shelves(
        genres_by_film.agg(genre_ids.alias("tags")), GENRE_SHELF
    )
    genre = F.element_at(genre_names, F.col("tag").cast("int"))
    return top_items.select("user_id", genre.alias("genre"), "rank", "item_id", "score")


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 100 users by predicted rating, excluding those who rated it."""
    recommender = Recommender.fit(
        Dataset(spark, data_dir).ratings(), MIN_SUPPORT_ITEM_SETTINGS
    )
    order_by = [F.desc("score"), F.desc("user_id")]
    audiences = top_k_per_group(
        recommender.scores(exclude_seen=True), ["item_id"], order_by, AUDIENCE
    )
    return audiences.select("item_id", "rank", "user_id", "score")


def recommend_parts_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 parts per customer, using order quantities as implicit ratings.

    Previously purchased parts are not excluded.
    """
    data = Dataset(spark, data_dir)
    ratings = derive_purchase_ratings(data.table("orders"), data.table("lineitem"))
    return Recommender.fit(ratings, MIN_SUPPORT_ITEM_SETTINGS).recommend(PAGE)


def _write_recommendations(
    recommender: Recommender, n: int, exclude_seen: bool, output: str
) -> DataFrame:
    top_items = recommender.recommend(n, exclude_seen)
    return write_table(top_items, f"{output}/recommendations.parquet", COMPACT_CODEC)


def _recommend_top_unseen(data: Dataset, settings: Settings) -> DataFrame:
    return Recommender.fit(data.ratings(), settings).recommend(PAGE, exclude_seen=True)
