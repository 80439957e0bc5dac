"""Item-based and user-based k-nearest-neighbour recommender."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.numbers import rounded_ratio
from corater.functions.ratings import is_valid_rating
from corater.operators.codes import IdCodes, has_text_ids
from corater.operators.crowds import find_candidate_edges
from corater.operators.matrix import (
    CELL_KEY_COLUMNS,
    Axis,
    count_by_rating_value,
    aggregate_to_cells,
    compute_rating_totals,
)
from corater.operators.ranking import top_k_per_group
from corater.operators.sampling import MAX_INTERACTIONS, SEED, cap_rating_counts
from corater.operators.scoring import (
    SCORE_DECIMALS,
    WEIGHT_UNITS,
    Evidence,
    select_top_items,
)
from corater.operators.similarity import Measure, center_ratings, select_top_edges
from corater.operators.sizing import guard_broadcast
from corater.operators.skew import salted_join
from corater.sources.literals import create_literal_table
from corater.sources.sinks import write_table
from corater.workspace import pin

DEFAULT_NUM_NEIGHBORS = 50
CONTRIBUTION_DECIMALS = 10

_SETTINGS_SCHEMA = "axis string, measure string, k int, min_support bigint, max_interactions int, seed bigint"


@dataclass(frozen=True)
class Settings:
    """Parameters for building neighbour lists.

    ``axis`` selects whether items or users are compared. Each keeps its ``k`` nearest neighbours
    among those with at least ``min_support`` co-ratings. If ``max_interactions`` is set, histories
    on the other axis (user histories for an item model, and vice versa) are first downsampled to
    that length.
    """

    axis: Axis = Axis.ITEM
    measure: Measure = Measure.COSINE
    k: int = DEFAULT_NUM_NEIGHBORS
    min_support: int = 1
    max_interactions: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        object.__setattr__(self, "axis", Axis(self.axis))
        object.__setattr__(self, "measure", Measure(self.measure))
        for name in ("k", "min_support", "max_interactions"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")


# Presets for the classic jobs on raw files: sampled histories and no support threshold.
SAMPLED_ITEM_SETTINGS = Settings(Axis.ITEM, max_interactions=MAX_INTERACTIONS)
SAMPLED_USER_SETTINGS = Settings(Axis.USER, max_interactions=MAX_INTERACTIONS)

# Presets for jobs on the rating log: full histories and at least two co-ratings per neighbour.
MIN_SUPPORT_ITEM_SETTINGS = Settings(Axis.ITEM, min_support=2)
MIN_SUPPORT_USER_SETTINGS = Settings(Axis.USER, min_support=2)


def build_neighbor_lists(
    cells: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the top-k neighbours from materialized cells.

    The result has ``id``, ``rank``, ``neighbor_id``, ``similarity`` and ``co_count`` columns.
    """
    axis = settings.axis
    measure = settings.measure
    k = settings.k
    min_support = settings.min_support
    return select_top_edges(
        find_candidate_edges(cells, axis, measure, k, min_support, scope), k, scope
    )


def encode_cells(
    all_counts: DataFrame,
    sampled_counts: DataFrame,
    settings: Settings,
    scope: Sequence[str] = (),
) -> tuple[IdCodes, DataFrame, DataFrame]:
    """Return the id encoding and the materialized cells for scoring and for similarity.

    ``all_counts`` has the counts by rating value for all ratings, and ``sampled_counts`` those
    that remain after sampling.
    """
    scoring_counts = sampled_counts if settings.axis is Axis.ITEM else all_counts
    similarity_counts = (
        center_ratings(sampled_counts)
        if settings.measure is Measure.PEARSON
        else sampled_counts
    )
    codes = IdCodes.of(all_counts)

    def materialize_cells(rating_counts: DataFrame) -> DataFrame:
        return pin(
            aggregate_to_cells(
                codes.encode(rating_counts, *CELL_KEY_COLUMNS), scope, "times"
            )
        )

    cells = materialize_cells(scoring_counts)
    return (
        codes,
        cells,
        (
            cells
            if similarity_counts is scoring_counts
            else materialize_cells(similarity_counts)
        ),
    )


@dataclass(frozen=True)
class Recommender:
    """A fitted model: neighbour lists (``edges``) and the rating matrix ``cells`` to score from.

    String ids are encoded in both tables, but every method takes and returns the original ids.
    ``unsampled`` holds all ratings if the cells are only a sample of them. ``lists`` holds the
    edges as arrays once ``with_stored_lists`` has grouped them.
    """

    settings: Settings
    edges: DataFrame
    cells: DataFrame
    codes: IdCodes = IdCodes()
    scope: Sequence[str] = ()
    unsampled: DataFrame | None = None
    lists: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: Settings = Settings(),
        scope: Sequence[str] = (),
    ) -> "Recommender":
        """Train on the valid ``user_id``, ``item_id`` and ``rating`` rows, including duplicates.

        With sampling, the item-based recommender scores from the sampled ratings, while the
        user-based one scores from its neighbours' full histories.
        """
        ratings = ratings.filter(is_valid_rating())
        if settings.max_interactions is None and not has_text_ids(ratings):
            all_counts = sampled_counts = ratings.withColumn("times", F.lit(1))
        else:
            all_counts = sampled_counts = pin(count_by_rating_value(ratings, scope))
        if settings.max_interactions is not None:
            history_axis = settings.axis.other
            sampled_counts = cap_rating_counts(
                all_counts,
                history_axis,
                settings.max_interactions,
                settings.seed,
                scope,
            )
        codes, cells, similarity_cells = encode_cells(
            all_counts, sampled_counts, settings, scope
        )
        edges = pin(build_neighbor_lists(similarity_cells, settings, scope))
        is_sampled = settings.axis is Axis.ITEM and sampled_counts is not all_counts
        return cls(
            settings, edges, cells, codes, scope, all_counts if is_sampled else None
        )

    @classmethod
    def load(cls, path: str, cells: DataFrame) -> "Recommender":
        """Load a model written by ``save`` to score any materialized cells without retraining."""
        spark = cells.sparkSession
        settings_row = (
            spark.read.schema(_SETTINGS_SCHEMA).json(f"{path}/settings.json").first()
        )
        settings = Settings(**settings_row.asDict())
        neighbors = spark.read.parquet(f"{path}/neighbors.parquet")
        return cls(
            settings, neighbors.withColumnRenamed(settings.axis.column, "id"), cells
        )

    def save(self, path: str) -> DataFrame:
        """Write the ``neighbors`` table and the settings, and return the written table."""
        neighbors = write_table(self.neighbors(), f"{path}/neighbors.parquet")
        settings = create_literal_table(
            neighbors.sparkSession, [astuple(self.settings)], _SETTINGS_SCHEMA
        )
        settings.write.json(f"{path}/settings.json")
        return neighbors

    def neighbors(self) -> DataFrame:
        """Return each item's or user's neighbours with their ``rank``."""
        return self.codes.decode(self.edges, "id", "neighbor_id").select(
            *self.scope,
            F.col("id").alias(self.settings.axis.column),
            "rank",
            "neighbor_id",
            "similarity",
            "co_count",
        )

    def scores(self, exclude_seen: bool = False) -> DataFrame:
        """Return the ``score`` of every user-item pair reachable through the neighbour lists."""
        scores = self.evidence().all_scores(self._seen() if exclude_seen else None)
        return self.codes.decode(_drop_marked_scores(scores), *CELL_KEY_COLUMNS)

    def recommend(self, n: int, exclude_seen: bool = False) -> DataFrame:
        """Return each user's top ``n`` items with their ``rank``; ties go to the larger item id."""

        def select_top_n(scores: DataFrame) -> DataFrame:
            return self.codes.decode_owners(
                select_top_items(_drop_marked_scores(scores), n, self.scope), "user_id"
            )

        top_items = self.evidence().kept_scores(
            select_top_n, self._seen() if exclude_seen else None
        )
        return self.codes.decode(top_items, "item_id")

    def shelves(self, item_tags: DataFrame, n: int) -> DataFrame:
        """Return each user's top ``n`` unrated items per ``tag``, with their ``rank``.

        ``item_tags`` has one row per item, with ``item_id`` and an array of ``tags``. Tags are
        joined to the neighbour lists up front, so items are ranked in the task that scored them.
        """

        def select_top_n_per_tag(scores: DataFrame) -> DataFrame:
            unrated = _drop_marked_scores(scores).withColumn("tag", F.explode("tags"))
            return select_top_items(unrated.drop("tags"), n, [*self.scope, "tag"])

        item_tags = pin(self.codes.encode(item_tags, "item_id"))
        evidence = self.evidence()
        entries = pin(salted_join(evidence.entries, item_tags, ["item_id"]))
        tagged_evidence = replace(evidence, entries=entries, stored_lists=None)
        seen = salted_join(self._seen(), item_tags, ["item_id"])
        return self.codes.decode(
            tagged_evidence.kept_scores(select_top_n_per_tag, seen, ["tags"]),
            *CELL_KEY_COLUMNS,
        )

    def match(self, held_out: DataFrame, n: int) -> DataFrame:
        """Add each row's ``rank`` and ``score`` within its user's top ``n`` items, or nulls.

        ``held_out`` must be materialized. Only its users are scored, and the scoring tasks output
        only its user-item pairs.
        """
        pairs = self._pairs_in(held_out)
        evidence = self.evidence()
        user_key = [*self.scope, "user_id"]
        links = salted_join(
            evidence.links, pairs.select(*user_key).distinct(), user_key, "left_semi"
        )
        hits = replace(evidence, links=links).kept_scores(
            lambda scores: select_top_items(scores, n, self.scope).filter("is_marked"),
            pairs,
        )
        decoded_hits = pin(self.codes.decode(hits.drop("is_marked"), *CELL_KEY_COLUMNS))
        return salted_join(
            held_out, decoded_hits, [*self.scope, *CELL_KEY_COLUMNS], "left"
        )

    def predict(self, df: DataFrame, output_column: str = "score") -> DataFrame:
        """Add the score of each row's user-item pair as ``output_column``, or null if it has none."""
        scores = self.codes.decode(
            self.evidence().scores_of(self._pairs_in(df)), *CELL_KEY_COLUMNS
        )
        join_key = [*self.scope, *CELL_KEY_COLUMNS]
        return salted_join(
            df, scores.withColumnRenamed("score", output_column), join_key, "left"
        )

    def explain(self, recommendations: DataFrame) -> DataFrame:
        """Add each score's ``n_sources``, its top ``source_id`` and that source's ``contribution``.

        A source is a rated item (or a similar user). Its contribution is its similarity times the
        sum of the underlying ratings. Ties go to the smaller id. ``recommendations`` is read twice.
        """
        join_key = [*self.scope, *CELL_KEY_COLUMNS]
        contribution = rounded_ratio(
            F.col("weight") * F.col("total"), F.lit(WEIGHT_UNITS), CONTRIBUTION_DECIMALS
        )
        sort_key = F.struct(-F.col("contribution"), "source_id", "contribution")
        top_sources = (
            self.evidence()
            .contributions_to(self._pairs_in(recommendations))
            .withColumn("contribution", contribution)
            .groupBy(*join_key)
            .agg(F.count("*").alias("n_sources"), F.min(sort_key).alias("best"))
            .select(*join_key, "n_sources", "best.source_id", "best.contribution")
        )
        top_sources = self.codes.decode(top_sources, *CELL_KEY_COLUMNS, "source_id")
        explained = guard_broadcast(recommendations).join(top_sources, join_key)
        return explained.select(
            *recommendations.columns, "n_sources", "source_id", "contribution"
        )

    def neighbors_by_mean(self) -> DataFrame:
        """Re-rank each neighbour list by the neighbours' mean rating; ties go to the larger id."""
        axis = self.settings.axis
        means = compute_rating_totals(self.cells, axis, self.scope).select(
            *self.scope,
            F.col(axis.column).alias("neighbor_id"),
            rounded_ratio(F.col("total"), F.col("n"), SCORE_DECIMALS).alias(
                "mean_rating"
            ),
        )
        edges = self.edges.select(
            *self.scope, F.col("id").alias(axis.column), "neighbor_id"
        )
        ranked = top_k_per_group(
            salted_join(edges, means, [*self.scope, "neighbor_id"]),
            [*self.scope, axis.column],
            [F.desc("mean_rating"), F.desc("neighbor_id")],
            self.settings.k,
        ).select(*self.scope, axis.column, "rank", "neighbor_id", "mean_rating")
        return self.codes.decode(ranked, axis.column, "neighbor_id")

    def with_stored_lists(self) -> "Recommender":
        """Materialize an item model's edges as arrays, for reuse across many batches of cells."""
        if self.settings.axis is not Axis.ITEM:
            raise ValueError(
                "Only an item model's lists are independent of the ratings it scores"
            )
        return replace(self, lists=pin(self.evidence().lists()))

    def evidence(self) -> Evidence:
        """Return the links and lists that scores are computed from."""
        if self.settings.axis is Axis.USER:
            return Evidence.from_users(self.cells, self.edges, self.scope)
        evidence = Evidence.from_items(
            self.cells, self.edges, self.settings.k, self.scope
        )
        return replace(evidence, stored_lists=self.lists)

    def _seen(self) -> DataFrame:
        return self.cells if self.unsampled is None else self._pairs_in(self.unsampled)

    def _pairs_in(self, df: DataFrame) -> DataFrame:
        return pin(
            self.codes.encode(
                df.select(*self.scope, *CELL_KEY_COLUMNS).distinct(), *CELL_KEY_COLUMNS
            )
        )


def _drop_marked_scores(scores: DataFrame) -> DataFrame:
    return scores.filter("NOT is_marked").drop("is_marked")
