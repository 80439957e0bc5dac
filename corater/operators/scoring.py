"""Rating prediction from neighbour lists: sum(similarity * rating) / sum(|similarity|).

Both recommenders share one structure. A user is *linked* to sources, and each source has a
*list* of items. In the item-based model the sources are the rated items and the lists are their
neighbours; in the user-based model the sources are similar users and the lists are their
histories. Lists are shuffled or broadcast as arrays and exploded only in the aggregating task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.bits import get_packed_number, pack_numbers, packed_size
from corater.functions.numbers import rounded_ratio
from corater.operators.matrix import CELL_KEY_COLUMNS
from corater.operators.ranking import collect_ranked_lists, top_k_per_group
from corater.operators.similarity import SIMILARITY_DECIMALS
from corater.operators.sizing import fits_broadcast, guard_broadcast
from corater.operators.skew import (
    Stripes,
    salted_join,
    hash_salt,
    estimate_task_count,
    tiled_join,
)
from corater.workspace import pin, materialize_in_batches, release_materialized

SCORE_DECIMALS = 6

# Weights are fixed-point similarities, split into high and low digits in base WEIGHT_BASE that are
# summed separately. With ratings in whole or half steps, the sums are then exact until the
# ratings behind one score total 10^11, and scores do not depend on the order of addition.
WEIGHT_UNITS = 10.0**SIMILARITY_DECIMALS
WEIGHT_BASE = 1 << 15

# Longer lists are split into multiple arrays.
ENTRIES_PER_LIST = 1_024

# Number of list entries that use about as much memory as one ordinary row in a sort.
ENTRIES_PER_ROW = 4

# A source with more links than this has its list joined to them across multiple tasks.
LINKS_PER_TILE = 2_048

# A user with more contributions than this is scored across multiple tasks, salted by item.
CONTRIBUTIONS_PER_SLICE = 200_000

# Larger jobs are shuffled in batches (waves) of users. Each batch reads all lists, so the number
# of batches is capped.
CONTRIBUTIONS_PER_WAVE = 1_000_000_000
MAX_WAVES = 16

# Number of Bloom filter masks. With ten requested items per user, each mask has a false positive
# rate of about 1/7.
MASKS = 3

# Maximum number of weights to dictionary-encode, at one byte each. Pairs with few co-ratings share
# a small set of similarity values.
COMMON_WEIGHTS = 127


@dataclass(frozen=True)
class Evidence:
    """The inputs that scores are computed from.

    ``links`` is a materialized table with ``user_id`` and ``source_id``; ``entries`` has
    ``source_id`` and ``item_id``. Joining a link to an entry of the same source gives a
    *contribution* with the columns of both. Scoring needs a ``weight`` and the ``n`` and ``total``
    of the ratings it applies to. A source has one list for each of its ``blocks``. ``list_length``
    is an estimate for sources with a single list, used only to size the job. ``stored_lists``
    avoids regrouping entries that are reused. ``common_weights`` is the dictionary for weights
    that the lists store by index.
    """

    links: DataFrame
    entries: DataFrame
    blocks: Stripes
    list_length: float
    scope: Sequence[str] = ()
    stored_lists: DataFrame | None = None
    common_weights: Sequence[int] = ()

    @classmethod
    def from_items(
        cls,
        cells: DataFrame,
        neighbors: DataFrame,
        k: int,
        scope: Sequence[str] = (),
        extra_columns: Sequence[str] = (),
    ) -> "Evidence":
        """Build item-based inputs: each rating contributes to up to ``k`` neighbours of its item.

        ``extra_columns`` are columns of ``neighbors`` to pass through to the contributions.
        """
        links = cells.select(
            *scope, "user_id", F.col("item_id").alias("source_id"), "n", "total"
        )
        edges = neighbors.withColumnsRenamed(
            {"id": "source_id", "neighbor_id": "item_id"}
        )
        entries = edges.select(
            *scope, "source_id", "item_id", _weight(), *extra_columns
        )
        return cls(links, entries, Stripes.none(), k, scope)

    @classmethod
    def from_users(
        cls, cells: DataFrame, neighbors: DataFrame, scope: Sequence[str] = ()
    ) -> "Evidence":
        """Build user-based inputs: each neighbour contributes to all the items they rated."""
        edges = neighbors.withColumnsRenamed(
            {"id": "user_id", "neighbor_id": "source_id"}
        )
        links = edges.select(*scope, "user_id", "source_id", _weight())
        entries = cells.select(
            *scope, F.col("user_id").alias("source_id"), "item_id", "n", "total"
        )
        blocks = Stripes.find(entries, ["source_id", *scope], ENTRIES_PER_LIST)
        list_length = min(blocks.squared_load / max(blocks.load, 1), ENTRIES_PER_LIST)
        return cls(links, entries, blocks, list_length, scope)

    def lists(self) -> DataFrame:
        """Group each source's entries into one ``list`` struct per block, with an array per column.

        A list is replicated for every link, so its layout is optimized for compression: equal
        values are adjacent, and ids and weights are downcast to at most 32 bits when that is
        lossless for the whole list. Downcast ids are packed. Entries with a common weight come
        last and store a dictionary ``_code`` instead of the weight.
        """
        if self.stored_lists is not None:
            return self.stored_lists
        source_key = ["source_id", *self.scope]
        names = [*self.entries.drop(*source_key, "item_id").columns, "item_id"]
        grouped = self.blocks.assign(self.entries, "block", "item_id").groupBy(
            *source_key, "block"
        )
        fields = names
        values = {name: F.col("list")[name] for name in names}
        if self.common_weights:
            weight_code = F.array_position(self._weight_table(), F.col("weight")).cast(
                "tinyint"
            )
            fields = [weight_code.alias("_code"), *names]
            values["weight"] = F.expr(
                "filter(list, entry -> ifnull(entry._code, 0) = 0).weight"
            )
            values["_code"] = F.expr("filter(list, entry -> entry._code > 0)._code")
        entries = grouped.agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("list")
        )
        dtypes = dict(self.entries.dtypes)
        arrays = [
            array
            for name in values
            for array in _downcast_array_columns(values[name], name, dtypes.get(name))
        ]
        return entries.select(*source_key, F.struct(*arrays).alias("list"))

    def all_scores(
        self, marked_pairs: DataFrame | None = None, label_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``score`` and ``is_marked`` flag of every user-item pair that has a score.

        There is one shuffle, by user. Aggregation, marking and any later top-n per user run in
        the same task, so the scores themselves are not shuffled. ``marked_pairs`` are unioned in
        as contributions without a weight, which avoids a join with all scores. ``label_columns``
        are item attributes present in both the entries and the marked pairs; the output keeps them.
        """
        return self._coded()._scored(self._slices(), marked_pairs, label_columns)

    def kept_scores(
        self,
        filter_scores: Callable[[DataFrame], DataFrame],
        marked_pairs: DataFrame | None = None,
        label_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``filter_scores``, which must process each user independently, to ``all_scores``.

        Large jobs run in batches of users, so only one batch's shuffled lists are on disk at a time.
        """
        slices, encoded = self._slices(), self._coded()
        num_batches = min(math.ceil(slices.load / CONTRIBUTIONS_PER_WAVE), MAX_WAVES)
        if num_batches <= 1:
            return filter_scores(encoded._scored(slices, marked_pairs, label_columns))
        lists = pin(encoded.lists())
        batch_slices = replace(slices, load=slices.load / num_batches)

        def score_batch(batch_index: int) -> DataFrame:
            in_batch = hash_salt(F.lit(num_batches), slices.fingerprint) == batch_index
            batch = replace(
                encoded, links=self.links.filter(in_batch), stored_lists=lists
            )
            batch_marked_pairs = (
                None if marked_pairs is None else marked_pairs.filter(in_batch)
            )
            return filter_scores(
                batch._scored(batch_slices, batch_marked_pairs, label_columns)
            )

        filtered_scores = materialize_in_batches(
            lists.sparkSession, num_batches, score_batch
        )
        release_materialized(lists)
        return filtered_scores

    def _coded(self) -> "Evidence":
        """Return a copy with ``common_weights`` set if weighted lists must be built and shuffled."""
        is_weighted = ("weight", "double") in self.entries.dtypes
        if self.stored_lists is not None or not is_weighted or self._lists_fit():
            return self
        counts = (
            self.entries.filter("weight = try_cast(weight AS int)")
            .groupBy("weight")
            .count()
        )
        most_common = (
            counts.filter("count > 1")
            .orderBy(F.desc("count"), "weight")
            .take(COMMON_WEIGHTS)
        )
        return replace(self, common_weights=[int(weight) for weight, _ in most_common])

    def _weight_table(self) -> Column:
        return F.expr(
            f"array({', '.join(f'{weight}d' for weight in self.common_weights)})"
        )

    def _slices(self) -> Stripes:
        """Return each user's salt buckets (slices); ``load`` estimates the total contributions."""
        entry_count = F.expr(
            f"if(lists > 1, lists * {ENTRIES_PER_LIST}d, {self.list_length}d)"
        )
        links_with_counts = self.blocks.with_count(self.links, "lists")
        return Stripes.find(
            links_with_counts,
            ["user_id", *self.scope],
            CONTRIBUTIONS_PER_SLICE,
            entry_count,
        )

    def _scored(
        self,
        slices: Stripes,
        marked_pairs: DataFrame | None,
        label_columns: Sequence[str],
    ) -> DataFrame:
        user_key = ["user_id", *self.scope]
        item_columns = ["item_id", *label_columns]
        partition_key = [*user_key, "slice"] if slices.needed else user_key

        shuffle_input = self._before_shuffle(slices)
        if marked_pairs is None:
            null_mark = F.lit(None).cast(self.entries.select(*item_columns).schema)
            shuffle_input = shuffle_input.withColumn("mark", null_mark)
        else:
            marker_rows = marked_pairs.select(
                *user_key, F.struct(*item_columns).alias("mark")
            )
            shuffle_input = shuffle_input.unionByName(
                marker_rows, allowMissingColumns=True
            )
        if slices.needed:
            shuffle_input = self._sliced(shuffle_input, slices)
        num_partitions = estimate_task_count(shuffle_input.sparkSession, slices.load)
        shuffled = shuffle_input.repartition(
            num_partitions, *partition_key
        ).sortWithinPartitions(*partition_key)

        sums = (
            self._unpacked(self._after_shuffle(shuffled))
            .withColumns(
                {name: F.coalesce(name, f"mark.{name}") for name in item_columns}
            )
            .groupBy(*partition_key, *item_columns)
            .agg(
                *_partial_sum_exprs(), (F.count("mark.item_id") > 0).alias("is_marked")
            )
        )
        return _scores(sums, self.scope, *label_columns, "is_marked")

    def contributions_to(self, pairs: DataFrame) -> DataFrame:
        """Return one row per contributing source for each of the distinct user-item ``pairs``.

        Each user's requested items are first summarised in a Bloom filter of a few 64-bit masks.
        It discards most other entries as the lists are exploded, before the exact join has to
        shuffle them.
        """
        user_key = ["user_id", *self.scope]
        bloom_bits = {
            f"wanted_{i}": F.expr(
                f"shiftleft(1L, shiftright(hash(item_id), {6 * i}) & 63)"
            )
            for i in range(MASKS)
        }
        masks = pairs.groupBy(*user_key).agg(
            *[F.bit_or(bit).alias(name) for name, bit in bloom_bits.items()]
        )
        candidates = self._unpacked(
            self._with_lists(salted_join(self.links, masks, user_key))
        )
        for name, bit in bloom_bits.items():
            candidates = candidates.filter(F.col(name).bitwiseAND(bit) != 0)
        return candidates.drop(*bloom_bits).join(
            guard_broadcast(pairs), [*self.scope, *CELL_KEY_COLUMNS]
        )

    def scores_of(self, pairs: DataFrame) -> DataFrame:
        """Score the distinct user-item ``pairs``, omitting those that have no ``score``."""
        return aggregate_scores(self.contributions_to(pairs), self.scope)

    def _lists_fit(self) -> bool:
        return fits_broadcast(self.entries, ["source_id", *self.scope])

    def _before_shuffle(self, slices: Stripes) -> DataFrame:
        """Return the links, joined to any lists that must be shuffled with them.

        If the lists can be broadcast, only skewed users need them before the shuffle.
        """
        if not self._lists_fit():
            return self._with_lists(self.links).drop("source_id")
        if not slices.needed:
            return self.links
        links = slices.with_count(self.links, "slices")
        skewed_links = self._with_lists(links.filter("slices > 1")).drop("source_id")
        return (
            links.filter("slices = 1")
            .unionByName(skewed_links, allowMissingColumns=True)
            .drop("slices")
        )

    def _after_shuffle(self, df: DataFrame) -> DataFrame:
        """Broadcast-join the lists to links that were shuffled with only their ``source_id``."""
        if "source_id" not in df.columns:
            return df
        if "list" not in df.columns:
            return self._with_lists(df)
        joined = self._with_lists(df.withColumnRenamed("list", "brought"))
        return joined.withColumn("list", F.coalesce("brought", "list")).drop("brought")

    def _with_lists(self, links: DataFrame) -> DataFrame:
        """Join links to their source's lists: a broadcast join if they fit, else a tiled join."""
        source_key = ["source_id", *self.scope]
        lists = self.lists()
        if self._lists_fit():
            return links.join(F.broadcast(lists), source_key, "left")
        link_stripes = Stripes.find(self.links, source_key, LINKS_PER_TILE)
        estimated_rows = link_stripes.load * self.list_length / ENTRIES_PER_ROW
        return tiled_join(
            links, lists, source_key, (link_stripes, self.blocks), estimated_rows
        )

    def _entry(self, df: DataFrame) -> dict[str, Column]:
        """Return the decoded columns of the ``list`` entry at each row's zero-based ``place``."""
        names = df.schema["list"].dataType.names
        list_col = F.col("list")
        index = F.col("place")
        entry = {
            name: F.get(list_col[name], index) for name in names if name != "_item_id"
        }
        if "_item_id" in names:
            entry["item_id"] = F.coalesce(
                entry["item_id"], get_packed_number(list_col["_item_id"], index)
            )
        if "_weight" in names:
            entry["weight"] = F.coalesce(
                entry["weight"], entry.pop("_weight").cast("double")
            )
        if entry.pop("_code", None) is not None:
            num_unencoded = F.coalesce(
                F.array_size(list_col["weight"]), F.array_size(list_col["_weight"])
            )
            weight_code = F.get(list_col["_code"], index - num_unencoded).cast("int")
            entry["weight"] = F.coalesce(
                entry["weight"], F.get(self._weight_table(), weight_code - 1)
            )
        return entry

    def _unpacked(self, df: DataFrame) -> DataFrame:
        """Explode each ``list`` into one row per entry; rows without a list are kept with nulls."""
        indices = F.when(
            F.col("list").isNotNull(), F.sequence(F.lit(0), _list_length(df) - 1)
        )
        exploded = df.withColumn("place", F.explode_outer(indices))
        entry = F.struct(
            *[value.alias(name) for name, value in self._entry(df).items()]
        )
        # A generator decodes each entry once; Spark would inline a plain column into later filters.
        return exploded.select("*", F.inline(F.array(entry))).drop("list", "place")

    def _sliced(self, df: DataFrame, slices: Stripes) -> DataFrame:
        """Split skewed users' lists into single entries and assign each a ``slice`` by item hash."""
        is_unsplit = (F.col("slices") == 1) | F.col("list").isNull()
        last_index = F.when(is_unsplit, 0).otherwise(_list_length(df) - 1)
        entry = self._entry(df)
        list_schema = df.schema["list"].dataType
        arrays = {field.name: F.lit(None).cast(field.dataType) for field in list_schema}
        arrays |= {name: F.array(value) for name, value in entry.items()}
        singleton_list = F.struct(
            *[array.alias(name) for name, array in arrays.items()]
        )
        item_id = F.coalesce(F.get("list.item_id", 0), "mark.item_id")
        return (
            slices.with_count(df, "slices")
            .withColumn("place", F.explode(F.sequence(F.lit(0), last_index)))
            .withColumn(
                "list", F.when(is_unsplit, F.col("list")).otherwise(singleton_list)
            )
            .withColumn("slice", hash_salt("slices", item_id))
            .drop("place", "slices")
        )


def aggregate_scores(contributions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute one rounded ``score`` per user-item pair, omitting pairs with a zero denominator."""
    return _scores(
        contributions.groupBy(*scope, *CELL_KEY_COLUMNS).agg(*_partial_sum_exprs()),
        scope,
    )


def select_top_items(scores: DataFrame, n: int, scope: Sequence[str] = ()) -> DataFrame:
    """Return each user's top ``n`` items with their ``rank``; ties go to the larger item id."""
    top_items = top_k_per_group(
        scores, ["user_id", *scope], [F.desc("score"), F.desc("item_id")], n
    )
    extra_columns = scores.drop(*scope, *CELL_KEY_COLUMNS, "score").columns
    return top_items.select(
        *scope, "user_id", "rank", "item_id", "score", *extra_columns
    )


def collect_item_lists(recommendations: DataFrame) -> DataFrame:
    """Collect each user's recommendations into an ``items`` array in rank order, without scores."""
    return collect_ranked_lists(recommendations, ["user_id"], F.col("item_id"), "items")


def _weight() -> Column:
    return F.rint(F.col("similarity") * WEIGHT_UNITS).alias("weight")


def _downcast_array_columns(
    values: Column, name: str, kind: str | None
) -> list[Column]:
    """Return ``values`` as ``name``, or downcast as ``_name`` for ids and weights that fit 32 bits."""
    if (name, kind) not in (("item_id", "bigint"), ("weight", "double")):
        return [values.alias(name)]
    downcast = values.try_cast("array<int>")
    is_lossless = downcast.cast(f"array<{kind}>").eqNullSafe(values)
    if name == "item_id":
        is_lossless = is_lossless & ~F.exists(values, F.isnull)
        downcast = pack_numbers(values)
    return [
        F.when(~is_lossless, values).alias(name),
        F.when(is_lossless, downcast).alias(f"_{name}"),
    ]


def _list_length(df: DataFrame) -> Column:
    """Return the number of entries in each row's ``list``."""
    length = F.array_size("list.item_id")
    if "_item_id" not in df.schema["list"].dataType.names:
        return length
    return F.coalesce(length, packed_size(F.col("list._item_id")))


def _partial_sum_exprs() -> list[Column]:
    high = (F.col("weight") / WEIGHT_BASE).cast("int")
    digits = {"high": high, "low": F.col("weight") - high * WEIGHT_BASE}
    return [
        F.sum(term).alias(f"{name}_{suffix}")
        for suffix, digit in digits.items()
        for name, term in (
            ("top", digit * F.col("total")),
            ("bottom", F.abs(digit) * F.col("n")),
        )
    ]


def _scores(sums: DataFrame, scope: Sequence[str], *extra_columns: str) -> DataFrame:
    def combine_digits(name: str, kind: str) -> Column:
        high, low = (
            F.col(f"{name}_{suffix}").try_cast(kind) for suffix in ("high", "low")
        )
        return high * WEIGHT_BASE + low

    numerator = combine_digits("top", "double")
    denominator = combine_digits("bottom", "double")
    exact_operands = combine_digits("top", "decimal(22,4)"), combine_digits(
        "bottom", "decimal(17,0)"
    )
    score = rounded_ratio(numerator, denominator, SCORE_DECIMALS, exact_operands)
    return sums.filter(denominator > 0).select(
        *scope, *CELL_KEY_COLUMNS, score.alias("score"), *extra_columns
    )
