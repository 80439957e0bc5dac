"""Predict ratings from user profiles and film metadata alone, for ids with no rating history."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.numbers import round_half_up
from corater.functions.ratings import MIDPOINT_RATING, clip_to_scale
from corater.operators.catalog import UNKNOWN, normalize_gender, normalize_occupation
from corater.operators.scoring import SCORE_DECIMALS
from corater.operators.skew import salted_join
from corater.workspace import pin

VALID_AGE_RANGE = (5, 110)
VALID_YEAR_RANGE = (1870, 2199)
YEARS_PER_AGE_BAND = 5
YEARS_PER_ERA = 10

# Fields with unbounded cardinality are hashed, so that every value has a weight and the model stays
# within the 4,096-feature limit of MLlib's normal equation solver.
OCCUPATION_HASH_BUCKETS = 3_000
GENRE_HASH_BUCKETS = 1_000

REG_PARAM = 0.01


@dataclass(frozen=True)
class ColdStartModel:
    """Ridge regression on age band, gender, occupation, release decade and genre features."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, cells: DataFrame, raters: DataFrame, films: DataFrame
    ) -> "ColdStartModel":
        """Fit the mean rating of each feature combination, weighted by its number of ratings."""
        training_df = pin(
            _with_features(cells, raters, films)
            .groupBy("traits")
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("label"))
        )
        if training_df.isEmpty():
            fallback_sql = (
                f"SELECT *, double({MIDPOINT_RATING}) AS prediction FROM __THIS__"
            )
            return cls(PipelineModel([SQLTransformer(statement=fallback_sql)]))
        stages = [
            CountVectorizer(inputCol="traits", outputCol="features"),
            LinearRegression(weightCol="n", regParam=REG_PARAM, solver="normal"),
        ]
        return cls(Pipeline(stages=stages).fit(training_df))

    @classmethod
    def load(cls, path: str) -> "ColdStartModel":
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model in MLlib's format."""
        self.pipeline.save(path)

    def predict(self, df: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
        """Add a ``prediction`` on the rating scale, including for unknown users and films."""
        predicted = self.pipeline.transform(_with_features(df, raters, films))
        prediction = clip_to_scale(round_half_up(F.col("prediction"), SCORE_DECIMALS))
        return predicted.select(*df.columns, prediction.alias("prediction"))


def _with_features(df: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Add ``traits``, feature tokens such as ``age=6``. Missing values get their own category."""
    age = F.when(F.col("age").between(*VALID_AGE_RANGE), F.col("age"))
    year = F.when(
        F.year("release_date").between(*VALID_YEAR_RANGE), F.year("release_date")
    )
    occupation = F.pmod(
        F.xxhash64(normalize_occupation()), F.lit(OCCUPATION_HASH_BUCKETS)
    )
    demographics = {
        "age": F.floor(age / YEARS_PER_AGE_BAND),
        "gender": normalize_gender(),
        "occupation": F.when(normalize_occupation() != "", occupation),
    }
    era = _categorical_feature("era", F.floor(year / YEARS_PER_ERA))
    genres = F.transform(
        "genre_flags",
        lambda flag, i: F.when(
            flag == 1, _categorical_feature("genre", i % GENRE_HASH_BUCKETS)
        ),
    )
    user_features = F.array(
        *[_categorical_feature(name, value) for name, value in demographics.items()]
    )
    film_features = F.array_compact(
        F.concat(F.array(era), F.coalesce(genres, F.array()))
    )
    joined = df
    for lookup_df in (
        raters.select("user_id", user_features.alias("of_user")),
        films.select("item_id", film_features.alias("of_film")),
    ):
        joined = salted_join(joined, lookup_df, lookup_df.columns[:1], "left")
    features = F.concat(
        F.coalesce(
            "of_user",
            F.array(
                *[_categorical_feature(name, F.lit(None)) for name in demographics]
            ),
        ),
        F.coalesce("of_film", F.array(_categorical_feature("era", F.lit(None)))),
    )
    return joined.select(*df.columns, features.alias("traits"))


def _categorical_feature(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(UNKNOWN)))
