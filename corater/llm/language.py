"""Language identification for documents, including code-switched ones.

A conditional random field assigns each word a probability for each language. A document's
predicted language is the one with the largest expected share of its letters.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.functions.numbers import unit_hash
from corater.llm.columns import (
    SLICE_SIZE,
    Kernel,
    apply_kernel_with_setup,
    to_struct_array,
    sanitize_utf8,
)
from corater.llm.language_model import LanguageModel, TokenizedBatch, WordTokenizer
from corater.llm.ragged import Ragged
from corater.llm.tables import with_struct_fields
from corater.workspace import pin, short_lived_pins

UNDETERMINED_LANGUAGE = "und"

# Model size grows with the number of languages, so more distinct labels than this are rejected.
MAX_LANGUAGES = 256

# Minimum occurrences in a language's training text for a word to be included in its lexicon.
MIN_LEXICON_COUNT = 3

# The sample is split across this many tasks. Languages with few rows are replicated to every task.
NUM_TRAINING_TASKS = 4
SMALL_SAMPLE_ROWS = 32

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:int, end:int, lang:string>>"


def fit_language_model(
    documents: DataFrame, sample_rows: int = 4_000, seed: int = 42
) -> LanguageModel:
    """Train a model on the ``lang`` and full ``text`` of at most ``sample_rows`` documents.

    Each task trains on one partition of the ``sample_labelled_documents`` output, and the weights
    are averaged; no text is collected to the driver. An empty sample gives a model with no
    languages.
    """
    with short_lived_pins(documents.sparkSession):
        sample = pin(
            sample_labelled_documents(documents, sample_rows, seed).repartition(
                NUM_TRAINING_TASKS
            )
        )
        initial_model = _init_model(sample)
        return (
            _train_model(initial_model, sample, seed)
            if initial_model.languages
            else initial_model
        )


def sample_labelled_documents(
    documents: DataFrame, max_rows: int, seed: int = 42
) -> DataFrame:
    """Sample ``lang`` and ``text`` of up to ``max_rows`` rows by hash, roughly equal per language.

    Rows with a null ``lang`` or no letters carry no training signal and are excluded.
    """
    labelled = documents.filter(F.col("lang").isNotNull())
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    ) or {"": 0}
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    # Sorting by each row's expected rank within its language interleaves the languages.
    expected_rank = unit_hash(F.lit(seed), F.col("doc_id"), F.col("text")) * (
        lang_count - 1
    )
    return (
        labelled.select("lang", "text", expected_rank.alias("place"))
        .filter((F.col("place") < max_rows) & F.col("text").rlike(r"\p{L}"))
        .orderBy("place", "lang", "text")
        .limit(max_rows)
        .select("lang", sanitize_utf8().alias("text"))
    )


def with_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the ``spans`` of each language in the full text.

    The score is the language's expected fraction of the letters, times the fraction of letters
    seen in training, so a text in an unknown script scores 0. Ties go to the language that sorts
    first. Spans are zero-based character offsets with an exclusive ``end``. Null texts, texts
    without letters, and all texts under a model with no languages get ``und``, score 0 and no
    spans. Rows are classified independently without a shuffle, and existing columns with these
    names are replaced.
    """
    return with_struct_fields(documents, _predict_language(model))


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float,
    fill: str | None = None,
) -> DataFrame:
    """Keep documents that contain letters and have a language score of at least ``min_score``.

    Rows are unchanged, except that nulls in the ``fill`` column are set to the predicted language.
    A model with no languages cannot score documents, so every document with a letter is kept.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    if min_score <= 0:
        raise ValueError(f"The least score must be positive, not {min_score}")
    scored = documents.select(
        F.struct("*").alias("row"), _predict_language(model).alias("verdict")
    )
    row = F.col("row")
    if fill:
        row = row.withField(fill, F.coalesce(row[fill], "verdict.lang_pred"))
    filtered = scored.filter(F.col("verdict.score") >= min_score)
    return filtered.select(row.alias("row")).select("row.*")


class LanguageClassifier:
    """Predicts the language, score and language spans of each text in a batch."""

    def __init__(self, model: LanguageModel):
        self._model, self._split = model, WordTokenizer()
        self._names = pa.array([UNDETERMINED_LANGUAGE, *model.languages])

    def __call__(self, texts: pa.Array) -> pa.Array:
        input_texts = [
            text if self._model.languages and any(map(str.isalpha, text or "")) else ""
            for text in texts.to_pylist()
        ]
        words = self._split(pa.array(input_texts, pa.string()))
        lengths = words.lengths
        # Row 0 is the undetermined language, which argmax selects only for texts without words.
        marginals = np.zeros((len(self._names), len(lengths)))
        if len(lengths):
            marginals[1:] = self._model.marginals(words)
        expected_letters = np.stack(
            [words.starts.holding(row * lengths).sums() for row in marginals]
        )
        lang_fractions = np.round(
            expected_letters / np.maximum(expected_letters.sum(axis=0), 1), 9
        )
        known_counts = words.starts.holding(self._model.known_letters(words)).sums()
        known_fraction = known_counts / np.maximum(
            words.starts.holding(lengths).sums(), 1
        )
        return to_struct_array(
            lang_pred=self._names.take(lang_fractions.argmax(axis=0)),
            score=lang_fractions.max(axis=0) * known_fraction,
            spans=self._spans(words, marginals.argmax(axis=0)),
        )

    def _spans(self, words: TokenizedBatch, labels: np.ndarray) -> pa.Array:
        is_span_start = words.starts.opens() | (labels != np.roll(labels, 1))
        first_indices = np.flatnonzero(is_span_start)
        last_indices = np.flatnonzero(np.roll(is_span_start, -1))
        spans = to_struct_array(
            start=words.starts.values[first_indices].astype(np.int32),
            end=(words.starts.values + words.lengths)[last_indices].astype(np.int32),
            lang=self._names.take(labels[first_indices]),
        )
        return Ragged(
            spans, np.searchsorted(first_indices, words.starts.offsets)
        ).to_lists()


def _init_model(sample: DataFrame) -> LanguageModel:
    """Create an untrained model from the sample's languages, frequent words and alphabet."""

    def explode_values(extract: Callable[[TokenizedBatch], Ragged]) -> DataFrame:
        def create_kernel() -> Kernel:
            tokenizer = WordTokenizer()
            return lambda texts: extract(tokenizer(texts)).to_lists()

        extracted = sample.select(
            "lang",
            apply_kernel_with_setup(
                F.col("text"), create_kernel, "array<bigint>"
            ).alias("all"),
        )
        return extracted.select("lang", F.explode("all").alias("value"))

    word_counts = explode_values(_hash_words).groupBy("value", "lang").count()
    frequent_words = word_counts.filter(F.col("count") >= MIN_LEXICON_COUNT)
    lexicon = (
        frequent_words.groupBy("value").agg(F.bit_xor(F.xxhash64("lang"))).toArrow()
    )
    letters = explode_values(_extract_letters).distinct().toArrow()
    return LanguageModel.untrained(
        sorted(lang for (lang,) in sample.select("lang").distinct().collect()),
        *[np.asarray(column, np.int64).view(np.uint64) for column in lexicon.columns],
        np.unique(np.asarray(letters["value"], np.uint32)),
    )


def _hash_words(words: TokenizedBatch) -> Ragged:
    return words.starts.holding(words.distinct.hashes().view(np.int64)[words.codes])


def _extract_letters(words: TokenizedBatch) -> Ragged:
    codes = words.starts.holding(words.codes)
    letters_per_text = [
        np.unique(words.distinct.take(codes[i]).values) for i in range(len(codes))
    ]
    return Ragged.of_lengths(
        np.concatenate(letters_per_text).astype(np.int64),
        list(map(len, letters_per_text)),
    )


def _train_model(
    initial_model: LanguageModel, sample: DataFrame, seed: int
) -> LanguageModel:
    """Train one model in each of ``NUM_TRAINING_TASKS`` tasks and average their parameters."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            partition = pa.concat_batches(batch_list)
            task_seed = seed + partition["task"][0].as_py()
            model = initial_model.trained_on(
                partition["text"], np.asarray(partition["label"]), task_seed
            )
            parameters = model.parameters()
            nonzero_indices = parameters.nonzero()
            yield pa.record_batch(
                [*nonzero_indices, parameters[nonzero_indices]],
                ["label", "slot", "weight"],
            )

    lang_window = Window.partitionBy("lang")
    round_robin_task = (
        F.row_number().over(lang_window.orderBy(F.xxhash64("text")))
        % NUM_TRAINING_TASKS
    )
    is_small = F.count("*").over(lang_window) <= SMALL_SAMPLE_ROWS
    tasks = F.when(is_small, F.lit(list(range(NUM_TRAINING_TASKS)))).otherwise(
        F.array(round_robin_task)
    )
    label = F.array_position(F.lit(list(initial_model.languages)), F.col("lang")) - 1
    mean_weights = (
        sample.select(tasks.alias("tasks"), label.alias("label"), "text")
        .select(F.explode("tasks").alias("task"), "label", "text")
        .repartitionById(NUM_TRAINING_TASKS, "task")
        .sortWithinPartitions("label", "text")
        .mapInArrow(train_partition, "label bigint, slot bigint, weight double")
        .groupBy("label", "slot")
        .agg(F.round(F.sum("weight") / NUM_TRAINING_TASKS, 9))
        .toArrow()
    )
    labels, slots, weights = map(np.asarray, mean_weights.columns)
    parameters = initial_model.parameters()
    parameters[labels, slots] = weights
    return initial_model.with_parameters(parameters)


def _predict_language(model: LanguageModel) -> Column:
    # Each slice's arrays have one row per language, so use smaller slices for more languages.
    slice_size = 2 * SLICE_SIZE // max(len(model.languages), 4)
    return apply_kernel_with_setup(
        sanitize_utf8(),
        lambda: LanguageClassifier(model),
        _PREDICTION_SCHEMA,
        slice_size,
    )
