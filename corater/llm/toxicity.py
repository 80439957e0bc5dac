"""Score toxicity with a weighted lexicon, matched by an Aho-Corasick automaton.

Texts and terms get the same normalization, so homoglyphs, accents, invisible characters and
leetspeak cannot evade matching. The weights of the matches outside exception phrases are summed
and divided by the text's length.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.columns import (
    Kernel,
    apply_kernel_with_setup,
    to_struct_array,
    sanitize_utf8,
)
from corater.llm.fingerprints import MinHash
from corater.llm.ragged import CharacterLookupTable, Ragged
from corater.llm.tables import join_counted, with_struct_fields
from corater.workspace import pin, short_lived_pins

# Cyrillic and Greek homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕ",
    "h": "һнНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# A dotless i is the placeholder for an ambiguous character that matches either "i" or "l".
I_OR_L = "ı"

# Maps leetspeak digits and symbols inside a word to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("01345789@$!", f"o{I_OR_L}eastbgas{I_OR_L}")

# English words, stems and phrases that are abusive in nearly every use.
STRONG_INSULTS = (
    "arsehole*, asshole*, bastard*, bitch*, cretin*, cunt*, dickhead*, dimwit*, douchebag*, "
    "drop dead, dumbass*, fuck*, go to hell, halfwit*, idiot*, imbecile*, jackass*, "
    "kill yourself, lowlife*, moron, moronic*, morons, motherfuck*, piece of shit, scum*, "
    "shithead*, slut, sluts, slutt*, twat*, wanker*, whore*"
).split(", ")

# Terms that are often abusive but also have harmless uses.
MILD_INSULTS = (
    "brainless, clown*, coward*, creep, degenerate, disgusting, dumb, filth*, fool, fools, freak, "
    "garbage, ignorant, jerk, loser*, pathetic, shut up, stupid*, trash*, ugly, useless, vile, "
    "worthless"
).split(", ")

# Allowlist of common phrases and names that would otherwise be false positives.
ALLOWED_PHRASES = (
    "clown fish",
    "circus clown",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "idiotyp*",
    "moroni",
    "pond scum",
    "scumbl*",
    "slutsk*",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# A learned term is either a whole word or a prefix of one of these lengths.
STEM_LENGTHS = range(3, 11)

# Minimum toxic-to-clean frequency ratio and minimum G statistic for a learned term.
MIN_ODDS_RATIO = 8.0
MIN_EVIDENCE = 20.0

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_STRIP_ACCENTS_TABLE = dict.fromkeys(range(0x300, 0x370))
_TOXICITY_SCHEMA = "score double, n_words bigint, n_matches bigint, weight double"


@dataclass(frozen=True)
class Lexicon:
    """Positive weights for ``terms``: words, phrases, or stems written as ``stem*``.

    A text's density is its total match weight divided by its word count plus ``padding_words``.
    The padding keeps a single match from flagging a short text. A density of ``threshold`` scores
    0.5. If several terms start at the same word, only the longest counts. Matches inside one of
    ``exceptions`` are ignored.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    threshold: float = 0.005
    padding_words: int = 200

    def __post_init__(self) -> None:
        if min(self.threshold, self.padding_words, *self.terms.values()) <= 0:
            raise ValueError("Weights, the threshold and the padding must be positive")


# Default for unlabelled text: two strong insults in 200 words score 0.5.
ENGLISH_LEXICON = Lexicon(
    {**dict.fromkeys(STRONG_INSULTS, 4.0), **dict.fromkeys(MILD_INSULTS, 2.0)},
    threshold=0.02,
)


def with_toxicity(
    documents: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_words``, ``n_matches`` and match ``weight`` for each full text.

    Null, empty and unmatched texts score 0. Rows are scored independently, with no shuffle.
    Existing columns with these names are replaced, and empty input gives empty output.
    """
    return with_struct_fields(
        documents,
        apply_kernel_with_setup(
            sanitize_utf8(), lambda: LexiconMatcher(lexicon), _TOXICITY_SCHEMA
        ),
    )


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    start: Lexicon = Lexicon({}),
) -> Lexicon:
    """Learn terms, weights and the threshold from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``sample_rows`` labelled ids are sampled by hash, and all their distinct texts are
    read. Words common to near-duplicates count once; their other words count in full. Every word
    or stem with enough evidence becomes a term, weighted by the log of its toxic-to-clean
    frequency ratio. Null labels are ignored, and an id with both labels is treated as toxic.

    The terms of ``start`` act as priors and need no minimum evidence, which helps when labels are
    scarce: the labels only adjust their weights and remove those that indicate clean text.
    ``start`` is returned unchanged unless both labels occur on texts that contain words.
    """
    with short_lived_pins(documents.sparkSession):
        sample = _sample_labelled_texts(documents, labels, sample_rows)
        word_counts = _count_words(sample)
        totals = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
        if not all(totals):
            return start
        term_counts = _count_terms(word_counts)
        base_odds = totals[0] / totals[1]
        terms = _update_weights(
            start.terms, term_counts, base_odds
        ) | _select_discriminative_terms(term_counts, base_odds)
        lexicon = replace(start, terms=terms)
        density = F.col("weight") / (F.col("n_words") + lexicon.padding_words)
        by_density = with_toxicity(sample, lexicon).groupBy(density.alias("density"))
        margins = by_density.agg(
            F.sum((2 * F.col("toxic") - 1) / F.col("kin"))
        ).collect()
    return replace(
        lexicon, threshold=_find_best_threshold(dict(margins)) or lexicon.threshold
    )


class TextNormalizer:
    """Tokenizes a batch of texts into normalized lower-case words."""

    def __init__(self) -> None:
        self._plain = CharacterLookupTable(_normalize_character)

    def __call__(self, texts: pa.Array) -> list[list[str]]:
        code_points = Ragged.code_points(texts)
        normalized = (
            self._plain(code_points.values).astype("<u4").tobytes().decode("utf-32-le")
        )
        rows = [
            normalized[a:b].replace("\0", "")
            for a, b in pairwise(code_points.offsets.tolist())
        ]
        return [
            list(
                filter(
                    None,
                    [
                        word if word.isalpha() else _decode_leetspeak(word)
                        for word in row.split()
                    ],
                )
            )
            for row in rows
        ]


class LexiconMatcher:
    """Scores a batch of texts against a lexicon."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        entries = {**lexicon.terms, **dict.fromkeys(lexicon.exceptions, 0.0)}
        for term, words in zip(
            entries, self._fold(pa.array(list(entries), pa.string()))
        ):
            key = " " + " ".join(words) + ("" if term.endswith("*") else " ")
            if words:
                variants = self._automaton.get(_fold_i_and_l(key), {})
                self._automaton.add_word(
                    _fold_i_and_l(key), {**variants, key: entries[term]}
                )
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokenized = self._fold(texts)
        matches = [self._weights_in(f" {' '.join(words)} ") for words in tokenized]
        n_words = np.array(list(map(len, tokenized)))
        weight = np.array(list(map(sum, matches)), float)
        odds = (
            weight / (n_words + self._lexicon.padding_words) / self._lexicon.threshold
        ) ** 2
        n_matches = list(map(len, matches))
        return to_struct_array(
            score=odds / (1 + odds), n_words=n_words, n_matches=n_matches, weight=weight
        )

    def _weights_in(self, text: str) -> list[float]:
        if not len(self._automaton):
            return []
        # Matches are ordered by end offset, so longer ones overwrite those with the same start.
        longest_by_start = {
            end - len(key): (end, weight)
            for end, variants in self._automaton.iter(_fold_i_and_l(text))
            for key, weight in variants.items()
            if _matches_key(text[end + 1 - len(key) : end + 1], key)
        }
        weights, exception_end = [], -1
        for _, (end, weight) in sorted(longest_by_start.items()):
            if not weight:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                weights.append(weight)
        return weights


def _normalize_character(character: str) -> int:
    """Return the code point of a character's base letter, digit or leetspeak symbol.

    Accents and invisible characters map to 0, and separators map to a space.
    """
    stripped = unicodedata.normalize(
        "NFKD", _HOMOGLYPH_TO_LATIN.get(character, character)
    ).translate(_STRIP_ACCENTS_TABLE)
    if not stripped or unicodedata.category(character) == "Cf":
        return 0
    base = unicodedata.normalize("NFC", stripped)[0]
    base = _HOMOGLYPH_TO_LATIN.get(base, base).lower()[0]
    return ord(base if unicodedata.category(base)[0] in "LMN" or base in "@$!" else " ")


def _decode_leetspeak(word: str) -> str:
    """Replace leetspeak with letters. Leading @, trailing symbols and numbers are not decoded."""
    word = word.lstrip("@").rstrip("@$!")
    return word.translate(LEETSPEAK_TABLE) if any(map(str.isalpha, word)) else word


def _fold_i_and_l(text: str) -> str:
    """Map "l" and the placeholder to "i", so the automaton treats all three as equal."""
    return text.replace("l", "i").replace(I_OR_L, "i")


def _matches_key(candidate: str, key: str) -> bool:
    return all(
        actual == expected or I_OR_L in (actual, expected)
        for actual, expected in zip(candidate, key)
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Sample distinct labelled texts, each with its cluster id (``family``) and size (``kin``).

    Texts in a cluster share a label and a short MinHash signature, as most near-duplicates do.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ids)
    sample = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    cluster_id = F.xxhash64(
        "toxic", MinHash(bands=1, rows=2).signature(sanitize_utf8())
    )
    texts = pin(
        sample.select("toxic", "text").distinct().withColumn("family", cluster_id)
    )
    cluster_sizes = pin(texts.groupBy("family").agg(F.count("*").alias("kin")))
    return join_counted(texts, cluster_sizes, ["family"])


def _count_words(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word``.

    A word found in most of a cluster counts once. Otherwise a heavily duplicated text would
    inflate the counts of all its words.
    """

    def build_tokenizer() -> Kernel:
        normalizer = TextNormalizer()
        return lambda texts: pa.array(
            map(set, normalizer(texts)), pa.list_(pa.string())
        )

    def explode_words(texts: DataFrame) -> DataFrame:
        tokenized = texts.withColumn(
            "words",
            apply_kernel_with_setup(sanitize_utf8(), build_tokenizer, "array<string>"),
        )
        return tokenized.select(
            "family", "kin", "toxic", F.explode("words").alias("word")
        )

    cluster_counts = (
        explode_words(sample.filter("kin > 1"))
        .groupBy("family", "kin", "toxic", "word")
        .count()
    )
    counts = cluster_counts.union(
        explode_words(sample.filter("kin = 1")).withColumn("count", F.lit(1))
    )
    deduped_count = F.expr("if(2 * count > kin, 1, count)")
    toxic = deduped_count * F.col("toxic")
    clean = deduped_count * (1 - F.col("toxic"))
    return pin(
        counts.groupBy("word").agg(
            F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
        )
    )


def _count_terms(word_counts: DataFrame) -> DataFrame:
    """Aggregate the word counts by ``term``: each whole word and each of its stems."""
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    return (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array("word", *stems)))
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _update_weights(
    priors: Mapping[str, float], term_counts: DataFrame, base_odds: float
) -> dict[str, float]:
    """Update prior weights from the counts, treating each prior as one toxic occurrence.

    ``base_odds`` are the toxic-to-clean odds of an average word.
    """
    weights = dict(priors)
    for term, toxic, clean in term_counts.filter(
        F.col("term").isin(list(priors))
    ).collect():
        weights[term] = float(
            np.log((toxic + 1) / (clean * base_odds + np.exp(-priors[term])))
        )
    return {term: weight for term, weight in weights.items() if weight > 0}


def _select_discriminative_terms(
    term_counts: DataFrame, base_odds: float
) -> dict[str, float]:
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_rate = base_odds / (1 + base_odds)
    odds_ratio = toxic / (clean + 1) / base_odds
    g_statistic = 2 * sum(
        F.zeroifnull(count * F.log(count / (toxic + clean) / expected))
        for count, expected in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    candidates = (
        term_counts.select(
            "term", odds_ratio.alias("ratio"), g_statistic.alias("evidence")
        )
        .filter(
            (F.col("ratio") >= MIN_ODDS_RATIO) & (F.col("evidence") >= MIN_EVIDENCE)
        )
        .orderBy(F.desc("evidence"), F.length("term").desc(), "term")
        .collect()
    )
    # When one term is a stem of another, keep only the one with the higher G statistic.
    terms, covered_stems = {}, set()
    for term, term_ratio, _ in candidates:
        stems = {f"{term[:length]}*" for length in STEM_LENGTHS}
        if term not in covered_stems and terms.keys().isdisjoint(stems):
            terms[term] = float(np.log(term_ratio))
            covered_stems |= stems
    return terms


def _find_best_threshold(margins: Mapping[float, float]) -> float | None:
    """Return the threshold with the fewest errors, given toxic minus clean counts per density."""
    densities = sorted({0.0, *margins})
    if len(densities) == 1:
        return None
    net_errors = np.cumsum([margins.get(density, 0) for density in densities[:-1]])
    best_index = int(np.argmin(net_errors))
    return (densities[best_index] + densities[best_index + 1]) / 2
