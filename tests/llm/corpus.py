"""Small test corpora. All texts, languages and personal data in them are synthetic."""

import random
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.sources.literals import create_literal_table
from tests.support import MAX_CONCURRENT_QUERIES, collect_rows

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "tsu", "mo", "ra", "n", "shi"],
    "lo": ["lo", "le", "ou", "eau", "é", "ment", "qu", "ai", "n"],
    "zh": ["щи", "жу", "ов", "ра", "ны", "ст", "е", "ка"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two  spaces,   three\n\n and a tail  ",
    "it's they're I'LL 'tis ''s we've x'd 'm",
    "\x00\x1c\x85\xa0 　 odd​ spaces",
    "naïve ǅ İ ß é ٤٢ ½ Ⅷ",
    "梦中的文字没有空格😀👩‍👩‍👧𐍈",
    "<s></s><unk> <|endoftext|>x<|endoftext|><|endoftext|> <|endoftext",
    "a" * 3_000,
    " " * 100 + "=" * 77,
]

# Names that the operators use for internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "node",
    "rate",
    "place",
    "ticket",
    "count",
    "_salt",
    "_key",
    "a.b",
    "__",
]


def words(rng: random.Random, count: int, lang: str = "ka") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, lang: str = "ka") -> str:
    """Generate a text of ``count`` random words in a synthetic language."""
    return " ".join(words(rng, count, lang))


def generate_long_text() -> str:
    """Generate a text longer than the slices that tasks process at a time."""
    return generate_text(random.Random(0), 400_000)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a zero-based ``doc_id`` and a ``text`` column."""
    return create_literal_table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a map column and string columns named ``CONFLICTING_COLUMNS`` and ``output_columns``."""
    extra_columns = [
        F.lit(f"my {name}").alias(name)
        for name in [*CONFLICTING_COLUMNS, *output_columns]
    ]
    return df.select(
        "*", F.create_map(F.lit("k"), F.lit(0.5)).alias("tags"), *extra_columns
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the extra columns are unchanged and all column names are unique."""
    assert (
        len(result_df.columns) == len(set(result_df.columns))
        and "tags" in result_df.columns
    )
    extras_df = result_df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS])
    assert set(collect_rows(extras_df)) == {
        tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    }


def run_concurrently(**jobs: Callable[[], object]) -> dict[str, object]:
    """Run jobs in threads and return results by name; a small Spark job uses only about one core."""
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return dict(zip(jobs, pool.map(lambda job: job(), jobs.values())))


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    """Return a text's set of word shingles (reference implementation)."""
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + size]) for start in starts}


def brute_force_links(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return index pairs that meet the Jaccard threshold, with intersection and union sizes."""
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
    ]
    return [
        pair for pair in pairs if pair[2] and 100 * pair[2] >= threshold_pct * pair[3]
    ]


def brute_force_components(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[int]:
    """Return the smallest index in each text's connected component."""
    roots = list(range(len(texts)))
    for a, b, *_ in brute_force_links(texts, shingle_size, threshold_pct):
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def generate_near_duplicates() -> list[str | None]:
    """Generate exact duplicates, borderline pairs, a chain, a large cluster and boilerplate."""
    rng = random.Random(5)

    def replace_words(original: list[str], num_edits: int) -> list[str]:
        copy = list(original)
        for pos in rng.sample(range(len(copy)), num_edits):
            copy[pos] = f"new{rng.randrange(30)}"
        return copy

    docs = [words(rng, rng.randint(1, 60)) for _ in range(30)]
    for num_edits in range(8):
        original = words(rng, 150)
        docs += [
            original,
            replace_words(original, num_edits),
            original[: 150 - 5 * num_edits],
        ]
    cluster_base = words(rng, 160)
    boilerplate = words(rng, 100)
    chain_base = words(rng, 300)
    docs += [
        replace_words(cluster_base, rng.choice([1, 1, 2, 3, 4, 5])) for _ in range(90)
    ]
    docs += [boilerplate + words(rng, rng.randint(4, 30)) for _ in range(40)]
    docs += [chain_base[start : start + 100] for start in range(0, 200, 6)]
    docs += [cluster_base[:50]] * 25
    texts = (
        [" ".join(doc) for doc in docs]
        + EDGE_CASE_TEXTS * 2
        + ["One TWO", "one\ntwo", "É", "é"]
    )
    rng.shuffle(texts)
    return texts
