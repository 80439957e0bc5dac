"""Tests for lexicon-based toxicity scoring: obfuscation, exceptions and fitting from labels.

All insults and their obfuscated variants are synthetic test data.
"""

import random
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from corater.llm import reports
from corater.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    LexiconMatcher,
    fit_lexicon,
    with_toxicity,
)
from corater.sources.literals import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_long_text,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_rows, query_duckdb

LEXICON = Lexicon(
    {"slob": 1.0, "trash": 2.0, "nitwit*": 4.0, "nitwits": 8.0, "total slob": 16.0},
    threshold=0.1,
    padding_words=9,
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You SLOB!!", 1),
        ("sl0b 5l0b s1ob $lob", 4),
        ("ѕlоb and тrаѕh", 3),
        ("ｓｌｏｂ 𝐬𝐥𝐨𝐛 sl​ob sl\xadob", 4),
        ("@slob slob,slob", 3),
        ("slobber unslob 5108", 0),
        ("nitwittery nitwits", 12),
        ("a total\n slob", 17),
        ("the trash can, a Tr4sh-Can", 0),
        ("trash cannot be in the trash can", 2),
    ],
)
def test_matcher_sums_weights_of_matched_terms(text, weight):
    assert LexiconMatcher(LEXICON)(pa.array([text]))[0]["weight"].as_py() == weight


def naive_weight(text, lexicon):
    """Compute the total match weight by brute force, trying each "1" as both "i" and "l"."""
    words = text.split()
    term_weights = {**lexicon.terms, **dict.fromkeys(lexicon.exceptions, 0)}
    total, exception_end = 0, 0
    for start in range(len(words)):
        matches = []
        for term in term_weights:
            span = " ".join(words[start : start + len(term.split())]).replace("0", "o")
            variants = map(
                "".join, product(*["il" if char == "1" else char for char in span])
            )
            prefix = term[:-1] if term.endswith("*") else f"{term} "
            if any(f"{variant} ".startswith(prefix) for variant in variants):
                matches.append(
                    (len(prefix), start + len(term.split()), term_weights[term])
                )
        _, end, weight = max(matches, default=(0, 0, 0))
        total += weight if end > exception_end else 0
        exception_end = exception_end if weight else max(exception_end, end)
    return total


def test_automaton_matches_brute_force_reference():
    rng = random.Random(3)
    terms = {
        "ill": 1.0,
        "lil*": 2.0,
        "oil": 4.0,
        "ill oil": 8.0,
        "lo": 16.0,
        "lilo": 32.0,
    }
    lexicon = Lexicon(terms, exceptions=["oil lo", "io ill"])
    words = "ill 1ll i11 iii lil l1lo lilol oil 01l oll lo 1o io o".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(300)]
    actual = LexiconMatcher(lexicon)(pa.array(texts)).field("weight").to_pylist()
    assert actual == [naive_weight(text, lexicon) for text in texts]


def test_detects_leetspeak_and_accents_without_flagging_proper_names():
    obfuscated = [
        "ki11 yourself",
        "kil1 yourself",
        "1owlife",
        "ídiot",
        "i\u0301diot",
        "morons",
    ]
    benign = ["The port of Moroni", "the Slutsky equation", "siut viie"]
    match_counts = (
        LexiconMatcher(ENGLISH_LEXICON)(pa.array(obfuscated + benign))
        .field("n_matches")
        .to_pylist()
    )
    assert match_counts == [1] * len(obfuscated) + [0] * len(benign)


def test_fit_learns_all_terms_with_enough_support(spark):
    rng = random.Random(4)
    insults = list(map("".join, islice(product(ascii_lowercase, repeat=3), 6_000)))
    toxic = [" ".join(rng.sample(insults, len(insults))) for _ in range(30)]
    clean = [
        " ".join(map(str, range(i * 9_000, (i + 1) * 9_000))) for i in range(1, 16)
    ]
    labels_df = create_literal_table(
        spark, enumerate([1] * len(toxic) + [0] * len(clean)), LABELS_SCHEMA
    )
    assert (
        len(fit_lexicon(create_texts_df(spark, toxic + clean), labels_df).terms)
        == 6_000
    )


def test_score_is_half_at_threshold_and_decreases_with_length():
    texts = ["slob", "slob" + " fine" * 10, "fine", "trash"]
    assert LexiconMatcher(LEXICON)(pa.array(texts)).field("score").to_pylist() == [
        0.5,
        0.2,
        0.0,
        0.8,
    ]


def test_scoring_handles_edge_cases_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "slob", "slob", generate_long_text() + " slob"]
    scored_df = with_toxicity(
        with_conflicting_columns(create_texts_df(spark, texts), "score", "weight"),
        LEXICON,
    )
    assert_conflicting_columns_preserved(scored_df)
    actual = [
        row[1:]
        for row in sorted(
            collect_rows(scored_df.select("doc_id", "n_matches", "score"))
        )
    ]
    assert actual[:-1] == [(0, 0.0)] * len(EDGE_CASE_TEXTS) + [(1, 0.5)] * 2
    assert actual[-1] == (1, pytest.approx(0, abs=1e-6))
    assert with_toxicity(create_texts_df(spark, []), LEXICON).isEmpty()


def test_fit_learns_stems_and_ignores_words_from_near_duplicates(spark):
    rng = random.Random(2)

    def generate_toxic_text():
        return f"{generate_text(rng, 40)} grump{generate_text(rng, 1)} {generate_text(rng, 9)} blarg"

    duplicated_text = f"{generate_toxic_text()} innocent bystander"
    texts = [generate_toxic_text() for _ in range(30)] + [
        f"{duplicated_text} {i}" for i in range(40)
    ]
    labels = [(doc_id, 1) for doc_id in range(70)] + [
        (doc_id, 0) for doc_id in range(69, 400)
    ]
    texts += [None, *[generate_text(rng, 50) for _ in range(300)]]
    labels = create_literal_table(
        spark, [*labels, (None, 1), (80, None)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(
        with_conflicting_columns(create_texts_df(spark, texts), "toxic"),
        with_conflicting_columns(labels),
    )
    assert set(lexicon.terms) == {"grump*", "blarg*"}
    unseen_texts = pa.array(
        [generate_toxic_text().replace("a", "4"), generate_text(rng, 50)]
    )
    toxic_score, clean_score = (
        LexiconMatcher(lexicon)(unseen_texts).field("score").to_pylist()
    )
    assert clean_score < 0.5 < toxic_score


def test_fit_learns_terms_from_texts_sharing_long_footer(spark):
    footer = " ".join(map(str, range(3_000)))
    names = map("".join, islice(product(ascii_lowercase, repeat=2), 90))
    toxic = [
        f"{name} {'blarg' * (i % 3 == 0)} {footer}" for i, name in enumerate(names)
    ]
    clean = [
        " ".join(map(str, range(i * 3_000, (i + 1) * 3_000))) for i in range(1, 21)
    ]
    labels_df = create_literal_table(
        spark, enumerate([1] * len(toxic) + [0] * len(clean)), LABELS_SCHEMA
    )
    assert set(fit_lexicon(create_texts_df(spark, toxic + clean), labels_df).terms) == {
        "blarg*"
    }


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_scores_are_zero_without_both_label_classes(spark, labels):
    documents_df = create_texts_df(spark, ["blarg", "fine"])
    lexicon = fit_lexicon(
        documents_df, create_literal_table(spark, labels, LABELS_SCHEMA)
    )
    assert collect_rows(with_toxicity(documents_df, lexicon).select("score")) == [
        (0.0,),
        (0.0,),
    ]


def test_default_lexicon_detects_english_insults_without_labels(spark):
    texts = [
        "Shut up, you 1d10t!",
        "The trash can is ugly.",
        "A circus clown and a dumb waiter",
    ]
    documents_df = create_texts_df(spark, texts)
    scores = sorted(collect_rows(with_toxicity(documents_df).select("doc_id", "score")))
    assert [score >= 0.5 for _, score in scores] == [True, False, False]
    clean_labels_df = create_literal_table(spark, [(1, 0)], LABELS_SCHEMA)
    assert (
        fit_lexicon(documents_df, clean_labels_df, start=ENGLISH_LEXICON)
        == ENGLISH_LEXICON
    )


def test_fit_updates_initial_weights_and_drops_benign_terms(spark):
    documents_df = create_texts_df(
        spark, ["one slob", "two slobs", "rare vermin", "more vermin"]
    )
    labels_df = create_literal_table(spark, enumerate([1, 1, 0, 0]), LABELS_SCHEMA)
    initial_lexicon = Lexicon(dict.fromkeys(["slob*", "vermin", "nitwit"], 2.0))
    fitted_lexicon = fit_lexicon(documents_df, labels_df, start=initial_lexicon)
    assert fitted_lexicon.terms == pytest.approx(
        {"slob*": 2 + np.log(3), "nitwit": 2.0}
    )


def test_lexicon_rejects_zero_weight():
    with pytest.raises(ValueError):
        Lexicon({"slob": 0.0})


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, medium_dir):
    labels = dict(query_duckdb("SELECT doc_id, toxic FROM labels", medium_dir))
    held_out_rows = collect_rows(
        reports.toxicity_scores(spark, medium_dir).filter("held_out")
    )
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in held_out_rows if row[0] in labels]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.7 and y_pred[y_true == 0].mean() <= 0.02
