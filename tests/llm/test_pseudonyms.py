"""Tests for format-preserving, consistent and reversible pseudonymization. All PII is synthetic."""

import datetime
import hashlib
import ipaddress
import random
import re
from itertools import product

import pytest
import xxhash
from pyspark.sql import functions as F

from corater.llm import reports, settings
from corater.llm.pseudonyms import feistel_permute, pseudonymize
from corater.sources.literals import create_literal_table
from corater.workspace import pin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_long_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_rows, session_settings, query_duckdb

KEY = "a key made up for the tests"


def extract_digits(value):
    return re.sub(r"\D", "", value)


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def is_card(value):
    indexed_digits = enumerate(map(int, extract_digits(value)[::-1]))
    return (
        sum(sum(divmod(digit * (1 + index % 2), 10)) for index, digit in indexed_digits)
        % 10
        == 0
    )


def is_iban(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def make_date_validator(date_format):
    return (
        lambda value: 1900 <= datetime.datetime.strptime(value, date_format).year < 2100
    )


PII_VALIDATORS = {
    "4111111111111111": is_card,
    "5500 0000 0000 0004": is_card,
    "3782-822463-10005": is_card,
    "DE89 3704 0044 0532 0130 00": is_iban,
    "GB82WEST12345698765432": is_iban,
    "BE68 5390 0754 7034": is_iban,
    "MT84MALT011000012345MTLCAST001S": is_iban,
    "078-05-1120": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "+1 (415) 555-0132": re.compile(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}").fullmatch,
    "+44 20 7946 0958": re.compile(r"\+44 2").match,
    "203.0.113.77": ipaddress.IPv4Address,
    "2000-02-29": make_date_validator("%Y-%m-%d"),
    "12/31/2099": make_date_validator("%m/%d/%Y"),
    "5/7/1990": make_date_validator("%m/%d/%Y"),
    "ann@müller.de": re.compile(r"\w+@müller\.de").fullmatch,
    'token = "0123456789abcdef0a"': re.compile(r'token = "[0-9a-f]+"').fullmatch,
    "01.01.1900": make_date_validator("%d.%m.%Y"),
    "Ann.Lée_42@mail.example.com": re.compile(r".*é.*@mail\.example\.com").fullmatch,
}

NON_PII_TEXTS = [
    "4111111111111112 fails Luhn, DE89 3704 0044 0532 0130 01 its check digits",
    "666-12-3456 900-12-3456 123-00-4567 256.1.1.1 1.2.3.4.5 01.2.3.4",
    "2001-02-29 1899-12-31 2100-01-01 13/13/2000 0000-00-00",
    "0.4111111111111111 x4111111111111111 Version 2.0, @home, a@b, 1 + 2 = 3",
    "key = a_long_name_without_digits, token: 12",
]


def pseudonymize_texts(spark, texts, key=KEY, reverse=False):
    result_df = pseudonymize(create_texts_df(spark, texts), key, reverse)
    return [text for _, text, _ in sorted(collect_rows(result_df))]


def reference_permute_digits(number, tweak):
    """Apply a pure-Python reference Feistel network to all digits except the first two."""
    state = list(map(int, number[2:]))
    for round_index in range(10):
        fixed_half = map(str, state[(round_index + 1) % 2 :: 2])
        message = "|".join([KEY, tweak + number[:2], str(round_index), *fixed_half])
        seed = xxhash.xxh64_intdigest(
            hashlib.sha256(message.encode()).hexdigest().encode(), 42
        )
        for index in range(round_index % 2, len(state), 2):
            shift = xxhash.xxh64_intdigest(index.to_bytes(4, "little"), seed) >> 2
            state[index] = (state[index] + shift) % 10
    return number[:2] + "".join(map(str, state))


def plain_pseudonym(span):
    """Return the pseudonym of a card or Belgian/German IBAN, brute-forcing the check digits."""

    def format_like_span(number):
        return re.sub(r"\d", "{}", span).format(*number)

    compact = span.replace(" ", "")
    if re.fullmatch(r"(2[2-7]|[3-6]\d)\d\d(\d{12}|( \d{4}){3})", span) and is_card(
        span
    ):
        permuted = reference_permute_digits(compact[:-1], "card")
        return next(
            filter(
                is_card, (format_like_span(f"{permuted}{check}") for check in range(10))
            )
        )
    if re.fullmatch(r"BE\d{14}|DE\d{20}", compact) and is_iban(span):
        permuted = reference_permute_digits(f"00{compact[4:]}", compact[:2])[2:]
        return next(
            filter(
                is_iban,
                (format_like_span(f"{check:02}{permuted}") for check in range(2, 99)),
            )
        )
    return None


def plain_rewrite(text):
    """Pseudonymize a text in pure Python by trying each span of words from left to right."""
    words, start = text.split(" "), 0
    while start < len(words):
        spans = (" ".join(words[start : start + size]) for size in range(1, 8))
        replacement = next(
            filter(None, map(plain_pseudonym, spans)), words[start]
        ).split(" ")
        words[start : start + len(replacement)], start = replacement, start + len(
            replacement
        )
    return " ".join(words)


def test_pii_adjacent_to_other_numbers_matches_reference(spark):
    rng = random.Random(2)
    numbers = [f"{rng.randrange(4 * 10**15, 6 * 10**15)}" for _ in range(300)]
    cards = [
        " ".join(re.findall("....", number)) for number in filter(is_card, numbers)
    ]
    values = [
        *cards,
        *numbers[:20],
        *["BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00"] * 5,
    ]
    values += [
        *[f"{rng.randrange(10**4):04}" for _ in range(80)],
        "7",
        "24",
        "EUR",
        "😀",
    ]
    texts = [" ".join(rng.choices(values, k=size)) for size in [*range(1, 40), 2_000]]
    texts += ["in 2024 4111 1111 1111 1111", "BE68 5390 0754 7034 250 EUR"]
    expected = list(map(plain_rewrite, texts))
    assert pseudonymize_texts(spark, texts) == expected
    assert not any(
        card in text for text in expected for card in [*cards, "4111 1111", "0754"]
    )


def test_pseudonyms_are_context_independent_and_preserve_surrounding_text(spark):
    pseudonyms = pseudonymize_texts(spark, PII_VALIDATORS)
    contexts = [
        "in 2024 {} 24 hours",
        "3000 {} 250 EUR",
        "12 {} 2024 7",
        "梦 {} A1",
        "{0} {0}",
    ]
    actual = pseudonymize_texts(
        spark,
        [context.format(value) for context in contexts for value in PII_VALIDATORS],
    )
    assert actual == [
        context.format(value) for context in contexts for value in pseudonyms
    ]


def test_report_replaces_emails_and_tokens_and_preserves_length(spark, medium_dir):
    originals = dict(query_duckdb("SELECT doc_id, text FROM documents", medium_dir))
    spark.conf.set(settings.PSEUDONYM_SECRET_CONFIG_KEY, "")
    with session_settings(spark, {settings.PSEUDONYM_SECRET_CONFIG_KEY: KEY}):
        actual = collect_rows(reports.pseudonymized_texts(spark, medium_dir))
    assert len(actual) == len(originals)
    for doc_id, text, count in actual:
        assert len(text or "") == len(originals[doc_id] or "") and (
            text != originals[doc_id]
        ) == (count > 0)
        pii_values = re.findall(
            r'\w{3,}@\w+\.\w+|token = "\w+"', originals[doc_id] or ""
        )
        assert not any(value in text for value in pii_values)


@pytest.mark.parametrize("ranges", [[7], [2, 3], [3, 1, 4, 5]])
def test_feistel_permute_is_bijective_and_reversible(spark, ranges):
    domain = list(product(*map(range, ranges)))
    forward = feistel_permute(F.col("symbols"), F.lit(ranges), F.lit(KEY))
    round_trip = feistel_permute(forward, F.lit(ranges), F.lit(KEY), reverse=True)
    domain_df = create_literal_table(spark, zip(domain), "symbols array<int>")
    originals, permuted, restored = zip(
        *collect_rows(domain_df.select("*", forward, round_trip))
    )
    assert sorted(permuted) == domain and permuted != originals == restored


def test_each_pii_type_maps_to_different_valid_value_with_same_format(spark):
    texts = pseudonymize_texts(spark, [f"See ({value})." for value in PII_VALIDATORS])
    for (value, is_valid), text in zip(PII_VALIDATORS.items(), texts):
        pseudonym = text.removeprefix("See (").removesuffix(").")
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        )


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 (415) 555-0132",
        "415.555.0132",
    ]
    texts += ["1999-12-24", "24.12.1999", "24/12/1999", "1999-12-24T10:30"]
    texts += ["ann@x.org", "ANN@X.ORG"]
    actual = pseudonymize_texts(spark, texts)
    assert extract_digits(actual[0]) == extract_digits(actual[1]) and extract_digits(
        actual[2]
    ) == "1" + extract_digits(actual[3])
    assert actual[4].split("-")[::-1] == actual[5].split(".") == actual[6].split("/")
    assert actual[7] == f"{actual[4]}T10:30" and actual[8].upper() == actual[9]
    assert not set(actual) & set(pseudonymize_texts(spark, texts, "another key"))


def test_reverse_restores_texts_with_adjacent_pii_values(spark):
    rng = random.Random(1)
    values = [*PII_VALIDATORS, "and", "梦"]
    values += [str(ipaddress.IPv4Address(rng.getrandbits(32))) for _ in range(30)]
    values += [
        f"{rng.randint(660, 672)}-01-{rng.randint(1, 9_999):04}" for _ in range(20)
    ]
    values += [f"{rng.randint(1900, 2099)}-0{rng.randint(1, 9)}-28" for _ in range(20)]
    texts = [", ".join(rng.choices(values, k=12)) for _ in range(30)]
    texts.append(
        "+1 (415) 555-0132 4111111111111111 203.0.113.77 ann@x.org 4111111111111111"
    )
    pseudonymized = pseudonymize_texts(spark, texts)
    assert list(map(len, pseudonymized)) == list(map(len, texts))
    assert not any(value in text for text in pseudonymized for value in PII_VALIDATORS)
    assert pseudonymize_texts(spark, pseudonymized, reverse=True) == texts


def test_edge_case_texts_and_invalid_values_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *NON_PII_TEXTS,
        "1" * 50_000,
        "a@" * 50_000,
        f"{generate_long_text()} 203.0.113.77",
    ]
    result_df = pseudonymize(
        pin(with_conflicting_columns(create_texts_df(spark, texts), "n_pseudonyms")),
        KEY,
    )
    assert_conflicting_columns_preserved(result_df)
    *non_pii_rows, pii_row = sorted(
        collect_rows(result_df.select("doc_id", "text", "n_pseudonyms"))
    )
    assert non_pii_rows == [(doc_id, text, 0) for doc_id, text in enumerate(texts[:-1])]
    assert (
        pii_row[1].startswith(generate_long_text())
        and pii_row[1] != texts[-1]
        and pii_row[2] == 1
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert pseudonymize_texts(spark, []) == []


def test_default_key_warns_and_empty_key_is_rejected(spark):
    with pytest.warns(UserWarning, match="public key"):
        assert settings.get_pseudonym_key(spark) == settings.DEFAULT_PSEUDONYM_KEY
    spark.conf.set(settings.PSEUDONYM_SECRET_CONFIG_KEY, "")
    with session_settings(spark, {settings.PSEUDONYM_SECRET_CONFIG_KEY: KEY}):
        assert settings.get_pseudonym_key(spark) == KEY
    with pytest.raises(ValueError):
        pseudonymize(create_texts_df(spark, []), "")
