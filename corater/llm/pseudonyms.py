"""Replace PII in text with keyed, format-preserving pseudonyms.

Candidates are matched at every possible start position, so an adjacent number cannot hide a value.
Each value is matched by regex, validated, and encoded as a short array of symbols, each with its
own radix. A Feistel network permutes the symbols, and the result is formatted with the original
punctuation and recomputed check digits. A pseudonym is therefore a valid value of the same type,
equal values get equal pseudonyms across documents, and the mapping is reversible with the key.
The operator is a single column expression, with no lookup table, shuffle or Python UDF.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import with_struct_fields

FEISTEL_ROUNDS = 10

# Dates are permuted within the years 1900 to 2099, which span 17 * 4,297 days.
MIN_DATE = "1900-01-01"
DAY_RANGES = (17, 4_297)

# Cycle-walking limit: a date with single-digit fields is permuted until the result fits those
# widths. At least a fifth of all dates fit at each step.
MAX_DATE_STEPS = 160

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Calling codes by national number length. For other codes the length varies, so a phone number
# ends at the first space after its tenth digit.
CALLING_CODES = {
    8: "45 47 65",
    9: "27 31 33 34 41 48 61 351 380 420 421",
    10: "7 30 44 52 90 91",
}

# Rewritten text is buffered and flushed after this many values, to avoid copying the whole output
# once per value in texts with many matches.
VALUES_PER_CHUNK = 256

_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_EMAIL_LOCAL_CHAR = r"[\wÀ-ɏ.%+-]"

# A number must not be adjacent to a word character or a decimal point; a time may follow a date.
_NUMBER_LOOKBEHIND = r"(?<!\w)(?<!\d\.)"
_NUMBER_LOOKAHEAD = r"(?!(?!T\d)\w|\.\d)"

# Takes an array of symbols, their radices and a tweak, and returns the permuted array.
Permutation = Callable[[Column, Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """A PII type: its regex (``shape``) and a ``rewrite`` function that returns null if invalid."""

    shape: str
    rewrite: Callable[[Column, Permutation], Column]


def pseudonymize(documents: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Pseudonymise the PII in each full ``text`` and add the replacement count, ``n_pseudonyms``.

    Covers e-mail addresses (the local part), payment cards, IBANs, US social security numbers,
    phone numbers, IPv4 addresses, dates, and labelled tokens or keys. Values that fail validation
    are left unchanged, and text length is preserved. If valid values overlap, the first is used.
    Null or empty texts are returned unchanged with a count of 0. Rows are processed independently,
    and an existing ``n_pseudonyms`` column is overwritten.

    With ``reverse``, the same key restores the original values. The exceptions are day-first dates
    with slashes, whose pseudonyms may parse as month-first, and a card number whose pseudonym
    happens to form another valid card number with the number before it.
    """
    if not key:
        raise ValueError("The key must not be empty")

    def permute(symbols: Column, radices: Column, tweak: Column) -> Column:
        return feistel_permute(
            symbols, radices, F.concat_ws("|", F.lit(key), tweak), reverse
        )

    def make_pseudonym(value: Column) -> Column:
        formats = _EMAIL_FORMAT, _SECRET_FORMAT, *_NUMERIC_FORMATS
        format_checks = [(value.rlike(f"^(?:{fmt.shape})$"), fmt) for fmt in formats]
        return F.coalesce(
            *[
                F.when(is_match, fmt.rewrite(value, permute))
                for is_match, fmt in format_checks
            ]
        )

    def rewrite_text(pseudonyms: Column) -> Column:
        unchanged = F.struct("text", F.lit(0).alias("n_pseudonyms"))
        has_pii = F.exists(pseudonyms, lambda pseudonym: pseudonym.isNotNull())
        return F.when(has_pii, _apply_pseudonyms(F.col("text"), pseudonyms)).otherwise(
            unchanged
        )

    # Prefilter on a digit or an @, which is much cheaper than running the full PII regex.
    candidates = F.regexp_extract_all("text", F.lit(f"(?=({_PII_PATTERN}))"), 1)
    matches = F.when(F.col("text").rlike(r"[\d@]"), candidates)
    return with_struct_fields(
        documents, _let(F.transform(matches, make_pseudonym), rewrite_text)
    )


def feistel_permute(
    symbols: Column, radices: Column, key: Column, reverse: bool = False
) -> Column:
    """Apply a keyed permutation to an integer array whose i-th symbol is less than ``radices[i]``.

    The symbols at even and odd indices form the two Feistel halves. Each round shifts one half by
    offsets derived from the SHA-256 of the key, the round number and the other half.
    """
    rounds, sign = (
        (range(FEISTEL_ROUNDS)[::-1], -1) if reverse else (range(FEISTEL_ROUNDS), 1)
    )

    def apply_round(state: Column, round_number: Column, moduli: Column) -> Column:
        def shift_half(digest: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                offset = F.shiftrightunsigned(F.xxhash64(digest, index), 2)
                shifted = F.pmod(symbol + sign * offset, moduli[index]).cast("int")
                return F.when((index + round_number) % 2 == 0, shifted).otherwise(
                    symbol
                )

            return F.transform(state, shift_symbol)

        fixed_half = F.filter(state, lambda _, index: (index + round_number) % 2 == 1)
        message = F.concat_ws(
            "|", key, round_number.cast("string"), fixed_half.cast("array<string>")
        )
        return _let(F.sha2(message, 256), shift_half)

    def apply_rounds(moduli: Column) -> Column:
        round_numbers = F.lit(list(rounds))
        initial = symbols.cast("array<int>")
        return F.aggregate(
            round_numbers,
            initial,
            lambda state, round_number: apply_round(state, round_number, moduli),
        )

    return _let(radices, apply_rounds)


def _apply_pseudonyms(text: Column, pseudonyms: Column) -> Column:
    """Substitute the non-null pseudonyms into ``text``, skipping any that overlap a prior one."""

    def make_state(*values: Column) -> Column:
        names = "done", "recent", "covered", "count"
        return F.struct(*[value.alias(name) for value, name in zip(values, names)])

    def append_segment(acc: Column, index: Column, segment: Column) -> Column:
        replacement = F.when(acc["covered"] == 0, pseudonyms[index - 1])
        skip_length = F.coalesce(F.length(replacement), acc["covered"])
        should_flush = index % VALUES_PER_CHUNK == 0
        return make_state(
            F.when(should_flush, F.concat(acc["done"], acc["recent"])).otherwise(
                acc["done"]
            ),
            F.concat_ws(
                "",
                F.when(~should_flush, acc["recent"]),
                replacement,
                F.substr(segment, skip_length + 1),
            ),
            F.greatest(skip_length - F.length(segment), F.lit(0)),
            acc["count"] + replacement.isNotNull().cast("int"),
        )

    def finalize(acc: Column) -> Column:
        full_text = F.substr(F.concat(acc["done"], acc["recent"]), F.lit(2))
        return F.struct(full_text.alias("text"), acc["count"].alias("n_pseudonyms"))

    def merge_segments(segments: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(pseudonyms))
        initial = make_state(F.lit(""), segments[0], F.lit(0), F.lit(0))
        return F.aggregate(
            indices,
            initial,
            lambda acc, i: append_segment(acc, i, segments[i]),
            finalize,
        )

    # Every segment but the first starts with a candidate. The leading space stops split from
    # dropping the first segment when it would be empty.
    return _let(
        F.split(F.concat(F.lit(" "), text), f"(?={_PII_PATTERN})"), merge_segments
    )


def _rewrite_email(value: Column, permute: Permutation) -> Column:
    """Permute the local part, preserving character class and case. The domain is unchanged."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    alphabets = _DIGITS, _LETTERS, _LETTERS.upper()
    return F.concat_ws(
        "@", _permute_text(local_part, alphabets, permute, F.lower(domain)), domain
    )


def _rewrite_secret(value: Column, permute: Permutation) -> Column:
    """Permute a secret that mixes letters and digits, keeping its label. Hex values stay hex."""
    secret = F.regexp_extract(value, r"[\w-]+$", 0)
    letter_ranges = _LETTERS[:6], _LETTERS[6:]
    alphabets = _DIGITS, *letter_ranges, *map(str.upper, letter_ranges)
    permuted = _permute_text(secret, alphabets, permute, F.lit("secret"))
    is_mixed = secret.rlike(r"\d") & secret.rlike("[A-Za-z]")
    return F.when(
        is_mixed, F.concat(F.left(value, F.length(value) - F.length(secret)), permuted)
    )


def _rewrite_card(value: Column, permute: Permutation) -> Column:
    """Permute a card number, keeping the two-digit network prefix and updating the Luhn digit."""

    def luhn_digit(payload: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            return F.when((index % 2 == 0) & (digit < 9), digit * 2 % 9).otherwise(
                digit
            )

        terms = F.transform(F.reverse(payload), luhn_term)
        return F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), F.lit(10))

    digits = _extract_digits(value)
    payload = F.slice(digits, 1, F.size(digits) - 1)
    new_digits = _let(
        _permute_digits(payload, 2, permute, F.lit("card")),
        lambda permuted: F.array_append(permuted, luhn_digit(permuted)),
    )
    return F.when(
        luhn_digit(payload) == F.element_at(digits, -1),
        _replace_digits(value, new_digits),
    )


def _rewrite_iban(value: Column, permute: Permutation) -> Column:
    """Permute an IBAN, keeping the country and all letters and updating the ISO 7064 checksum."""

    def mod97(iban: Column) -> Column:
        def accumulate(acc: Column, character: Column) -> Column:
            number = F.conv(character, 36, 10).cast("int")
            return (acc * F.when(number < 10, 10).otherwise(100) + number) % 97

        rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
        return F.aggregate(_extract_matches(rotated, r"\w"), F.lit(0), accumulate)

    def with_check_digits(iban: Column) -> Column:
        return F.overlay(iban, F.format_string("%02d", 98 - mod97(iban)), 3)

    zeroed_iban = F.overlay(value, F.lit("00"), 3)
    digits = _permute_digits(
        _extract_digits(zeroed_iban), 2, permute, F.substring(value, 1, 2)
    )
    return F.when(
        mod97(value) == 1, _let(_replace_digits(value, digits), with_check_digits)
    )


def _rewrite_ssn(value: Column, permute: Permutation) -> Column:
    """Permute among valid SSNs: area 1 to 899 except 666, with non-zero group and serial."""
    area, group, serial = (_extract_numbers(value)[index] for index in range(3))

    def format_ssn(fields: Column) -> Column:
        new_area = fields[0] + F.when(fields[0] < 665, 1).otherwise(2)
        return F.format_string("%03d-%02d-%04d", new_area, fields[1] + 1, fields[2] + 1)

    symbols = F.array(area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    permuted = permute(symbols, F.lit([898, 99, 9_999]), F.lit("ssn"))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, _let(permuted, format_ssn))


def _rewrite_nanp_phone(value: Column, permute: Permutation) -> Column:
    """Permute the last ten digits. The area code and exchange still start with 2 to 9."""
    min_digits = [2, 0, 0, 2, 0, 0, 0, 0, 0, 0]
    digits = _extract_digits(value)
    symbols = F.zip_with(
        F.slice(digits, -10, 10), F.lit(min_digits), lambda digit, low: digit - low
    )
    permuted = permute(symbols, F.lit([10 - low for low in min_digits]), F.lit("phone"))
    new_digits = F.zip_with(
        permuted, F.lit(min_digits), lambda symbol, low: symbol + low
    )
    return _replace_digits(
        value, F.concat(F.slice(digits, 1, F.size(digits) - 10), new_digits)
    )


def _rewrite_international_phone(value: Column, permute: Permutation) -> Column:
    """Permute all but the first three digits, which contain the country code."""
    return _replace_digits(
        value, _permute_digits(_extract_digits(value), 3, permute, F.lit("phone"))
    )


def _rewrite_ip_address(value: Column, permute: Permutation) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def select_by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            F.when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    octets = _extract_numbers(value)
    symbols = F.transform(
        octets, lambda octet: octet - select_by_width(octet, 0, 10, 100)
    )
    radices = F.transform(octets, lambda octet: select_by_width(octet, 10, 90, 156))
    permuted = permute(symbols, radices, F.lit("ip"))
    new_octets = F.zip_with(
        octets,
        permuted,
        lambda octet, symbol: symbol + select_by_width(octet, 0, 10, 100),
    )
    return F.when(
        F.array_max(octets) < 256, F.array_join(new_octets.cast("array<string>"), ".")
    )


def _make_date_rewriter(field_order: str) -> Callable[[Column, Permutation], Column]:
    """Return a rewrite function for dates with the given ``field_order``, such as ``dmy``."""

    def rewrite(value: Column, permute: Permutation) -> Column:
        date_string = F.format_string(
            "%d-%d-%d",
            *[_extract_numbers(value)[field_order.index(unit)] for unit in "ymd"],
        )
        min_date, (n_blocks, block_size) = F.lit(MIN_DATE).cast("date"), DAY_RANGES
        day_offset = F.datediff(date_string.try_cast("date"), min_date)

        def permute_date(symbols: Column) -> Column:
            return permute(symbols, F.lit(list(DAY_RANGES)), F.lit("date"))

        def match_padding(original: Column, field: Column) -> Column:
            return F.when(
                F.length(original) == 1, F.ltrim(field, F.lit("0"))
            ).otherwise(field)

        def format_date(symbols: Column) -> Column:
            fields = F.split(
                F.date_add(min_date, symbols[0] * block_size + symbols[1]).cast(
                    "string"
                ),
                "-",
            )
            ordered_fields = F.array(
                *[fields["ymd".index(unit)] for unit in field_order]
            )
            formatted_fields = F.zip_with(
                _extract_matches(value, r"\d+"), ordered_fields, match_padding
            )
            return _replace_matches(value, r"\d+", formatted_fields)

        def cycle_walk(symbols: Column, _: Column) -> Column:
            return F.when(
                F.length(format_date(symbols)) > F.length(value), permute_date(symbols)
            ).otherwise(symbols)

        extra_steps = F.array_repeat(
            F.lit(0), value.rlike(r"\b\d\b").cast("int") * MAX_DATE_STEPS
        )
        initial = permute_date(
            F.array(F.floor(day_offset / block_size), day_offset % block_size)
        )
        new_date = F.aggregate(extra_steps, initial, cycle_walk, format_date)
        return F.when(day_offset.between(0, n_blocks * block_size - 1), new_date)

    return rewrite


def _permute_digits(
    digits: Column, prefix_length: int, permute: Permutation, tweak: Column
) -> Column:
    prefix = F.slice(digits, 1, prefix_length)
    suffix = F.slice(digits, prefix_length + 1, F.size(digits))
    tweak = F.concat_ws("", tweak, prefix.cast("array<string>"))
    return F.concat(
        prefix, permute(suffix, F.array_repeat(F.lit(10), F.size(suffix)), tweak)
    )


def _permute_text(
    text: Column, alphabets: Sequence[str], permute: Permutation, tweak: Column
) -> Column:
    """Permute each character within its alphabet (a contiguous range); leave others unchanged."""

    def get_alphabet(character: Column) -> Column:
        matches = [
            F.when(character.between(alphabet[0], alphabet[-1]), alphabet)
            for alphabet in alphabets
        ]
        return F.coalesce(*matches, character)

    def decode_symbol(original: Column, symbol: Column) -> Column:
        return F.substring(get_alphabet(original), symbol + 1, 1)

    characters = _extract_matches(text, ".")
    symbols = F.transform(
        characters, lambda char: F.position(char, get_alphabet(char)) - 1
    )
    radices = F.transform(characters, lambda char: F.length(get_alphabet(char)))
    return F.array_join(
        F.zip_with(characters, permute(symbols, radices, tweak), decode_symbol), ""
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, r"\d").cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return _extract_matches(value, r"\d+").cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return _replace_matches(value, r"\d", digits.cast("array<string>"))


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the i-th match of ``pattern`` in ``text`` with the i-th replacement."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


_PHONE_DIGIT_PATTERN = r"(?:[ ().-]{0,2}\d)"
_IBAN_PATTERNS = [
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
]
_PHONE_PATTERNS = [
    *[
        rf"\+(?:{codes.replace(' ', '|')})(?: ?\(0\))?{_PHONE_DIGIT_PATTERN}{{{digits}}}"
        for digits, codes in CALLING_CODES.items()
    ],
    rf"\+[1-9](?:{_PHONE_DIGIT_PATTERN}{{9,14}}?(?!-\d)|{_PHONE_DIGIT_PATTERN}{{7,8}})",
]

_EMAIL_FORMAT = PiiFormat(
    rf"{_EMAIL_LOCAL_CHAR}{{1,64}}+@(?:[\p{{L}}\d-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
    _rewrite_email,
)
_SECRET_FORMAT = PiiFormat(
    r"""(?i:token|secret|key|password)["']? ?[=:] ?["']?[\w-]{16,}+""", _rewrite_secret
)
_NUMERIC_FORMATS = (
    PiiFormat("|".join(_IBAN_PATTERNS), _rewrite_iban),
    PiiFormat(
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
        r"|\+1[ -]?[2-9]\d\d[2-9]\d{6}",
        _rewrite_nanp_phone,
    ),
    PiiFormat("|".join(_PHONE_PATTERNS), _rewrite_international_phone),
    PiiFormat(
        r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _rewrite_card,
    ),
    PiiFormat(r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    PiiFormat(r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}", _rewrite_ip_address),
    PiiFormat(r"\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?", _make_date_rewriter("ymd")),
    PiiFormat(r"\d\d?/\d\d?/\d{4}", _make_date_rewriter("mdy")),
    PiiFormat(r"\d\d\.\d\d\.\d{4}|\d\d?/\d\d?/\d{4}", _make_date_rewriter("dmy")),
)
_PII_PATTERN = (
    rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_FORMAT.shape}|{_SECRET_FORMAT.shape}|(?=[\d+(]|[A-Z]{{2}}\d)"
    f"{_NUMBER_LOOKBEHIND}(?:{'|'.join(fmt.shape for fmt in _NUMERIC_FORMATS)}){_NUMBER_LOOKAHEAD}"
)
