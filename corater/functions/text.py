"""Expressions for parsing and formatting the fields of delimited rating files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING_CHARS = " \t\r"

# Quantifiers are possessive, so matching time stays linear in very long fields.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NON_FINITE_PATTERN = r"(?i)[+-]?(?:nan|inf|infinity)"


def matches(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(PADDING_CHARS))


def to_double(text: Column) -> Column:
    """Parse a decimal literal as a double, returning infinity on overflow and null if invalid."""
    return F.when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def to_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse an unsigned integer of up to ``max_digits`` ASCII digits, returning null if invalid."""
    return F.when(matches(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("bigint"))


def numeric_sort_key(text: Column) -> Column:
    """Build a string key that sorts by the leading number in ``text``, at arbitrary precision.

    The number consists of optional leading spaces, an optional minus sign and digits with at most
    one decimal point. Nulls and strings without a numeric prefix sort as 0.
    """
    pattern = r"\A *+(-?+)0*+([0-9]*+)(?:\.([0-9]*+))?"
    sign, integer_part, fraction = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
    magnitude = F.concat(F.lpad(F.length(integer_part).cast("string"), 10, "0"), digits)
    # Negatives sort in reverse: take the nines' complement and append "~" so longer ones come first.
    negative_key = F.concat(
        F.lit("-"), F.translate(magnitude, "0123456789", "9876543210"), F.lit("~")
    )
    nonzero_key = F.when(sign == "-", negative_key).otherwise(magnitude)
    return F.when(digits != "", nonzero_key).otherwise("0")


def quote_csv_field(text: Column, separator: str = ",") -> Column:
    """Format a string as a CSV field, quoting it only when needed to round-trip."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quoting = (text == "") | text.contains(separator) | text.rlike('["\r\n]')
    return F.when(needs_quoting, quoted).otherwise(text)


def unquote_csv_field(field: Column) -> Column:
    """Return the value of a well-formed CSV field, whether quoted or unquoted."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def concat_delimited(separator: str, *columns: str) -> Column:
    """Concatenate columns into one delimited line without quoting. Nulls become empty fields."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.concat_ws(separator, *fields)
