"""Parsing of text cells typed by people: money, head counts, yes/no flags.

Every function returns a Column built from Spark built-ins, so the parsing
stays inside whole-stage code generation.  Regular expressions use the Java
syntax; ``(?U)`` makes ``\\s`` match Unicode white space such as a no-break
space, as Python's ``str.strip`` and ``re`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the cleaner deletes before testing or parsing a number:
# currency signs, percent, thousands comma and any white space.
NUMBER_NOISE = r"(?U)[$₹€£¥%,\s]"

# Tokens accepted as booleans by the type vote, and the subset read as true.
BOOLEAN_TOKENS = ["true", "false", "yes", "no", "1", "0", "t", "f", "y", "n"]
TRUE_TOKENS = ["true", "yes", "1", "t", "y"]

# Vote patterns, applied after deleting NUMBER_NOISE.
INTEGER_VOTE = r"^-?[0-9]+$"
FLOAT_VOTE = r"^-?[0-9]+\.?[0-9]*$"

# What a float conversion accepts: digits with an optional fraction, a bare
# fraction such as .5, and an optional exponent such as 1e3.
FLOAT_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"

# A plain decimal number as a strict cast accepts it (surrounding blanks allowed).
PLAIN_DECIMAL = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"

# Cell texts that the default CSV reader treats as missing, besides the empty field.
NA_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "None", "#N/A", "n/a", "nan", "-NaN", "<NA>"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def delete_number_noise(c) -> Column:
    return F.regexp_replace(_col(c), NUMBER_NOISE, "")


def parse_money(c) -> Column:
    """Money text to double: ``$1,299.00`` is 1299.0 and ``($25.00)`` is -25.0.

    Currency signs, commas, ``%`` and white space are deleted (``45%`` is 45);
    a value wrapped in parentheses is negated, so ``(-5)`` is 5.  Anything that
    is not a plain decimal afterwards (``USD 12.50``, ``N/A``) is null.
    """
    s = delete_number_noise(c)
    wrapped = s.startswith("(") & s.endswith(")") & (F.length(s) >= 2)
    body = F.when(wrapped, _inner(s)).otherwise(s)
    number = F.when(body.rlike(FLOAT_TEXT), body.try_cast("double"))
    return F.when(wrapped, -number).otherwise(number)


def _inner(s: Column) -> Column:
    """The text between the first and the last character."""
    return F.regexp_extract(s, r"(?s)^.(.*).$", 1)


def parse_digits_integer(c) -> Column:
    """Keep only ASCII digits and ``-``, then parse a 64-bit integer.

    ``4,952`` is 4952; ``unknown`` (nothing left) and ``1-2`` are null.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9-]", "")
    return F.when(kept.rlike(INTEGER_VOTE), kept.try_cast("long"))


def integer_parse_failed(c) -> Column:
    """True for a non-null value that ``parse_digits_integer`` cannot parse."""
    return _col(c).isNotNull() & parse_digits_integer(c).isNull()


def to_boolean(c) -> Column:
    """Yes/no text to boolean: the five true tokens are true, any other text false."""
    token = F.lower(strip_ws(c))
    return F.when(_col(c).isNull(), F.lit(None).cast("boolean")).otherwise(token.isin(TRUE_TOKENS))


def is_boolean_token(c) -> Column:
    return F.lower(strip_ws(c)).isin(BOOLEAN_TOKENS)


def is_integer_text(c) -> Column:
    return delete_number_noise(c).rlike(INTEGER_VOTE)


def is_float_text(c) -> Column:
    return delete_number_noise(c).rlike(FLOAT_VOTE)


def strict_double(c) -> Column:
    """Cast text to double and fail the query on any non-null text that is not a number."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(None).cast("double")).when(
        col.rlike(PLAIN_DECIMAL), F.trim(col).cast("double")
    ).otherwise(F.raise_error(F.concat(F.lit("cannot cast to double: "), col)).cast("double"))


def na_to_null(c, tokens=None) -> Column:
    """Null for an empty cell or one of the missing-value tokens."""
    col = _col(c)
    return F.when((col == "") | col.isin(tokens or NA_TOKENS), F.lit(None).cast("string")).otherwise(col)


def four_digit_year(c) -> Column:
    """A year written as exactly four ASCII digits (after trimming blanks), else null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[0-9]{4}$"), s.cast("int"))


def money_sum(c) -> Column:
    """Sum of parsed money, reported as double; null without any amount.

    Adding doubles depends on the order rows arrive in, so totals would vary
    with partitioning; decimal sums do not.  Amounts below 10^12 keep 18
    decimals and those below 10^30 are whole numbers.  Larger ones fit no
    decimal and are added as doubles.
    """
    amount = _col(c)
    usual, large = F.abs(amount) < 1e12, F.abs(amount) < 1e30
    parts = [F.when(usual, amount).cast("decimal(38,18)"), F.when(~usual & large, amount).cast("decimal(38,0)"),
             F.when(~large, amount)]
    total = sum((F.coalesce(F.sum(part).cast("double"), F.lit(0.0)) for part in parts[1:]),
                F.coalesce(F.sum(parts[0]).cast("double"), F.lit(0.0)))
    return F.when(F.count(amount) > 0, total)
