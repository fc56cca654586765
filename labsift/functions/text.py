"""Column expressions that read free-text lab results.

Every function takes and returns `Column`s, so it runs inside Spark's generated code and
composes with any projection. A null input gives null outputs throughout.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from labsift.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_backslash(r: Column) -> Column:
    # Every delimiter starts with a backslash; text without one needs no regex split.
    return r.contains("\\")


def result_value(result: Column | str) -> Column:
    """The value line: the text before the first delimiter, or all of it."""
    r = _col(result)
    return F.when(~_has_backslash(r), r).otherwise(F.split(r, P.DELIMITER, 2).getItem(0))


def result_group(result: Column | str) -> Column:
    """`resultWithComment` when any non-empty line follows the value, else `resultOnly`.

    Only the first split is needed: the rest carries a comment unless it is made of
    delimiters alone, which removing every delimiter reveals.
    """
    r = _col(result)
    tail = F.get(F.split(r, P.DELIMITER, 2), 1)
    no_comment = tail.isNull() | (F.regexp_replace(tail, P.DELIMITER, "") == F.lit(""))
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(~_has_backslash(r) | no_comment, F.lit(P.RESULT_ONLY))
        .otherwise(F.lit(P.RESULT_WITH_COMMENT))
    )


def result_comment(result: Column | str) -> Column:
    """Lines after the value, up to the last non-empty one, joined with `\\.br\\`.

    Null when no non-empty line follows the value. Empty lines between comment lines are
    kept, and any delimiter spelling (`\\xbr\\`) is rewritten as `\\.br\\`.
    """
    r = _col(result)
    pieces = F.split(r, P.DELIMITER, -1)
    from_end = F.array_position(F.reverse(F.transform(pieces, lambda x: x != F.lit(""))), True)
    last = F.when(from_end > 0, F.size(pieces) - from_end + 1).otherwise(F.lit(0))
    return F.when(
        _has_backslash(r) & (last > 1),
        F.array_join(F.slice(pieces, F.lit(2), (last - 1).cast("int")), P.JOIN_TEXT),
    )


def is_numeric(value: Column | str) -> Column:
    """The JVM would parse the text as a long or a double (padding allowed, not trimmed)."""
    return _col(value).rlike(P.NUMERIC)


@cache
def _digits() -> tuple[str, str]:
    """The decimal digits of all other scripts, and the ASCII digit of each."""
    other = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(other), "".join(str(unicodedata.decimal(c)) for c in other)


def number(value: Column | str) -> Column:
    """The double nearest to what a numeric text writes; null for other texts, NaN, infinity
    and numbers beyond the range of a double."""
    v = _col(value)
    plain = F.when(v.rlike(r"[^\x00-\x7F]"), F.translate(v, *_digits())).otherwise(v)
    # Adding zero makes a negative zero a plain one.
    parsed = F.when(is_numeric(v), plain.try_cast("double")) + F.lit(0.0)
    return F.when(~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def is_digits(value: Column | str) -> Column:
    """Every character is a decimal digit of any script; true for the empty string."""
    return _col(value).rlike(P.DIGITS)


def has_positive(text: Column | str) -> Column:
    return _col(text).rlike(P.POSITIVE)


def has_negative(text: Column | str) -> Column:
    return _col(text).rlike(P.NEGATIVE)


def has_range(value: Column | str) -> Column:
    v = _col(value)
    return v.contains("<") | v.contains(">") | v.contains("=")


def has_unit(value: Column | str) -> Column:
    return _col(value).rlike(P.UNIT)


def value_class(value: Column | str) -> Column:
    """The first class that holds for the value: numeric, posneg, range, unit, else other."""
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(is_numeric(v), F.lit("numeric"))
        .when(has_positive(v) | has_negative(v), F.lit("posneg"))
        .when(has_range(v), F.lit("range"))
        .when(has_unit(v), F.lit("unit"))
        .otherwise(F.lit("other"))
    )


def keyword_flags(text: Column | str) -> dict[str, Column]:
    """Keyword, negation and polarity flags of a whole result, read lower-cased.

    Keywords are substrings ("representative" holds "present"); negation and polarity
    look at word starts.
    """
    low = F.lower(_col(text))
    # Substring tests first: every negation word contains "no" or is "undetect...", and
    # a polarity word contains "pos" or "neg"; only such texts reach the regex.
    maybe_negated = low.contains("no") | low.contains("undetect")
    return {
        "present": low.contains(P.PRESENT),
        "detect": low.contains(P.DETECT),
        "negated": maybe_negated & low.rlike(P.NEGATION),
        "pos": low.contains("pos") & low.rlike(P.POSITIVE),
        "neg": low.contains("neg") & low.rlike(P.NEGATIVE),
    }


def group_label(group: Column | str) -> Column:
    """A group name as used in metric labels: every space removed."""
    return F.replace(_col(group), F.lit(" "), F.lit(""))
