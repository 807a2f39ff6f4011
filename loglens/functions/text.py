"""Column expressions for splitting and cleaning text the way JVM string methods do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character that is not an ASCII letter, digit or underscore (ASCII `\W`).
NON_WORD = "[^A-Za-z0-9_]"

# Characters up to U+0020, which a JVM trim() strips from both ends.
_JVM_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def split_like_jvm(value: str | Column, separator: str) -> Column:
    """Split at every match of `separator`, as java.lang.String.split does.

    Empty tokens between separators are kept, trailing empty tokens are dropped,
    a non-empty value made only of separators gives [] and '' gives [''].
    The separator is a pattern of bounded length.
    """
    text = _col(value)
    # The look-behind keeps the search from starting anew inside a run of separators.
    stripped = F.regexp_replace(text, f"(?<!{separator})(?:{separator})++\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def field(value: str | Column, index: int, separator: str = " ") -> Column:
    """Zero-based field of a split line; NULL past the last field."""
    return F.get(split_like_jvm(value, separator), index)


def words(value: str | Column) -> Column:
    """Tokens of a line split at every non-word character, case kept."""
    return split_like_jvm(value, NON_WORD)


def unicode_words(value: str | Column) -> Column:
    """Tokens split at runs of characters that are not word characters in any script.

    'año' stays one word and no '' tokens are produced; an alternative to the
    ASCII splitting of `words` for text in accented or non-Latin languages.
    """
    return F.filter(F.split(_col(value), r"(?U)\W+", -1), lambda w: w != "")


def index_words(value: str | Column) -> Column:
    """Longest runs of letters, combining marks and numbers of any script, in lower case; '_' parts words."""
    runs = F.regexp_extract_all(_col(value), F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1)
    return F.transform(F.filter(runs, lambda w: w.rlike(r"[\p{L}\p{N}]")), F.lower)


def trim_like_jvm(value: str | Column) -> Column:
    """Strip characters up to U+0020 (spaces, tabs, CR, LF) from both ends."""
    return F.regexp_replace(_col(value), _JVM_TRIM, "")


def contains_text(value: str | Column, text: str) -> Column:
    """Literal, case-sensitive substring test."""
    return _col(value).contains(F.lit(text))


def full_match(value: str | Column, pattern: str) -> Column:
    """True when the whole value matches the regular expression."""
    return _col(value).rlike(f"\\A(?:{pattern})\\z")
