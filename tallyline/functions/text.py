"""Tokenize text into words and terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = "[A-Za-z]+"


def split_words(line: Column, keep_trailing: bool = True) -> Column:
    """Split a line on single spaces, preserving case, punctuation, tabs and empty tokens.

    If ``keep_trailing`` is false, trailing empty tokens are dropped, matching Java's
    ``String.split``: a line of spaces yields no tokens, but an empty line yields one empty token.
    """
    if keep_trailing:
        return F.split(line, " ", -1)
    trimmed = F.rtrim(line)
    is_all_spaces = (trimmed == "") & (line != "")
    empty_array = F.array().cast("array<string>")
    return F.when(is_all_spaces, empty_array).otherwise(F.split(trimmed, " ", -1))


def extract_words(text: Column) -> Column:
    """Extract maximal sequences of ASCII letters, preserving case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def letter_terms(text: Column) -> Column:
    """Tokenize text into lowercase terms of ASCII letters.

    Tokenization happens first because some non-ASCII letters lowercase to ASCII.
    """
    return F.transform(extract_words(text), lambda word: F.lower(word))


def format_tuple(*columns: str) -> Column:
    """Format columns as ``(a,b)``, without quoting or spaces."""
    fields = [
        F.coalesce(F.col(column).cast("string"), F.lit("null")) for column in columns
    ]
    return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))
