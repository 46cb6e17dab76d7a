"""Tokenising delimited text the way the extract producers expect.

The extracts follow the rules of Java's ``String.split`` with a one-character
delimiter: every delimiter splits (quotes give no protection), leading and
inner empty tokens are kept, trailing empty tokens are dropped, an empty text
is one empty token and a text made only of delimiters has no tokens.
Spark's ``split`` keeps trailing empties, so they are trimmed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_final_cr(value: Column) -> Column:
    """Remove one carriage return that ends the text (a CRLF line terminator)."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def split_tokens(value: Column, delimiter: str) -> Column:
    """Split ``value`` at every one-character ``delimiter``, dropping trailing empty tokens.

    Trailing delimiters are trimmed with ``rtrim`` (no regular expression);
    a non-empty text that trims to '' held only delimiters and has no tokens.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    trimmed = F.rtrim(value, F.lit(delimiter))
    only_delimiters = (trimmed == "") & (value != "")
    return (F.when(only_delimiters, F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, re.escape(delimiter), -1)))


def strip_quotes(token_col: Column) -> Column:
    """Delete every double-quote character; NULL and '' pass through."""
    return F.translate(token_col, '"', "")


def token(tokens: Column, index: int) -> Column:
    """Token ``index`` (from 0), or NULL when the line is too short."""
    return F.get(tokens, index)


def token_count(value: Column, delimiter: str) -> Column:
    """Number of tokens ``split_tokens`` gives, counted without building the array."""
    trimmed = F.rtrim(value, F.lit(delimiter))
    delimiters = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(delimiter), F.lit("")))
    return F.when((trimmed == "") & (value != ""), F.lit(0)).otherwise(delimiters + 1)
