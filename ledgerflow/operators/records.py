"""Parsing delivered lines and feed messages into typed records.

All parsing is column expressions, so a whole extract is parsed inside one
generated stage with no shuffle. Tokens are computed once in their own
projection and every field reads from that array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.checks import strict_long, typed_token
from ledgerflow.functions.plan import evaluate_once
from ledgerflow.functions.tokens import drop_final_cr, split_tokens, strip_quotes, token
from ledgerflow.schemas import RECEIPT_FIELDS, VOUCHER_FIELDS, string_layout

LINE_KEYS = ["file_name", "line_no"]


def line_tokens(value: Column) -> Column:
    """Tokens of one extract line: final CR dropped, split at every comma."""
    return split_tokens(drop_final_cr(value), ",")


def split_fields(lines: DataFrame) -> DataFrame:
    """One row per extract line with its comma-separated tokens, quotes ignored."""
    return lines.select("file_name", "line_no", line_tokens(F.col("value")).alias("tokens"))


def quoted_tokens(value: Column) -> Column:
    """Tokens of a line read as quoted text: a comma splits only after an even number of double quotes.

    Empty tokens at the end count. Quotes are removed. In the pieces between them, every
    second one lies inside quotes; a quote stands in for its commas while the line is split.
    """
    pieces = F.transform(F.split(drop_final_cr(value), '"', -1),
                         lambda piece, i: F.when(i % 2 == 1, F.translate(piece, ",", '"')).otherwise(piece))
    return F.transform(F.split(F.array_join(pieces, ""), ",", -1), lambda token: F.translate(token, '"', ","))


def tokenize_lines(lines: DataFrame, tokens: Callable[[Column], Column] = line_tokens) -> DataFrame:
    """All line columns plus ``tokens`` and ``n_tokens``; ``tokens`` is the way to split a line."""
    with_tokens = lines.withColumn("tokens", tokens(F.col("value")))
    return with_tokens.withColumn("n_tokens", F.size("tokens"))


def layout_columns(layout: Sequence[tuple[str, str]], tokens: str = "tokens") -> list[Column]:
    """Bind token i to field i of ``layout``: quotes removed, strict conversion per type."""
    cols = []
    for i, (name, type_name) in enumerate(layout):
        text = strip_quotes(token(F.col(tokens), i))
        cols.append(typed_token(text, type_name).alias(name))
    return cols


def layout_failure(layout: Sequence[tuple[str, str]], tokens: str = "tokens",
                   n_tokens: str = "n_tokens") -> Column:
    """Reason a tokenised line does not fit ``layout``, NULL when it fits.

    'too_few_fields' when there are fewer tokens than fields, otherwise
    'bad_' plus the name of the first typed field whose token fails.
    """
    checks = [F.when(F.col(n_tokens) < len(layout), F.lit("too_few_fields"))]
    for i, (name, type_name) in enumerate(layout):
        if type_name == "string":
            continue
        text = strip_quotes(token(F.col(tokens), i))
        checks.append(F.when(typed_token(text, type_name).isNull(), F.lit(f"bad_{name}")))
    return F.coalesce(*checks) if len(checks) > 1 else checks[0]


def classify_layout(lines: DataFrame, layout: Sequence[tuple[str, str]], keep: Sequence[str] | None = None,
                    columns: Iterable[str] | None = None) -> DataFrame:
    """Every line with its typed fields (NULL when unparsable) and a ``reason`` column.

    Every field is checked; ``keep`` names the line columns and ``columns`` the
    fields to carry along (all of them by default).
    """
    tok = tokenize_lines(lines)
    fields = [c for c, (name, _) in zip(layout_columns(layout), layout) if columns is None or name in columns]
    return evaluate_once(tok.select(*(lines.columns if keep is None else keep), "n_tokens",
                                    layout_failure(layout).alias("reason"), *fields))


def parse_layout(lines: DataFrame, layout: Sequence[tuple[str, str]],
                 keep: Sequence[str] = ("file_name", "line_no"), columns: Iterable[str] | None = None) -> DataFrame:
    """Lines that fit ``layout`` as typed rows: the ``keep`` columns, then all fields or those in ``columns``."""
    classified = classify_layout(lines, layout, keep, columns)
    names = [n for n, _ in layout if columns is None or n in columns]
    return classified.where(F.col("reason").isNull()).select(*keep, *names)


def parse_receipts(lines: DataFrame) -> DataFrame:
    """Receipt lines with at least 15 tokens bound to the 15 string receipt columns."""
    return parse_layout(lines, string_layout(RECEIPT_FIELDS))


def parse_vouchers(lines: DataFrame) -> DataFrame:
    """Voucher lines that fit the 42-field typed layout, token i to field i."""
    return parse_layout(lines, VOUCHER_FIELDS)


def strip_symbols(df: DataFrame, columns: Iterable[str], pattern: str) -> DataFrame:
    """Delete every match of regex ``pattern`` from the chosen string columns in one pass."""
    return df.withColumns({c: F.regexp_replace(F.col(c), pattern, "") for c in columns})


# Student messages -----------------------------------------------------------

def message_value(messages: DataFrame) -> DataFrame:
    """Message value decoded as UTF-8 text, key dropped; topic/partition/offset kept."""
    return messages.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def select_topics(messages: DataFrame, topics: str) -> DataFrame:
    """Messages whose topic is one of a comma-separated list (names matched exactly)."""
    return messages.where(F.col("topic").isin(topics.split(",")))


def message_tokens(text: Column) -> Column:
    """Tokens of a student message: split at every single space, trailing empties dropped."""
    return split_tokens(text, " ")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its text, tokens, typed student fields and a ``reason``.

    reason is NULL for a good message, else the first of 'null_value',
    'too_few_tokens', 'bad_id', 'bad_age' that applies.
    """
    text = messages.withColumn("text", F.col("value").cast("string"))
    tok = text.withColumn("tokens", message_tokens(F.col("text")))
    typed = tok.select(
        "*",
        strict_long(token(F.col("tokens"), 0)).alias("id"),
        token(F.col("tokens"), 1).alias("name"),
        token(F.col("tokens"), 2).alias("gender"),
        strict_long(token(F.col("tokens"), 3)).alias("age"),
    )
    reason = (F.when(F.col("text").isNull(), "null_value")
              .when(F.size("tokens") < 4, "too_few_tokens")
              .when(F.col("id").isNull(), "bad_id")
              .when(F.col("age").isNull(), "bad_age"))
    return evaluate_once(typed.withColumn("reason", reason))


def parse_students(messages: DataFrame, keep: Iterable[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Good messages as typed student rows (id, name, gender, age)."""
    c = classify_messages(messages)
    return c.where(F.col("reason").isNull()).select(*keep, "id", "name", "gender", "age")


def echo_lines(messages: DataFrame) -> DataFrame:
    """'(t0,t1,t2,t3)' for every message with at least four tokens, before any cast."""
    tok = messages.select(message_tokens(F.col("value").cast("string")).alias("t"))
    return tok.where(F.size("t") >= 4).select(
        F.format_string("(%s,%s,%s,%s)", *(F.get(F.col("t"), i) for i in range(4))).alias("line"))


def cast_columns(df: DataFrame, targets: dict[str, str], strict: bool = False,
                 ok_column: str = "ok") -> DataFrame:
    """Conform string columns to types, NULL plus ``ok`` = false where a value fails.

    With ``strict`` the job fails at the first bad value, naming it.
    """
    out = df
    for name, type_name in targets.items():
        converted = typed_token(F.col(name), type_name)
        bad = converted.isNull()
        if strict:
            converted = F.when(bad, F.raise_error(F.concat(
                F.lit(f"cannot convert {name} to {type_name}: "), F.coalesce(F.col(name), F.lit("NULL"))))
            ).otherwise(converted)
        out = out.withColumn(f"__ok_{name}", ~bad).withColumn(name, converted)
    ok = F.lit(True)
    for name in targets:
        ok = ok & F.col(f"__ok_{name}")
    return out.withColumn(ok_column, ok).drop(*[f"__ok_{n}" for n in targets])
