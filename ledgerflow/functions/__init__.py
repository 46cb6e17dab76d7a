"""Column-expression helpers: tokenising and strict text-to-type conversion."""

from ledgerflow.functions.checks import (
    amount_decimal, month_number, plain_double, strict_int, strict_long, yyyymmdd_date,
)
from ledgerflow.functions.tokens import drop_final_cr, split_tokens, strip_quotes, token

__all__ = [
    "amount_decimal", "drop_final_cr", "month_number", "plain_double", "split_tokens", "strict_int",
    "strict_long", "strip_quotes", "token", "yyyymmdd_date",
]
