"""Deterministic surrogate keys derived from column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*col_names: str) -> Column:
    """Return a 128-bit MD5 hash of the given columns, as 32 hexadecimal digits.

    Equal values produce the same key in every load, so facts can derive their dimension keys
    without a join or a global sequence. Values are length-prefixed and nulls use a sentinel, which
    distinguishes (1, null) from (null, 1) and ("ab", "c") from ("a", "bc").
    """
    cast_exprs = [f"CAST(`{name}` AS string)" for name in col_names]
    parts = [
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in cast_exprs
    ]
    return F.expr(f"md5(concat({', '.join(parts)}))")
