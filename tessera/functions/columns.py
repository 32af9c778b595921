"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Unicode white space and separators.
WHITESPACE_CLASS = r"\s\p{Z}"


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of letters or digits; empty array for null text."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"))


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space (tabs and newlines included)."""
    return F.coalesce(text, F.lit("")).rlike(r"(?U)^[" + WHITESPACE_CLASS + r"]*$")


def latest(order: list[str], keep: list[str]) -> Column:
    """Struct of ``keep`` from the row with the greatest ``order`` tuple.

    Used inside ``groupBy().agg()``: ``max`` over a struct compares fields in
    order, so ties on the first order column fall to the next. Being an
    ordinary aggregate it combines map-side, so a hot key never has to be
    sorted in one task the way a window would.
    """
    names = [f"__o{i}" for i in range(len(order))]
    fields = [F.col(c).alias(n) for c, n in zip(order, names)]
    fields += [F.col(c).alias(c) for c in keep]
    return F.max(F.struct(*fields))


def dedupe_latest(df, key: list[str], order: list[str]):
    """One row per ``key``: the row with the greatest ``order`` tuple, all columns kept."""
    keep = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(latest(order, keep).alias("__w"))
    return picked.select(*key, *[F.col("__w")[c].alias(c) for c in keep]).select(*df.columns)


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(value, places).cast("double")
