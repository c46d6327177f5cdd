"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def count_words(text: str | Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def set_aside(docs: DataFrame, names: Iterable[str]) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns whose names an operator needs itself; ``bring_back`` undoes it."""
    taken = {n.lower() for n in names}
    moved = {c: f"_input_{i}_{c}" for i, c in enumerate(docs.columns) if c.lower() in taken}
    return docs.withColumnsRenamed(moved), moved


def bring_back(df: DataFrame, columns: list[str], moved: dict[str, str]) -> DataFrame:
    """The given input columns under their first names and in their first order."""
    return df.select(*(F.col(f"`{moved.get(c, c)}`").alias(c) for c in columns))


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A 64-bit key of each different row: its id, or a hash of id and text if ids are null or repeat."""
    ids = docs.groupBy(F.col(id_col).cast("bigint").alias("id")).count()
    usable = ids.agg(F.coalesce(F.bool_and(F.col("id").isNotNull() & (F.col("count") == 1)), F.lit(True))).first()[0]
    return F.col(id_col).cast("bigint") if usable else F.xxhash64(id_col, text_col)
