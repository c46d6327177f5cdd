"""Running totals as they stood on each date of a calendar, such as month ends or snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlane.operators.common import attach_one_row


def calendar_of(df: DataFrame, date: str | Column) -> DataFrame:
    """One row: the different dates, ascending, as ``_dates`` (bounded by the calendar)."""
    return df.agg(F.array_sort(F.collect_set(date)).alias("_dates"))


def first_on_or_after(day: str | Column) -> Column:
    """The first date of ``_dates`` that is not before ``day``; null if there is none."""
    day = F.col(day) if isinstance(day, str) else day
    return F.get(F.filter("_dates", lambda d: d >= day), F.lit(0))


def totals_as_of(
    df: DataFrame, key: str, day: str, dates: DataFrame, sums: Sequence[str], restart: str | None = None
) -> DataFrame:
    """``as_of``, ``key`` and the sums of all rows of the key up to each date of ``dates``.

    ``restart`` names a period (``quarter``) at whose start the totals begin
    anew. Rows are first added up per key and date, so a key's rows are neither
    copied to later dates nor gathered in one task. A key has no row for dates
    before its first one. Rows without a day count nowhere.
    """
    rows = attach_one_row(df.where(F.col(day).isNotNull()), dates)
    period = F.trunc(day, restart) if restart else F.lit(None).cast("date")
    steps = (
        rows.select(key, *sums, first_on_or_after(day).alias("_at"), period.alias("_period"))
        .where("_at IS NOT NULL")
        .groupBy(key, "_period", "_at")
        .agg(*(F.sum(c).alias(c) for c in sums))
    )
    of_key = Window.partitionBy(key, "_period").orderBy("_at")
    until = F.lead("_at").over(of_key)
    totals = attach_one_row(steps.withColumns({**{c: F.sum(c).over(of_key) for c in sums}, "_until": until}), dates)

    def holds(d: Column) -> Column:
        stands = (d >= F.col("_at")) & (F.col("_until").isNull() | (d < F.col("_until")))
        return stands & (F.trunc(d, restart) == F.col("_period")) if restart else stands

    return totals.select(F.explode(F.filter("_dates", holds)).alias("as_of"), key, *sums)
