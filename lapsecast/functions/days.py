"""Date arithmetic on timezone-naive timestamps, and sets of days stored as bitmaps."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsecast.settings import Period

_BITS_PER_WORD = 63


def full_days_before(timestamp: Column, day: date) -> Column:
    """Count full 24-hour periods from `timestamp` to the start of `day`. Later timestamps give 0; null gives null."""
    timestamp_date = timestamp.cast("date")
    elapsed_days = F.datediff(F.lit(day), timestamp_date) - (
        timestamp > timestamp_date.cast("timestamp_ntz")
    ).cast("int")
    return F.when(elapsed_days < 0, 0).otherwise(elapsed_days)


@dataclass(frozen=True)
class DayBitmap:
    """A set of days within a period, stored in a few long columns with one bit per day.

    Unlike a distinct count, bitmaps merge during partial aggregation. Even the most active account
    therefore shuffles only one small row per task, and one bitmap can be reused for every window.
    """

    period: Period

    @property
    def columns(self) -> list[str]:
        return [
            f"day_mask_{word}" for word in range(-(-self.period.days // _BITS_PER_WORD))
        ]

    def collect(self, date_col: str) -> list[Column]:
        """Return aggregate expressions that build the bitmap from `date_col`. All dates must be within the period."""
        offset = f"datediff({date_col}, DATE'{self.period.first}')"
        return [
            F.expr(
                f"bit_or(IF({offset} DIV {_BITS_PER_WORD} = {word}, shiftleft(1L, {offset} % {_BITS_PER_WORD}), 0L))"
            ).alias(name)
            for word, name in enumerate(self.columns)
        ]

    def union(self) -> list[Column]:
        """Return aggregate expressions that merge existing bitmaps."""
        return [F.bit_or(name).alias(name) for name in self.columns]

    def count(self, window: Period | None = None) -> Column:
        """Count the days in the bitmap, optionally restricted to the sub-period `window`."""
        window = window or self.period
        window_mask = ((1 << window.days) - 1) << (
            window.first - self.period.first
        ).days
        masks = {
            name: (window_mask >> word * _BITS_PER_WORD) % (1 << _BITS_PER_WORD)
            for word, name in enumerate(self.columns)
        }
        return F.expr(
            " + ".join(f"bit_count({name} & {mask}L)" for name, mask in masks.items())
        ).cast("long")

    def dates(self) -> Column:
        """Decode the bitmap into an ascending array of dates."""
        date_arrays_sql = ", ".join(
            f"transform(filter(sequence(0, {_BITS_PER_WORD - 1}), bit -> getbit({name}, bit) = 1),"
            f" bit -> date_add(DATE'{self.period.first}', {word * _BITS_PER_WORD} + bit))"
            for word, name in enumerate(self.columns)
        )
        return F.expr(f"concat({date_arrays_sql})")
