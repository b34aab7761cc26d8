"""Period grains and their integer numbering.

A period index is the year, ``year*4 + quarter - 1`` or ``year*12 + month - 1``
so the period before is always ``index - 1``, across year ends too.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Grain(Enum):
    """Basis of preparation: the length of one reporting period."""

    MONTH = 1
    QUARTER = 2
    YEAR = 3

    @property
    def part_columns(self) -> list[str]:
        """Calendar columns that name a period of this grain."""
        return {Grain.YEAR: ["year"], Grain.QUARTER: ["year", "quarter"],
                Grain.MONTH: ["year", "month"]}[self]

    @property
    def per_year(self) -> int:
        return {Grain.YEAR: 1, Grain.QUARTER: 4, Grain.MONTH: 12}[self]

    def index(self) -> Column:
        """Period index from the ``year``/``quarter``/``month`` columns."""
        if self is Grain.YEAR:
            return F.col("year").cast("int")
        part = "quarter" if self is Grain.QUARTER else "month"
        return (F.col("year") * self.per_year + F.col(part) - 1).cast("int")

    def parts(self, index: Column | str) -> dict[str, Column]:
        """Calendar columns of this grain recovered from a period index."""
        idx = F.col(index) if isinstance(index, str) else index
        if self is Grain.YEAR:
            return {"year": idx.cast("int")}
        part = "quarter" if self is Grain.QUARTER else "month"
        return {"year": F.floor(idx / self.per_year).cast("int"),
                part: (F.pmod(idx, F.lit(self.per_year)) + 1).cast("int")}
