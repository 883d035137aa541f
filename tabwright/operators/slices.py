"""Several positional slices of a numbered table, answered in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.columns import col


@dataclass(frozen=True)
class Slice:
    """Rows and columns of a table, by position.

    Rows run from ``start`` to ``stop`` (excluded; None: to the end) in steps of
    ``step``, and only those labelled ``from_label`` or higher count if it is given.
    ``columns`` cuts the list of value columns.
    """

    name: str
    start: int = 0
    stop: int | None = None
    step: int = 1
    from_label: object = None
    columns: slice = slice(None)

    def holds(self, position: Column, label: Column) -> Column:
        """Whether a row is in the slice."""
        inside = (position >= self.start) & ((position - self.start) % self.step == 0)
        if self.stop is not None:
            inside &= position < self.stop
        return inside if self.from_label is None else inside & (label >= F.lit(self.from_label))


def take_slices(numbered: DataFrame, slices: Sequence[Slice], values: Sequence[str], position: str, label: str) -> DataFrame:
    """One row per slice and cell in it: (slice, position, column_name, label, value).

    Each row of ``numbered`` is read once and gives the cells of all slices that it is
    in.  Value columns must share a type.  Positions outside the table give no row.
    """
    cells = F.flatten(F.array(*(
        F.when(s.holds(col(position), col(label)), F.array(*(
            F.struct(F.lit(s.name).alias("slice"), F.lit(v).alias("column_name"), col(v).alias("value"))
            for v in values[s.columns]))).otherwise(F.array())
        for s in slices)))
    return numbered.select(position, label, F.explode(cells).alias("c")).select(
        "c.slice", position, "c.column_name", label, "c.value")
