"""Cursor ranges, filters, limits and projections for extracting documents from a collection."""

import warnings
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import TimestampType

from docfolio.functions.dates import parse_timestamp
from docfolio.operators.ordering import sort_order, take_first
from docfolio.operators.projection import Projection, project
from docfolio.operators.versions import KEY, current


@dataclass(frozen=True)
class Cursor:
    """A cursor field and the range to read, from ``start`` (inclusive) to ``end`` (exclusive).

    The cursor is ascending, or descending if ``backward`` is set. Either bound may be None; 0 and the empty string
    are valid bounds. Because the range is half-open, adjacent ranges have no overlaps or gaps.
    """

    field: str
    start: Any = None
    end: Any = None
    backward: bool = False

    def is_instant(self, df: DataFrame) -> bool:
        return df.select(self.field).schema[0].dataType == TimestampType()

    def literal(self, df: DataFrame, value: Any) -> Column:
        """Return a literal cast to the cursor field's type. Timestamps without a time zone are treated as UTC."""
        data_type = df.select(self.field).schema[0].dataType
        if value is not None and data_type == TimestampType():
            value = parse_timestamp(value)
        return lit(value).cast(data_type)

    def bounds(self, df: DataFrame) -> list[Column]:
        """Return the filter predicates for the cursor range. A null cursor value satisfies none of them."""
        cursor_col, conditions = col(self.field), []
        if self.start is not None:
            start = self.literal(df, self.start)
            conditions.append(
                cursor_col <= start if self.backward else cursor_col >= start
            )
        if self.end is not None:
            end = self.literal(df, self.end)
            conditions.append(cursor_col > end if self.backward else cursor_col < end)
        return conditions

    def directions(self, row_order: str = "asc") -> dict[str, bool]:
        """Map each sort field used by ``order`` to whether it is ascending."""
        if row_order not in ("asc", "desc"):
            raise ValueError(f"The row order is 'asc' or 'desc', not {row_order!r}.")
        cursor_order = {self.field: (row_order == "asc") != self.backward}
        return cursor_order if self.field == KEY else cursor_order | {KEY: True}

    def order(self, row_order: str = "asc") -> list[Column]:
        """Return sort expressions for a total order, breaking ties by ascending key.

        ``asc`` follows the cursor's direction and ``desc`` reverses it.
        """
        return sort_order(self.directions(row_order))


@dataclass(frozen=True)
class Selection:
    """A cursor range, filter, limit and projection, applied in that order to the latest version of each document.

    ``where`` is a Column or SQL expression, applied in addition to the cursor range. The sign of ``limit`` is ignored,
    and 0 or None means no limit. A limit takes the first documents in cursor order, or the last if ``row_order`` is
    ``desc``.
    """

    cursor: Cursor | None = None
    where: Column | str | None = None
    limit: int | None = None
    projection: Projection | None = None
    row_order: str = "asc"

    def matching(self, df: DataFrame) -> DataFrame:
        conditions = self.cursor.bounds(df) if self.cursor else []
        if self.where is not None:
            conditions.append(
                expr(self.where) if isinstance(self.where, str) else self.where
            )
        return current(df, reduce(and_, conditions) if conditions else None)

    def limited(self, df: DataFrame) -> DataFrame:
        if not self.limit:
            return df
        if self.cursor is None:
            warnings.warn(
                "A limit without a cursor takes the documents with the lowest keys.",
                stacklevel=3,
            )
        sort_directions = (
            self.cursor.directions(self.row_order) if self.cursor else {KEY: True}
        )
        return take_first(df, sort_directions, abs(self.limit))

    def apply(self, df: DataFrame) -> DataFrame:
        return project(self.limited(self.matching(df)), self.projection)
