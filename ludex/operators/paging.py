"""Sorting on a chosen column and returning one page of the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PAGE = 20
DIRECTIONS = {"asc": False, "ascending": False, "desc": True, "descending": True}


def is_descending(direction: str) -> bool:
    """Map a direction name to a flag; unknown names are rejected."""
    key = str(direction).strip().lower()
    if key not in DIRECTIONS:
        raise ValueError(f"unknown sort direction {direction!r}")
    return DIRECTIONS[key]


def sort_order(df: DataFrame, column: str, descending: bool,
               allowed: Sequence[str], tiebreak: Sequence[str] = ("id",)) -> list[Column]:
    """Order on one caller-chosen column, ties by ``tiebreak`` ascending and
    then by all remaining columns ascending, so the order is total even when
    rows repeat an id."""
    if column not in allowed:
        raise ValueError(f"unknown sort column {column!r}; choose one of {list(allowed)}")
    first = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_first()
    seen = {column, *tiebreak}
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in seen]
    return [first, *[F.col(c).asc_nulls_first() for c in tiebreak], *rest]


def paginate(df: DataFrame, order: Sequence[Column], page: int = 1,
             rows_per_page: int = ROWS_PER_PAGE) -> DataFrame:
    """Rows (page-1)*size+1 .. page*size of the ordered result.

    ``orderBy + offset + limit`` plans as a distributed top-k
    (TakeOrderedAndProject): each task keeps only its best page*size rows, so
    nothing is globally sorted.  A page past the end is empty.
    """
    if int(page) < 1:
        raise ValueError("page numbers start at 1")
    if int(rows_per_page) < 1:
        raise ValueError("rows_per_page must be positive")
    start = (int(page) - 1) * int(rows_per_page)
    ordered = df.orderBy(*order)
    if start:
        ordered = ordered.offset(start)
    return ordered.limit(int(rows_per_page))


def page_count(matches: Column, rows_per_page: int = ROWS_PER_PAGE) -> Column:
    """Pages needed for a number of matches, at least one."""
    return F.greatest(F.lit(1).cast("bigint"),
                      F.ceil(matches / F.lit(rows_per_page)).cast("bigint"))
