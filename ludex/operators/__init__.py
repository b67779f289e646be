"""Reusable DataFrame operators of the catalog jobs."""
from ludex.operators.dedupe import current_rows, representative_rows
from ludex.operators.labels import LabelList, exploded_ids, resolve_labels
from ludex.operators.paging import (
    ROWS_PER_PAGE,
    is_descending,
    page_count,
    paginate,
    sort_order,
)
from ludex.operators.pivot import pivot_max, pivot_max_columns

__all__ = [
    
    "current_rows", "representative_rows", "LabelList", "exploded_ids",
    "resolve_labels", "ROWS_PER_PAGE", "is_descending", "page_count", "paginate",
    "sort_order", "pivot_max", "pivot_max_columns",
]
