"""Console preview: a table's schema and its first rows, untruncated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None,
            show: bool = True) -> DataFrame:
    """The first ``n`` rows (by ``order_by``, a top-k rather than a sort), printed
    with the schema unless ``show`` is False. At most ``n`` rows reach the driver."""
    head = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if show:
        print(df.schema.simpleString())
        head.show(n, truncate=False)
    return head
