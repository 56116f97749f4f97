"""Handing small, already aggregated results to a local client."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame


class ResultTooLarge(RuntimeError):
    """A result has more rows than the caller allows on the client."""


def to_local(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """Fetch a result as a pandas table, failing instead of truncating past ``max_rows``.

    At most ``max_rows + 1`` rows are fetched (through Arrow), so an unexpectedly large
    result costs a bounded transfer before the error.  Row order is kept.
    """
    head = df.limit(max_rows + 1).toPandas()
    if len(head) > max_rows:
        raise ResultTooLarge(f"result has more than {max_rows} rows")
    return head


def preview(df: DataFrame, order_by, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a repeatable order: a top-n sort, not a full sort."""
    cols = order_by if isinstance(order_by, (list, tuple)) else [order_by]
    return df.orderBy(*cols).limit(n)
