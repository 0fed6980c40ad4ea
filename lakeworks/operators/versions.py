"""Current state and history from versioned rows.

The newest version of each key is found with ``max`` over a struct whose
leading fields are the ordering (for example updated_at, then load_date).
That is an ordinary aggregate: Spark keeps one running maximum per key in
each task before the shuffle, so a key with very many versions never
gathers its rows in one place, unlike a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                  values: Sequence[str], extra_aggs: Sequence = ()) -> DataFrame:
    """One row per key with the values of its greatest row by ``order``.

    NULLs sort lowest in ``order``. ``extra_aggs`` are further aggregate
    columns computed in the same pass.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                          *[F.col(c).alias(c) for c in values])).alias("_best")
    agg = df.groupBy(*keys).agg(best, *extra_aggs)
    extras = [c for c in agg.columns if c not in keys and c != "_best"]
    return agg.select(*keys, *[F.col("_best")[c].alias(c) for c in values], *extras)
