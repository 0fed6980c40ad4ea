"""Array helpers Spark has no built-in for.

``exclusive_prefix_sums`` gives, for an array of lengths, the running total
before each element. Spark's higher-order functions cannot carry a running
value in linear time, so it is a vectorized pandas UDF: only the integer
arrays cross to Python, in Arrow batches, and the texts they measure stay in
the JVM.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

# Executors need not have this package installed: the function travels with
# each task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(ArrayType(LongType()))
def exclusive_prefix_sums(lengths: pd.Series) -> pd.Series:
    def one(values):
        if values is None:
            return None
        a = np.asarray(values, dtype=np.int64)
        out = np.zeros(len(a), dtype=np.int64)
        if len(a) > 1:
            np.cumsum(a[:-1], out=out[1:])
        return out
    return lengths.apply(one)
