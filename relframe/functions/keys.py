"""Key sets given either as a Python list or as a table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_frame(spark: SparkSession, keys, name: str, dtype: T.DataType = T.LongType()) -> DataFrame:
    """A one-column DataFrame named ``name`` holding the keys.

    ``keys`` is a DataFrame (its first column is used) or an iterable of values;
    repeats and NULLs are kept, the operators decide what they mean.
    """
    if isinstance(keys, DataFrame):
        first = keys.columns[0]
        return keys.select(F.col(first).cast(dtype).alias(name))
    values = list(keys) if isinstance(keys, Iterable) else [keys]
    schema = T.StructType([T.StructField(name, dtype, True)])
    return spark.createDataFrame([(v,) for v in values], schema)
