"""Intermediate tables and the place of rows in files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in the session's checkpoint folder: computed once, safe when an
    executor is lost, and of known size, so that Spark can join it without moving the other
    side if it is small."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_bytes(spark: SparkSession, path: str, held: bytes) -> None:
    """Create a file wherever Spark can write."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    stream.write(bytearray(held))
    stream.close()


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` begins with it."""
    while any(c.lower().startswith(name.lower()) for c in df.columns):
        name += "_"
    return name


def place(key: str = "doc_id") -> Column:
    """Identifier and content locator of a row that is read from files."""
    return F.struct(F.col(key).alias("id"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def without(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs``, read from files, without the rows at the places in column ``place``."""
    file, row = unused(docs, "_file"), unused(docs, "_row")
    gone = places.select(F.col("place.file").alias(file), F.col("place.row").alias(row))
    return docs.join(gone, (F.col("_metadata.file_path") == F.col(file))
                     & (F.col("_metadata.row_index") == F.col(row)), "left_anti")
