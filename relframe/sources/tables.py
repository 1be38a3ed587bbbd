"""Reading and writing whole tables.

``scan_table`` reads a stored table with its declared column types and keeps any
further columns.  ``write_table`` writes a result to a new location and refuses a
target that the result is itself read from, since overwriting a path a plan reads
deletes the data before the plan has finished reading it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .schemas import BLOG_SCHEMAS, SCHEMAS, SHOP_SCHEMAS


def table_path(root: str, table: str) -> str:
    """Location of a table stored under a root folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns of ``table`` to their declared types.

    Declared columns come first in declared order; other columns follow unchanged.
    A missing declared column is an error, since every operator relies on it.
    """
    declared = SCHEMAS[table]
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {table} lacks declared columns {missing}")
    cols = []
    for field in declared.fields:
        current = df.schema[field.name].dataType
        c = F.col(field.name)
        cols.append(c if current == field.dataType else c.cast(field.dataType).alias(field.name))
    declared_names = {f.name for f in declared.fields}
    cols += [F.col(name) for name in df.columns if name not in declared_names]
    return df.select(*cols)


_SCHEMAS_SEEN: dict[tuple, object] = {}


def _stored_schema(spark: SparkSession, path: str):
    """The schema of the Parquet data at ``path``, read once per version of the data.

    The key holds the path's length and modification time, so changed data is read
    again; repeated scans of unchanged tables skip reading the file footers.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hadoop_path)
    key = (spark.sparkContext.applicationId, fs.makeQualified(hadoop_path).toString(),
           status.getLen(), status.getModificationTime())
    if key not in _SCHEMAS_SEEN:
        _SCHEMAS_SEEN[key] = spark.read.parquet(path).schema
    return _SCHEMAS_SEEN[key]


def scan_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every row and column of a stored table, declared columns typed as declared."""
    path = table_path(root, table)
    return conform(spark.read.schema(_stored_schema(spark, path)).parquet(path), table)


class _Bundle:
    """A set of related tables, given as DataFrames or read on first use from a folder."""

    TABLES: dict[str, str] = {}

    def __init__(self, *frames: DataFrame, **named: DataFrame):
        for name, frame in zip(self.TABLES, frames):
            setattr(self, name, frame)
        for name, frame in named.items():
            setattr(self, name, frame)

    @classmethod
    def load(cls, spark: SparkSession, root: str):
        bundle = cls.__new__(cls)
        bundle._source = (spark, root)
        return bundle

    def __getattr__(self, name: str) -> DataFrame:
        source = self.__dict__.get("_source")
        if source is None or name not in self.TABLES:
            raise AttributeError(name)
        frame = scan_table(source[0], source[1], self.TABLES[name])
        setattr(self, name, frame)
        return frame


class Shop(_Bundle):
    """The shop tables: category, item, its price history, customer, order and order lines."""

    TABLES = {"category": "shop_category", "item": "item", "customer": "shop_customer",
              "order": "shop_order", "lines": "item__order", "prices": "item_price_history"}


class Blog(_Bundle):
    """The blog tables and the feed of post saves."""

    TABLES = {"category": "blog_category", "user": "blog_user", "post": "post",
              "comment": "post_comment", "tag": "tag", "post_tag": "post__tag",
              "saves": "post_save", "section": "blog_section"}


def load_tables(spark: SparkSession, root: str, tables) -> dict[str, DataFrame]:
    return {t: scan_table(spark, root, t) for t in tables}


SHOP_TABLES = list(SHOP_SCHEMAS)
BLOG_TABLES = [t for t in BLOG_SCHEMAS if t != "post_save"]


def _qualified(spark: SparkSession, path: str, encoded: bool = False) -> tuple[str, str, str]:
    """Scheme, host or bucket, and path of a location.

    What the location leaves open is taken from the default file system: a scheme, the host of
    an address like ``hdfs:///data``, and the folder that a relative path starts from.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    file_system = jvm.org.apache.hadoop.fs.FileSystem
    if not hadoop_path.isAbsolute():
        hadoop_path = jvm.org.apache.hadoop.fs.Path(file_system.get(conf).getWorkingDirectory(), hadoop_path)
    uri, default = hadoop_path.toUri(), file_system.getDefaultUri(conf)
    scheme, host = uri.getScheme() or default.getScheme(), uri.getAuthority()
    if host is None and scheme == default.getScheme():
        host = default.getAuthority()
    return scheme, host or "", os.path.normpath(uri.getPath())


def _inside(child: tuple[str, str, str], parent: tuple[str, str, str]) -> bool:
    return child[:2] == parent[:2] and (child[2] == parent[2] or child[2].startswith(parent[2].rstrip("/") + "/"))


def reads_from(df: DataFrame, target: str) -> bool:
    """True when any file the plan of ``df`` reads lies at or under ``target``.

    Locations are compared with their scheme and host or bucket, so a relative path, a
    ``file:`` address or one with spaces is recognised, and the same path in another
    bucket is not taken for the input.
    """
    spark = df.sparkSession
    wanted = _qualified(spark, target)
    folders = {os.path.dirname(f): f for f in df.inputFiles()}
    return any(_inside(_qualified(spark, f, encoded=True), wanted) for f in
               (folders.values() if not wanted[2].endswith(".parquet") else df.inputFiles()))


def write_table(df: DataFrame, target: str, mode: str = "errorifexists",
                fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``target``; refuse a target the plan itself reads from."""
    if reads_from(df, target):
        raise ValueError(f"refusing to write to {target}: the table being written is read from it")
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)


# Rows that a reader of a few keys must take in at least, as a share of one file, shrink with
# this size; smaller groups compress less well.
KEYED_GROUP_BYTES = 16 << 20


def write_by_key(df: DataFrame, target: str, key: str) -> None:
    """Write ``df`` to a new location with the rows of equal and neighbouring keys together.

    Files hold ranges of keys and are sorted, so Parquet's limits per file, row group and page
    let a filter on ``key`` skip nearly all others.  The rows of a very frequent key are spread
    over several files by their contents.
    """
    ranged = df.repartitionByRange(shuffle_partitions(df.sparkSession), key, F.xxhash64(*df.columns))
    if reads_from(df, target):
        raise ValueError(f"refusing to write to {target}: the table being written is read from it")
    ranged.sortWithinPartitions(key).write.option("parquet.block.size", KEYED_GROUP_BYTES).parquet(target)


def rows_in_reach(spark: SparkSession, target: str, key: str, keys: list) -> DataFrame:
    """Per file of a table: its rows, and whether a read of ``keys`` has to open it."""
    files = spark.read.parquet(target).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("low"), F.max(key).alias("high"))
    wanted = F.exists(F.array(*map(F.lit, keys)), lambda k: (k >= F.col("low")) & (k <= F.col("high")))
    return files.select("file", "rows", F.coalesce(wanted, F.lit(False)).alias("opened"))


def write_and_read_back(spark: SparkSession, df: DataFrame, target: str,
                        mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to a new location and return the table as read back from it."""
    write_table(df, target, mode)
    return spark.read.schema(df.schema).parquet(target)


def read_jdbc(spark: SparkSession, url: str, table: str, key: str | None = None,
              partitions: int = 1, lower: int | None = None, upper: int | None = None,
              **options: str) -> DataFrame:
    """Read one table over JDBC, split into ``partitions`` ranges of its key.

    With ``key`` and ``partitions > 1`` each task reads one key range, so a large
    table is read in parallel; the bounds only shape the ranges, no row is dropped.
    When the bounds are not given they are read from the table first.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for name, value in options.items():
        reader = reader.option(name, value)
    if key and partitions > 1:
        if lower is None or upper is None:
            bounds = (spark.read.format("jdbc").option("url", url)
                      .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
                      .options(**options).load().first())
            lower, upper = bounds[0], bounds[1]
        if lower is not None and upper is not None:
            reader = (reader.option("partitionColumn", key).option("lowerBound", str(lower))
                      .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 10000, **options: str) -> None:
    """Write a table over JDBC; ``mode`` is ``append`` or ``overwrite``."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for name, value in options.items():
        writer = writer.option(name, value)
    writer.save()
