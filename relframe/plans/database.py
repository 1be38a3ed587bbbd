"""Moving entity tables between a relational database and the table folder.

Reads are split into key ranges (one task per range) and typed to the declared
schema; writes go table by table, appending or replacing.  Both need a reachable
database, given as a JDBC URL and connection options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import conform, read_jdbc, scan_table, write_jdbc
from ..sources.schemas import PRIMARY_KEYS

ENTITY_TABLES = ["blog_category", "blog_user", "post", "post_comment", "tag", "post__tag"]


def read_database_table(spark: SparkSession, url: str, table: str, partitions: int = 8,
                        **options: str) -> DataFrame:
    """One entity table read over JDBC, typed as declared.

    Entity tables are read in ``partitions`` ranges of their key; link tables, which
    have no key, are read by one task.
    """
    key = PRIMARY_KEYS.get(table)
    df = read_jdbc(spark, url, table, key=key, partitions=partitions if key else 1, **options)
    return conform(df, table)


def export_tables_to_database(spark: SparkSession, root: str, url: str, tables=None,
                              mode: str = "append", **options: str) -> None:
    """Write the tables stored under ``root`` into the database, one table at a time."""
    for table in tables or ENTITY_TABLES:
        write_jdbc(scan_table(spark, root, table), url, table, mode=mode, **options)
