"""What changed between two versions of a table, row by row and column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGES = ("inserted", "updated", "deleted")


def row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that only one version has, or whose values differ.

    ``change`` is one of :data:`CHANGES`, ``changed_columns`` names the columns of an updated row
    that differ, and the columns of ``old`` follow with their new values (NULL for deleted rows).
    NULL equals NULL and nothing else; text is compared exactly.  Both versions have the same
    columns, and each key once.  Every version is shuffled once, by its key.
    """
    values = [c for c in old.columns if c != key]
    before = old.select(key, F.struct(*values).alias("before"))
    after = new.select(key, F.struct(*values).alias("after"))
    differ = F.array_compact(F.array(*[
        F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), F.lit(c)) for c in values]))
    change = (F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted")
              .when(F.size(differ) > 0, "updated"))
    found = before.join(after, key, "full_outer").withColumn("change", change).where("change is not null")
    return found.select(key, "change", F.when(F.col("change") == "updated", differ).alias("changed_columns"),
                        "after.*")


def with_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new version of ``old``, given what :func:`row_changes` found."""
    stay = old.join(changes.select(key), key, "left_anti").select(*old.columns)
    return stay.unionByName(changes.where("change != 'deleted'").select(*old.columns))
