"""relframe: relational reports, traversal, table changes and integrity checks on Spark.

The library works on two related schemas stored as Parquet (or read over JDBC):

* a shop (categories, items, customers, orders and the item/order link table), and
* a blog (categories, users, posts, comments, tags, the post/tag link table and a
  feed of post saves sent by clients).

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans the
whole query and the work is spread over the cluster.  ``relframe.plans`` holds the
ready-to-run jobs that read the tables from a folder and call the operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
