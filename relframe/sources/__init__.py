"""Table sources and sinks: Parquet scans, guarded writes and JDBC."""

from . import attempts
from .schemas import (BLOG_FOREIGN_KEYS, BLOG_SCHEMAS, PRIMARY_KEYS, SCHEMAS,
                      SHOP_FOREIGN_KEYS, SHOP_SCHEMAS)
from .tables import (Blog, Shop, conform, load_tables, read_jdbc, reads_from, rows_in_reach,
                     scan_table, table_path, write_and_read_back, write_by_key, write_jdbc,
                     write_table)

__all__ = ["attempts", "BLOG_FOREIGN_KEYS", "BLOG_SCHEMAS", "PRIMARY_KEYS", "SCHEMAS", "SHOP_FOREIGN_KEYS",
           "SHOP_SCHEMAS", "Blog", "Shop", "conform", "load_tables", "read_jdbc", "reads_from",
           "rows_in_reach", "scan_table", "table_path", "write_and_read_back", "write_by_key",
           "write_jdbc", "write_table"]
