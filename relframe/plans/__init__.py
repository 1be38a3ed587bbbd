"""Ready-to-run jobs: each takes ``(spark, root)`` and reads its tables from ``root``.

``shop``, ``prices`` and ``blog`` return reports and derived tables, ``content`` works on whole
blogs (deleting, comparing, importing), ``jobs`` writes tables (rewrites, the save feed, loading
with quarantine) and ``database`` moves tables over
JDBC.  Beside most jobs is the same result written as SQL, used to check them.
"""
