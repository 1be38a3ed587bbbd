"""Operators: functions from DataFrames to DataFrames.

``shop`` holds the order and catalogue reports, ``relations`` the lookups and
traversals, ``changes`` the generic inserts, updates, deletes and saves, ``saves`` the
post save feed, ``integrity`` the shaping jobs and rule checks, ``loading`` the
keep-or-quarantine tagging and ``serial`` the distributed gap-free keys.
"""
