"""End-to-end jobs.

``daily`` holds the per-day jobs over a folder of landed feed tables,
``refresh`` the loads into existing catalog tables, ``backfill`` the
multi-day partitioned load and ``exports`` the delimited text outputs.
"""
