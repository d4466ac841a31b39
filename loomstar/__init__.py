"""loomstar: a Spark-native warehouse loader and report refresher for a craft marketplace.

The library brings four differently shaped order sources into one record layout,
upserts them into a star schema (three dimensions and one order fact table) with
stable surrogate keys, and builds or incrementally refreshes a monthly
per-customer report. Every step is a DataFrame-to-DataFrame function; reading
and writing stay at the edges (``loomstar.sources``) and whole runs live in
``loomstar.jobs``.
"""

__version__ = "0.1.0"
