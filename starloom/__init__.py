"""starloom: nested JSON feeds into an incrementally maintained Parquet star schema.

The library turns two nested feeds (users with their restaurant visits, and places
with their tag lists) into one user dimension, five (key, tag) bridges and a
date-partitioned visit fact table, keeps those tables current with idempotent
merges, and answers analytical questions over them.

Layout:

- ``starloom.functions``: column expressions (normalisers, lenient casts, time parsing).
- ``starloom.sources``: feed schemas, JSON line scans and table storage (read, stage, write).
- ``starloom.operators``: reusable DataFrame operators (bridges, merges, ranking, gaps,
  graph and sketch helpers).
- ``starloom.plans``: the jobs built from them (cleaning, loads, reports, analytics).
- ``starloom.streaming``: the same jobs driven by Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
