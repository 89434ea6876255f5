"""Incremental star-schema loading on Spark.

Dated drops of raw sales feeds (user and product snapshots, new orders) become a
type 1 user dimension, a type 2 product dimension, an order fact table and a
gap-free calendar, with a load mark that moves only after a whole batch is written.

Subpackages:
  functions  column expressions: surrogate and version keys, parsers, date keys
  sources    declared feed schemas, feed readers, landing listings, warehouse I/O
  operators  DataFrame transforms: conform, SCD merges, key lookup, calendar
  plans      multi-step plans: batch planning, backfill, the incremental loader,
             history, reports and audits
  streaming  Structured Streaming fact load and stream aggregates
  jobs       ready-made jobs over a folder of feed tables
"""

__version__ = "0.1.0"
