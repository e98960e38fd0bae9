"""cellar: a Spark-native feature store and training-example builder for recommenders.

Features are stored as cells: one row per (key, feature name) write, keyed by an
item, a user, or a user-by-attribute ("cross") entity plus an epoch-second key time.
Reads resolve the newest write per cell, gather a key's cells into a name-ordered
group, and join groups to labelled events to build training examples rendered as
Vowpal Wabbit style text.

Packages:
  functions  column expressions (time buckets, text rendering, value cleaning)
  sources    table readers, the cell store, the name registry and file sinks
  operators  DataFrame-to-DataFrame steps (filters, joins, aggregates, lookups)
  plans      the retail recipes built from the operators
  streaming  message-topic decoding in batch and Structured Streaming
  jobs       runnable entry points taking (spark, data_dir)
"""

__version__ = "0.1.0"
