"""Structured Streaming jobs over the post feed.

The feed is a folder where the crawler lands Parquet files of post records in
arrival order. Every job drops redelivered copies with a keyed streaming
deduplication (state held by the RocksDB state store, so it is spilled and
checkpointed rather than held in memory), keeps its running aggregates in Spark
state, and writes what changed in each micro-batch to an output table. Queries
checkpoint in the shared folder and resume after a stop without loss or double
counting.
"""
