"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive.

The state store holds only what in-order rows need: the open windows, or one frame per clip. Late rows are never
dropped; they are applied as corrections to the stored table. On a cluster, keep state off-heap by setting
``spark.sql.streaming.stateStore.providerClass`` to RocksDB.
"""
