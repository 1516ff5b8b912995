"""Streaming jobs that incrementally update tables as files arrive.

Trips can arrive months late and status events days late, and none may be dropped. A watermark could
never safely expire state, so state is kept in partitioned tables instead of Spark's state store. Each
micro-batch reads the affected rows from the relevant partitions, recomputes them and writes the
changes. The resulting tables match their batch models regardless of batch boundaries, arrival order
or restarts.
"""
