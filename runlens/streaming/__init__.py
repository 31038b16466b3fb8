"""Structured Streaming and incremental jobs over arriving polls and log objects.

All of them keep their result in a Parquet table that is merged with an
idempotent upsert (:mod:`runlens.streaming.tables`), so replaying a
micro-batch or an increment after a restart changes nothing.
"""
