"""Structured Streaming jobs over the post feed and the user-id line stream.

Sources are file streams (a folder or glob of Parquet files); aggregation
state lives in the checkpointed state store, so a stopped job resumes where
it left off.  Results go through :mod:`vireo.streaming.sinks`, which writes
each micro-batch under its batch id with overwrite: a batch replayed after a
failure replaces its own output, so every row is written once.
"""
