"""Structured Streaming jobs built from the operators.

Every query keeps its own checkpoint under the shared working folder, so a
stopped query restarts where it left off, and writes through ``foreachBatch``
sinks that are idempotent by batch id.
"""
