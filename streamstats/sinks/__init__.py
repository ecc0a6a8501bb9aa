"""Idempotent writers: topic archives, document indexes, relational tables."""
