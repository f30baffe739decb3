"""Persisted tables that are updated incrementally, one batch (feed delivery) at a time.

Each job provides ``apply``, which merges a batch idempotently and can resume after an interruption,
and ``read``, which returns the stored table.
"""
