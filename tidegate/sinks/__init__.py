"""Idempotent sinks that let a job retry after a failure without losing or duplicating rows."""
