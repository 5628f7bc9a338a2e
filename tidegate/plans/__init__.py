"""Execution planning utilities: materialized intermediates, range partitioning and skew-resistant joins."""
