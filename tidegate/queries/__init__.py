"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` contains the stored input feeds.

A query applies an operator or runs a job with its default settings. Jobs write to a scratch folder that is deleted
when the application exits. Where the result can be expressed in SQL, the query is paired with a reference DuckDB
statement over the same tables, and the tests compare the two.
"""
