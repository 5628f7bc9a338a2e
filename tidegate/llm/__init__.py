"""Corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and ignores all other columns
regardless of their names. Null text is treated as empty, and empty input produces empty output. IDs may be null or
duplicated: each row is a separate document, and operators that rank by ID document how they handle such rows.
Functions named ``drop_...`` return the retained rows with all columns unchanged.

Nothing else in the library depends on this package.
"""

from tidegate.operators.arrow_rows import register_pickle_by_value

register_pickle_by_value(__name__)
