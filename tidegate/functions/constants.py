"""Array literals for query plans."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType


def array_literal(values: list, array_type: ArrayType | str) -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(values)), array_type)
