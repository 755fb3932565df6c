"""Small static lookup tables, inlined as column expressions to avoid a join."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def lookup(key: Column, mapping: Mapping[object, object], default: object) -> Column:
    """Look up ``key`` in ``mapping`` by exact match, returning ``default`` for unmatched or null keys."""
    matches = [
        when(key == candidate, lit(value)) for candidate, value in mapping.items()
    ]
    return coalesce(*matches, lit(default))
