"""Deterministic hashes of row content. Unlike random numbers or counters, they are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    octet_length,
    substring,
)


def deterministic_hash(*columns: Column) -> Column:
    """Hash the columns to an integer below 2**32: the first 8 hex digits of the MD5 of their '|'-joined values."""
    digest = md5(concat_ws("|", *(column.cast("string") for column in columns)))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def surrogate_key(*columns: str) -> Column:
    """Build a 128-bit surrogate key from string columns, treating null as a distinct value.

    Keys are computed from the fact row itself, which avoids a shuffle for dimension lookups. Each value
    is length-prefixed so that ('a', 'bc') and ('ab', 'c') do not collide.
    """
    parts = [
        coalesce(concat(octet_length(name).cast("string"), lit(":"), name), lit("-"))
        for name in columns
    ]
    return md5(concat(*parts))
