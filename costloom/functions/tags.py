"""Normalization of the team, environment and app tags."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    translate,
    trim,
    when,
)

from costloom.functions.lookup import lookup

# Maps environment aliases to their canonical names.
ENV_ALIASES = {"production": "prod", "stage": "staging", "development": "dev"}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Full Unicode lowercasing would conflate distinct values."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_missing(tag: Column | str) -> Column:
    """Check whether a tag is null, empty or only spaces."""
    return coalesce(trim(tag) == "", lit(True))


def clean_tag(tag: Column) -> Column:
    """Trim and lowercase the tag, returning null if it is blank."""
    return when(~is_missing(tag), ascii_lower(trim(tag)))


def normalize_env(env: Column) -> Column:
    """Clean the environment tag and map aliases to their canonical names."""
    cleaned = clean_tag(env)
    return lookup(cleaned, ENV_ALIASES, default=cleaned)


def normalize_numbered_tag(tag: Column, prefix: str) -> Column:
    """Clean the tag and normalize numbered variants such as 'Team-3' and 'team003' to 'team-03'."""
    cleaned = clean_tag(tag)
    number = regexp_extract(cleaned, rf"\A\Q{prefix}\E[-_ ]?0*([0-9]+)\z", 1)
    padded = when(length(number) == 1, concat(lit("0"), number)).otherwise(number)
    return when(number != "", concat(lit(f"{prefix}-"), padded)).otherwise(cleaned)
