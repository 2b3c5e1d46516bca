"""Column expressions for validating, formatting and matching names and labels."""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's placeholders for missing values. The loader only recognizes the first.
MISSING_TEXT = "nan"
PLACEHOLDER_TEXTS = [MISSING_TEXT, "None", ""]

SHORT_NAME_LENGTH = 50


def is_present(column: str) -> Column:
    """Check that a value is neither null nor ``nan``, the loader's rule for a usable value."""
    return F.col(column).isNotNull() & (F.col(column) != MISSING_TEXT)


def has_no_missing_values(*columns: str) -> Column:
    """Check that none of the columns is null or a placeholder. Stricter than ``is_present``."""
    conditions = (
        F.col(name).isNotNull() & ~F.col(name).isin(PLACEHOLDER_TEXTS)
        for name in columns
    )
    return reduce(and_, conditions)


def has_driver_name() -> Column:
    """Check whether a feed row's driver name is complete enough to match with other rows."""
    return is_present("first_name") & F.col("last_name").isNotNull()


def concat_with_space(first_col: str, second_col: str) -> Column:
    """Concatenate two columns with a space; null if either is null."""
    return F.concat(F.col(first_col).cast("string"), F.lit(" "), F.col(second_col))


def driver_name() -> Column:
    """Return a driver's display name."""
    return concat_with_space("first_name", "last_name")


def short_name(column: str, length: int = SHORT_NAME_LENGTH) -> Column:
    """Truncate a name to ``length`` code points, the short form stored alongside the full name."""
    return F.substring(column, 1, length)


def match_name(name: Column) -> Column:
    """Normalize a name for matching: apply NFKD, strip accents, lowercase and collapse whitespace."""

    def normalize_nfkd(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFKD", text), na_action="ignore"
        )

    unaccented = F.regexp_replace(
        F.pandas_udf(normalize_nfkd, "string")(name), r"\p{M}", ""
    )
    return F.trim(F.regexp_replace(F.lower(unaccented), r"(?U)\s+", " "))


def one_edit_patterns(name: Column) -> Column:
    """Build ``[prefix, suffix]`` patterns for a wildcard at each character and insertion point.

    Two different names share a pattern if and only if their edit distance is 1.
    """

    def make_splitter(skip_chars: int):
        return lambda pos: F.array(
            F.left(name, pos), F.substr(name, pos + 1 + skip_chars)
        )

    insert_positions = F.sequence(F.lit(0), F.length(name))
    char_positions = F.slice(insert_positions, 1, F.length(name))
    return F.concat(
        F.transform(insert_positions, make_splitter(0)),
        F.transform(char_positions, make_splitter(1)),
    )
