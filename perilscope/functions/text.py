"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perilscope.config import NA_TOKENS

# Leading or trailing white space in the Unicode sense (spaces, tabs, line breaks, no-break spaces).
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# A plain ASCII decimal numeral: optional sign, digits with an optional fraction, optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def normalize_label(col: Column) -> Column:
    """Stripped, lower-cased label, used to compare hazard spellings."""
    return F.lower(strip_space(col))


def is_na_token(col: Column) -> Column:
    """True when the whole cell is one of the export's missing-value texts (exact match)."""
    return col.isin(*NA_TOKENS)


def na_token_to_null(col: Column) -> Column:
    return F.when(is_na_token(col), F.lit(None).cast("string")).otherwise(col)


def null_na_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn missing-value tokens into nulls in every string column (or the given ones)."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    wanted = set(names)
    return df.select(*[
        na_token_to_null(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def is_numeral(col: Column) -> Column:
    return strip_space(col).rlike(NUMERAL_PATTERN)


def parse_number(col: Column) -> Column:
    """Lenient number parse: trimmed ASCII decimal numeral to double, anything else to null."""
    trimmed = strip_space(col)
    return F.when(trimmed.rlike(NUMERAL_PATTERN), trimmed.try_cast("double"))
