"""Restrict a run to a subset of partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import split_list
from paytally.operators.joins import skew_join

# A run's partners: a small set of codes, a ``partner_code`` DataFrame of any size, or None for all.
# A DataFrame may also have a ``since`` column with the date each partner comes into scope.
Scope = frozenset[str] | DataFrame | None


def partner_list(text: str | None) -> Scope:
    """Parse a comma-separated list of partner codes, such as ``"P1, P2"``.

    None or an empty string selects all partners; a string of only commas and spaces selects none.
    """
    if not text:
        return None
    return frozenset(code.strip(" ") for code in text.split(",")) - {""}


def parse_partner_scope(requests: DataFrame, list_col: str) -> DataFrame:
    """Explode a column of comma-separated lists into one row per distinct partner code."""
    return requests.select(
        F.explode(split_list(list_col)).alias("partner_code")
    ).distinct()


def has_partner_start_dates(scope: Scope) -> bool:
    """Return whether the scope specifies a start date for each partner."""
    return isinstance(scope, DataFrame) and "since" in scope.columns


def apply_scope(df: DataFrame, scope: Scope, date_col: str | None = None) -> DataFrame:
    """Filter to the partners in scope, as of the date in ``date_col`` if given.

    Rows with a null partner code never match an explicit scope.
    """
    if scope is None:
        return df
    if date_col and has_partner_start_dates(scope):
        return _filter_by_start_date(df, scope, f"{date_col} >= since")
    if isinstance(scope, DataFrame):
        return skew_join(df, scope, ["partner_code"], "left_semi").select(df.columns)
    return df.filter(F.col("partner_code").isin(sorted(scope)))


def filter_out_of_scope(df: DataFrame, scope: frozenset[str] | DataFrame) -> DataFrame:
    """Return the rows that :func:`apply_scope` excludes, using ``pay_date`` as the date column."""
    if has_partner_start_dates(scope):
        return _filter_by_start_date(df, scope, "(pay_date >= since) IS NOT TRUE")
    if isinstance(scope, DataFrame):
        return skew_join(df, scope, ["partner_code"], "left_anti")
    partner_code = F.col("partner_code")
    return df.filter(partner_code.isNull() | ~partner_code.isin(sorted(scope)))


def _filter_by_start_date(df: DataFrame, scope: DataFrame, condition: str) -> DataFrame:
    return (
        skew_join(df, scope, ["partner_code"], "left")
        .filter(condition)
        .select(df.columns)
    )
