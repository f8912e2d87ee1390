"""Conform lines to the ledger schema and enrich them with partner names, classes and tax."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.money import fraction, round_to_whole_units
from paytally.operators.joins import skew_join
from paytally.sources.schemas import LEDGER, conform_to_schema

# A line's own values in these columns take precedence. The general-ledger mapping only fills nulls.
_GL_CLASS_COLUMNS = (
    "type_name",
    "type_group",
    "type_group_name",
    "tax_nontax",
    "tax_rate",
)


def data_type_column(data_type: str) -> Column:
    """Return a literal ``data_type`` column identifying a line's source feed."""
    return F.lit(data_type).alias("data_type")


def same_day_date_columns(column: str) -> list[Column]:
    """Alias ``column`` as a line's pay, cutoff and calculation dates."""
    day = F.col(column)
    return [day.alias(name) for name in ("pay_date", "cutoff_date", "calculate_date")]


def exclude_agent_rows(rows: DataFrame) -> DataFrame:
    """Return partner-level rows, which have a null ``agent_code``."""
    return rows.filter(F.isnull("agent_code"))


def assemble_ledger(*feeds: DataFrame) -> DataFrame:
    """Union the feeds in the ledger schema, filling missing columns with null."""
    return reduce(
        DataFrame.union, (conform_to_schema(lines, LEDGER.columns) for lines in feeds)
    )


def convert_legacy_lines(ledger_lines: DataFrame) -> DataFrame:
    """Conform legacy lines to the ledger schema, converting percentage tax rates to fractions."""
    return assemble_ledger(ledger_lines.withColumn("tax_rate", fraction("tax_rate")))


def name_partners(rows: DataFrame, partners: DataFrame) -> DataFrame:
    """Look up the registered ``partner_name``, preserving any existing non-null value."""
    if "partner_name" not in rows.columns:
        return skew_join(rows, partners, ["partner_code"], "left")
    joined = name_partners(rows.withColumnRenamed("partner_name", "own_name"), partners)
    return joined.withColumn(
        "partner_name", F.coalesce("own_name", "partner_name")
    ).drop("own_name")


def classify_lines(ledger: DataFrame, gl_mapping: DataFrame) -> DataFrame:
    """Fill in each line's general-ledger class and tax rate. This operation is idempotent."""
    mapping = gl_mapping.withColumn("tax_rate", fraction("tax_rate")).selectExpr(
        "type_code",
        "channel",
        "type_name AS type_desc",
        "kpi_type",
        *(f"{name} AS mapped_{name}" for name in _GL_CLASS_COLUMNS),
    )
    lines = ledger.drop("type_desc", "kpi_type")
    coalesced = {name: F.coalesce(name, f"mapped_{name}") for name in _GL_CLASS_COLUMNS}
    return (
        skew_join(lines, mapping, ["type_code", "channel"], "left")
        # Contract types apply only to agents, so the column is null in the partner ledger.
        .withColumns({**coalesced, "contract_type": F.lit(None).cast("string")}).drop(
            *(f"mapped_{name}" for name in _GL_CLASS_COLUMNS)
        )
    )


def enrich_lines(
    ledger: DataFrame, partners: DataFrame, gl_mapping: DataFrame
) -> DataFrame:
    """Enrich lines with their partner name and general-ledger class."""
    return classify_lines(name_partners(ledger, partners), gl_mapping)


def line_tax(ledger: DataFrame) -> DataFrame:
    """Set ``tax_amount`` in whole units: 0 if not taxable, null if taxable but missing a rate."""
    rate = F.when(F.col("tax_nontax") == codes.TAXABLE, F.col("tax_rate")).otherwise(0)
    return ledger.withColumn("tax_amount", round_to_whole_units(F.col("amount") * rate))


def build_partner_ledger(ledger_lines: DataFrame, gl_mapping: DataFrame) -> DataFrame:
    """Convert partner-level legacy lines to the ledger schema, then classify them and add tax."""
    return line_tax(
        classify_lines(
            convert_legacy_lines(exclude_agent_rows(ledger_lines)), gl_mapping
        )
    )
