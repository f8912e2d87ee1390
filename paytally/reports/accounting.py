"""The classified, taxed ledger as the general ledger, the tax office and auditors need it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import all_not_null
from paytally.functions.money import sum_or_zero
from paytally.operators.ledger import name_partners
from paytally.operators.ordering import running_total

SAMPLING_INTERVAL = 50_000


def rollup_posting_totals(taxed: DataFrame) -> DataFrame:
    """Totals by pay date, channel, group and type; ``depth`` counts the columns that a row keeps.

    The subtotals are rolled up from the finest totals, so each line is handled only once.
    """
    levels = ["pay_date", "channel", "type_group", "type_code"]
    amount = F.col("amount")
    finest = (
        taxed.withColumn("type_group", F.upper("type_group"))
        .groupBy(levels)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero(amount, amount > 0).alias("credits"),
            sum_or_zero(amount, amount < 0).alias("debits"),
            sum_or_zero("tax_amount").alias("tax_amount"),
        )
    )
    sums = [
        sum_or_zero("line_count", dtype="bigint").alias("line_count"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("credits", "debits", "tax_amount")
        ),
    ]
    depth = len(levels) - F.bit_count(F.grouping_id())
    subtotals = (
        finest.rollup(*levels).agg(depth.alias("depth"), *sums).filter("depth > 0")
    )
    # A rollup of no rows has no grand total, but an empty ledger should report one of 0.
    grand_total = finest.agg(F.lit(0).alias("depth"), *sums)
    totals = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return totals.select("depth", *finest.columns)


def aggregate_annual_tax(taxed: DataFrame, partners: DataFrame) -> DataFrame:
    """Each partner's taxable lines and their tax, by year and rate."""
    sums = (
        taxed.filter(
            all_not_null("pay_date", "partner_code")
            & (F.col("tax_nontax") == codes.TAXABLE)
        )
        .groupBy("partner_code", F.year("pay_date").alias("tax_year"), "tax_rate")
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("amount").alias("taxable_amount"),
            sum_or_zero("tax_amount").alias("tax_amount"),
        )
    )
    return name_partners(sums, partners).select(
        "partner_code",
        "tax_year",
        "tax_rate",
        "partner_name",
        "line_count",
        "taxable_amount",
        "tax_amount",
    )


def sample_monetary_units(
    ledger_lines: DataFrame, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """The lines that hold every ``interval``-th unit of money, starting half an interval in.

    Lines are laid end to end in order of id, by absolute amount. A line's chance is thus in
    proportion to its money, and the same ledger always gives the same sample.
    """
    if interval <= 0:
        raise ValueError("the sampling interval must be positive")
    lines = ledger_lines.filter("amount <> 0").select(
        "id", "partner_code", "pay_date", "amount"
    )
    size = F.abs("amount")
    reached = F.col("running_total")

    def points_up_to(position: Column) -> Column:
        return F.call_function("div", position * 2 + interval, F.lit(2 * interval))

    return (
        running_total(lines, "running_total", size, "id", "decimal(28,2)")
        .withColumn("hits", points_up_to(reached) - points_up_to(reached - size))
        .filter("hits > 0")
    )
