"""Test that sketch-based estimates stay within their error bounds compared with exact counts."""

import pytest
from pyspark.sql import functions as F

from paytally import Inputs
from paytally.operators.earnings import classify_commissions
from paytally.reports import estimates
from tests.support import to_multiset, create_inputs, values
from tests.worked_example import make_commission_item


@pytest.fixture(scope="module", params=["large", "messy"])
def items(request, spark, data_root, messy_dir):
    input_dir = messy_dir if request.param == "messy" else str(data_root / "sf0.1")
    return Inputs.from_folder(spark, input_dir).commissions.repartition(7)


def test_distinct_counts_are_within_five_percent(items):
    exact_df = (
        items.dropna(subset=["channel", "pay_date"])
        .cube("channel", F.trunc("pay_date", "month"))
        .agg(
            F.count("*"),
            F.count_distinct("policy_no"),
            F.count_distinct("partner_code"),
        )
    )
    for approx, exact in zip(
        values(estimates.distinct_counts(items)), values(exact_df), strict=True
    ):
        assert approx[:3] == exact[:3]
        assert approx[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    policies_df = spark.range(0, 40_000, numPartitions=1).selectExpr(
        "string(id) AS policy_no",
        "string(NULL) AS partner_code",
        "'BANK' AS channel",
        "DATE '2025-03-31' AS pay_date",
    )
    with_duplicates_df = policies_df.union(
        policies_df.filter("policy_no LIKE '%7'")
    ).repartition(5)
    baseline_df, result_df = map(
        estimates.distinct_counts, (policies_df, with_duplicates_df)
    )
    assert to_multiset(baseline_df.drop("item_count")) == to_multiset(
        result_df.drop("item_count")
    )
    assert set(values(baseline_df, "partner_count")) == {0}


def test_empty_feed_has_zero_grand_total_counts(spark):
    counts_df = estimates.distinct_counts(create_inputs(spark).commissions)
    assert values(counts_df) == [(None, None, 0, 0, 0)]


def test_quantiles_are_observed_amounts_within_rank_error(items):
    counts_by_group = {}
    classified_df = classify_commissions(items).dropna(subset="com_amount")
    histogram_df = classified_df.groupBy("channel", "type_code", "com_amount").count()
    for *key, amount, count in values(histogram_df):
        counts_by_group.setdefault(tuple(key), {})[amount] = count

    rows = estimates.estimate_item_quantiles(items).collect()
    assert len(rows) == len(counts_by_group)
    for row in rows:
        counts = counts_by_group[row.channel, row.type_code]
        total = sum(counts.values())
        assert (row.item_count, row.lowest, row.highest) == (
            total,
            min(counts),
            max(counts),
        )
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            rank = sum(count for amount, count in counts.items() if amount < estimate)
            assert (
                rank / total - 0.002
                <= quantile
                <= (rank + counts[estimate]) / total + 0.002
            )


def test_quantiles_do_not_overflow_on_max_amount(spark):
    max_amount_df = create_inputs(
        spark, commissions=[make_commission_item("9999999999999999.99")]
    ).commissions
    (row,) = estimates.estimate_item_quantiles(max_amount_df).collect()
    assert row.lowest == row.p50 == row.p99 == row.highest


def test_quantiles_preserve_amounts_beyond_double_precision(spark):
    amounts = ["-5.01", "1234567890123456.78", "7654321098765432.19"]
    inputs = create_inputs(
        spark,
        commissions=[make_commission_item(amount, channel=None) for amount in amounts],
    )
    (row,) = estimates.estimate_item_quantiles(inputs.commissions).collect()
    assert [str(amount) for amount in (row.lowest, row.p50, row.p90)] == amounts


def test_heavy_hitters_include_partner_exactly_at_threshold(spark):
    code_sql = "CASE WHEN id % 100 = 0 THEN 'at' WHEN id % 103 = 1 THEN 'under' ELSE string(id) END"
    items_df = spark.range(0, 50_000, numPartitions=9).selectExpr(
        f"{code_sql} AS partner_code"
    )
    assert values(estimates.find_heavy_hitters(items_df)) == [("at", 500, 50_000)]
