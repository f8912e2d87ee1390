"""Evaluate the models on held-out data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paytally import Inputs
from paytally.catalog import QUERIES
from paytally.models import (
    clawback,
    debt,
    entry_types,
    forecast,
    queries,
    segments,
    suspicion,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_data_dir,
    create_inputs,
    values,
)
from tests.worked_example import make_entry, make_commission_item, add_row_ids

MARCH = date(2025, 3, 1)
NEW_YEAR = date(2025, 1, 1)
MODEL_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]
PROFILE_FEATURES = ["log_items", "single_share", "renewal_share", "negative_share"]


@pytest.fixture(scope="module")
def sample(spark, medium_dir):
    return Inputs.from_folder(spark, medium_dir)


def compute_auc(scores, labels):
    labels = np.asarray(labels, dtype=bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = pd.Series(scores).rank().to_numpy()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_empty_tables_give_empty_results(spark, tmp_path, name):
    assert QUERIES[name](spark, create_data_dir(tmp_path)).collect() == []


@pytest.mark.parametrize("month", [MARCH, date(2024, 11, 1)])
def test_forecast_outperforms_last_month_baseline(sample, month):
    rows = forecast.compute_commission_forecasts(
        sample.commissions, sample.partners, month
    ).collect()
    total_abs_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert total_abs_error < 0.9 * sum(
        abs(float(row.last_month - row.actual)) for row in rows
    )


def test_forecast_does_not_leak_future_data(sample):
    history_df = sample.commissions.filter(F.col("pay_date") < MARCH).repartition(5)
    with_future_df, without_future_df = (
        forecast.compute_commission_forecasts(df, sample.partners, MARCH).drop("actual")
        for df in (sample.commissions, history_df)
    )
    assert to_multiset(with_future_df) == to_multiset(without_future_df)


def test_forecast_training_includes_oldest_month(sample):
    is_oldest_month = F.trunc("pay_date", "month") == date(2023, 11, 1)
    with_oldest_df, without_oldest_df = (
        forecast.compute_commission_forecasts(df, sample.partners, MARCH).filter(
            "last_month > 0"
        )
        for df in (sample.commissions, sample.commissions.filter(~is_oldest_month))
    )
    assert max(values(with_oldest_df, "forecast")) != max(
        values(without_oldest_df, "forecast")
    )


def test_forecast_rows_on_messy_tables(spark, messy_dir):
    result_df = queries.forecast_commission(spark, messy_dir)
    assert np.isfinite(values(result_df, "forecast")).all()
    expected_sql = """
        SELECT partner_code,
               coalesce(sum(com_amount) FILTER (last_day(pay_date) = '2025-02-28'), 0)
                   AS last_month,
               coalesce(sum(com_amount) FILTER (last_day(pay_date) = '2025-03-31'), 0) AS actual
        FROM commissions JOIN partners USING (partner_code)
        GROUP BY ALL HAVING min(pay_date) < '2025-03-01'
    """
    assert_matches_sql(result_df.drop("forecast"), messy_dir, expected_sql)


def test_debt_risk_identifies_debtors_without_data_leakage(sample):
    scored_df = debt.score_debt_risk(sample.statement_history, MARCH)
    labeled_pdf = scored_df.dropna().toPandas()
    assert compute_auc(labeled_pdf.risk, labeled_pdf.in_debt) > 0.85
    assert labeled_pdf.risk.mean() == pytest.approx(
        labeled_pdf.in_debt.mean(), abs=0.05
    )

    history_df = sample.statement_history.filter(F.col("pay_date") < MARCH).repartition(
        5
    )
    assert to_multiset(
        debt.score_debt_risk(history_df, MARCH).drop("in_debt")
    ) == to_multiset(scored_df.drop("in_debt"))


def test_debt_rows_on_messy_tables(spark, messy_dir):
    result_df = queries.predict_debt(spark, messy_dir)
    assert all(0 <= risk <= 1 for risk in values(result_df, "risk"))
    expected_sql = """
        SELECT partner_code, channel,
               bool_or(ending_balance < 0) FILTER (last_day(pay_date) = '2025-03-31') AS in_debt
        FROM statement_history
        WHERE partner_code <> '' AND channel <> '' AND ending_balance IS NOT NULL
        GROUP BY ALL HAVING min(pay_date) < '2025-03-01'
    """
    assert_matches_sql(result_df.drop("risk"), messy_dir, expected_sql)


def test_suggested_types_are_accurate_and_case_insensitive_without_label_leakage(
    sample,
):
    suggestions_df = entry_types.suggest_types(sample.adjustments, NEW_YEAR)
    labeled_pdf = suggestions_df.dropna().toPandas()
    assert (labeled_pdf.type_code == labeled_pdf.suggested_type).mean() > 0.8

    masked_label = F.when(F.col("cutoff_date") < NEW_YEAR, F.col("type_code"))
    modified_df = sample.adjustments.withColumns(
        {"note": F.upper("note"), "type_code": masked_label}
    )
    rerun_df = entry_types.suggest_types(modified_df.repartition(5), NEW_YEAR)
    assert to_multiset(rerun_df.drop("type_code")) == to_multiset(
        suggestions_df.drop("type_code")
    )


def test_suggested_types_use_full_text_of_edge_case_notes(spark):
    # The notes are synthetic test data.
    train_examples = [("OND", "late filing fine"), ("ONI", "hoàn tiền Straße")]
    unlabeled_notes = ["blah " * 20_000 + "fine", "STRASSE", None, "👍"]
    rows = [
        make_entry(type_code, 5, "2024-05-31", note=note)
        for type_code, note in train_examples
    ]
    rows += [make_entry(None, None, None, note=note) for note in unlabeled_notes]
    entries_df = create_inputs(spark, adjustments=add_row_ids(rows)).adjustments
    suggestions = entry_types.suggest_types(entries_df, NEW_YEAR).sort("id").collect()
    assert [row.suggested_type for row in suggestions[:2]] == ["OND", "ONI"]
    assert [row.confidence for row in suggestions[2:]] == [0.5, 0.5]

    single_class_df = entry_types.suggest_types(entries_df, NEW_YEAR, max_types=1)
    assert set(values(single_class_df, "suggested_type")) == {"OND"}
    untrained_df = entry_types.suggest_types(entries_df, date(2020, 1, 1))
    assert values(untrained_df, "suggested_type") == [None] * len(rows)


def test_segments_are_compact_and_deterministic(sample):
    profiles_df = segments.build_partner_profiles(sample.commissions, sample.partners)
    result_df = segments.segment_partners(profiles_df)
    pdf = result_df.toPandas()
    scaled = (pdf[PROFILE_FEATURES] - pdf[PROFILE_FEATURES].mean()) / pdf[
        PROFILE_FEATURES
    ].std(ddof=0)
    squared_deviations = (scaled - scaled.groupby(pdf.segment).transform("mean")) ** 2
    assert squared_deviations.to_numpy().mean() < 0.6
    assert pdf.groupby("segment").log_items.mean().is_monotonic_increasing
    assert set(pdf.segment) == {0, 1, 2, 3, 4}
    assert to_multiset(
        segments.segment_partners(profiles_df.repartition(3))
    ) == to_multiset(result_df)


def test_identical_partner_profiles_share_one_segment(spark):
    codes = ["A", "B", "C"]
    item_args = [(-1, 2, "00"), (None, None, None), (1, 3, "0"), (1, 1, "12")]
    items = [
        make_commission_item(amount, year, frequency, partner_code=code)
        for code in [*codes, "unregistered"]
        for amount, year, frequency in item_args
    ]
    inputs = create_inputs(
        spark, partners=[{"partner_code": c} for c in codes], commissions=items
    )
    profiles_df = segments.build_partner_profiles(inputs.commissions, inputs.partners)
    assert values(segments.segment_partners(profiles_df)) == [
        (code, round(np.log(4), 9), 0.25, 0.5, 0.25, 0) for code in codes
    ]


@pytest.mark.parametrize("month", [date(2024, 7, 1), date(2024, 10, 1)])
def test_clawback_estimates_match_actuals_in_backtest(spark, data_root, month):
    items_df = Inputs.from_folder(spark, str(data_root / "sf0.1")).commissions
    join_keys = ["partner_code", "policy_no"]
    labels_df = clawback.get_first_year_policies(items_df).selectExpr(
        *join_keys, "lapsed AS lost"
    )
    labeled_pdf = (
        clawback.estimate_clawbacks(items_df, month)
        .join(labels_df, join_keys)
        .toPandas()
    )
    active_pdf = labeled_pdf[~labeled_pdf.lapsed]
    # The baseline applies the overall clawback rate to date to every policy, so its ranking is no
    # better than random. Lapses are mostly random, so no model can achieve a very high AUC.
    baseline = float(
        active_pdf.earned.sum()
        * labeled_pdf.taken_back.sum()
        / labeled_pdf.earned.sum()
    )
    actual = float(active_pdf.earned[active_pdf.lost].sum())
    predicted = float(active_pdf.expected_clawback.sum())
    assert compute_auc(active_pdf.lapse_risk, active_pdf.lost) > 0.69
    assert abs(predicted - actual) < abs(baseline - actual)
    assert predicted == pytest.approx(actual, rel=0.1)


def test_clawback_estimates_cover_all_policies_with_first_year_commission(
    spark, medium_dir, messy_dir
):
    expected_sql = """
        SELECT DISTINCT nullif(partner_code, '') AS partner_code, policy_no FROM commissions
        WHERE policy_no <> '' AND component_year = 1 AND frequency IS DISTINCT FROM '00'
    """
    for input_dir in (medium_dir, messy_dir):
        estimates_df = queries.predict_commission_clawback(spark, input_dir).dropna(
            subset="hold_percent"
        )
        assert_matches_sql(
            estimates_df.select("partner_code", "policy_no"), input_dir, expected_sql
        )


def test_clawback_matches_hand_computed_values(spark):
    def make_policy_items(policy_no, *dated_amounts):
        return [
            make_commission_item(amount, policy_no=policy_no, cutoff_date=cutoff)
            for cutoff, amount in dated_amounts
        ]

    items = [
        *make_policy_items("lapsed", ("2025-01-15", 100), ("2025-02-15", -50)),
        *make_policy_items("survived", ("2025-01-31", 100), ("2025-03-15", -100)),
        *make_policy_items("new", ("2025-02-28", 1000), ("2025-02-28", None)),
        *make_policy_items("renewed", ("2025-02-15", 100)),
        make_commission_item(9, 2, policy_no="renewed", cutoff_date="2025-02-28"),
        *make_policy_items(None, ("2025-01-31", 7)),
    ]
    result_df = clawback.estimate_clawbacks(
        create_inputs(spark, commissions=items).commissions, MARCH
    )
    clawbacks = {
        row.policy_no: float(row.expected_clawback) for row in result_df.collect()
    }
    # There is one lapse in six months of exposure, with 50% of earnings clawed back. At age 1, the
    # overall hazard rate (3/18) is blended with the observed 1/2; the 11 later ages are unobserved.
    hazard_ratio = (1 + 3) / (4 * 3 / 22 + 2 * 4 / 20 + 3)
    assert clawbacks == {
        "lapsed": 0,
        "renewed": 0,
        "survived": round(50 * (1 - np.exp(-11 / 6 * hazard_ratio)), 2),
        "new": round(500 * (1 - np.exp(-(4 / 20 + 11 / 6) * hazard_ratio)), 2),
    }


def test_injected_anomalies_rank_near_top(spark, sample):
    # The abuse cases are synthetic test data.
    anomalies = create_inputs(
        spark,
        adjustments=[make_entry("OTI", 900_000, id=-1, partner_code="P0000020")],
        releases=[
            {"id": -1, "hold_ref_id": -1, "partner_code": "P0000021", "amount": 40_000}
        ],
        commissions=[make_commission_item(-300_000, partner_code="P0000022")],
    )
    commissions_df, adjustments_df, releases_df = (
        sample[name].union(anomalies[name])
        for name in ("commissions", "adjustments", "releases")
    )
    signal_amounts_df = suspicion.aggregate_signal_amounts(
        commissions_df,
        adjustments_df,
        sample.holds,
        releases_df,
        sample.statement_history,
    )
    ranking = suspicion.rank_for_review(signal_amounts_df).sort("review_rank").collect()
    assert [row.review_rank for row in ranking] == list(range(1, len(ranking) + 1))
    top_signals = {row.partner_code: row.main_signal for row in ranking[:15]}
    assert top_signals["P0000020"] == "manual_income"
    assert top_signals["P0000021"] == "released_without_hold"
    assert top_signals["P0000022"] == "taken_back"
    assert "P0000000" not in top_signals, "size alone is not suspicious"


def test_scores_stay_in_range_on_messy_tables(spark, messy_dir):
    percents = values(
        queries.predict_commission_clawback(spark, messy_dir), "hold_percent"
    )
    scores = values(queries.suspicious_partner_ranking(spark, messy_dir), "score")
    assert percents and all(0 <= percent <= 100 for percent in percents)
    assert scores and all(0 <= score < 10 for score in scores)
