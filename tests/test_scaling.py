"""Check the physical plan properties required to scale on a large cluster."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paytally import CORRECTED_RULES, CURRENT_RULES, Inputs, Run, partner_list, settle
from paytally.audits.adjustments import find_suspect_entries
from paytally.audits.holds import find_overlapping_holds, count_overlapping_holds
from paytally.catalog import QUERIES
from paytally.jobs.documents import merge_pages, post_documents
from paytally.jobs.feeds import store_feeds, with_loaded_feeds
from paytally.operators import earnings, holds, ledger
from paytally.operators.joins import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    filter_by_key,
    flag_matches,
    skew_join,
)
from paytally.session import settings
from paytally.sources.inputs import MAX_BROADCAST_MAPPINGS
from paytally.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from tests.support import (
    find_table_scans,
    assert_distributed,
    before_each_write,
    get_final_plan,
    create_inputs,
    get_physical_plan,
    count_shuffled_rows,
    values,
)
from tests.worked_example import (
    CUTOFF,
    GL_MAPPING,
    PREVIOUS_CUTOFF,
    make_cutoff,
    make_entry,
    add_row_ids,
)

ROW_COUNT = 60_000
SKEWED_PARTNER_EXPR = "if(id % 3 = 0, 'hot', string(id))"
MAPPING_COLUMN_EXPRS = {"type_code": "string(id)", "channel": "string(id % 6)"}
MAPPING_KEY_PATTERN = "key_hash, (type_code, channel|bonus_type, channel|bonus_type)"
IDLE_ACCOUNT_KEY_PATTERN = "partner_code, (pay_date|channel)"


def generate_input_df(spark, table, size=ROW_COUNT, **column_exprs):
    range_df = spark.range(0, size, numPartitions=8)
    df = range_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return conform_to_schema(df, INPUT_SCHEMAS[table])


@pytest.fixture
def small_executors(spark):
    """Simulate large data by lowering size thresholds so a few thousand rows need multiple tasks."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 100,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, conf):
        yield


def find_scans(df, column):
    scans = [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and column in line
    ]
    assert scans
    return scans


def assert_only_size_checked_broadcasts(query):
    """Assert that only the GL mapping and size-checked keys are broadcast, regardless of size estimates."""

    def check_plan(df):
        for keys, join_type in re.findall(
            r"BroadcastHashJoin \[(.*?)], \[.*?], (\w+)", get_physical_plan(df)
        ):
            key_names = re.sub(r"#\w+|if \(.*?\) null else ", "", keys)
            assert re.fullmatch(
                (
                    IDLE_ACCOUNT_KEY_PATTERN
                    if join_type == "LeftSemi"
                    else MAPPING_KEY_PATTERN
                ),
                key_names,
            )

    with before_each_write(check_plan):
        check_plan(query())


@pytest.mark.parametrize(
    "join",
    [
        lambda left, right: skew_join(left, right, ["partner_code"], "left"),
        lambda left, right: filter_by_key(left, right, ["partner_code"], "left_semi"),
        lambda left, right: flag_matches(left, right, ["partner_code"], "found"),
    ],
)
def test_skewed_key_is_split_even_between_two_aggregations(
    spark, small_executors, join
):
    lines = generate_input_df(
        spark, "ledger_lines", partner_code=SKEWED_PARTNER_EXPR, amount="id"
    )
    joined = join(lines, lines.groupBy("partner_code").count())
    assert "skew=true" in get_final_plan(
        joined.groupBy("partner_code").agg(F.max(F.hash("*")))
    )


def test_partner_name_lookup_uses_skew_join(spark, small_executors):
    lines = generate_input_df(
        spark, "ledger_lines", partner_code=SKEWED_PARTNER_EXPR, amount="id"
    )
    partners = generate_input_df(spark, "partners", partner_code="string(id)")
    assert "skew=true" in get_final_plan(ledger.name_partners(lines, partners))


def test_hold_base_lookup_uses_skew_join(spark, small_executors):
    common_exprs = {"partner_code": SKEWED_PARTNER_EXPR, "type_code": "'BON'"}
    date_expr = f"DATE '{CUTOFF}'"
    hold_exprs = {"holding_type": "'02'", "start_date": date_expr, "hold_value": "id"}
    holds_df = generate_input_df(spark, "holds", **common_exprs, **hold_exprs)
    base = holds.hold_base(
        generate_input_df(
            spark, "ledger_lines", **common_exprs, pay_date=date_expr, amount="id"
        )
    )
    assert "skew=true" in get_final_plan(
        holds.component_hold_lines(holds_df, base, [CUTOFF])
    )


def test_shared_scheme_code_is_counted_without_join_explosion(spark):
    common_exprs = {"partner_code": "string(id)", "channel": "'BANK'"}
    schemes = generate_input_df(
        spark,
        "schemes",
        **common_exprs,
        code="'C'",
        bonus_type="'FY_COM'",
        cnb_type="2",
    )
    calendar = generate_input_df(
        spark,
        "scheme_calendar",
        **common_exprs,
        cnb_code="'C'",
        cutoff_date=f"'{CUTOFF}'",
    )
    mapping = generate_input_df(
        spark,
        "gl_mapping",
        1,
        type_code="'FY_COM'",
        channel="'BANK'",
        type_group="'COMMISSION'",
    )
    eligibility = earnings.commission_eligibility(schemes, calendar, mapping)
    assert eligibility.agg(F.sum("match_count")).first()[0] == ROW_COUNT**2


def test_duplicate_entries_are_detected_without_join_explosion(spark):
    entry_exprs = {
        "type_code": "'BON'",
        "amount": "5",
        "created_date": "'2025-03-01 10:00:00'",
    }
    duplicates = generate_input_df(spark, "adjustments", **entry_exprs)
    assert (
        find_suspect_entries(duplicates, create_inputs(spark).gl_mapping).count()
        == ROW_COUNT - 1
    )


def test_holds_of_one_partner_are_paired_only_when_overlapping(spark):
    consecutive_holds = generate_input_df(
        spark,
        "holds",
        4000,
        partner_code="'hot'",
        channel="'BANK'",
        holding_type="'01'",
        start_date="date_from_unix_date(int(id))",
        end_date="date_from_unix_date(int(id + 1))",
    )
    pairs = values(
        find_overlapping_holds(consecutive_holds), "hold_id", "other_hold_id"
    )
    assert pairs == [(i, i + 1) for i in range(3999)]


@pytest.mark.parametrize("rules", [CURRENT_RULES, CORRECTED_RULES])
def test_backfill_avoids_single_partition_and_unbounded_broadcasts(
    spark, small_dir, rules
):
    def check_plan(df):
        assert_distributed(df)
        plan = get_physical_plan(df)
        assert "SinglePartition" not in plan
        for keys in re.findall(r"BroadcastHashJoin \[(.*?)]", plan):
            key_names = re.sub(r"#\w+|if \(.*?\) null else ", "", keys)
            assert re.fullmatch(
                f"{MAPPING_KEY_PATTERN}|{IDLE_ACCOUNT_KEY_PATTERN}", key_names
            )

    run = Run((PREVIOUS_CUTOFF, CUTOFF), rules=rules)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), before_each_write(check_plan):
        result = settle(Inputs.from_folder(spark, small_dir), run)
        check_plan(result.ledger)
        check_plan(result.statements)


def test_resumed_backfill_avoids_unbounded_broadcasts(spark, messy_dir):
    assert_only_size_checked_broadcasts(
        lambda: QUERIES["resume_settlement"](spark, messy_dir)
    )


def test_successive_runs_avoid_unbounded_broadcasts(spark, messy_dir):
    assert_only_size_checked_broadcasts(
        lambda: QUERIES["settle_from_books"](spark, messy_dir)
    )


def test_correction_impact_avoids_unbounded_broadcasts(spark, messy_dir):
    assert_only_size_checked_broadcasts(
        lambda: QUERIES["correction_impact"](spark, messy_dir)
    )


def test_keys_are_broadcast_only_up_to_row_limit(spark):
    for extra_rows, join_strategy in [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]:
        count = MAX_BROADCAST_KEYS + extra_rows
        keys = broadcast_if_small(spark.range(count), count)
        assert join_strategy in get_physical_plan(
            spark.range(ROW_COUNT).join(keys, "id", "left_semi")
        )


@pytest.mark.parametrize("rules", [CURRENT_RULES, CORRECTED_RULES])
def test_shuffle_size_does_not_grow_with_statement_history(spark, rules):
    def measure_shuffle(months):
        """Count shuffled rows given history up to each partner's last cutoff (two years ago for partner 0)."""
        last_cutoffs = {
            str(n): PREVIOUS_CUTOFF - timedelta(0 if n else 730) for n in range(30)
        }
        inputs = create_inputs(
            spark,
            gl_mapping=GL_MAPPING,
            cutoff_calendar=[
                make_cutoff(day, code) for code, day in last_cutoffs.items()
            ],
            adjustments=add_row_ids(
                make_entry("BON", 1, partner_code=code) for code in last_cutoffs
            ),
            statement_history=[
                {"partner_code": code, "channel": "BANK"}
                | {
                    "pay_date": day - timedelta(30 * months_ago),
                    "ending_balance": 7 + months_ago,
                }
                for code, day in last_cutoffs.items()
                for months_ago in range(months)
            ],
        )
        statements = settle(inputs, Run((CUTOFF,), rules=rules)).statements
        assert values(statements, "balance_forward") == [7] * 30
        return count_shuffled_rows(statements)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            measure_shuffle(months=120) <= measure_shuffle(months=1) + 8
        ), "at most one more for each task"


def test_overlap_join_is_distributed_for_holds_with_same_start_date(spark):
    hold_exprs = {"partner_code": "'hot'", "channel": "'BANK'", "holding_type": "'01'"}
    concurrent_holds = generate_input_df(
        spark, "holds", 3000, **hold_exprs, start_date=f"'{CUTOFF}'"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        partition_sizes = values(
            find_overlapping_holds(concurrent_holds)
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
    assert sum(partition_sizes) == 3000 * 2999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_overlapping_holds_are_counted_without_join_explosion(spark):
    hold_exprs = {"partner_code": "'hot'", "channel": "'BANK'", "holding_type": "'01'"}
    concurrent_holds = generate_input_df(
        spark, "holds", **hold_exprs, start_date=f"'{CUTOFF}'"
    )
    counts = (
        count_overlapping_holds(concurrent_holds).groupBy("competitor_count").count()
    )
    assert values(counts) == [(ROW_COUNT - 1, ROW_COUNT)]


def test_cutoff_filter_is_pushed_down_through_feed_repair(spark, small_dir):
    scans = find_table_scans(
        lambda: QUERIES["repair_impact"](spark, small_dir), "commissions"
    )
    assert len(scans) == 2 and all("(pay_date,2025-03-31)" in scan for scan in scans)


def test_merging_single_page_documents_shuffles_no_rows(spark, books):
    line_exprs = {
        "partner_code": "string(id % 50)",
        "pay_date": f"'{CUTOFF}'",
        "type_code": "'BON'",
    }
    pages = post_documents(
        generate_input_df(spark, "ledger_lines", 500, **line_exprs),
        create_inputs(spark).partners,
        books,
    )
    assert count_shuffled_rows(merge_pages(pages)) == 0


@pytest.mark.parametrize(
    ("name", "table"),
    [("assemble_ledger", "commissions"), ("suspect_adjustments", "adjustments")],
)
def test_feed_is_scanned_once(spark, small_dir, name, table):
    assert len(find_table_scans(lambda: QUERIES[name](spark, small_dir), table)) == 1


def test_type_and_date_filters_are_pushed_down_for_holds_and_cutoffs(spark, small_dir):
    scans = find_table_scans(
        lambda: QUERIES["settle"](spark, small_dir), "(?:holds|cutoff_calendar)"
    )
    assert all(
        re.search(r"EqualTo\((holding_type,02|cutoff_type,CNB_CUTOFF)", scan)
        for scan in scans
    )
    for pushed_filter in (
        "LessThanOrEqual(start_date,2025-03-31)",
        "LessThan(cutoff_date,2025-03-31)",
    ):
        assert any(pushed_filter in scan for scan in scans)


def test_gl_mapping_is_broadcast_only_up_to_row_limit(spark, small_executors):
    lines = ledger.assemble_ledger(
        generate_input_df(spark, "ledger_lines", **MAPPING_COLUMN_EXPRS)
    )
    for extra_rows, join_strategy in [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]:
        mapping = generate_input_df(
            spark,
            "gl_mapping",
            MAX_BROADCAST_MAPPINGS + extra_rows,
            **MAPPING_COLUMN_EXPRS,
        )
        inputs = create_inputs(spark).replace(gl_mapping=mapping)
        assert join_strategy in get_physical_plan(
            ledger.classify_lines(lines, inputs.gl_mapping)
        )


@pytest.mark.parametrize("rules", [CURRENT_RULES, CORRECTED_RULES])
def test_calendar_is_not_broadcast_despite_small_file_size(spark, small_dir, rules):
    inputs = Inputs.from_folder(spark, small_dir)
    tables = (inputs.schemes, inputs.scheme_calendar, inputs.gl_mapping)
    assert "SortMergeJoin" in get_physical_plan(
        earnings.commission_eligibility(*tables, rules)
    )


def test_date_and_partner_filters_are_pushed_down(spark, small_dir):
    run = Run((CUTOFF,), partner_list("P1,P2"))
    lines = settle(Inputs.from_folder(spark, small_dir), run).ledger
    for scan in find_scans(lines, "com_amount"):
        pushed_filters, read_schema = scan.split("PushedFilters:")[1].split(
            "ReadSchema:"
        )
        assert "EqualTo(pay_date,2025-03-31)" in pushed_filters
        assert "In(partner_code, [P1,P2])" in pushed_filters
        assert "policy_no" not in read_schema


def test_run_on_loaded_feeds_prunes_partitions_by_date(spark, small_dir, books):
    inputs = Inputs.from_folder(spark, small_dir)
    store_feeds(inputs, books)
    lines = settle(with_loaded_feeds(inputs, books), Run((CUTOFF,))).ledger
    for scan in find_scans(lines, "com_amount"):
        assert re.search(r"PartitionFilters: \[[^]]*= 2025-03-31", scan)
