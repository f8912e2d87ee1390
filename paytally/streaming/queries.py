"""Named queries that run the streaming jobs over a directory of input tables.

Each query processes the files that have arrived since its last run with the same ``books_dir`` and
returns the updated table. Without ``books_dir``, it does a dry run starting from the first file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.jobs.validation import require_unique_keys
from paytally.sources.books import Books
from paytally.sources.inputs import Inputs, read_stream
from paytally.sources.scratch import resolve_output_dir
from paytally.streaming import commissions, ledger, releases
from paytally.streaming.runner import StreamingJob


def _process_available(
    spark: SparkSession, stream: StreamingJob, books_dir: str | None
) -> DataFrame:
    return stream.catch_up(Books(spark, resolve_output_dir(spark, books_dir)))


def stream_commission_totals(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Update each partner's payable commission as items arrive, with no limit on lateness."""
    inputs = Inputs.from_folder(spark, data_dir)
    items = read_stream(spark, data_dir, "commissions")
    stream = commissions.stream_payable_totals(
        items, inputs.schemes, inputs.scheme_calendar, inputs.gl_mapping
    )
    return _process_available(spark, stream, books_dir).drop("month")


def stream_distinct_commissions(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Ingest the commission feed and deduplicate resent items."""
    stream = commissions.stream_deduplicated_commissions(
        read_stream(spark, data_dir, "commissions")
    )
    return _process_available(spark, stream, books_dir).drop("month")


def stream_late_commissions(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Track commission items that arrive after their pay date over a seven-day sliding window."""
    stream = commissions.stream_late_arrivals(
        read_stream(spark, data_dir, "commissions")
    )
    return _process_available(spark, stream, books_dir).drop("year")


def stream_adjustment_postings(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Classify and tax incoming manual adjustments, and post each to a ledger exactly once."""
    inputs = Inputs.from_folder(spark, data_dir)
    require_unique_keys(inputs)
    adjustments = read_stream(spark, data_dir, "adjustments")
    stream = ledger.stream_adjustment_ledger(
        adjustments, inputs.partners, inputs.gl_mapping
    )
    return _process_available(spark, stream, books_dir).select(
        "ref_id",
        "pay_date",
        "partner_code",
        "partner_name",
        "channel",
        "type_code",
        "type_group",
        "tax_nontax",
        "amount",
        "tax_amount",
    )


def stream_partner_balances(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Update each account's payout and debt as ledger lines arrive for any period."""
    gl_mapping = Inputs.from_folder(spark, data_dir).gl_mapping
    stream = ledger.stream_running_balances(
        read_stream(spark, data_dir, "ledger_lines"), gl_mapping
    )
    return _process_available(spark, stream, books_dir).drop("shard")


def stream_release_matching(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Match releases to their holds when both arrive as streams, in either order."""
    stream = releases.stream_matched_releases(
        read_stream(spark, data_dir, "releases"), read_stream(spark, data_dir, "holds")
    )
    return _process_available(spark, stream, books_dir)
