"""Streaming jobs that post ledger lines and maintain the resulting account balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import MONEY, sum_or_zero
from paytally.functions.stamps import BATCH_USER, audit_columns, utc_now
from paytally.functions.windows import window_by_date
from paytally.operators.balances import aggregate_account_periods, add_running_balances
from paytally.operators.earnings import adjustment_lines
from paytally.operators.ledger import (
    assemble_ledger,
    enrich_lines,
    line_tax,
    build_partner_ledger,
    exclude_agent_rows,
)
from paytally.operators.scope import apply_scope
from paytally.operators.statements import bucket_lines
from paytally.sources.books import Transaction
from paytally.sources.schemas import ACCOUNT_KEY, LEDGER, Table, columns_of_type
from paytally.streaming.appending import append
from paytally.streaming.keyed import KeyedTable
from paytally.streaming.runner import StreamingJob, cached

# Separate from the settled ledger, because settlement posts the same entries itself.
ADJUSTMENT_LEDGER = Table("adjustment_ledger", LEDGER.columns, "pay_date")
ACCOUNT_MOVEMENTS = KeyedTable(
    "account_movements",
    {
        **columns_of_type("string", *ACCOUNT_KEY),
        "pay_date": "date",
        "movement": MONEY,
        "month": "date",
    },
    "month",
    key=(*ACCOUNT_KEY, "pay_date"),
    clustered=True,
)
ACCOUNT_BALANCES = KeyedTable(
    "account_balances",
    {
        **columns_of_type("string", *ACCOUNT_KEY),
        "periods": "bigint",
        "last_pay_date": "date",
        **columns_of_type(MONEY, "total_transferred", "debt"),
        "shard": "int",
    },
    "shard",
    key=ACCOUNT_KEY,
)
_NUM_SHARDS = 16
# Push a partner filter down to the movements scan when a batch has at most this many partners.
_MAX_PUSHDOWN_PARTNERS = 1000


def stream_adjustment_ledger(
    adjustments: DataFrame,
    partners: DataFrame,
    gl_mapping: DataFrame,
    user: str = BATCH_USER,
) -> StreamingJob:
    """Append a classified, taxed ledger line for each manual adjustment, excluding agent rows."""

    def process_batch(transaction: Transaction, lines: DataFrame) -> None:
        taxed_lines = line_tax(
            enrich_lines(assemble_ledger(lines), partners, gl_mapping)
        )
        append(
            transaction,
            ADJUSTMENT_LEDGER,
            taxed_lines.withColumns(audit_columns(user, utc_now())),
        )

    return StreamingJob(
        ADJUSTMENT_LEDGER,
        adjustment_lines(exclude_agent_rows(adjustments)),
        "append",
        process_batch,
    )


def compute_account_balances(movements: DataFrame) -> DataFrame:
    """Return each account's total transfers across all periods and its outstanding debt."""
    return (
        add_running_balances(
            movements, window_by_date(*ACCOUNT_KEY), F.col("movement"), F.lit(0)
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("periods"),
            F.max("pay_date").alias("last_pay_date"),
            sum_or_zero("payment_bank_transfer").alias("total_transferred"),
            F.max_by("debt_m", "pay_date").alias("debt"),
        )
    )


def stream_running_balances(
    ledger_lines: DataFrame, gl_mapping: DataFrame
) -> StreamingJob:
    """Maintain each account's transfers and debt, including late lines for earlier periods.

    The state holds one sum per account and period. A batch recomputes only the accounts it changes.
    """
    periods = aggregate_account_periods(
        bucket_lines(build_partner_ledger(ledger_lines, gl_mapping))
    )
    shard = F.pmod(F.xxhash64(*ACCOUNT_KEY), _NUM_SHARDS)
    period_movements = periods.drop("taxable_income_m").withColumns(
        {"month": F.trunc("pay_date", "month"), "shard": shard}
    )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with cached(batch) as updates:
            ACCOUNT_MOVEMENTS.upsert(transaction, updates)
            movements = ACCOUNT_MOVEMENTS.current(transaction)
            partners = (
                updates.select("partner_code")
                .distinct()
                .take(_MAX_PUSHDOWN_PARTNERS + 1)
            )
            if len(partners) <= _MAX_PUSHDOWN_PARTNERS:
                movements = apply_scope(
                    movements, frozenset(code for (code,) in partners)
                )
            balances = compute_account_balances(
                movements.join(updates, list(ACCOUNT_KEY), "left_semi")
            )
            ACCOUNT_BALANCES.upsert(transaction, balances.withColumn("shard", shard))

    return StreamingJob(ACCOUNT_BALANCES, period_movements, "update", process_batch)
