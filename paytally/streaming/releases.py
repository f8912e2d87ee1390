"""Match a stream of releases to a stream of holds.

A stream-stream join would keep every release in state indefinitely and send all releases for one
hold to a single task. This job keeps one state row per hold instead. Releases whose hold has not
arrived are stored in the table's 'unmatched' partition and retried in every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions import codes
from paytally.functions.columns import all_not_null
from paytally.functions.money import MONEY
from paytally.operators.joins import skew_join
from paytally.sources.books import Transaction
from paytally.sources.schemas import Table, columns_of_type
from paytally.streaming.appending import append
from paytally.streaming.runner import StreamingJob, cached

UNMATCHED = "unmatched"

_RELEASE_COLUMNS = {
    **columns_of_type("bigint", "release_id", "hold_ref_id"),
    "cutoff_date": "date",
    "partner_code": "string",
    "amount": MONEY,
}
RELEASE_MATCHES = Table(
    "release_matches",
    {
        **_RELEASE_COLUMNS,
        **columns_of_type("string", "type_code", "status"),
        "same_partner": "boolean",
    },
    "status",
)


def stream_matched_releases(releases: DataFrame, holds: DataFrame) -> StreamingJob:
    """Maintain one row per release and enrich it as soon as the matching hold is available."""
    holding_type = F.col("holding_type")
    status = (
        F.when(all_not_null("agent_code"), "agent")
        .when(holding_type == codes.ONE_COMPONENT, "component")
        .when(holding_type == codes.WHOLE_PAYMENT, "partner")
        .otherwise("unknown_kind")
    )
    hold_details = F.struct("partner_code", "type_code", status.alias("status"))
    # Each release updates its hold's state row, so the hold is re-emitted in the same batch.
    hold_updates = (
        holds.select(F.col("id").alias("hold_ref_id"), hold_details.alias("hold"))
        .unionByName(releases.select("hold_ref_id"), allowMissingColumns=True)
        .groupBy("hold_ref_id")
        .agg(F.max("hold").alias("hold"))
    )
    new_releases = releases.withColumnRenamed("id", "release_id").select(
        *_RELEASE_COLUMNS
    )
    events = new_releases.unionByName(hold_updates, allowMissingColumns=True)
    return StreamingJob(RELEASE_MATCHES, events, "update", _match)


def _match(publication: Transaction, batch: DataFrame) -> None:
    unmatched = publication.read(RELEASE_MATCHES, [UNMATCHED]).select(*_RELEASE_COLUMNS)
    same_partner = F.col("hold.partner_code") == F.col("partner_code")
    with cached(batch) as events:
        pending_releases = unmatched.union(
            events.filter(all_not_null("release_id")).select(*_RELEASE_COLUMNS)
        )
        holds = events.filter(all_not_null("hold")).select("hold_ref_id", "hold")
        matches = skew_join(pending_releases, holds, ["hold_ref_id"], "left").select(
            *_RELEASE_COLUMNS,
            "hold.type_code",
            F.coalesce("hold.status", F.lit(UNMATCHED)).alias("status"),
            F.coalesce(same_partner, F.lit(False)).alias("same_partner"),
        )
        publication.clear(RELEASE_MATCHES, [UNMATCHED])
        append(publication, RELEASE_MATCHES, matches)
