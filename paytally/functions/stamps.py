"""Audit columns that record who wrote a row and when."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_USER = "batch"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def audit_columns(user: str, timestamp: datetime) -> dict[str, Column]:
    """Build ``created_by`` and ``created_date``. Casting from a string avoids time zone shifts."""
    created_date = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    return {"created_by": F.lit(user), "created_date": created_date}
