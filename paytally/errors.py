"""Errors that abort a job and that an operator can resolve. The books are left unchanged."""


class PaytallyError(Exception):
    """Base class for all errors in this module."""


class SchemaMismatchError(PaytallyError):
    """A column is missing from a table's files or has an unexpected data type."""


class DuplicateKeyError(PaytallyError):
    """A lookup table has a duplicate key, which would duplicate every ledger line joined to it."""


class MissingDataError(PaytallyError):
    """Data required by the job is missing from the books or the calendar."""


class ConcurrentModificationError(PaytallyError):
    """A concurrent job committed first. This job is safe to retry."""


class CheckpointMismatchError(PaytallyError):
    """The checkpoint belongs to another run, so resuming would drop or double-count amounts."""
