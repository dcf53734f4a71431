"""Errors raised by loads and table writes."""


class LoadRefused(Exception):
    """The data violates a source or target rule. This error is not retryable."""


class SchemaMismatchError(LoadRefused):
    """A write changes a column's type or adds a column that the table does not allow."""


class ConstraintViolationError(LoadRefused):
    """A written row violates a NOT NULL or CHECK constraint."""


class AmbiguousMergeError(LoadRefused):
    """Multiple source rows match the same target row."""


class AppendOnlyViolationError(LoadRefused):
    """A write would update or delete rows in an append-only table."""


class ThresholdBreachError(LoadRefused):
    """A source breaches an error threshold."""


class MissingFilesError(LoadRefused):
    """A required source has no files in the requested timeslice."""


class LoadTypeRefused(LoadRefused):
    """A run requests a save mode that is not enabled for its dataflow or is unsafe for a target."""


class ConcurrentWriteError(Exception):
    """The table was modified after the writer read it. The write is safe to retry."""
