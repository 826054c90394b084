"""Exceptions for job failures caused by data rather than by bugs."""


class DataError(Exception):
    """Base class for data errors."""


class MalformedCatalogError(DataError):
    """A catalog line cannot be parsed and strict mode is enabled."""


class ReconciliationError(DataError):
    """Profile totals do not reconcile with the source baskets."""


class TaxonomyChangedError(DataError):
    """A job was resumed with a different taxonomy from the one used for its stored counts."""


class ReceiptsChangedError(DataError):
    """Receipts already included in the stored counts were resubmitted with different content."""


class TableOwnershipError(DataError):
    """A job would append to a table written by another job, or by a run whose checkpoint is lost."""


class RowTooLargeError(DataError):
    """A result row would exceed Spark's row size limit."""


class ErasureIncompleteError(DataError):
    """Customers were erased from the current tables but remain in files from an earlier run."""
