"""Exceptions raised during a load."""


class ManifestError(ValueError):
    """The manifest cannot be read, or one of its entries is incomplete."""


class SchemaError(ValueError):
    """A batch or table is missing a required column, or has a column that cannot be stored."""


class GateError(ValueError):
    """A batch failed a data quality gate."""


class MissingTableError(LookupError):
    """The requested table does not exist in the lake."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this job read it."""
