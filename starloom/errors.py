"""Exceptions that abort a job before it commits any output."""


class WarehouseError(Exception):
    """Base class for Starloom exceptions."""


class ConfigurationError(WarehouseError):
    """A required setting is missing or invalid."""


class DeliveryError(WarehouseError):
    """An extract or its manifest cannot be loaded as delivered."""


class IntegrityError(WarehouseError):
    """Written rows violate a key constraint, exceed a declared limit or fail a control total check."""


class ConcurrentWriteError(WarehouseError):
    """A concurrent job modified the same tables first; retry against the latest snapshot."""
