"""Errors that stop a job before it publishes anything."""


class CovermillError(Exception):
    """Base class for this library's custom exceptions."""


class SchemaError(CovermillError):
    """An input is missing a required column, or a column has an incompatible type."""


class MissingInputError(CovermillError):
    """A listed file or a stored table does not exist."""


class ControlError(CovermillError):
    """A control failed: rows or amounts changed unexpectedly, or the calendar range is too short."""


class ConfigurationError(CovermillError):
    """A required Spark session setting is missing, or a path can't be used."""


class TariffOutageError(CovermillError):
    """The tariff was unavailable for longer than the pricing run's timeout."""
