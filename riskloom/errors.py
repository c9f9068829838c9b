"""Exceptions for expected job failures. The CLI reports them without a stack trace."""


class RiskloomError(Exception):
    """Base class for all expected failures."""


class MissingOutputError(RiskloomError, FileNotFoundError):
    """A model, fitted state or table from an upstream job is missing."""


class UnusableDataError(RiskloomError, ValueError):
    """The input is unsuitable for the job, such as training data with only one class."""


class SettingsError(RiskloomError, ValueError):
    """A setting is unknown, missing or out of range."""


class SizeLimitError(RiskloomError, ValueError):
    """Data that must stay small, such as a list of categories, exceeds its size limit."""
