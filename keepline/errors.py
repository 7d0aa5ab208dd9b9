"""Exceptions for expected job failures."""


class KeeplineError(RuntimeError):
    """Base class for errors raised explicitly by jobs."""


class MissingInputError(KeeplineError):
    """A required table, column, model or setting is missing."""


class UsageError(KeeplineError):
    """The job was invoked in an unsafe way."""


class DataCheckError(KeeplineError):
    """A required data validation check failed."""


def ensure(condition: bool, message: str) -> None:
    """Raise ``DataCheckError`` with ``message`` if ``condition`` is false."""
    if not condition:
        raise DataCheckError(message)
