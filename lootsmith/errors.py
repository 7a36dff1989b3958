"""Exceptions that abort a job before it publishes any output."""


class InvalidInput(ValueError):
    """A table, file or setting is missing or invalid."""


class PublishConflictError(RuntimeError):
    """The target is not in the state that this run expected, so nothing was published."""
