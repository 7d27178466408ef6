"""Errors that callers are expected to handle."""


class UnusableData(ValueError):
    """The data cannot support the requested job, e.g. a class has too few samples for the number of folds."""
