"""Exceptions for failures that the user can fix, as opposed to bugs in the code."""


class MissingInputError(LookupError):
    """Raised when a required table or folder, or the argument giving its location, is missing."""


class DataTestError(Exception):
    """Raised when a data test fails and the caller treats failures as errors."""
