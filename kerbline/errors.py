"""Exceptions that jobs raise instead of writing an incorrect or empty table."""


class KerblineError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(KerblineError):
    """A required directory, file or table does not exist."""


class MissingColumnsError(KerblineError):
    """An input exists but is missing required columns."""


class NoSnapshotError(KerblineError):
    """The bronze directory contains no publishable snapshot."""


class ArchiveMismatchError(KerblineError):
    """The archive does not contain an exact copy of a bronze document."""


class UnmergeableSummaryError(KerblineError):
    """New vehicles cannot be merged into a summary hour because its existing ones are unknown."""


class NoSharedFolderError(KerblineError):
    """The cluster has no shared directory configured for executors' intermediate results."""
