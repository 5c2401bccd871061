"""Exception types raised by snapsift."""


class SnapsiftError(Exception):
    """Base class for errors raised by this library."""


class MissingBackupError(SnapsiftError):
    """A required backup does not exist. Treating it as empty would republish the whole table."""


class IncompleteStoreError(SnapsiftError):
    """A required delta, change set or summary is missing or incomplete."""


class ManifestTooLargeError(SnapsiftError):
    """The manifest lists more folders than a single job can safely track."""
