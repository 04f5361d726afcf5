"""Exception types that callers can handle individually."""


class LakeError(Exception):
    """Base class for errors raised by this library."""


class TableNotReady(LakeError):
    """Raised when a job requires a catalog table that has not been registered yet."""


class RowCountMismatch(LakeError):
    """Raised when the output row count of a rewrite differs from its input row count."""


class TypeConflict(LakeError):
    """Raised when files in a zone store the same column with incompatible types."""
