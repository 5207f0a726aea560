"""Exceptions that abort a job before it writes."""


class RingbookError(Exception):
    """Base class for errors raised explicitly by this package."""


class UnfinishedWriteError(RingbookError):
    """A table overwrite is incomplete, so a read could miss rows."""


class StatementError(RingbookError, ValueError):
    """The SQL statement is missing or references an unknown table."""


class SchemaError(RingbookError):
    """Columns or types do not match the table's declared schema."""


class ConstraintError(RingbookError):
    """Rows violate a not-null or key constraint. ``violations`` maps (rule, column) to the violation count."""

    def __init__(self, violations: dict[tuple[str, str], int]):
        self.violations = violations
        details = (
            f"{rule} on {column}: {n}"
            for (rule, column), n in sorted(violations.items())
        )
        super().__init__(f"constraints broken ({', '.join(details)})")


class RowCountError(RingbookError):
    """A change would affect a different number of rows than expected."""
