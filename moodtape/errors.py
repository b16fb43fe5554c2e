"""User-facing exceptions with actionable messages."""


class StudyError(Exception):
    """Raised when a job cannot run with the given inputs or options."""
