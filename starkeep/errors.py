"""Exceptions that abort a job before it publishes anything."""


class JobError(Exception):
    """A job was aborted, leaving the published tables unchanged."""


class ConstraintError(JobError):
    """Rows violate a unique key, foreign key or other declared constraint."""


class WatermarkError(JobError):
    """The warehouse's load watermark cannot be determined."""


class StoreError(JobError):
    """A table or shared directory is missing, or a concurrent writer published first."""
