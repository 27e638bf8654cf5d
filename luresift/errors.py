"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """A job cannot continue; the error message explains how to fix the problem."""


class MissingInputError(JobError, FileNotFoundError):
    """An input table does not exist or has no complete version."""


class TooFewExamplesError(JobError, ValueError):
    """A class has too few labelled rows to fit or validate a model."""
