"""Exceptions for input and configuration problems, as opposed to bugs."""


class AirshedError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class MissingColumnError(AirshedError):
    """An export is missing a required column."""


class MalformedInputError(AirshedError):
    """A job in strict mode encountered input that it cannot parse."""


class NoResultsError(AirshedError):
    """No stored results were found in the expected directory."""


class ConfigurationError(AirshedError):
    """The session or a location is misconfigured for the job."""


class ConvergenceError(AirshedError):
    """A model could not be fitted to the data."""


class RowCountMismatchError(AirshedError):
    """A job's output row count does not reconcile with its input."""
