"""Library exceptions that callers can handle separately from Spark errors."""


class TouchlineError(RuntimeError):
    """Base class of the library's errors."""


class MissingInputError(TouchlineError):
    """A job's input is missing, empty or unreadable."""


class ConvergenceError(TouchlineError):
    """An iterative fit reached its iteration limit before converging."""
