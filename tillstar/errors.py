"""Exceptions for data, request and configuration problems that a caller can act on."""


class TillstarError(Exception):
    """Base class for all tillstar errors."""


class DataError(TillstarError, ValueError):
    """The input data violates a rule and the job cannot continue."""


class RequestError(TillstarError, ValueError):
    """The requested column, measure or table is not available."""


class ConvergenceError(TillstarError):
    """A solver reached its iteration limit before converging to the required tolerance."""


class SetupError(TillstarError):
    """A required session or environment setting is missing."""


class DatabaseError(TillstarError):
    """A relational database rejected a statement, or its contents do not match the data written."""
