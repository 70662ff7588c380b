"""Errors that users can fix by changing the input or the job order."""


class InputError(ValueError):
    """Raised for invalid input, such as an unknown genome, an empty sample sheet or a malformed file."""


class MissingOutputError(FileNotFoundError):
    """Raised when the required output of an upstream job is missing or incomplete."""


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit does not converge within tolerance. Partial results are never returned."""
