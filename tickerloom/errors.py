"""Exceptions raised for invalid job inputs."""

from __future__ import annotations

from collections.abc import Iterable


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


class MissingClassError(ValueError):
    """Raised when a classifier cannot be fitted because the training data is missing a class."""


def require_columns(
    available: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise `MissingColumnError` listing any required columns missing from the input."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(
            f"{input_name} lacks the column(s) {', '.join(missing)}; found: {', '.join(available)}"
        )
