"""Validation of job arguments passed by a scheduler or an operator."""

from __future__ import annotations

from datetime import date


def as_date(value: date | str) -> date:
    """Return a date from a ``date`` or a YYYY-MM-DD string. Raise ``ValueError`` for anything else."""
    parsed = date.fromisoformat(str(value))
    if parsed.isoformat() != str(value):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return parsed
