"""Shared result type for fitted models."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """A model's output ``rows`` and a small ``summary`` DataFrame of evaluation metrics."""

    name: str
    rows: DataFrame
    summary: DataFrame

    def reported(self) -> DataFrame:
        """Log the summary and return the rows."""
        for row in self.summary.collect():
            log.info("%s: %s", self.name, row.asDict())
        return self.rows
