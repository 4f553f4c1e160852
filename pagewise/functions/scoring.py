"""The dwell-to-score model of the engagement report.

Dwell values are milliseconds per page; ``-1`` marks a download and ``-2`` a
skipped page.  Every value of the model is a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoreModel:
    """Score thresholds and values; the defaults are the production model."""

    download_dwell: int = -1
    download_score: int = 5
    skip_dwell: int = -2
    skip_score: int = -1
    short_min: int = 0
    short_score: int = 0
    mid_min: int = 1000
    mid_score: int = 1
    long_min: int = 3000
    long_score: int = 2
    other_score: int = 0

    def score(self, dwell: Column) -> Column:
        """Integer score of one dwell value."""
        return (
            F.when(dwell == self.download_dwell, F.lit(self.download_score))
            .when(dwell == self.skip_dwell, F.lit(self.skip_score))
            .when((dwell >= self.short_min) & (dwell < self.mid_min), F.lit(self.short_score))
            .when((dwell >= self.mid_min) & (dwell < self.long_min), F.lit(self.mid_score))
            .when(dwell >= self.long_min, F.lit(self.long_score))
            .otherwise(F.lit(self.other_score))
        ).cast("int")

    def score_vector(self, dwell: Column) -> Column:
        """Map an array of dwell values to scores, keeping length and order."""
        return F.transform(dwell, self.score)


DEFAULT_MODEL = ScoreModel()
