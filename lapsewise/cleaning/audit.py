"""Collect data quality metrics for a table in the same pass that writes it."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if

from lapsewise.functions.text import format_percent
from lapsewise.operators.columns import data_columns
from lapsewise.operators.duplicates import Keep, duplicate_counts
from lapsewise.operators.missing import is_missing


class Audit:
    """Hooks for collecting metrics during cleaning. This base class is a no-op."""

    def count_duplicates(self, groups: DataFrame, keep: Keep = "first") -> DataFrame:
        """Record duplicate counts from the output of ``group_duplicates`` and pass it through."""
        return groups

    def count_missing(self, df: DataFrame, stage: str) -> DataFrame:
        """Record each column's missing-value rate at ``stage`` and pass the rows through."""
        return df

    def add_finding(self, name: str, df: DataFrame) -> None:
        """Record a table of data quality issues to be corrected at the source."""


class RecordingAudit(Audit):
    """Collects metrics with ``DataFrame.observe``, which avoids an extra scan.

    Read the metrics only after the cleaned output has been written; reads block until then.
    """

    def __init__(self) -> None:
        self.findings: dict[str, DataFrame] = {}
        self._duplicates = Observation()
        self._missing: dict[str, Observation] = {}

    def count_duplicates(self, groups: DataFrame, keep: Keep = "first") -> DataFrame:
        return groups.observe(self._duplicates, *duplicate_counts(keep))

    def count_missing(self, df: DataFrame, stage: str) -> DataFrame:
        missing_rates = [
            format_percent(count_if(is_missing(df, name)), count("*")).alias(name)
            for name in data_columns(df)
        ]
        return df.observe(
            self._missing.setdefault(stage, Observation()), *missing_rates
        )

    def add_finding(self, name: str, df: DataFrame) -> None:
        self.findings[name] = df

    def duplicates(self) -> dict[str, int]:
        """Return the rows_before, duplicate_rows, rows_removed and rows_after counts."""
        return self._duplicates.get

    def missing_shares(self) -> dict[str, dict[str, str | None]]:
        """Return the missing-value rate per stage and column, formatted like ``3.12%``."""
        return {stage: observation.get for stage, observation in self._missing.items()}


NO_AUDIT = Audit()
