"""Centralized business rules for the mart's flags."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit

DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class BusinessRules:
    """Definitions and thresholds for age, readmissions, abnormal results and high utilizers."""

    as_of: date = date(2026, 1, 1)
    min_gap_days: int = 1
    max_gap_days: int = 30
    abnormal_statuses: tuple[str, ...] = ("high", "low", "critical")
    min_encounters: int = 6
    min_cost: int = 45000

    def age(self, birth_date: Column) -> Column:
        """Return the age at `as_of` in completed 365.25-day years, which can lag the calendar age."""
        return (datediff(lit(self.as_of), birth_date) / DAYS_PER_YEAR).cast("int")

    def is_readmission(self, discharge_date: Column, next_admit_date: Column) -> Column:
        return datediff(next_admit_date, discharge_date).between(
            self.min_gap_days, self.max_gap_days
        )

    def is_abnormal(self, result_status: Column) -> Column:
        """Check whether the status exactly matches an abnormal status. The measured value is ignored."""
        return result_status.isin(*self.abnormal_statuses)

    def is_high_utilizer(self, encounter_count: Column, cost: Column) -> Column:
        return (encounter_count >= self.min_encounters) | (cost >= self.min_cost)


DEFAULT_RULES = BusinessRules()
