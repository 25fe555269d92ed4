"""Normalize flags and statuses whose representation varies between systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
FAILED = "FAILED"
IN_PROGRESS = "IN_PROGRESS"

# Run log equivalents of SUCCESS and IN_PROGRESS.
LOGGED_SUCCESS = "COMPLETED"
LOGGED_IN_PROGRESS = "INPROGRESS"


def normalize_status(status: Column) -> Column:
    """Map run log statuses to their canonical values; unknown statuses pass through."""
    return (
        F.when(status == LOGGED_SUCCESS, SUCCESS)
        .when(status == LOGGED_IN_PROGRESS, IN_PROGRESS)
        .otherwise(status)
    )


def yes_no_flag(text: Column) -> Column:
    """Parse an exact ``Yes`` or ``No`` as a boolean; any other value becomes null."""
    return F.when(text == "Yes", True).when(text == "No", False)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def delete_flag(is_deleted: Column) -> Column:
    """Convert a boolean to the ``Y``/``N`` soft-delete flag used in stored tables."""
    return F.when(is_deleted, "Y").otherwise("N")
