"""Run states of the managed Spark service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# States in which a run has stopped changing; the submitter stops waiting at the
# first of these it sees.
TERMINAL_STATES = ("SUCCESS", "FAILED", "CANCELLING", "CANCELLED")

# Every state the service reports, exact text.
VALID_STATES = (
    "SUBMITTED",
    "PENDING",
    "SCHEDULED",
    "RUNNING",
    "SUCCESS",
    "FAILED",
    "CANCELLING",
    "CANCELLED",
)

# Status of a run that has no terminal poll and whose latest state is unknown.
INITIAL_STATE = "PENDING"

SUCCESS = "SUCCESS"
FAILED = "FAILED"
CANCELLED_STATES = ("CANCELLING", "CANCELLED")


def is_terminal(state: Column) -> Column:
    """True for an exact terminal state, false otherwise (also for null)."""
    return F.coalesce(state.isin(*TERMINAL_STATES), F.lit(False))


def poll_order() -> Column:
    """Order of polls within a run: observation time, then poll id."""
    return F.struct(F.col("observed_at"), F.col("poll_id"))
