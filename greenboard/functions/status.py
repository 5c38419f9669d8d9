"""Mapping of each CI provider's raw status vocabulary to PASSED / FAILED.

Every mapping is a plain `when` chain so it stays inside whole-stage codegen.
A mapping returns null where the provider's rule drops the record, and the
literal REJECT where the rule treats the value as an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSED = "PASSED"
FAILED = "FAILED"
FLAKY = "FLAKY"
REJECT = "REJECT"

# Build-event log summaries: these raw statuses count as a failure.
LOG_FAILED_STATUSES = ["FAILED", "TIMEOUT", "NO_STATUS"]

# Release test results: these raw statuses count as a pass.
RELEASE_PASSED_STATUSES = ["finished", "success"]

# Check suite conclusions.
CHECK_PASSED_CONCLUSIONS = ["success"]
CHECK_FAILED_CONCLUSIONS = ["cancelled", "failure", "skipped", "stale", "timed_out"]
CHECK_DROPPED_CONCLUSIONS = ["action_required", "neutral"]

# Hosted CI job states.
HOSTED_PASSED_STATES = ["passed"]
HOSTED_FAILED_STATES = ["errored", "failed"]

# Hosted CI job states that mean the job has not finished yet.
HOSTED_UNFINISHED_STATES = ["created", "started"]


def log_status(raw: Column) -> Column:
    """Build-log summary status: failures fold to FAILED, others unchanged."""
    return F.when(raw.isin(LOG_FAILED_STATUSES), F.lit(FAILED)).otherwise(raw)


def release_status(raw: Column) -> Column:
    """Release result status: finished/success pass, everything else fails."""
    return F.when(raw.isin(RELEASE_PASSED_STATUSES), F.lit(PASSED)).otherwise(F.lit(FAILED))


def check_status(conclusion: Column) -> Column:
    """Check suite conclusion: null for dropped values, REJECT for unknown ones."""
    return (
        F.when(conclusion.isin(CHECK_PASSED_CONCLUSIONS), F.lit(PASSED))
        .when(conclusion.isin(CHECK_FAILED_CONCLUSIONS), F.lit(FAILED))
        .when(conclusion.isin(CHECK_DROPPED_CONCLUSIONS), F.lit(None).cast("string"))
        .otherwise(F.lit(REJECT))
    )


def hosted_status(state: Column) -> Column:
    """Hosted CI job state: passed / errored / failed; anything else is dropped."""
    return (
        F.when(state.isin(HOSTED_PASSED_STATES), F.lit(PASSED))
        .when(state.isin(HOSTED_FAILED_STATES), F.lit(FAILED))
        .otherwise(F.lit(None).cast("string"))
    )


def build_job_status(state: Column, passed: Column) -> Column:
    """Pipeline job: only FINISHED jobs count; then the passed flag decides."""
    return (
        F.when(state != F.lit("FINISHED"), F.lit(None).cast("string"))
        .when(state.isNull(), F.lit(None).cast("string"))
        .when(passed == F.lit(True), F.lit(PASSED))
        .otherwise(F.lit(FAILED))
    )
