"""Result statuses and exit codes for jobs and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

PASS = "PASS"
FAIL = "FAIL"
# The job was rejected before it made any changes.
REJECTED = "REJECTED"

EXIT_CODES = {PASS: 0, FAIL: 1, REJECTED: 2}


def pass_fail_status(condition: Column) -> Column:
    """Return PASS if the condition is true, or FAIL if it is false or null."""
    return when(condition, PASS).otherwise(FAIL)
