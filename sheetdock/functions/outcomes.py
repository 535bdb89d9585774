"""Run statuses, exit codes and status labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "success"
ALREADY_PROCESSED = "already_processed"
SOURCE_MISSING = "source_missing"
STAGE_FAILED = "stage_failed"
TARGET_FAILED = "target_failed"

# Exit code returned to the scheduler for each status.
EXIT_CODES = {
    SUCCESS: 0,
    ALREADY_PROCESSED: 0,
    STAGE_FAILED: 1,
    TARGET_FAILED: 1,
    SOURCE_MISSING: 2,
}


def run_log_status() -> Column:
    """Derive the status of a run log row from its step results."""
    return F.expr(f"""
        CASE WHEN coalesce(file_path, '') = '' THEN '{SOURCE_MISSING}'
             WHEN same_checksum THEN '{ALREADY_PROCESSED}'
             WHEN stage_rc IS DISTINCT FROM 0 THEN '{STAGE_FAILED}'
             WHEN target_rc IS DISTINCT FROM 0 THEN '{TARGET_FAILED}'
             ELSE '{SUCCESS}' END""")


def exit_code(status_col: str = "status") -> Column:
    when_clauses = " ".join(
        f"WHEN '{status}' THEN {code}" for status, code in EXIT_CODES.items()
    )
    return F.expr(f"CASE {status_col} {when_clauses} END")


def has_failed(status_col: str = "status") -> Column:
    return exit_code(status_col) != 0


def status_label(status_col: str = "status") -> Column:
    return F.when(has_failed(status_col), "Failure").otherwise("Success")


def has_deployed_script() -> Column:
    """Return whether a feed's ``load_script`` matches the expected name, ``<target_table>.sql``."""
    return F.expr("load_script = concat(target_table, '.sql')")
