"""Physical-plan checks on the native jobs: no Python evaluation, no
Cartesian or nested-loop joins, and nothing funnelled into one partition
(an unpartitioned window or a global sort would show as a single-partition
exchange)."""

import contextlib
import io
import os

import pytest

from catalogflow.plans import catalog_jobs as jobs

NATIVE = (
    "clean_courses", "credits_and_level", "terms_offered", "antirequisites", "strip_antirequisites",
    "offering_summary", "enrich_departments", "split_headings", "subject_catalog", "clean_sections",
    "typed_sections", "run_counts", "nest_by_subject", "subject_courses", "section_seat_summary",
    "validate_courses", "validate_programs", "course_change_log", "snapshot_diff", "dedupe_by_key",
    "merge_insert", "merge_force", "merge_summary", "has_requisites", "strip_boilerplate", "key_ledger",
    "pending_rows", "assign_batches", "approx_distinct_texts", "normalize_text", "clean_overviews",
    "catalog_growth", "stale_subjects", "upsert_latest_run",
)
FORBIDDEN = ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NATIVE)
def test_native_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


@pytest.mark.parametrize("name", ("offering_summary", "run_counts", "snapshot_diff", "load_courses_upsert"))
def test_scans_read_only_needed_columns(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "code:string" in line]
    assert schemas
    wide = ("sections", "description") if name in ("offering_summary", "run_counts") else ("heading", "ordinal")
    for line in schemas:
        assert not any(f"{c}:" in line for c in wide), line
