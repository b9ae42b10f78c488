"""Jobs against their DuckDB reference SQL on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from catalogflow.plans import catalog_jobs, oracles

TABLES = (
    "course_records", "requisite_rows", "processing_ledger", "golden_records", "departments", "model_replies", "subject_links",
    "program_tiles",
)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(oracles.all_sql()))
def test_job_matches_reference_sql(spark, data_root, name):
    sf = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf, t + '.parquet')}')")
    expected = con.execute(oracles.all_sql()[name])
    cols = [d[0] for d in expected.description]
    want = _rows(expected.fetchall())
    got_df = getattr(catalog_jobs, name)(spark, sf).select(*cols)
    got = _rows(tuple(r) for r in got_df.collect())
    assert len(got) == len(want)
    assert got == want


def test_incremental_upsert_equals_full_load(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    full = catalog_jobs.load_courses_upsert(spark, sf)
    inc = catalog_jobs.upsert_latest_run(spark, sf).select(*full.columns)
    assert _rows(tuple(r) for r in inc.collect()) == _rows(tuple(r) for r in full.collect())
