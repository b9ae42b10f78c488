"""Streams over a small made-up feed: restarts resume from the checkpoint,
late rows never overwrite newer scrapes, and replays add nothing."""

import datetime as dt
import os
import random
import tempfile

from catalogflow.operators import courses as C
from catalogflow.streaming import courses as SC
from catalogflow.streaming import structuring

SCHEMA = (
    "source string, run_id long, scraped_at timestamp_ntz, ingested_at timestamp_ntz, subject_text string, "
    "ordinal long, heading string, code string, name string, credits string, description string, offerings string, "
    "restrictions string, departments string, requisites string, location string, offered string"
)


def _row(run, scraped, ingested, code, name):
    t = dt.datetime(2025, 1, 1)
    return ("s", run, t + dt.timedelta(days=scraped), t + dt.timedelta(days=ingested), "Subj", 0, "h", code, name,
            "0.50 Credits", "", "", "", "", "", "", "")


def test_course_upsert_stream_restart_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed, table, ckpt = (os.path.join(root, x) for x in ("feed", "table", "ckpt"))
    batches = [
        [_row(1, 0, 0, "AA*1000", "old"), _row(1, 0, 0, " BB*2000 ", "b1")],
        [_row(2, 7, 7, "AA*1000", "new"), _row(2, 7, 7, "", "dropped")],
        # A late copy of run 1 arrives after run 2: it must not win.
        [_row(1, 0, 20, "AA*1000", "late-old"), _row(3, 14, 14, "CC*3000", "c")],
    ]
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"b{i}"))
    schema = spark.createDataFrame([], SCHEMA).schema
    SC.run_course_upsert(spark, feed + "/*", table, ckpt, schema)
    spark.createDataFrame(batches[2], SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "b2"))
    SC.run_course_upsert(spark, feed + "/*", table, ckpt, schema)
    SC.run_course_upsert(spark, feed + "/*", table, ckpt, schema)  # nothing new: a no-op
    got = {r["code"]: r["name"] for r in SC.current_courses(spark, table).collect()}
    assert got == {"AA*1000": "new", "BB*2000": "b1", "CC*3000": "c"}
    everything = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    batch = {r["code"]: r["r"]["name"] for r in SC.newest_per_course(everything).collect()}
    assert batch == got
    assert C.clean_courses(everything).count() == 5


def test_structuring_takes_each_keys_first_usable_row_whatever_the_order_of_files(spark, tmp_path):
    """Rows are made up for the test; every third text has no usable reply."""
    rng = random.Random(6)
    rows = [(n, "s", f" K{rng.randrange(12)}", f"text {rng.randrange(9)}") for n in range(80)]
    replies = [(i, "m", "requisite", "p", f"text {i}", 1, '{"type":"EQUIVALENT"}' if i % 3 else "{}", None, dt.datetime(2025, 1, 1)) for i in range(9)]
    replies = spark.createDataFrame(replies, "reply_id long, model string, task string, prompt_version string, input_text string, attempt int, reply string, error string, replied_at timestamp_ntz")
    ledger = spark.createDataFrame([("s", "processed", "K3")], "source string, ledger string, course_code string")
    schema = "row_no long, source string, course_code string, requisites string"
    feed, results, failures, checkpoint = (str(tmp_path / name) for name in ("feed", "results", "failures", "checkpoint"))
    shuffled = rng.sample(rows, len(rows))
    for part in range(4):
        spark.createDataFrame(shuffled[part::4], schema).coalesce(1).write.mode("append").parquet(feed)
        if part % 2:
            structuring.run_structuring(spark, feed, results, failures, checkpoint, spark.read.parquet(feed).schema, ledger, replies)
    expected = {}
    for n, _, key, text in rows:
        if int(text[5:]) % 3 and key != " K3":
            expected.setdefault(key.strip(), n)
    got = structuring.structured_results(spark, results).collect()
    assert len(got) == len(expected) and {r.course_code: r.row_no for r in got} == expected


def test_many_small_files_are_one_batch(spark, tmp_path):
    feed, table, checkpoint = (str(tmp_path / name) for name in ("feed", "table", "checkpoint"))
    rows = spark.createDataFrame([_row(1, 0, 0, f"AA*{n}", "a") for n in range(1000, 1012)], SCHEMA)
    rows.repartition(6).write.parquet(feed)
    SC.run_course_upsert(spark, feed, table, checkpoint, rows.schema)
    assert [f for f in os.listdir(table) if f.startswith("batch_id=")] == ["batch_id=0"]
    assert SC.current_courses(spark, table).count() == 12
