"""Runnable jobs: each reads the catalog tables of one data folder and
returns the job's result DataFrame, lazily.

Every function has the signature (spark, data_dir) -> DataFrame.  The
operators they call take DataFrames, so the same logic runs on any table
with the same columns (another institution, a stream's micro-batch).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.operators import courses as C
from catalogflow.operators import golden as G
from catalogflow.operators import history as H
from catalogflow.operators import history_table as HT
from catalogflow.operators import program_plans as PP
from catalogflow.operators import programs as P
from catalogflow.operators import prompt_review as PR
from catalogflow.operators import reports as RP
from catalogflow.operators import rules as R
from catalogflow.operators import selection as SEL
from catalogflow.operators import structure as S
from catalogflow.session import broadcast_if_small, checkpointer, work_path
from catalogflow.sources import pages as PG
from catalogflow.sources.tables import read_table


log = logging.getLogger("catalogflow")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _report(spark: SparkSession, name: str, summary: DataFrame) -> None:
    """Write what a job has to tell besides its result as a table of its own."""
    path = work_path(spark, "reports", name)
    summary.write.parquet(path)
    log.info("%s: report in %s", name, path)


# ---- courses ---------------------------------------------------------------


def clean_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_courses(_t(spark, data_dir, "course_records")).select(
        "source", "run_id", "subject_text", "ordinal", "ingested_at", *C.COURSE_TEXT_FIELDS
    )


def credits_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.credits_and_level(C.clean_courses(_t(spark, data_dir, "course_records")))


def terms_offered(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.terms_offered(_t(spark, data_dir, "course_records"))


def antirequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.antirequisites(C.clean_courses(_t(spark, data_dir, "course_records")))


def strip_antirequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.strip_antirequisites(C.antirequisites(C.clean_courses(_t(spark, data_dir, "course_records"))))


def offering_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.offering_summary(_t(spark, data_dir, "course_records"), _t(spark, data_dir, "departments"))


def enrich_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.enrich_departments(_t(spark, data_dir, "course_records"), _t(spark, data_dir, "departments"))


def split_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_headings(_t(spark, data_dir, "course_records"))


def subject_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.subject_catalog(_t(spark, data_dir, "subject_links"))


def clean_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_sections(C.clean_courses(_t(spark, data_dir, "course_records")))


def wrap_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.wrap_sections(C.clean_courses(_t(spark, data_dir, "course_records")))


def typed_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.typed_sections(C.clean_sections(C.clean_courses(_t(spark, data_dir, "course_records"))))


# ---- rule trees ------------------------------------------------------------


_NODE_OUT = ("path", "n_children", "type", "courses", "course", "count", "credits", "percentage", "program", "description", "value")


def _golden(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "golden_records")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_courses(_t(spark, data_dir, "course_records"))


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "model_replies")


def rule_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of every curated tree; records that aren't trees are reported."""
    golden = _golden(spark, data_dir)
    _report(spark, "rule_nodes", R.rejected_trees(golden, "record_no", "prerequisites"))
    return R.rule_nodes(golden, "record_no", "prerequisites")


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.violations(_golden(spark, data_dir), "record_no", "prerequisites")


def validate_rules_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.violations(_golden(spark, data_dir), "record_no", "prerequisites", strict=True)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status per curated tree; the quarantined rows are appended with their
    reason to a reject table and the run continues with the valid rows."""
    golden = _golden(spark, data_dir)
    status = R.quarantine(golden, "record_no", "prerequisites")
    _valid, rejects = R.split_quarantine(golden, "record_no", "prerequisites")
    rejects.join(golden.select("record_no", "source", "prerequisites"), "record_no").write.mode("append").parquet(
        work_path(spark, "quarantine")
    )
    return status


def simplify_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplified nodes of every curated tree; records that are rejected are reported."""
    golden = _golden(spark, data_dir)
    _report(spark, "simplify_rules", R.rejected_trees(golden, "record_no", "prerequisites", simplified=True))
    return R.simplify_rules(golden, "record_no", "prerequisites").select("record_no", *_NODE_OUT)


def decode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.decode_replies(_replies(spark, data_dir))


def structure_requisites(spark: SparkSession, data_dir: str) -> DataFrame:
    trees = S.structure_requisites(_clean(spark, data_dir), _replies(spark, data_dir))
    return R.explode_nodes(trees, ["text"], "tree")


def parse_requisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule trees by the written grammar, without a model; reports the share of
    curated trees that it reproduces exactly."""
    texts = SEL.strip_boilerplate(_requisite_rows(spark, data_dir)).select(F.col("cleaned").alias("text"))
    _report(spark, "parse_requisites", PR.grammar_share(_golden(spark, data_dir)))
    return R.explode_nodes(PR.parse_requisites(texts), ["text"], "tree", ("path", "n_children", "type", "courses", "course", "count", "credits", "percentage", "program", "value"))


def requisite_text_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts whose tree changed from one prompt version to the next."""
    return PR.requisite_text_drift(_t(spark, data_dir, "prompt_trials"))


def prompt_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model and prompt version scored against the curated trees."""
    return PR.prompt_scorecard(_t(spark, data_dir, "prompt_trials"), _golden(spark, data_dir))


def structure_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    trees = S.structure_restrictions(_clean(spark, data_dir))
    return R.explode_nodes(trees, ["text"], "tree", ("path", "n_children", "type", "program", "value"))


def combine_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.combine_rules(_clean(spark, data_dir), _replies(spark, data_dir)).select("source", "code", *_NODE_OUT)


def extract_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.extract_groups(S.requisite_texts(_clean(spark, data_dir)))


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.render_prompts(S.requisite_texts(_clean(spark, data_dir)))


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token estimate per prompt; reports how many prompts are flagged and
    the largest share of the context window."""
    budget = S.token_budget(S.render_prompts(S.requisite_texts(_clean(spark, data_dir))))
    _report(spark, "token_budget", S.token_budget_report(budget))
    return budget


def approx_prompt_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.prompt_token_quantiles(_clean(spark, data_dir))


# The cache is keyed by this model and prompt version.
CACHE_MODEL = "catalog-tuned-s2"
CACHE_PROMPT_VERSION = "p4"


def cached_results(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = S.requisite_texts(_clean(spark, data_dir))
    return S.cached_results(texts, _replies(spark, data_dir), CACHE_MODEL, CACHE_PROMPT_VERSION)


def inference_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.inference_cost_estimate(_clean(spark, data_dir), _replies(spark, data_dir))


def structuring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.structuring_coverage(_clean(spark, data_dir), _replies(spark, data_dir))


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_texts(_t(spark, data_dir, "course_records"))


def prerequisite_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.prerequisite_edges(_clean(spark, data_dir), _replies(spark, data_dir))


def dangling_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dangling_prerequisites(_clean(spark, data_dir), _replies(spark, data_dir))


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = S.prerequisite_edges(_clean(spark, data_dir), _replies(spark, data_dir))
    return S.prerequisite_closure(edges, checkpointer(spark))


# ---- golden dataset --------------------------------------------------------


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.dedupe_by_key(_golden(spark, data_dir))


def merge_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.merge_insert(_golden(spark, data_dir))


def merge_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.merge_force(_golden(spark, data_dir))


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.merge_summary(_golden(spark, data_dir))


def golden_dataset_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every incoming batch into base (insert mode), write the merged
    dataset partitioned by source, and report the counters per source."""
    merged, counts = G.golden_dataset_update(_golden(spark, data_dir))
    path = work_path(spark, "golden_dataset")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(path)
    _report(spark, "golden_dataset_update", counts)
    return spark.read.schema(merged.schema).parquet(path).select(*merged.columns)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat-style examples, also written as JSON Lines; skipped records are reported."""
    examples, skipped = G.chat_examples(_golden(spark, data_dir))
    _report(spark, "chat_examples", skipped.select("source", "course_code", "reason"))
    examples.select(F.to_json(F.struct("messages")).alias("value")).write.text(work_path(spark, "chat_examples"))
    return examples


def instruction_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.instruction_examples(_golden(spark, data_dir))


def training_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fine-tuning file (one JSON line per example) and report the
    skipped records per reason."""
    examples, skipped = G.training_rows(_golden(spark, data_dir))
    G.write_training_file(examples, work_path(spark, "training_file"))
    _report(spark, "training_file_export", skipped.groupBy("reason").count())
    return examples


def attach_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.attach_golden(_clean(spark, data_dir), _golden(spark, data_dir))


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append base then each batch to a results table under the shared work
    folder, and read the table back."""
    path = work_path(spark, "append_results")
    tagged = G.append_batches(_golden(spark, data_dir))
    G.append_results(tagged, path)
    return spark.read.parquet(path)


# ---- requisite rows --------------------------------------------------------


def _requisite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "requisite_rows")


def has_requisites(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.has_requisites(_requisite_rows(spark, data_dir))


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.strip_boilerplate(_requisite_rows(spark, data_dir))


def first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.first_n(_requisite_rows(spark, data_dir))


SAMPLE_SIZE = 50
SAMPLE_SEED = 42


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.sample_n(SEL.has_requisites(_requisite_rows(spark, data_dir)), SAMPLE_SIZE, SAMPLE_SEED)


def key_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.key_ledger(_t(spark, data_dir, "processing_ledger"))


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.pending_rows(_requisite_rows(spark, data_dir), _t(spark, data_dir, "processing_ledger")).select(
        "row_no", "source", "course_code"
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = SEL.has_requisites(SEL.pending_rows(_requisite_rows(spark, data_dir), _t(spark, data_dir, "processing_ledger")))
    return SEL.assign_batches(rows)


# ---- history and reports ---------------------------------------------------


def course_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.course_change_log(_clean(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.snapshot_diff(_clean(spark, data_dir))


def load_courses_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current course table after every run, written partitioned by source."""
    current = H.load_courses_upsert(_clean(spark, data_dir))
    path = work_path(spark, "current_courses")
    current.write.partitionBy("source").parquet(path)
    return spark.read.schema(current.schema).parquet(path).select(*current.columns)


def load_programs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The program version history, written partitioned by source."""
    history = H.load_programs_history(_t(spark, data_dir, "program_calendars"))
    path = work_path(spark, "program_history")
    history.write.partitionBy("source").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def load_programs_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The program history after loading each source's newest run into it."""
    calendars = _calendars(spark, data_dir).where("tabs is not null and calendar_url is not null")
    newest = broadcast_if_small(calendars.groupBy("source").agg(F.max("run_id").alias("newest")))
    runs = calendars.join(newest, "source")
    path = work_path(spark, "program_history")
    for run in ("run_id < newest", "run_id = newest"):
        HT.load_run(spark, path, runs.where(run))
    return HT.read_history(spark, path)


def program_courses_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every program version's courses as they were listed when it took effect."""
    return PP.program_courses_as_of(_calendars(spark, data_dir), _clean(spark, data_dir))


def program_plan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each program's term sequence meets its courses' prerequisites."""
    return PP.program_plan_check(_calendars(spark, data_dir), _clean(spark, data_dir), _replies(spark, data_dir))


def raw_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows, appended to the audit table (never rewritten)."""
    audit = H.raw_audit(_t(spark, data_dir, "course_records"))
    H.write_audit(audit, work_path(spark, "raw_audit"))
    return audit


def write_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each source's latest run into a source-partitioned folder with
    dynamic partition overwrite, then read the folder back."""
    path = work_path(spark, "snapshots")
    cols = ["source", "run_id", "subject_text", "ordinal", "heading", "code", "requisites"]
    H.write_snapshot(H.latest_run_rows(_t(spark, data_dir, "course_records").select(*cols)), path)
    return spark.read.parquet(path).select(*cols)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.run_counts(_t(spark, data_dir, "course_records"))


def nest_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.nest_by_subject(_t(spark, data_dir, "course_records"))


def subject_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_run = H.latest_run_rows(_t(spark, data_dir, "course_records"))
    return RP.subject_courses(_t(spark, data_dir, "subject_links"), C.clean_courses(latest_run))


def section_seat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.section_seat_summary(_clean(spark, data_dir))


def validate_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.validate_courses(C.latest_courses(_clean(spark, data_dir), columns=("name", "credits", "sections")))


def validate_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.validate_programs(_t(spark, data_dir, "program_tiles"))


# ---- programs --------------------------------------------------------------


def _calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "program_calendars")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.normalize_text(_calendars(spark, data_dir))


def clean_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_overviews(_calendars(spark, data_dir))


def requirement_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.requirement_headers(_calendars(spark, data_dir))


def credit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.credit_summaries(_calendars(spark, data_dir))


def program_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.program_sequence(_calendars(spark, data_dir))


def electives_and_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.electives_and_notes(_calendars(spark, data_dir))


def transform_programs_universal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universal program records, written with their quarantine table."""
    programs, quarantined = P.universal_programs(_calendars(spark, data_dir), _t(spark, data_dir, "program_tiles"))
    root = work_path(spark, "universal_programs")
    programs.write.partitionBy("source").parquet(root + "/programs")
    quarantined.write.partitionBy("source").parquet(root + "/quarantine")
    return spark.read.schema(programs.schema).parquet(root + "/programs").select(*programs.columns)


def universal_program_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete program records, written as JSON documents; invalid programs are set aside."""
    calendars = _calendars(spark, data_dir)
    programs, quarantined = P.universal_programs(calendars, _t(spark, data_dir, "program_tiles"))
    documents = P.program_documents(programs, calendars, prerequisite_maps(spark, data_dir))
    root = work_path(spark, "program_documents")
    quarantined.write.partitionBy("source").parquet(root + "/quarantine")
    documents.write.parquet(root + "/documents")
    written = spark.read.schema(documents.schema).parquet(root + "/documents")
    written.write.option("ignoreNullFields", "false").json(root + "/json")
    return written


def program_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.program_version_changes(_calendars(spark, data_dir))


def prerequisite_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    courses = P.program_courses(_calendars(spark, data_dir))
    return S.prerequisite_maps(courses, C.latest_courses(_clean(spark, data_dir), columns=("requisites",)), _replies(spark, data_dir))


# ---- stored pages ----------------------------------------------------------


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    PG.limit_arrow_batches(spark)
    return _t(spark, data_dir, "catalog_pages")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.extract_links(_pages(spark, data_dir))


def extract_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.extract_courses(_pages(spark, data_dir))


def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.extract_sections(_pages(spark, data_dir))


def extract_program_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.extract_program_tiles(_pages(spark, data_dir))


def resolve_calendar_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.resolve_calendar_links(_pages(spark, data_dir))


def extract_program_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.extract_program_tabs(_pages(spark, data_dir))


def page_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_yield_report(_pages(spark, data_dir))


def extract_course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract clean course rows from the stored search pages and write each
    (source, run) snapshot, replacing earlier snapshots of the same run."""
    courses = PG.extract_course_catalog(_pages(spark, data_dir))
    path = work_path(spark, "course_catalog")
    (
        courses.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "run_id")
        .parquet(path)
    )
    written = spark.read.schema(courses.schema).parquet(path).select(*courses.columns)
    _report(spark, "extract_course_catalog", PG.page_counts(_pages(spark, data_dir), written))
    return written


# ---- universal records and structuring runs --------------------------------


def transform_courses_universal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universal course records keyed on (source, courseId), written with
    their quarantine table; rows in, conformed and quarantined are reported
    per source.  The conformed rows are computed once and written with
    their violation, then split into the two tables."""
    clean = _clean(spark, data_dir)
    tagged = S.universal_course_rows(clean, _replies(spark, data_dir))
    root = work_path(spark, "universal_courses")
    tagged.write.partitionBy("source").parquet(root + "/tagged")
    rows = spark.read.schema(tagged.schema).parquet(root + "/tagged")
    courses = rows.filter(F.col("violation").isNull()).drop("violation").select(*[c for c in tagged.columns if c != "violation"])
    quarantined = rows.filter(F.col("violation").isNotNull()).select("source", F.col("courseId").alias("code"), "violation")
    courses.write.partitionBy("source").parquet(root + "/courses")
    quarantined.write.partitionBy("source").parquet(root + "/quarantine")
    counts = rows.groupBy("source").agg(
        F.count("*").alias("rows_in"),
        F.count_if(F.col("violation").isNull()).alias("conformed"),
        F.count_if(F.col("violation").isNotNull()).alias("quarantined"),
    )
    _report(spark, "transform_courses_universal", counts)
    return spark.read.schema(courses.schema).parquet(root + "/courses").select(*courses.columns)


def attach_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.attach_restrictions(_clean(spark, data_dir), _replies(spark, data_dir))


def golden_batch_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure the pending requisite rows batch by batch (batches of 12 per
    source), append the structured rows to the golden results, append
    processed and failed keys to the ledger and record rows left empty by
    cleaning as skipped.  Trees come from the recorded replies, so no model
    is called here and no rate limit applies; a live model run goes through
    operators.inference.batch_inference first."""
    rows = _requisite_rows(spark, data_dir)
    ledger = _t(spark, data_dir, "processing_ledger")
    structured, failed, skipped = S.golden_batch_rows(rows, ledger, _replies(spark, data_dir))
    batches = SEL.assign_batches(SEL.has_requisites(SEL.pending_rows(rows, ledger))).select("row_no", "batch_no")
    root = work_path(spark, "golden_batch")
    tagged = structured.join(batches, "row_no", "left")
    tagged.write.mode("append").partitionBy("source").parquet(root + "/results")
    results = spark.read.schema(tagged.schema).parquet(root + "/results")
    done = results.select("source", F.col("course_code"), F.lit("processed").alias("ledger"))
    failed_keys = failed.join(results.select("source", "course_code"), ["source", "course_code"], "left_anti").select(
        "source", "course_code", F.lit("failed").alias("ledger")
    )
    done.unionByName(failed_keys).distinct().withColumn("logged_at", F.localtimestamp()).write.mode("append").parquet(
        root + "/ledger"
    )
    skipped.write.mode("append").parquet(root + "/skipped")
    return results.select(*structured.columns)


def requisite_tree_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out evaluation of the shape model learned from curated pairs."""
    from catalogflow.operators import learner as L

    return L.held_out_evaluation(_golden(spark, data_dir))


def extract_program_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    from catalogflow.plans.connector import program_catalog

    return program_catalog(_pages(spark, data_dir))


def connector_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All institutions: extract, conform and load, written under the shared
    work folder; returns rows written per source and table."""
    from catalogflow.plans.connector import etl_run
    return etl_run(spark, data_dir, work_path(spark, "connector_run"))


def upsert_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load: the current course table built from every run but
    each source's latest, then that latest run merged in by (source, code).
    The result equals loading all runs at once."""
    clean = _clean(spark, data_dir)
    latest_run = clean.groupBy("source").agg(F.max("run_id").alias("_last"))
    tagged = clean.join(latest_run, "source")
    earlier = tagged.filter(F.col("run_id") < F.col("_last")).drop("_last")
    newest = tagged.filter(F.col("run_id") == F.col("_last")).drop("_last")
    current = H.load_courses_upsert(earlier).join(
        earlier.groupBy("source", "code").agg(
            F.max_by(F.col("ingested_at"), F.struct("run_id", "ingested_at")).alias("last_ingested_at")
        ),
        ["source", "code"],
    )
    return H.upsert_courses(current, newest).drop("last_ingested_at")


def program_prerequisite_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per program: prerequisite depth of its courses and required courses
    outside its own sequence."""
    clean = _clean(spark, data_dir)
    edges = S.prerequisite_edges(clean, _replies(spark, data_dir))
    closure = S.prerequisite_closure(edges, checkpointer(spark))
    return S.program_prerequisite_gaps(P.program_courses(_calendars(spark, data_dir)), edges, closure)


def stale_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed subjects whose courses are missing from the latest run."""
    return RP.stale_subjects(_t(spark, data_dir, "subject_links"), _clean(spark, data_dir))


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses listed, added and removed per institution and run."""
    return RP.catalog_growth(_clean(spark, data_dir))


def prerequisite_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses whose prerequisite chain leads back to themselves."""
    edges = S.prerequisite_edges(_clean(spark, data_dir), _replies(spark, data_dir))
    return S.prerequisite_cycles(S.prerequisite_closure(edges, checkpointer(spark)))


def program_credit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated total credits of each requirement tab against the credits its
    term sequence lists."""
    return P.program_credit_check(_calendars(spark, data_dir))
