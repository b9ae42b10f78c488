"""Course-level jobs: cleaning, derived fields and dimension lookups.

Every function takes and returns DataFrames.  All work is native column
expressions, so each job is one projection (or one keyed aggregation) that
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.functions import text as T
from catalogflow.session import broadcast_if_small

# The ten scraped text fields cleaned by clean_courses, in record order.
COURSE_TEXT_FIELDS = (
    "code",
    "name",
    "credits",
    "description",
    "offerings",
    "restrictions",
    "departments",
    "requisites",
    "location",
    "offered",
)

# Seasons in the order the offering pattern lists them.
SEASONS = ("Winter", "Spring", "Summer", "Fall")
# Year-pattern phrases and the value each one adds, in matching order.
YEAR_PATTERNS = (
    ("All Years", "All"),
    ("All", "All"),
    ("Even", "Even"),
    ("Odd", "Odd"),
    ("Annually", "Annually"),
    ("Biennially", "Biennially"),
    ("Triennially", "Triennially"),
)


def clean_courses(records: DataFrame) -> DataFrame:
    """Trim the ten text fields (null becomes ''), drop rows whose code or
    name is empty.  Nothing is de-duplicated; other columns pass through."""
    cleaned = records.withColumns({c: T.strip_or_empty(c) for c in COURSE_TEXT_FIELDS})
    return cleaned.filter((F.col("code") != "") & (F.col("name") != ""))


def latest_courses(
    clean: DataFrame, order: tuple[str, ...] = ("scraped_at", "ingested_at"), columns: tuple[str, ...] | None = None
) -> DataFrame:
    """The latest clean row per (source, code), with `columns` (all when
    None).  Name only the columns a job needs: every carried column travels
    through the shuffle.

    A keyed max_by aggregation: it combines map-side, so a hot key never
    lands whole in one task, unlike a row_number window.
    """
    cols = [c for c in (columns or clean.columns) if c not in ("source", "code") and c not in order]
    cols += [c for c in order if c not in cols]
    return (
        clean.groupBy("source", "code")
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
        .select("source", "code", "r.*")
    )


def credits_value(credits: Column) -> Column:
    """First number in the credit text, as a double; null when none."""
    num = F.regexp_extract(credits, T.NUMBER, 0)
    return F.nullif(num, F.lit("")).try_cast("double")


def course_level(code: Column) -> Column:
    """The digit after the first '*' that is followed by a digit, times 1000."""
    digit = F.regexp_extract(code, r"\*(\d)", 1)
    return (F.nullif(digit, F.lit("")).try_cast("int") * 1000).cast("int")


def credits_and_level(clean: DataFrame) -> DataFrame:
    pairs = clean.select("code", "credits").distinct()
    return pairs.select(
        "code",
        "credits",
        credits_value(F.col("credits")).alias("credits_value"),
        course_level(F.col("code")).alias("level"),
    )


def _word(word: str) -> str:
    return r"(?iU)\b" + word + r"\b"


def offering_pattern(offerings: Column) -> Column:
    """Offering text to struct(has_pattern, terms, years, note)."""
    text = T.strip(offerings)
    missing = text.isNull() | (text == "") | (F.lower(text) == "n/a")
    terms = F.filter(
        F.array(*[F.lit(s) for s in SEASONS]),
        lambda s: F.regexp_like(text, F.concat(F.lit(r"(?iU)\b"), s, F.lit(r"\b"))),
    )
    years = F.array_distinct(
        F.array_compact(
            F.array(*[F.when(text.rlike(_word(p)), F.lit(v)) for p, v in YEAR_PATTERNS])
        )
    )
    note = text
    for word in list(SEASONS) + [p for p, _ in YEAR_PATTERNS]:
        note = F.regexp_replace(note, _word(word), "")
    note = F.regexp_replace(note, r"(?iU),|\band\b|&", "")
    note = F.nullif(T.strip(note), F.lit(""))
    return F.when(
        missing,
        F.struct(
            F.lit(False).alias("has_pattern"),
            F.lit(None).cast("array<string>").alias("terms"),
            F.lit(None).cast("array<string>").alias("years"),
            F.lit(None).cast("string").alias("note"),
        ),
    ).otherwise(
        F.struct(
            F.lit(True).alias("has_pattern"),
            terms.alias("terms"),
            years.alias("years"),
            note.alias("note"),
        )
    )


def terms_offered(records: DataFrame) -> DataFrame:
    texts = records.select(T.strip("offerings").alias("offerings")).distinct()
    return texts.select("offerings", offering_pattern(F.col("offerings")).alias("p")).select(
        "offerings", "p.*"
    )


def antirequisite_codes(restrictions: Column, code: Column) -> Column:
    """Every CODE in the text except the course's own, when the text names an
    exclusion or starts with a code; else [].  Duplicates are kept."""
    lowered = F.lower(restrictions)
    triggered = F.lit(False)
    for phrase in T.ANTIREQ_TRIGGERS:
        triggered = triggered | lowered.contains(phrase)
    triggered = triggered | restrictions.rlike("^" + T.CODE)
    found = F.regexp_extract_all(restrictions, F.lit(T.CODE), 0)
    empty = F.array().cast("array<string>")
    return F.when(
        (restrictions == "") | (code == "") | restrictions.isNull() | code.isNull() | ~triggered,
        empty,
    ).otherwise(F.filter(found, lambda c: c != code))


def antirequisites(clean: DataFrame) -> DataFrame:
    pairs = clean.select("code", "restrictions").distinct()
    return pairs.withColumn(
        "antirequisites", antirequisite_codes(F.col("restrictions"), F.col("code"))
    )


def strip_codes(text: Column, codes: Column) -> Column:
    """Remove each code as a whole word with following white space and at
    most one '.' or ',', in list order, then strip."""
    removed = F.aggregate(
        codes,
        text,
        lambda acc, c: F.regexp_replace(
            acc, F.concat(F.lit(r"(?U)\b\Q"), c, F.lit(r"\E\b\s*[.,]?")), F.lit("")
        ),
    )
    return F.when(F.size(codes) == 0, text).otherwise(T.strip(removed))


def strip_antirequisites(antireqs: DataFrame) -> DataFrame:
    return antireqs.select(
        "code",
        "restrictions",
        strip_codes(F.col("restrictions"), F.col("antirequisites")).alias("remainder"),
    )


def split_heading(heading: Column) -> Column:
    h = T.strip(heading)
    matched = h.rlike(T.HEADING)
    return F.struct(
        F.when(matched, F.regexp_extract(h, T.HEADING, 1)).otherwise(F.lit("")).alias("code"),
        F.when(matched, F.regexp_extract(h, T.HEADING, 2)).otherwise(h).alias("name"),
        F.when(matched, F.regexp_extract(h, T.HEADING, 3)).otherwise(F.lit("")).alias("credits"),
    )


def split_headings(records: DataFrame) -> DataFrame:
    return (
        records.select("heading")
        .distinct()
        .select("heading", split_heading(F.col("heading")).alias("h"))
        .select("heading", "h.*")
    )


def subjects_query_code(href: Column) -> Column:
    """First non-blank 'subjects' query value of a link, percent-decoded with
    '+' as space (not trimmed); '' when there is none."""
    query = F.regexp_extract(href, r"\?([^#]*)", 1)
    values = F.regexp_extract_all(query, F.lit(r"(?:^|&)subjects=([^&]*)"), 1)
    decoded = F.transform(
        values, lambda v: F.coalesce(F.try_url_decode(v), F.replace(v, F.lit("+"), F.lit(" ")))
    )
    first = F.get(F.filter(decoded, lambda v: T.strip(v) != ""), 0)
    return F.coalesce(first, F.lit(""))


def subject_catalog(links: DataFrame) -> DataFrame:
    text = F.col("text")
    matched = F.coalesce(text.rlike(T.SUBJECT), F.lit(False))
    return links.select(
        "link_id",
        "source",
        "text",
        F.when(matched, F.regexp_extract(text, T.SUBJECT, 1)).otherwise(text).alias("name"),
        F.when(matched, F.regexp_extract(text, T.SUBJECT, 2)).otherwise(F.lit("")).alias("specialization"),
        subjects_query_code(F.col("href")).alias("code"),
    )


def _clean_meetings(meetings: Column) -> Column:
    kept = F.filter(F.coalesce(meetings, F.array()), lambda m: T.strip_or_empty(m["day_time"]) != "")
    return F.transform(
        kept,
        lambda m: F.struct(
            T.strip_or_empty(m["day_time"]).alias("day_time"),
            T.strip_or_empty(m["dates"]).alias("dates"),
            T.strip_or_empty(m["location"]).alias("location"),
            T.strip_or_empty(m["instructor"]).alias("instructor"),
        ),
    )


def clean_sections(clean: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per section of each kept course row, nested fields trimmed and
    meetings without a day/time dropped.  Exploding is narrow: no shuffle.
    `extra` columns of the course row are carried along."""
    rows = clean.filter(F.col("sections").isNotNull()).select(
        "source", "run_id", "code", *extra, F.posexplode("sections").alias("section_pos", "s")
    )
    return rows.select(
        "source",
        "run_id",
        "code",
        *extra,
        F.col("section_pos").cast("int").alias("section_pos"),
        T.strip_or_empty(F.col("s.section_code")).alias("section_code"),
        T.strip_or_empty(F.col("s.section_name")).alias("section_name"),
        T.strip_or_empty(F.col("s.seats")).alias("seats"),
        _clean_meetings(F.col("s.meetings")).alias("meetings"),
    )


def wrap_sections(clean: DataFrame) -> DataFrame:
    wrapped = F.transform(
        F.coalesce(F.col("sections"), F.array()),
        lambda s: F.struct(
            s["section_code"].alias("sectionId"),
            F.to_json(s, {"ignoreNullFields": "false"}).alias("raw"),
        ),
    )
    return clean.select("source", "run_id", "code", wrapped.alias("sections_wrapped"))


# Meeting kinds keyed by the first word of the day/time text.
MEETING_TYPES = {"LEC": "Lecture", "LAB": "Lab", "TUT": "Tutorial", "SEM": "Seminar", "EXAM": "Exam"}
# Day words and the day each one names, in week order.
DAY_WORDS = (
    ("Mon", "Mon"),
    ("Tues?", "Tue"),
    ("Wed", "Wed"),
    ("Thur?", "Thu"),
    ("Fri", "Fri"),
    ("Sat", "Sat"),
    ("Sun", "Sun"),
)
_TIME = r"(\d{1,2}):(\d{2})\s*([AaPp][Mm])"
_DATES = r"(\d{4}/\d{2}/\d{2})\s*-\s*(\d{4}/\d{2}/\d{2})"


def _to_24h(hh: Column, mm: Column, ampm: Column) -> Column:
    h = hh.try_cast("int") % 12 + F.when(F.upper(ampm) == "PM", 12).otherwise(0)
    return F.format_string("%02d:%s", h, mm)


def _meeting_record(m: Column) -> Column:
    dt = m["day_time"]
    first = F.upper(F.regexp_extract(dt, r"^\s*(\S+)", 1))
    kind = F.lit("Other")
    for word, name in reversed(list(MEETING_TYPES.items())):
        kind = F.when(first == word, F.lit(name)).otherwise(kind)
    days = F.array_compact(
        F.array(*[F.when(dt.rlike(r"\b" + w + r"\b"), F.lit(d)) for w, d in DAY_WORDS])
    )
    times = F.regexp_extract_all(dt, F.lit(_TIME), 0)
    has_two = F.size(times) >= 2

    def hhmm(i: int) -> Column:
        t = F.get(times, i)
        return _to_24h(
            F.regexp_extract(t, _TIME, 1), F.regexp_extract(t, _TIME, 2), F.regexp_extract(t, _TIME, 3)
        )

    dates = m["dates"]
    has_dates = dates.rlike(_DATES)
    return F.struct(
        kind.alias("type"),
        days.alias("dayOfWeek"),
        F.when(has_two, hhmm(0)).alias("startTime"),
        F.when(has_two, hhmm(1)).alias("endTime"),
        F.when(has_dates, F.try_to_date(F.regexp_extract(dates, _DATES, 1), "yyyy/MM/dd")).alias("startDate"),
        F.when(has_dates, F.try_to_date(F.regexp_extract(dates, _DATES, 2), "yyyy/MM/dd")).alias("endDate"),
    )


def typed_sections(sections: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    seats = r"^\s*(\d+)\s*/\s*(\d+)\s*$"
    avail = F.nullif(F.regexp_extract("seats", seats, 1), F.lit("")).try_cast("int")
    total = F.nullif(F.regexp_extract("seats", seats, 2), F.lit("")).try_cast("int")
    written = F.transform("meetings", lambda m: F.coalesce(F.split(m["instructor"], ";"), F.array().cast("array<string>")))
    instructors = F.filter(F.transform(F.flatten(written), T.strip), lambda x: ~x.isin("TBA", "N/A"))
    return sections.select(
        "source",
        "run_id",
        "code",
        *extra,
        "section_pos",
        F.concat_ws("|", "code", "section_code").alias("sectionId"),
        total.alias("capacity"),
        (total - avail).alias("enrolled"),
        F.lit(None).cast("string").alias("termId"),
        F.transform("meetings", _meeting_record).alias("meetings"),
        instructors.alias("instructors"),
    )


def department_dimension(departments: DataFrame) -> DataFrame:
    """Unique-name department lookup.  A repeated name fails the job lazily
    (raise_error inside the plan), without a separate driver-side check."""
    per_name = departments.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("code").alias("code"),
        F.first("parent_name").alias("parent_name"),
    )
    return per_name.select(
        F.when(F.col("n") > 1, F.raise_error(F.concat(F.lit("department name repeats: "), F.col("name"))))
        .otherwise(F.col("name"))
        .cast("string")
        .alias("name"),
        "code",
        "parent_name",
    )


def enrich_departments(records: DataFrame, departments: DataFrame) -> DataFrame:
    values = records.select("departments").distinct().withColumn("name", T.strip("departments"))
    dim = broadcast_if_small(department_dimension(departments))
    blank = F.col("name").isNull() | (F.col("name") == "")
    joined = values.join(dim.withColumnRenamed("name", "dim_name"), F.col("name") == F.col("dim_name"), "left")
    return joined.select(
        "departments",
        F.when(blank, None).otherwise(T.dept_id(F.col("name"))).alias("dept_id"),
        F.when(blank, None).otherwise(F.col("name")).alias("name"),
        F.when(blank, None).otherwise(F.col("code")).alias("code"),
        F.when(blank | F.col("parent_name").isNull(), None)
        .otherwise(T.dept_id(F.col("parent_name")))
        .alias("parent_id"),
    )


def with_college(courses: DataFrame, departments: DataFrame) -> DataFrame:
    """Add 'college': the parent_name of the course's departments text, or
    'Unknown'.  The dimension is broadcast only when its size is checked."""
    dim = broadcast_if_small(department_dimension(departments)).select(
        F.col("name").alias("_dept_name"), F.col("parent_name").alias("_parent")
    )
    joined = courses.join(dim, T.strip(courses["departments"]) == F.col("_dept_name"), "left")
    return joined.withColumn("college", F.coalesce("_parent", F.lit("Unknown"))).drop("_dept_name", "_parent")


def offering_summary(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Per source, college, level and season: courses, credits and courses
    with antirequisites, over each course's latest clean listing."""
    latest = latest_courses(clean_courses(records), columns=("credits", "offerings", "restrictions", "departments"))
    courses = with_college(latest, departments).select(
        "source",
        "college",
        course_level(F.col("code")).alias("level"),
        credits_value(F.col("credits")).alias("credits_value"),
        offering_pattern(F.col("offerings"))["terms"].alias("terms"),
        antirequisite_codes(F.col("restrictions"), F.col("code")).alias("antireqs"),
    )
    exploded = courses.filter(F.col("level").isNotNull()).select(
        "*", F.explode("terms").alias("season")
    )
    return exploded.groupBy("source", "college", "level", "season").agg(
        F.count(F.lit(1)).alias("n_courses"),
        F.round(F.sum(F.coalesce(F.col("credits_value"), F.lit(0.0)).cast("decimal(20,6)")), 2)
        .cast("double")
        .alias("total_credits"),
        F.count_if(F.size("antireqs") > 0).alias("n_with_antireqs"),
    )
