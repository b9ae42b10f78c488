"""Reading one requirement tab of a program calendar.

The reading rules are a cursor over the tab's lines (header, credit summary,
course list, term blocks), so they are written as one small function over
the line list of a tab and applied per tab row by an Arrow-batched pandas
UDF; Spark partitions the tabs.
"""

from __future__ import annotations

import re
from itertools import dropwhile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from catalogflow.functions import text as T

_HEADER = re.compile(T.HEADER)
_TOTAL = re.compile(T.TOTAL)
_NUM = re.compile("^" + T.NUM + "$")
_COURSE = re.compile(T.COURSE_LINE)
_ELECTIVE = re.compile(T.ELECTIVE)

ENTRY = ST.StructType(
    [
        ST.StructField("course_code", ST.StringType()),
        ST.StructField("title", ST.StringType()),
        ST.StructField("credits", ST.DoubleType()),
    ]
)
READING = ST.StructType(
    [
        ST.StructField("header", ST.BooleanType()),
        ST.StructField("title", ST.StringType()),
        ST.StructField("type", ST.StringType()),
        ST.StructField("description", ST.StringType()),
        ST.StructField("total_credits", ST.DoubleType()),
        ST.StructField(
            "breakdown",
            ST.ArrayType(ST.StructType([ST.StructField("label", ST.StringType()), ST.StructField("value", ST.DoubleType())])),
        ),
        ST.StructField("warnings", ST.ArrayType(ST.StringType())),
        ST.StructField(
            "terms",
            ST.ArrayType(ST.StructType([ST.StructField("term", ST.StringType()), ST.StructField("entries", ST.ArrayType(ENTRY))])),
        ),
        ST.StructField("elective_options", ST.ArrayType(ST.StringType())),
        ST.StructField("notes", ST.ArrayType(ST.StringType())),
    ]
)


def _entry(line: str):
    m = _COURSE.match(line)
    if m:
        return {"course_code": m.group(1), "title": m.group(2), "credits": float(m.group(3))}
    m = _ELECTIVE.match(line)
    if m:
        return {"course_code": None, "title": m.group(2), "credits": float(m.group(1))}
    return None


def _position(lines: list[str], marker: str, start: int) -> int:
    """Where the marker line is, from start on; the number of lines if it is missing."""
    return lines.index(marker, start) if marker in lines[start:] else len(lines)


def _breakdown(lines: list[str]) -> list[dict]:
    """'Label 2.50' lines; of a repeated label only the last one counts."""
    found = [(label, float(number)) for label, space, number in (line.rpartition(" ") for line in lines) if space and _NUM.match(number)]
    last = {label: i for i, (label, _) in enumerate(found)}
    return [{"label": label, "value": value} for i, (label, value) in enumerate(found) if last[label] == i]


def _sequence(lines: list[str]) -> dict:
    """Terms with their entries, and the lines that are neither, cut at the term headers.

    A repeated header keeps its first place and the entries under its last one.
    """
    heads = [i for i, line in enumerate(lines) if line.startswith(("Semester", "Year"))]
    blocks = [(lines[i], [(line, _entry(line)) for line in lines[i + 1 : j]]) for i, j in zip(heads, [*heads[1:], len(lines)], strict=False)]
    terms = {head: [entry for _, entry in block if entry] for head, block in blocks}
    rest = lines[: heads[0] if heads else len(lines)] + [line for _, block in blocks for line, entry in block if not entry]
    return {
        "terms": [{"term": head, "entries": entries} for head, entries in terms.items()],
        "elective_options": [line for line in rest if line.startswith("Select")],
        "notes": [line for line in rest if not line.startswith("Select")],
    }


def read_tab(lines: list[str]) -> dict:
    """Header, credit summary, term sequence, elective options and notes of
    one tab's normalized, non-blank lines.

    The marker lines are located first; what lies between them is then read
    block by block.
    """
    head = _HEADER.match(lines[0]) if lines else None
    summary = _position(lines, "Credit Summary", 2 if head else 0)
    total = _TOTAL.match(lines[summary + 1]) if summary + 1 < len(lines) else None
    courses = _position(lines, "Course List", summary + 2) if total else summary + 1
    missing = {"no_credit_summary": summary >= len(lines), "no_course_list": bool(total) and courses >= len(lines)}
    body = dropwhile(lambda line: line == "Course List" or line.startswith("Code"), lines[courses:])
    return {
        "header": bool(head),
        "title": head and head.group(1),
        "type": head and (head.group(2) or ""),
        "description": head and (lines[1] if len(lines) > 1 else ""),
        "total_credits": float(total.group(1)) if total else None,
        "breakdown": _breakdown(lines[summary + 2 : courses]) if total else [],
        "warnings": [name for name, is_missing in missing.items() if is_missing],
        **_sequence(list(body)),
    }


@F.pandas_udf(READING)
def read_tab_udf(lines: pd.Series) -> pd.DataFrame:
    rows = [read_tab([str(x) for x in (ls if ls is not None else [])]) for ls in lines]
    return pd.DataFrame(rows, columns=[f.name for f in READING.fields])


read_tab_udf = read_tab_udf.asNondeterministic()
