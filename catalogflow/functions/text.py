"""Native text expressions shared by every job.

All of these compile to JVM regular expressions, so they stay inside
whole-stage code generation and never leave the executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "strip": Unicode white space plus the four
# information separators U+001C..U+001F (Python's str.strip removes them
# too).  U+200B (zero-width space) is deliberately not included.
WS_CLASS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+\z"
_WS_RUN = r"(?U)" + WS_CLASS + r"+"

# Catalog patterns, in Java regex syntax.  (?dU) gives them Python's
# meaning: Unicode classes, and only a line feed ends a line.
# SUBJECT: subject display text, "Name" or "Name (Specialization)".
SUBJECT = r"(?dU)^(.+?)(?: \((.+)\))?$"
# HEADING: course heading "CODE Title (0.50 Credits)".
HEADING = r"(?dU)^(\S+)\s+(.+?) \(([\d.]+ .*?)\)$"
# NUMBER: first number in a credit text.
NUMBER = r"\d+\.?\d*"
# CODE: a course code as cited in restriction text.
CODE = r"[A-Z]{2,5}\*\d{4}"
# Phrases (lower case) that mark a restriction as an exclusion list.
ANTIREQ_TRIGGERS = [
    "credit may be obtained for only one of",
    "credit will not be given for",
    "may not be taken for credit",
    "not available to students with credit in",
    "excluding",
]
# Program requirement tab patterns.
NUM = r"[0-9]+(?:\.[0-9]+)?"
HEADER = r"^(.+?) Requirements(?: \((.+)\))?$"
TOTAL = r"^\((" + NUM + r") Total Credits\)$"
COURSE_LINE = r"^([A-Z]{2,}\*[0-9]+)\s+(.+?)\s+(" + NUM + r")$"
ELECTIVE = r"^(" + NUM + r")\s+(.+?)\s+\1$"
# Requisite boilerplate.
SUFFIX = r"(?i)\s*-\s*Must be (?:completed|taken either) prior to.*$"
ADVICE = r"(?i)\.\s*A grade average of.*?is recommended\."


def strip(c: Column | str) -> Column:
    """Python-style strip: Unicode white space and U+001C..U+001F at both ends."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _STRIP, "")


def strip_or_empty(c: Column | str) -> Column:
    """strip(), with null turned into ''."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(strip(col), F.lit(""))


def normalize(c: Column | str) -> Column:
    """Drop U+200B, collapse white-space runs to one space, strip; null gives ''."""
    col = F.col(c) if isinstance(c, str) else c
    no_zw = F.regexp_replace(F.coalesce(col, F.lit("")), "\u200b", "")
    return strip(F.regexp_replace(no_zw, _WS_RUN, " "))


def strip_suffix(c: Column | str) -> Column:
    """Remove the trailing 'Must be completed prior to ...' clause, then strip.

    Java's '$' would also match before a final line break, so the pattern is
    anchored with \\z and '.' keeps its default of not crossing line breaks.
    """
    col = F.col(c) if isinstance(c, str) else c
    return strip(F.regexp_replace(col, SUFFIX[:-1] + r"\z", ""))


def strip_boilerplate_text(c: Column | str) -> Column:
    """Remove ADVICE sentences, then SUFFIX, then strip."""
    col = F.col(c) if isinstance(c, str) else c
    return strip_suffix(F.regexp_replace(col, ADVICE, ""))


def is_missing_marker(c: Column) -> Column:
    """True for null, '', 'N/A' and 'none' in any case, after stripping."""
    s = strip(c)
    return c.isNull() | (s == "") | (s == "N/A") | (F.lower(s) == "none")


def dept_id(name: Column) -> Column:
    """'dept_' + lower-cased name, spaces as '_' and '&' as 'and'."""
    return F.concat(
        F.lit("dept_"),
        F.replace(F.replace(F.lower(name), F.lit(" "), F.lit("_")), F.lit("&"), F.lit("and")),
    )


def compact_json(c: Column) -> Column:
    """Re-encode JSON text compactly, keeping key order and number spelling.

    Strings are matched first and written back unchanged; any white space
    between tokens is dropped.  The possessive groups never go back, so the
    length of a string doesn't matter.
    """
    return F.regexp_replace(c, r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\n\r]+', "$1")


def word_tokens(c: Column) -> Column:
    """Labelled token estimate: runs of letters/digits/underscore plus other
    non-space characters, each counting one."""
    return F.size(F.regexp_extract_all(c, F.lit(r"(?U)(\w+|[^\w\s])"), 1))
