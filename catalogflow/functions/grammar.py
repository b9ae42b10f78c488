"""Reading requisite text by its written grammar.

Commas join what is required together, 'or' binds tighter and joins
alternatives, and a part in brackets is read by the same rules.  Brackets are
read from the inside out: each one is replaced by a mark that stands for its
tree, so that what is left never has brackets in it.
"""

from __future__ import annotations

import json
import re
from math import ceil

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from catalogflow.functions.trees import NODE_STRUCT, parse_tree_text, simplify_nodes

CODE = r"[A-Z]{2,}\*\d{4}"
CODES = rf"{CODE}(?:\s*,\s*{CODE})*"
NUMBER = r"\d+(?:\.\d+)?"
# Lists and pairs that are one item each, in the order in which they are looked for.
N_OF = re.compile(rf"\(\s*(\d+)\s+(?i:of)\s+({CODES})\s*\)|\b(\d+)\s+(?i:of)\s+({CODES})")
PAIR = re.compile(rf"\(\s*({CODE})\s+(?i:or)\s+({CODE})\s*\)")
CREDITS_FROM = re.compile(rf"({NUMBER})\s+(?i:credits\s+from)\s+(?:\(\s*({CODES})\s*\)|\[\s*({CODES})\s*\]|({CODES}))")
INCLUDING = re.compile(rf"({NUMBER}\s+credits)\s+including\b", re.I)
BRACKETS = re.compile(r"\(([^()\[\]]*)\)|\[([^()\[\]]*)\]")
MARK = re.compile("\0(\\d+)\0")
ITEMS = (
    (re.compile(CODE), lambda m: {"type": "COURSE", "courses": [m[0]]}),
    (re.compile("equivalent", re.I), lambda m: {"type": "EQUIVALENT"}),
    (re.compile(rf"({NUMBER})\s+credits", re.I), lambda m: {"type": "CREDITS", "credits": float(m[1])}),
    (re.compile(rf"(?i:minimum\s+grade\s+of)\s+({NUMBER})\s*%\s+(?i:in)\s+({CODE})"), lambda m: {"type": "MIN_GRADE", "course": m[2], "percentage": float(m[1])}),
    (re.compile(r"registration\s+in\s+the\s+(.+?)\s+program", re.I), lambda m: {"type": "PROGRAM_REGISTRATION", "program": m[1]}),
)


def joined(kind: str, trees: list[dict]) -> dict | None:
    return trees[0] if len(trees) == 1 else {"type": kind, "expressions": trees} if trees else None


class Reader:
    """Reads one text; `marks` holds the tree and the original text of each mark."""

    def __init__(self) -> None:
        self.marks: list[tuple[dict | None, str]] = []

    def mark(self, tree: dict | None, original: str) -> str:
        self.marks.append((tree, original))
        return f"\0{len(self.marks) - 1}\0"

    def original(self, text: str) -> str:
        while MARK.search(text):
            text = MARK.sub(lambda m: self.marks[int(m[1])][1], text)
        return text

    def item(self, text: str) -> dict | None:
        if alone := MARK.fullmatch(text):
            return self.marks[int(alone[1])][0]
        for pattern, tree in ITEMS:
            if "\0" not in text and (found := pattern.fullmatch(text)):
                return tree(found)
        return {"type": "RAW_UNPARSED", "value": self.original(text).strip()} if text else None

    def parts(self, text: str) -> dict | None:
        """Text without brackets."""
        required = []
        for part in INCLUDING.sub(r"\1,", text).split(","):
            choices = [self.item(x.strip()) for x in re.split(r"\bor\b", part, flags=re.I)]
            required.append(joined("OR", [c for c in choices if c]))
        return joined("AND", [r for r in required if r])

    def read(self, text: str) -> dict:
        def listed(count: int, codes: str) -> dict:
            return {"type": "N_OF", "count": count, "courses": re.findall(CODE, codes)}

        left = N_OF.sub(lambda m: self.mark(listed(int(m[1] or m[3]), m[2] or m[4]), m[0]), text.replace("\0", " "))
        left = PAIR.sub(lambda m: self.mark({"type": "OR", "courses": [m[1], m[2]]}, m[0]), left)
        left = CREDITS_FROM.sub(lambda m: self.mark(listed(ceil(2 * float(m[1])), m[2] or m[3] or m[4]), m[0]), left)
        while BRACKETS.search(left):
            left = BRACKETS.sub(lambda m: self.mark(self.parts(m[1] if m[1] is not None else m[2]), m[0]), left)
        tree = None if re.search(r"[()\[\]]", left) else self.parts(left)
        return tree or {"type": "RAW_UNPARSED", "value": text.strip()}


def read_requisite(text: str) -> list[dict]:
    """The simplified rule tree of a requisite text, as nodes."""
    return simplify_nodes(parse_tree_text(json.dumps(Reader().read(text)))["nodes"])["nodes"]


@F.pandas_udf(ST.ArrayType(NODE_STRUCT))
def parse_requisite(texts: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else read_requisite(t) for t in texts], dtype=object)


parse_requisite = parse_requisite.asNondeterministic()
