"""Licences named or quoted in documents, recognised sentence by sentence.

A text is normalised to lower-case words and digits, so line breaks, comment
marks and punctuation don't matter.  Known licence sentences found in it give
a sequence of identifiers in reading order.  RULES are tried in order at each
place of that sequence; the first that fits names the licence and takes its
identifiers.  An identifier that no rule takes is reported as UNMATCHED.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNMATCHED = "unmatched"

#: Identifier: the sentence in its normalised form.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-disclaimer": "the software is provided as is and the author disclaims all warranties with regard to this software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-2-header": "licensed under the apache license version 2 0",
    "apache-2-comply": "you may not use this file except in compliance with the license",
    "apache-2-basis": "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "gpl-2-or-later": "either version 2 of the license or at your option any later version",
    "lgpl-2.1-or-later": "either version 2 1 of the license or at your option any later version",
    "gpl-3-or-later": "either version 3 of the license or at your option any later version",
    "gpl-terms": "under the terms of the gnu general public license as published by the free software foundation",
    "library-gpl-terms": "under the terms of the gnu library general public license as published by the free software foundation",
    "lgpl-terms": "under the terms of the gnu lesser general public license as published by the free software foundation",
    "agpl-terms": "under the terms of the gnu affero general public license as published by the free software foundation",
    "gpl-3-named": "licensed under the gnu general public license version 3",
    "gpl-2-named": "licensed under the gnu general public license version 2",
    "mpl-2-header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mit-named": "released under the mit license",
    "mit-named-too": "licensed under the mit license",
    "cc-by-named": "licensed under cc by 4 0",
    "cc-by-sa-named": "licensed under cc by sa 4 0",
    "cc-by-nc-named": "licensed under cc by nc 4 0",
    "cc-by-nc-sa-named": "licensed under cc by nc sa 4 0",
    "cc0-named": "released under cc0 1 0",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    "cc0-universal": "cc0 1 0 universal",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Licence, its name in notices, and the versions that notices name.
GNU = (
    ("GPL", "gnu general public license", ("2.0", "3.0")),
    ("LGPL", "gnu lesser general public license", ("2.0", "2.1", "3.0")),
    ("LGPL", "gnu library general public license", ("2.0", "2.1")),
    ("AGPL", "gnu affero general public license", ("3.0",)),
)
#: Notices that name one version; with one of LATER behind it, they allow later ones too.
GNU_NOTICES = (
    "under the terms of the {name} version {version} as published by the free software foundation",
    "under the terms and conditions of the {name} version {version} as published by the free software foundation",
    "under the terms of version {version} of the {name} as published by the free software foundation",
    "under the terms of the {name} as published by the free software foundation version {version} of the license",
    "under the terms of the {name} as published by the free software foundation version {version}",
)
LATER = ("or at your option any later version", "or any later version", "or later")
CC_TERMS = {"BY": ("attribution",), "NC": ("noncommercial", "non commercial"), "SA": ("sharealike", "share alike"), "ND": ("noderivatives", "noderivs", "no derivatives", "no derivs")}
CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-NC-SA", "BY-ND", "BY-NC-ND")
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


def versioned_notices() -> dict[str, str]:
    """Licence of each notice that names a GNU or Creative Commons licence with its version."""
    out = {}
    for (licence, name, versions), notice in product(GNU, GNU_NOTICES):
        for version in versions:
            sentence = notice.format(name=name, version=version.removesuffix(".0").replace(".", " "))
            out[sentence] = f"{licence}-{version}-only"
            out |= {f"{sentence} {later}": f"{licence}-{version}-or-later" for later in LATER}
    for kind, version in product(CC_KINDS, CC_VERSIONS):
        for terms in product(*(CC_TERMS[t] for t in kind.split("-"))):
            out[f"creative commons {' '.join(terms)} {version.replace('.', ' ')}"] = f"CC-{kind}-{version}"
    return out


NOTICES = versioned_notices()

#: Licence and the identifiers that show it, in this order; longer rules stand before those they start with.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-named-too",)),
    ("ISC", ("isc-grant", "isc-disclaimer")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2-header", "apache-2-comply", "apache-2-basis")),
    ("Apache-2.0", ("apache-2-header", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-header",)),
    ("GPL-2.0-or-later", ("gpl-terms", "gpl-2-or-later")),
    ("GPL-3.0-or-later", ("gpl-terms", "gpl-3-or-later")),
    ("LGPL-2.0-or-later", ("library-gpl-terms", "gpl-2-or-later")),
    ("LGPL-2.1-or-later", ("library-gpl-terms", "lgpl-2.1-or-later")),
    ("LGPL-2.0-or-later", ("lgpl-terms", "gpl-2-or-later")),
    ("LGPL-2.1-or-later", ("lgpl-terms", "lgpl-2.1-or-later")),
    ("LGPL-3.0-or-later", ("lgpl-terms", "gpl-3-or-later")),
    ("AGPL-3.0-or-later", ("agpl-terms", "gpl-3-or-later")),
    ("GPL-3.0", ("gpl-3-named",)),
    ("GPL-2.0", ("gpl-2-named",)),
    ("MPL-2.0", ("mpl-2-header",)),
    ("CC-BY-4.0", ("cc-by-named",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-named",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-named",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-named",)),
    ("CC0-1.0", ("cc0-named",)),
    ("CC0-1.0", ("cc0-waiver", "cc0-universal")),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-universal",)),
    ("Unlicense", ("unlicense",)),
    *((licence, (f"{licence.lower()}-notice",)) for licence in sorted(set(NOTICES.values()))),
)

IDENTIFIERS = {sentence: name for name, sentence in SENTENCES.items()} | {sentence: f"{licence.lower()}-notice" for sentence, licence in NOTICES.items()}


def any_of(sentences: list[str]) -> str:
    """A pattern for the longest of these sentences, which looks at the first word once."""
    rests = defaultdict(list)
    for sentence in sorted(sentences, key=len, reverse=True):
        first, rest = sentence.split(" ", 1)
        rests[first].append(rest)
    return "|".join(f"{first} (?:{'|'.join(rest)})" for first, rest in rests.items())


KNOWN = regex.compile(f"(?<= )(?:{any_of(list(IDENTIFIERS))})(?= )")
HINT = r"(?i)licen[sc]e|permission|redistribution|as\W+is\b|cc0|public\s+domain|endorse|creative\W+commons|waived"  # every known sentence has one of these
NOT_WORDS = regex.compile(r"[^a-z0-9]+")


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, in reading order."""
    return [IDENTIFIERS[s] for s in KNOWN.findall(f" {NOT_WORDS.sub(' ', text.lower())} ")]


def match_rules(found: list[str]) -> list[dict]:
    """Licences shown by a sequence of identifiers; each identifier is used once."""
    out, at = [], 0
    while at < len(found):
        name, ids = next(((name, ids) for name, ids in RULES if tuple(found[at : at + len(ids)]) == ids), (UNMATCHED, (found[at],)))
        out.append({"license": name, "sentences": list(ids)})
        at += len(ids)
    return out


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each licence found: the id, place (0 for the first in the
    text), license, and sentences (the identifiers that show it).

    A text without known sentences, or null, has no row.  Rows that repeat an
    id each give their own rows.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.match_substring_regex(batch.column("text"), HINT))
            found = [match_rules(sentence_ids(t.as_py())) for t in batch.column("text")]
            kind = pa.list_(pa.struct({"license": pa.string(), "sentences": pa.list_(pa.string())}))
            yield pa.record_batch({"id": batch.column("id"), "found": pa.array(found, kind)})

    rows = docs.mapInArrow(scan, f"id {id_type}, found array<struct<license:string,sentences:array<string>>>")
    return rows.select(F.col("id").alias(id_column), F.posexplode("found").alias("place", "hit")).select(id_column, "place", "hit.*")
