"""License detection with ordered signature rules.

Every license in ``LICENSES`` makes one rule per signature form: identifier
tag, link, grant, notice and title, the last three also with its short name.
Sentences of the license texts find licenses that are not named.  A rule is tried only on texts that hold
all words it needs.  Detections are settled in the order of the forms: one that lies
inside the words of a stronger detection is suppressed, so "GNU Lesser General
Public License" does not also count as a plain general public license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# label: (identifier, name, link); patterns over lower-case words joined by single spaces.
LICENSES = {
    "agpl-3.0": ("agpl 3 0", "(?:gnu )?affero general public license(?: (?:version|v) ?3)?", "gnu org licenses agpl"),
    "apache-1.1": ("apache 1 1", "apache (?:software )?license (?:version |v ?)?1 1", "apache org licenses license 1 1"),
    "apache-2.0": ("apache 2 0", "apache (?:software )?license (?:version |v ?)?2(?: 0)?", "apache org licenses license 2 0"),
    "artistic-2.0": ("artistic 2 0", "(?:the )?artistic license(?: (?:version )?2 0)?", "opensource org licenses artistic"),
    "beerware": ("beerware", "the beer ware license", "people freebsd org phk"),
    "blueoak-1.0": ("blueoak 1 0 0", "blue oak model license", "blueoakcouncil org license"),
    "bsd-2-clause": ("bsd 2 clause", "(?:2|two) clause bsd license|simplified bsd license|freebsd license", "opensource org licenses bsd 2 clause"),
    "bsd-3-clause": ("bsd 3 clause", "(?:3|three) clause bsd license|(?:new|modified|revised) bsd license", "opensource org licenses bsd 3 clause"),
    "bsd-4-clause": ("bsd 4 clause", "(?:4|four) clause bsd license|original bsd license", "spdx org licenses bsd 4 clause"),
    "bsl-1.0": ("bsl 1 0", "boost software license", "boost org license 1 0"),
    "bsl-1.1": ("busl 1 1", "business source license(?: 1 1)?", "mariadb com bsl11"),
    "cc-by-4.0": ("cc by 4 0", "creative commons attribution (?:4 0 )?(?:international )?(?:public )?license", "creativecommons org licenses by 4 0"),
    "cc-by-nc-4.0": ("cc by nc 4 0", "creative commons attribution non ?commercial (?:4 0 )?(?:international )?(?:public )?license", "creativecommons org licenses by nc 4 0"),
    "cc-by-nd-4.0": ("cc by nd 4 0", "creative commons attribution no ?deriv(?:ative)?s? (?:4 0 )?(?:international )?(?:public )?license", "creativecommons org licenses by nd 4 0"),
    "cc-by-sa-4.0": ("cc by sa 4 0", "creative commons attribution share ?alike (?:4 0 )?(?:international )?(?:public )?license", "creativecommons org licenses by sa 4 0"),
    "cc-by-sa-3.0": ("cc by sa 3 0", "creative commons attribution share ?alike 3 0", "creativecommons org licenses by sa 3 0"),
    "cc0-1.0": ("cc0 1 0", "cc0 1 0 universal|creative commons zero", "creativecommons org publicdomain zero"),
    "cddl-1.0": ("cddl 1 0", "common development and distribution license", "opensource org licenses cddl"),
    "cecill-2.1": ("cecill 2 1", "cecill (?:free software )?license", "cecill info"),
    "copyright-reserved": ("licenseref proprietary", "all rights reserved", "example com proprietary license"),
    "cpl-1.0": ("cpl 1 0", "common public license", "opensource org licenses cpl"),
    "ecl-2.0": ("ecl 2 0", "educational community license", "opensource org licenses ecl"),
    "elastic-2.0": ("elastic 2 0", "elastic license(?: 2 0)?", "elastic co licensing elastic license"),
    "epl-2.0": ("epl 2 0", "eclipse public license(?: (?:version |v ?)?2 0)?", "eclipse org legal epl"),
    "eupl-1.2": ("eupl 1 2", "european union public licen[cs]e", "joinup ec europa eu collection eupl"),
    "gfdl-1.3": ("gfdl 1 3", "(?:gnu )?free documentation license", "gnu org licenses fdl"),
    "gpl-1.0": ("gpl 1 0", "(?:gnu )?general public license (?:version |v ?)1", "gnu org licenses old licenses gpl 1"),
    "gpl-2.0": ("gpl 2 0", "(?:gnu )?general public license (?:version |v ?)2", "gnu org licenses old licenses gpl 2"),
    "gpl-3.0": ("gpl 3 0", "(?:gnu )?general public license (?:version |v ?)3", "gnu org licenses gpl"),
    "isc": ("isc", "isc license", "opensource org licenses isc"),
    "lgpl-2.1": ("lgpl 2 1", "(?:gnu )?lesser general public license (?:version |v ?)2 1", "gnu org licenses old licenses lgpl"),
    "lgpl-3.0": ("lgpl 3 0", "(?:gnu )?lesser general public license(?: (?:version |v ?)3)?", "gnu org licenses lgpl"),
    "lppl-1.3": ("lppl 1 3c", "latex project public license", "latex project org lppl"),
    "mit": ("mit", "(?:the )?mit license|(?:the )?expat license", "opensource org licenses mit"),
    "mit-0": ("mit 0", "mit no attribution license", "github com aws mit 0"),
    "mpl-1.1": ("mpl 1 1", "mozilla public license (?:version |v ?)?1 1", "mozilla org mpl 1 1"),
    "mpl-2.0": ("mpl 2 0", "mozilla public license(?: (?:version |v ?)?2 0)?", "mozilla org mpl 2 0"),
    "ms-pl": ("ms pl", "microsoft public license", "opensource org licenses ms pl"),
    "ms-rl": ("ms rl", "microsoft reciprocal license", "opensource org licenses ms rl"),
    "mulan-2.0": ("mulanpsl 2 0", "mulan permissive software license", "license coscl org cn mulanpsl2"),
    "ncsa": ("ncsa", "university of illinois ncsa open source license", "opensource org licenses ncsa"),
    "odbl-1.0": ("odbl 1 0", "open database license", "opendatacommons org licenses odbl"),
    "ofl-1.1": ("ofl 1 1", "(?:sil )?open font license", "scripts sil org ofl"),
    "osl-3.0": ("osl 3 0", "open software license(?: 3 0)?", "opensource org licenses osl"),
    "php-3.01": ("php 3 01", "php license", "php net license"),
    "postgresql": ("postgresql", "postgresql licen[cs]e", "opensource org licenses postgresql"),
    "public-domain": ("licenseref public domain", "(?:in|into|to) the public domain", "creativecommons org publicdomain mark"),
    "python-2.0": ("psf 2 0", "python software foundation license", "docs python org license"),
    "qpl-1.0": ("qpl 1 0", "q public license", "opensource org licenses qpl"),
    "sspl-1.0": ("sspl 1 0", "server side public license", "mongodb com licensing server side public license"),
    "unlicense": ("unlicense", "(?:the )?unlicense", "unlicense org"),
    "upl-1.0": ("upl 1 0", "universal permissive license", "oss oracle com licenses upl"),
    "wtfpl": ("wtfpl", "do what the [^ ]+ you want to public license|wtfpl", "wtfpl net"),
    "zlib": ("zlib", "zlib (?:libpng )?license", "opensource org licenses zlib"),
    "zpl-2.1": ("zpl 2 1", "zope public license", "opensource org licenses zpl"),
}
# Short names with their version mean a license wherever they stand; other identifiers count only behind "licensed under".
SHORT_NAMES = {
    "agpl-3.0": ("agpl", "3(?: 0)?"),
    "apache-1.1": ("apache", "1 1 licen[cs]e"),
    "apache-2.0": ("apache", "2(?: 0)? licen[cs]e"),
    "bsd-2-clause": ("bsd", "2 clause"),
    "bsd-3-clause": ("bsd", "3 clause"),
    "bsd-4-clause": ("bsd", "4 clause"),
    "bsl-1.1": ("busl", "1 1"),
    "cc-by-4.0": ("cc by", "4 0"),
    "cc-by-nc-4.0": ("cc by nc", "4 0"),
    "cc-by-nd-4.0": ("cc by nd", "4 0"),
    "cc-by-sa-4.0": ("cc by sa", "4 0"),
    "cc-by-sa-3.0": ("cc by sa", "3 0"),
    "cc0-1.0": ("cc0", "1 0"),
    "cddl-1.0": ("cddl", "1 0"),
    "cecill-2.1": ("cecill", "2 1"),
    "eupl-1.2": ("eupl", "1 2"),
    "gfdl-1.3": ("gfdl", "1 3"),
    "gpl-1.0": ("gpl", "1(?: 0)?"),
    "gpl-2.0": ("gpl", "2(?: 0)?"),
    "gpl-3.0": ("gpl", "3(?: 0)?"),
    "lgpl-2.1": ("lgpl", "2 1"),
    "lgpl-3.0": ("lgpl", "3(?: 0)?"),
    "lppl-1.3": ("lppl", "1 3c?"),
    "mpl-1.1": ("mpl", "1 1"),
    "mpl-2.0": ("mpl", "2(?: 0)?"),
    "odbl-1.0": ("odbl", "1 0"),
    "ofl-1.1": ("ofl", "1 1"),
    "sspl-1.0": ("sspl", "1(?: 0)?"),
    "zpl-2.1": ("zpl", "2 1"),
}
# Sentences of the license texts and of their standard notices.  Where licenses share a beginning, the longer match counts.
SENTENCES = (
    ("agpl-3.0", "gnu affero general public license as published by the free software foundation either version 3"),
    ("agpl-3.0", "your modified version must prominently offer all users interacting with it remotely"),
    ("apache-1.1", "redistribution and use in source and binary forms(?: [^ ]+){0,150}? the end user documentation included with the redistribution"),
    ("apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("artistic-2.0", "you are permitted to use the standard version and create and use modified versions for any purpose without restriction"),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("blueoak-1.0", "each contributor licenses you to do everything with this software that would otherwise infringe"),
    ("bsd-2-clause", "redistribution and use in source and binary forms(?: with or without modification are permitted)?"),
    ("bsd-3-clause", "redistribution and use in source and binary forms(?: [^ ]+){0,200}? may be used to endorse or promote"),
    ("bsd-4-clause", "redistribution and use in source and binary forms(?: [^ ]+){0,150}? all advertising materials mentioning features or use of this software"
                     "(?: [^ ]+){0,100}? may be used to endorse or promote products"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsl-1.1", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"),
    ("cc0-1.0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
    ("cddl-1.0", "conditioned upon your compliance with section 3 1 below and subject to third party intellectual property claims the initial developer hereby grants you"),
    ("cecill-2.1", "the licensee is authorized to use the software without any limitation as to its fields of application"),
    ("copyright-reserved", "no part of this (?:publication|book|work|document) may be reproduced"),
    ("elastic-2.0", "the licensor grants you a non exclusive royalty free worldwide non sublicensable non transferable license to use copy distribute"),
    ("epl-2.0", "secondary license means either the gnu general public license version 2 0 or any later versions"),
    ("eupl-1.2", "the licensor hereby grants you a worldwide royalty free non exclusive sublicensable licence"),
    ("gfdl-1.3", "the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("gpl-1.0", "gnu general public license as published by the free software foundation either version 1"),
    ("gpl-2.0", "gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-2.0", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-3.0", "gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("gpl-3.0", "the gnu general public license is intended to guarantee your freedom to share and change all versions of a program"),
    ("isc", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("lgpl-2.1", "gnu lesser general public license as published by the free software foundation (?:either )?version 2 1"),
    ("lgpl-3.0", "gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-3.0", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("lppl-1.3", "this work has the lppl maintenance status"),
    ("mit", "permission is hereby granted free of charge(?: to any person obtaining a copy)?"),
    ("mit-0", "permission is hereby granted free of charge to any person obtaining a copy(?: [^ ]+){0,70}? furnished to do so the software is provided as is"),
    ("mpl-1.1", "the initial developer hereby grants you a world wide royalty free non exclusive license subject to third party intellectual property claims"),
    ("mpl-2.0", "each contributor hereby grants you a world wide royalty free non exclusive license under intellectual property rights"),
    ("mpl-2.0", "secondary license means either the gnu general public license version 2 0 the gnu lesser general public license"),
    ("ms-pl", "each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution"),
    ("ms-rl", "each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution(?: [^ ]+){0,200}? reciprocal grants"),
    ("mulan-2.0", "each contributor hereby grants to you a perpetual worldwide royalty free non exclusive irrevocable copyright license to reproduce use modify"),
    ("ncsa", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("odbl-1.0", "the licensor grants to you a worldwide royalty free non exclusive terminable but only under section 9 license to use the database"),
    ("ofl-1.1", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("php-3.01", "this product includes php software freely available from"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("public-domain", "the author disclaims copyright to this source code"),
    ("python-2.0", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("qpl-1.0", "you may copy and distribute the software in unmodified form provided that the entire package"),
    ("sspl-1.0", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("upl-1.0", "permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"),
    ("wtfpl", "you just do what the [^ ]+ you want to"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("zpl-2.1", "redistribution and use in source and binary forms(?: [^ ]+){0,150}? does not give you the right to use servicemarks"),
)
SIGNATURES = {
    "identifier": [(label, identifier) for label, (identifier, _, _) in LICENSES.items()],
    "name": [(label, name) for label, (_, name, _) in LICENSES.items()] + [
        (label, f"(?:gnu )?{name} (?:version |v ?)?{version}|(?:gnu )?{name}v{version}|(?:gnu )?{name}{version}")
        for label, (name, version) in SHORT_NAMES.items()],
    "link": [(label, link) for label, (_, _, link) in LICENSES.items()],
    "sentence": SENTENCES,
}
# Signature forms from the strongest to the weakest: name, confidence, kind of signature and pattern around it.
FORMS = (
    ("tag", 1.0, "identifier", "spdx license identifier {}(?: only| or later)?"),
    ("link", 0.95, "link", "(?:https? )?(?:www )?{}(?: html| txt| php)?"),
    ("text", 0.95, "sentence", "{}"),
    ("grant", 0.9, "name", "(?:licensed|released|distributed|available|published|provided)(?: [^ ]+){{0,6}}? under (?:the )?(?:terms (?:and conditions )?of )?(?:the |a |an )?(?:{})"),
    ("short grant", 0.85, "identifier", "licensed under (?:the )?(?:terms of )?(?:the )?{}(?: only| or later)?"),
    ("notice", 0.8, "name", "(?:subject to|see|covered by|governed by) (?:the )?(?:terms of )?(?:the )?(?:{})"),
    ("title", 0.7, "name", "(?:{})"),
)
# Phrases that count as a mention of a license family wherever their words stand together.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MENTION_SCORE = 0.5

DETECTION = T.StructType([T.StructField("label", T.StringType()), T.StructField("form", T.StringType()),
                          T.StructField("start", T.IntegerType()), T.StructField("words", T.IntegerType())])


def needed_words(pattern: str) -> list[frozenset[str]]:
    """Whole words that a match cannot do without, one set for each alternative of a pattern."""
    def edges(group: re.Match) -> str:
        # A group leaves the words beside it whole only where it always brings the space between them.
        parts = group[1].split("|")
        return "".join(" " if all(p[at:][:1] == " " for p in parts) else "\0" for at in (0, -1))

    flat = re.sub(r"\[[^\]]*\][*+?]*|[^()]\?(?!:)", "\0", pattern)
    while "(" in flat:
        flat = re.sub(r"\(\?:([^()]*)\)(?:\{[^}]*\})?\??", edges, flat)
    return [frozenset(w for w in part.split(" ") if w.isalnum()) for part in flat.split("|")]


def build_rules() -> list[tuple[str, str, int, list[frozenset[str]], re.Pattern]]:
    """All rules in order: label, form, rank of the form, needed words and pattern."""
    rules = []
    for rank, (form, _, kind, pattern) in enumerate(FORMS):
        for label, signature in SIGNATURES[kind]:
            rules.append((label, form, rank, needed_words(signature), re.compile(f"(?<![^ ]){pattern.format(signature)}(?![^ ])")))
    return rules


def scan_vocabulary(rules: list) -> frozenset[str]:
    """Every word that some rule or mention needs."""
    return frozenset().union(*(words for rule in rules for words in rule[3]), *(phrase.split() for phrase in MENTIONS))


def settle(found: list[tuple[int, int, int, str, str]]) -> list[tuple[int, int, int, str, str]]:
    """Detections (rank, start, end, label, form) that lie in no stronger one, and in no longer one of the same rank."""
    kept: list[tuple[int, int, int, str, str]] = []
    starts, reach = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for rank in sorted({f[0] for f in found}):
        level, furthest = [], -1
        for f in sorted({f for f in found if f[0] == rank}, key=lambda f: (f[1], -f[2], f[3])):
            before = int(np.searchsorted(starts, f[1], side="right"))
            if f[2] > furthest and (not before or reach[before - 1] < f[2]):
                level.append(f)
            furthest = max(furthest, f[2])
        kept += level
        kept.sort(key=lambda f: f[1])
        starts = np.array([f[1] for f in kept], np.int64)
        reach = np.maximum.accumulate(np.array([f[2] for f in kept], np.int64)) if kept else reach
    return kept


def scan_words(words: list[str], rules: list, vocabulary: frozenset[str]) -> tuple[list[tuple], list[tuple]]:
    """Settled detections and plain mentions in a text of lower-case words."""
    held = vocabulary.intersection(words)
    tried = [rule for rule in rules if any(needed <= held for needed in rule[3])]
    phrases = [phrase for phrase in MENTIONS if held.issuperset(phrase.split())]
    if not tried and not phrases:
        return [], []
    text = " ".join(words)
    spans = [(rank, m.start(), m.end(), label, form) for label, form, rank, _, pattern in tried for m in pattern.finditer(text)]
    mentions = [(m.start(), MENTIONS[phrase], phrase.count(" ") + 1) for phrase in phrases
                for m in re.finditer(f"(?<![^ ]){phrase}(?![^ ])", text)]
    if not spans and not mentions:
        return [], []
    gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
    at = lambda p: int(np.searchsorted(gaps, p))
    return ([(label, form, at(start), at(end) - at(start) + 1) for _, start, end, label, form in settle(spans)],
            sorted((label, "mention", at(start), n) for start, label, n in mentions))


def _scanner(out: pa.Schema):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = build_rules()
        vocabulary = scan_vocabulary(rules)
        table = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
        names = [f.name for f in DETECTION.fields]
        for batch in batches:
            texts = batch.column("__text")
            counts, found, mentions = [], [], []
            for text in texts:
                words = (text.as_py() or "").encode().translate(table).decode().split(" ")
                words = [w for w in words if w]
                counts.append(len(words))
                hits, plain = scan_words(words, rules, vocabulary)
                found.append([dict(zip(names, h)) for h in hits])
                mentions.append([dict(zip(names, m)) for m in plain])
            rest = batch.remove_column(batch.schema.get_field_index("__text"))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(counts, pa.int64()), pa.array(found, out.field("detections").type),
                                              pa.array(mentions, out.field("mentions").type)], schema=out)
    return scan


def scan_licenses(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the licenses named in every text to ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    taken as a-z; places are counted in words from 0.  A null text has none.
    Adds n_words, detections (settled rule matches: label, form, start, words)
    and mentions (every place of a phrase of ``MENTIONS``, whatever the rules
    say).  All columns of ``docs`` stay, or those named in ``keep``; columns
    with the new names are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    kept = [c for c in (keep or docs.columns) if c not in ("n_words", "detections", "mentions")]
    out = T.StructType([*(docs.schema[c] for c in kept), T.StructField("n_words", T.LongType()),
                        T.StructField("detections", T.ArrayType(DETECTION)), T.StructField("mentions", T.ArrayType(DETECTION))])
    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(_scanner(to_arrow_schema(out)), out)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, with the places of plain mentions and the surest detection's confidence."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    sure = F.create_map(*[F.lit(x) for form, score, *_ in FORMS for x in (form, score)], F.lit("mention"), F.lit(MENTION_SCORE))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    every = F.concat("mentions", "detections")
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").cast("long").alias("first_word"), F.array_max("mentions.start").cast("long").alias("last_word"),
        joined(F.col("mentions.label")).alias("base_labels"), joined(every["label"]).alias("labels"),
        F.coalesce(F.array_max(F.transform(every["form"], lambda f: sure[f])), F.lit(0.0)).alias("score"))
