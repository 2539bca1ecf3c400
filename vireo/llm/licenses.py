"""License scan: notices by Aho-Corasick, license expressions by a shunting-yard parser.

One automaton finds every notice phrase in a text's words.  The expression
after an ``SPDX-License-Identifier`` tag is parsed with and/or/with, and all
findings of a text are joined by "and" into one expression whose value says how
freely the text may be used.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that every scan counts.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notice phrases that add a label of their own.
NOTICES = {
    "apache license": "apache", "apache license version 2 0": "apache-2.0", "mit license": "mit",
    "bsd license": "bsd", "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause",
    "mozilla public license": "mpl", "eclipse public license": "epl", "isc license": "isc",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "general public license version 2": "gpl-2.0", "general public license version 3": "gpl-3.0",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd", "cc0": "cc0", "public domain": "public-domain", "unlicense": "unlicense",
}
# Sentences with which the licenses' own texts begin, for texts that don't name their license.
OPENINGS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "terms and conditions for use reproduction and distribution": "apache-2.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx license identifier"
# How freely works under a license may be used, by the start of its name; the longest start counts.
FREEDOM = {
    "apache": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2,
    "reserved": 0.0,
}
UNKNOWN = 0.1
# An exception granted after "with" loosens a license by this much.
EXCEPTION = 0.1

LOWER_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
EXPRESSION = re.compile(r"spdx-license-identifier:([^\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*", re.IGNORECASE)
BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(name: str) -> float:
    """How freely works under this license may be used, 0 to 1."""
    return next((FREEDOM[name[:n]] for n in range(len(name), 0, -1) if name[:n] in FREEDOM), UNKNOWN)


def evaluate(expression: str) -> tuple[float, list[str]]:
    """Value and license names of an expression; "with" binds tightest, then "and", then "or".

    "or" lets the user choose the freer license, "and" binds them to the
    stricter.  Reading ends where the text stops being an expression, and a
    missing bracket is taken as given.  Without a license the value is 0.
    """
    values, names, waiting = [], [], []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": max, "and": min, "with": lambda a, _: min(1.0, a + EXCEPTION)}[operator](left, right))

    operand = True
    for token in TOKEN.findall(expression.lower()):
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in BINDS and token != ")":
            if waiting[-1:] != ["with"]:
                names.append(token)
            values.append(freedom(token))
            operand = False
        elif not operand and token in BINDS:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    waiting = [operator for operator in waiting if operator != "("]
    # An operator at the very end has no right side.
    del waiting[max(0, len(values) - 1):]
    while waiting:
        apply()
    return (values[-1] if values else 0.0), names


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, *OPENINGS, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


AUTOMATON = _automaton()


def scan(text: str) -> dict:
    """Counts, places, labels and freedom of one text; see :func:`licenses`."""
    words = text.encode().translate(LOWER_WORDS).split()
    # One character per byte: only the ASCII phrases have to be recognised.
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, more, tagged, counted, at = [], set(), set(), False, 0, 0
    for end, phrase in AUTOMATON.iter(line):
        counted, at = counted + line.count(" ", at, end), end
        if phrase in BASE_PHRASES:
            places.append(counted - phrase.count(" ") - 1)
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            more.add(NOTICES.get(phrase) or OPENINGS[phrase])
    values = [freedom(name) for name in base | more]
    for value, names in map(evaluate, EXPRESSION.findall(text) if tagged else []):
        if names:
            values.append(value)
            more.update(names)
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | more)), "score": min(values, default=0.0)}


FINDINGS = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                      ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def licenses(text: Column) -> Column:
    """License findings of a text as a struct.

    n_words; n_base, first_word and last_word: number, smallest and largest
    start of the base phrases, in words from 0; base_labels and labels: distinct,
    sorted and joined by commas, empty where there are none; score: how freely
    the text may be used under all its licenses, 0 (also without any) to 1.  A
    null text counts as an empty one.
    """
    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t or "") for t in texts.to_pylist()], FINDINGS)
    return scanned(text)
