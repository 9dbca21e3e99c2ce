"""License scans with a positional index of rare words.

Templates are license notices. Each template is indexed under its rarest words
only, by inverse document frequency over the scanned documents: so many of them
that a place matching well enough must hold at least one. A document looks its
words up in this index; every hit proposes the template at one relative
position, where the template's other words are then compared, with a little
slack for inserted or dropped words. A place counts when enough words agree and
every key phrase of the template stands there word by word.

Null and empty texts have no words and no matches. Repeated rows are scanned
each on their own. Words equally frequent are taken in the template's order.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import quoted, utf8

#: Runs of ASCII letters, digits and anything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Template(NamedTuple):
    """A notice to look for. ``coverage``: share of its words that must stand in place."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    coverage: float = 0.8
    slack: int = 2


def phrase(label: str, text: str) -> Template:
    """A template that matches only word by word."""
    return Template(label, text, (), 1.0, 0)


PHRASES = (
    phrase("cc-by", "cc by"),
    phrase("gpl", "general public license"),
    phrase("reserved", "all rights reserved"),
)

#: Opening words of widely used public license notices.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license",)),
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("with or without fee",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("redistribution and use", "binary forms"),
    ),
    Template(
        "mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)
    ),
    Template(
        "gpl",
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation",
        ("gnu general public license",),
    ),
)


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


def _stands(phrase_words: list[bytes], words: list[bytes]) -> bool:
    n = len(phrase_words)
    return any(words[i : i + n] == phrase_words for i in range(len(words) - n + 1))


class RareWordIndex:
    """Templates by their rarest words, with the words' positions in them."""

    def __init__(self, templates: Sequence[Template], frequency: dict[bytes, int]):
        self.templates = templates
        self.words = [words_of(t.text.encode()) for t in templates]
        self.keys = [[words_of(p.encode()) for p in t.key_phrases] for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for n, words in enumerate(self.words):
            may_miss = len(words) - self.needed(n)
            rarest = sorted(range(len(words)), key=lambda k: frequency.get(words[k], 0))
            for position in rarest[: may_miss + 1]:
                self.postings[words[position]].append((n, position))

    def needed(self, n: int) -> int:
        return math.ceil(self.templates[n].coverage * len(self.words[n]) - 1e-9)

    def _score(self, n: int, start: int, words: list[bytes]) -> float:
        """The share of template ``n`` found in place at ``start``; 0 when it doesn't count."""
        template, slack = self.words[n], self.templates[n].slack
        found = sum(
            word in words[max(0, start + k - slack) : max(0, start + k + slack + 1)] for k, word in enumerate(template)
        )
        if found < self.needed(n):
            return 0.0
        region = words[max(0, start - slack) : max(0, start + len(template) + slack)]
        return found / len(template) if all(_stands(key, region) for key in self.keys[n]) else 0.0

    def scan(self, words: list[bytes]) -> list[dict]:
        """Matches in order of template and place; of overlapping ones of a template, the first best."""
        if self.postings.keys().isdisjoint(words):
            return []
        places = {
            (n, i - position)
            for i, word in enumerate(words)
            if word in self.postings
            for n, position in self.postings[word]
        }
        matches: list[dict] = []
        for n, start in sorted(places):
            score = self._score(n, start, words)
            if not score:
                continue
            match = {"template": n, "start": max(start, 0), "score": score}
            last = matches[-1] if matches and matches[-1]["template"] == n else None
            if last and self.templates[n].slack and start < last["start"] + len(self.words[n]):
                if score > last["score"]:
                    matches[-1] = match
            else:
                matches.append(match)
        return matches


def document_frequency(docs: DataFrame, templates: Sequence[Template], text_column: str = "text") -> dict[bytes, int]:
    """In how many documents each word of the templates occurs. Bounded by the templates' words."""
    vocabulary = {word for t in templates for word in words_of(t.text.encode())}

    @F.pandas_udf("array<binary>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(vocabulary.intersection(words_of(text))))

    found = docs.select(F.explode(present(utf8(text_column))).alias("word")).groupBy("word").count()
    return {bytes(row["word"]): row["count"] for row in found.collect()}


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's id, ``n_words`` and ``matches``.

    A match has the template's number and label, the place of its first word
    (from 0) and the share of its words found there.
    """
    index = RareWordIndex(templates, document_frequency(docs, templates, text_column))

    @F.pandas_udf("n_words bigint, matches array<struct<template: int, start: bigint, score: double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        words = [words_of(text) for text in texts]
        return pd.DataFrame({"n_words": [len(w) for w in words], "matches": [index.scan(w) for w in words]})

    labels = F.array(*(F.lit(t.label) for t in templates))
    found = docs.select(quoted(id_column), scan.asNondeterministic()(utf8(text_column)).alias("found"))
    labelled = F.transform("found.matches", lambda m: m.withField("label", F.element_at(labels, m["template"] + 1)))
    return found.select(quoted(id_column), "found.n_words", labelled.alias("matches"))
