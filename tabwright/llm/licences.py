"""Find licence notices in texts with a positional index of rare words.

A file's rarest licence words are looked up in the licence templates; where
several of them agree on how far template and text are shifted against each
other, the notice probably stands there, and its mandatory phrases decide.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value
from tabwright.io import read_table
from tabwright.llm.words import alnum_words

#: Short names that are always reported, with their labels.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Terms that a Creative Commons licence may add to attribution, as they are spelled in its long name.
CC_TERMS = {"nc": ["NonCommercial", "Non Commercial"], "sa": ["ShareAlike", "Share Alike"],
            "nd": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs", "No Derivative Works"]}


def creative_commons() -> list[tuple[str, str, list[str]]]:
    """Templates of the attribution licences' short and long names, with all their terms."""
    out = []
    for short in ("CC BY", "Creative Commons BY"):
        # "cc by" may be ordinary words, so without terms it takes a version or "under" to be a licence.
        for text in [f"under {short}", f"under a {short}", f"under the {short}",
                     *(f"{short} {version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0"))]:
            out.append(("cc-by", text, [text, short]))
    for terms in (["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
        names = [" ".join([short, *terms]) for short in ("CC BY", "Creative Commons BY")]
        names += [" ".join(["Creative Commons Attribution", *spelled]) for spelled in product(*(CC_TERMS[t] for t in terms))]
        out += [("-".join(["cc-by", *terms]), name, [name]) for name in names]
    return out


#: Standard notices: label, opening words of the notice, phrases that it must hold.
TEMPLATES = [
    ("mit", "released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", ["permission is hereby granted free of charge", "associated documentation files"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", ["with or without fee is hereby granted"]),
    ("apache", "Licensed under the Apache License, Version 2.0", ["apache license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation", ["gnu general public license"]),
    ("lgpl", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
     ["gnu lesser general public license"]),
    ("agpl", "redistribute it and/or modify it under the terms of the GNU Affero General Public License",
     ["gnu affero general public license"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
     ["redistribution and use in source and binary forms", "following conditions are met"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution"]),
    *creative_commons(),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ["free and unencumbered software"]),
]


def _places(words: list[bytes], phrase: list[bytes], start: int = 0, end: int | None = None) -> list[int]:
    """Where a phrase's words stand one after another."""
    found, end = [], len(words) if end is None else end
    at = start
    while True:
        try:
            at = words.index(phrase[0], at, end)
        except ValueError:
            return found
        if words[at:at + len(phrase)] == phrase:
            found.append(at)
        at += 1


class TemplateIndex:
    """Postings of the templates' words, with each word's inverse document frequency."""

    def __init__(self, templates: list[tuple[str, str, list[str]]], idf: dict[bytes, float]) -> None:
        self.idf, self.labels, self.phrases, self.lengths, self.weight = idf, [], [], [], []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for t, (label, text, phrases) in enumerate(templates):
            words = alnum_words(text)
            self.labels.append(label)
            self.phrases.append([alnum_words(p) for p in phrases])
            self.lengths.append(len(words))
            self.weight.append(sum(idf.get(w, 0.0) for w in words))
            for q, w in enumerate(words):
                self.postings[w].append((t, q))
        self.needed = [frozenset(w for phrase in phrases for w in phrase) for phrases in self.phrases]
        every = {(label, tuple(p)) for label, phrases in zip(self.labels, self.phrases) for p in phrases}
        self.longer = {(label, p): [list(q) for other, q in every if other != label and len(q) > len(p) and q[:len(p)] == p]
                       for label, p in every}

    def _stands(self, words: list[bytes], t: int, phrase: list[bytes], low: int, high: int) -> bool:
        """Whether a template's phrase is there and not just the beginning of another licence's longer one."""
        longer = self.longer[self.labels[t], tuple(phrase)]
        return any(all(words[at:at + len(q)] != q for q in longer) for at in _places(words, phrase, low, high))

    def matches(self, words: list[bytes], rarest: int, share: float) -> list[tuple[str, float, int, int]]:
        """(label, score, first word, last word) of every notice in a text."""
        present = set(words)
        possible = {t for t, needed in enumerate(self.needed) if needed <= present}
        if not possible:
            return []
        known = present.intersection(self.postings)
        # Every template is looked up by its own rarest words that the text has, whatever else the text holds.
        rare: dict[int, list[bytes]] = defaultdict(list)
        for w in sorted(known, key=lambda w: (-self.idf.get(w, 0.0), w)):
            for t in possible.intersection(t for t, _ in self.postings[w]):
                if len(rare[t]) < rarest:
                    rare[t].append(w)
        looked_up = set().union(*rare.values())
        places = {w: _places(words, [w]) for w in looked_up}
        out = []
        for t, chosen in rare.items():
            votes: Counter = Counter()
            for w in chosen:
                for u, q in self.postings[w]:
                    if u == t:
                        votes.update({p - q: 1 for p in places[w]})
            for shift, n in sorted(votes.items()):
                if n < min(3, len(chosen)) or n < 2:
                    continue
                low, high = max(0, shift - 3), min(len(words), shift + self.lengths[t] + 3)
                if all(self._stands(words, t, phrase, low, high) for phrase in self.phrases[t]):
                    found = sum(self.idf.get(words[shift + q], 0.0) for q, w in self._words(t)
                                if 0 <= shift + q < len(words) and words[shift + q] == w)
                    score = found / (self.weight[t] or 1.0)
                    if score >= share:
                        out.append((self.labels[t], min(score, 1.0), low, high - 1))
        return out

    def _words(self, t: int) -> Iterator[tuple[int, bytes]]:
        return ((q, w) for w, posts in self.postings.items() for u, q in posts if u == t)


def word_frequencies(documents: DataFrame, templates: list, text_col: str = "text") -> dict[bytes, float]:
    """Inverse document frequency of every template word over all documents."""
    vocabulary = frozenset(w for _, text, _ in templates for w in alnum_words(text))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.intersection(alnum_words(text)))
                found[b""] += 1  # documents
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    rows = (documents.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    n = {bytes(r["word"]): r["n"] for r in rows}
    return {w: math.log((1 + n.get(b"", 0)) / (1 + n.get(w, 0))) + 1e-6 for w in vocabulary}


def scan_licences(documents: DataFrame, templates: list | None = None, rarest: int = 8, share: float = 0.6,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence names and notices in every document.

    A notice counts when ``share`` of its template's weight (its words' inverse
    document frequencies) stands in place and all its mandatory phrases are there.
    A phrase that another licence's phrase continues does not count where the
    longer one stands: "CC BY-NC" is no "CC BY".

    Returns one row per input row: (id, n_words, n_base, first_word, last_word,
    base_labels, labels, score, notices).  The base columns cover the plain
    names "MIT License", "Apache License" and "General Public License"; ``score``
    is the best notice's, 1 where only a name stands, 0 without either.
    Null and empty texts have no words and no labels.
    """
    templates = TEMPLATES if templates is None else templates
    index = TemplateIndex(templates, word_frequencies(documents, templates, text_col))
    names = [(alnum_words(phrase), label) for phrase, label in NAMED.items()]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                words = alnum_words(text)
                named = [(at, label) for phrase, label in names for at in _places(words, phrase)]
                notices = index.matches(words, rarest, share)
                base = {label for _, label in named}
                starts = [at for at, _ in named]
                rows.append((doc, len(words), len(named), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base.union(n[0] for n in notices))),
                             max((n[1] for n in notices), default=float(bool(named))),
                             [dict(zip(("label", "score", "first", "last"), n)) for n in notices]))
            out = pd.DataFrame(rows, columns=["id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                              "labels", "score", "notices"])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    kind = documents.schema[id_col].dataType.simpleString()
    found = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, notices array<struct<label:string,score:double,first:long,last:long>>")
    return found.withColumnRenamed("id", id_col)


def document_licences_query(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licences(read_table(spark, root, "documents"))


ship_by_value(__name__)
