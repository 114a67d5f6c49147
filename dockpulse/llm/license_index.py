"""Licence notices found through a positional index of their rarest words.

Every mandatory phrase of a licence template is indexed by the one of its words
that is rarest in the corpus, with that word's place in the phrase.  Wherever
a document holds such a word, the whole phrase is looked for around it.  A
template counts as present when its mandatory phrases stand near each other
and enough of its words stand at their places there.  Each template is looked
up by itself, so a document may hold any number of them.

The templates are few and fixed; the documents are read in place, without a
shuffle of their texts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.words import document_counts, fold_words, text_bytes

@dataclass(frozen=True)
class Template:
    """A licence's notice, and the phrases without which it isn't that licence."""

    label: str
    notice: str
    mandatory: tuple[str, ...]


# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The notices by which texts and files commonly declare a licence.
TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files", ("permission is hereby granted free of charge",)),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license", ("apache license version 2", "except in compliance with the license")),
    Template("gpl-3", "this work is licensed under the gnu general public license version 3",
             ("gnu general public license version 3",)),
    Template("gpl-2", "this work is licensed under the gnu general public license version 2",
             ("gnu general public license version 2",)),
    Template("lgpl", "licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use in source and binary forms",)),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
             ("creative commons attribution noncommercial",)),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
             ("creative commons attribution sharealike",)),
    Template("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
)

# Share of a template's words that must stand at their places.
MIN_SHARE = 0.6


class LicenceIndex:
    """The templates' phrases by their rarest words, with each word's rarity in the corpus."""

    def __init__(self, templates: tuple[Template, ...], phrases: dict[str, str], counts: dict[bytes, int]):
        fold = lambda text: tuple(fold_words(text.encode()))
        self.templates = [(t.label, fold(t.notice), [fold(phrase) for phrase in t.mandatory]) for t in templates]
        self.phrases = [(fold(phrase), label) for phrase, label in phrases.items()]
        self.idf = {word: math.log((counts.get(b"", 0) + 2) / (n + 1)) for word, n in counts.items() if word}
        every = [phrase for phrase, _ in self.phrases] + [phrase for _, _, mandatory in self.templates for phrase in mandatory]
        self.rarest = {phrase: max(range(len(phrase)), key=lambda i: self.idf[phrase[i]]) for phrase in every}

    def places(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Where each licence word stands in a document."""
        found: dict[bytes, list[int]] = defaultdict(list)
        idf = self.idf
        for place, word in enumerate(words):
            if word in idf:
                found[word].append(place)
        return found

    def phrase_starts(self, phrase: tuple[bytes, ...], words: list[bytes], places: dict[bytes, list[int]]) -> list[int]:
        """Every place where the phrase's words stand one after the other, sought by its rarest word."""
        offset = self.rarest[phrase]
        return [at - offset for at in places.get(phrase[offset], ())
                if at >= offset and tuple(words[at - offset:at - offset + len(phrase)]) == phrase]

    def notices(self, words: list[bytes], places: dict[bytes, list[int]]) -> dict[str, float]:
        """Labels of the templates present, each with the share of its words' rarity found in place."""
        found: dict[str, float] = {}
        for label, notice, mandatory in self.templates:
            phrases = [self.phrase_starts(phrase, words, places) for phrase in mandatory]
            if not all(phrases):
                continue
            # Every place where the notice could start and still hold its first mandatory phrase.
            for start in {start for at in phrases[0] for start in range(at - len(notice) + 1, at + 1)}:
                following = [bisect_left(stands, start) for stands in phrases]
                if not all(i < len(stands) and stands[i] < start + len(notice) for i, stands in zip(following, phrases)):
                    continue
                held = [word for place, word in enumerate(notice) if 0 <= start + place < len(words) and words[start + place] == word]
                if len(held) >= MIN_SHARE * len(notice):
                    share = sum(self.idf[word] for word in held) / sum(self.idf[word] for word in notice)
                    found[label] = max(found.get(label, 0.0), share)
        return found


def scan_licences(documents: DataFrame, *, templates: tuple[Template, ...] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence names and notices in every text.

    Returns one row per input row: the id column, ``n_words``, ``phrase_starts``
    (word offsets of all phrases, ascending), ``phrase_labels`` and ``labels``
    (the phrases' and the templates' too; both distinct and sorted) and
    ``score`` (1 for a phrase that names a licence, else the best template's
    share found, 0 for none).  A null text counts as empty and has no labels.
    Other columns are ignored.
    """
    vocabulary = {word for text in [*phrases, *(t.notice for t in templates), *(p for t in templates for p in t.mandatory)]
                  for word in fold_words(text.encode())}
    counts = dict.fromkeys(vocabulary, 0) | document_counts(documents, vocabulary, text_column)
    fields = pa.schema([("n_words", pa.int64()), ("phrase_starts", pa.list_(pa.int64())), ("phrase_labels", pa.list_(pa.string())),
                        ("labels", pa.list_(pa.string())), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenceIndex(templates, phrases, counts)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = fold_words(text.as_py())
                places = index.places(words)
                named = [(at, label) for phrase, label in index.phrases for at in index.phrase_starts(phrase, words, places)]
                noticed = index.notices(words, places)
                labels = {label for _, label in named}
                rows.append((len(words), sorted(at for at, _ in named), sorted(labels), sorted(labels | set(noticed)),
                             1.0 if labels else max(noticed.values(), default=0.0)))
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), fields)] if rows else [pa.array([], f.type) for f in fields]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[batch.schema.names[0], *fields.names])

    rows = documents.select(F.col(id_column), text_bytes(text_column).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{id_column}` {kind}, n_words long, phrase_starts array<long>, phrase_labels array<string>, "
                                 "labels array<string>, score double")
