"""Finding licence texts with a positional index of rare words.

Licence wordings (templates) are indexed by word and place. A template counts
only where its key phrase stands, so of that phrase the word rarest in the
whole corpus (highest inverse document frequency) is looked up: each of its
places in a document tells where the template would begin. There, all words
that stand as in the template vote for it. Every template and every place is
looked at by itself, so a text may quote any number of licences.

Only Spark functions are used. Texts are read once: what is kept of a
document is its few licence words, written to the shared folder, from which
both the corpus frequencies and the scores come.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.llm.text import spare_name
from trackstats.sources.workspace import materialize


@dataclass(frozen=True)
class Template:
    """A licence's wording; of ``key_phrase``, each word that is not common must stand in its place."""

    label: str
    wording: str
    key_phrase: str


#: Opening or characteristic sentences of public licences, in lower case without punctuation.
TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("apache-2.0", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "redistribute it and or modify it under the terms of the gnu general public license"),
    Template("cc-notice", "this work is licensed under a creative commons attribution international license", "licensed under a creative commons"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
)

#: Phrases found wherever their words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Words too common in any text to be looked up.
COMMON = ("a", "and", "any", "are", "in", "is", "it", "not", "of", "or", "that", "the", "this", "to", "you", "with", "may", "use", "work", "person", "can", "for", "met")

NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def licence_words(text: Column, vocabulary: Sequence[str]) -> tuple[Column, Column]:
    """The number of words of ``text`` and its words of ``vocabulary`` as (w, i), i from 0.

    A-Z count as a-z. The Kelvin sign, the one other letter whose lower case
    is a Latin one, keeps its place but matches nothing.
    """
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å")))
    words = F.split(F.regexp_replace(lower, "^" + NON_WORD, ""), NON_WORD)
    # Splitting leaves one empty string after the last separator, or for an empty text.
    count = F.size(words) - (F.element_at(words, -1) == "").cast("int")
    placed = F.filter(F.transform(words, lambda w, i: F.when(w.isin(list(vocabulary)), F.struct(w.alias("w"), i.alias("i")))), lambda h: h.isNotNull())
    return count.cast("long"), placed


def phrase_starts(hits: Column, phrase: str) -> Column:
    """Places where the words of ``phrase`` stand, from the placed words; common words are passed over."""
    words = [(k, w) for k, w in enumerate(phrase.split()) if w not in COMMON]
    first = words[0][0]

    def start(hit: Column, at: Column) -> Column:
        follows = hit["w"] == words[0][1]
        for n, (k, word) in enumerate(words[1:], 1):
            later = F.get(hits, at + n)
            follows = follows & F.coalesce((later["w"] == word) & (later["i"] == hit["i"] + (k - first)), F.lit(False))
        return F.when(follows, hit["i"] - first)

    return F.array_compact(F.transform(hits, start))


def _most_votes(hits: Column, template: Template, frequency: dict[str, int]) -> Column:
    """The most words in place at any beginning where the key phrase stands; null without any."""
    words, key = template.wording.split(), template.key_phrase.split()
    offset = words.index(key[0])
    expected = F.array(*[F.lit(None if w in COMMON else w).cast("string") for w in words])
    needed = [(k, w) for k, w in enumerate(key, offset) if w not in COMMON]
    place, rarest = min(needed, key=lambda n: (frequency.get(n[1], 0), n))

    def votes(hit: Column, at: Column) -> Column:
        begin = hit["i"] - place
        # Places grow from hit to hit, so no others can lie within the wording.
        near = F.slice(hits, F.greatest(at + 1 - place, F.lit(1)), F.lit(len(words)))
        in_place = F.filter(near, lambda h: F.get(expected, h["i"] - begin) == h["w"])
        of_key = F.filter(in_place, lambda h: (h["i"] - begin).between(offset, offset + len(key) - 1))
        return F.when(hit["w"] == rarest, F.when(F.size(of_key) == len(needed), F.size(in_place)))

    return F.array_max(F.transform(hits, votes))


def scan(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    phrases: dict[str, str] | None = None,
    least_votes: int = 3,
) -> DataFrame:
    """The columns of ``docs`` but the text, with what licences the text carries.

    ``n_words``; ``n_base``, places of ``phrases``; ``first_word`` and
    ``last_word``, the smallest and largest of them (null without any);
    ``base_labels`` of the phrases found; ``labels``, those and the labels of
    templates found; ``score``: 0 without labels, 0.5 for phrases alone, more
    the more of a template's words stand in place. Labels are distinct,
    sorted and joined by commas. A null text is empty. Input columns of these
    names are replaced.
    """
    phrases = PHRASES if phrases is None else phrases
    known = {w for t in templates for w in t.wording.split()} | {w for p in phrases for w in p.split()}
    vocabulary = sorted(known - set(COMMON))
    hits, count = spare_name(docs, "hits"), spare_name(docs, "word_total")
    total, placed = licence_words(F.col(text), vocabulary)
    found = materialize(docs.sparkSession, docs.withColumns({count: total, hits: placed}).drop(text), "licence_words")

    present = found.select(F.explode(F.array_distinct(F.transform(hits, lambda h: h["w"]))).alias("w"))
    frequency = {r["w"]: r["count"] for r in present.groupBy("w").count().collect()}  # at most one row a vocabulary word

    shares = []
    for template in templates:
        votes = _most_votes(F.col(hits), template, frequency)
        most = sum(w not in COMMON for w in template.wording.split())
        shares.append(F.when(votes >= least_votes, votes / F.lit(float(most))))
    starts = {label: phrase_starts(F.col(hits), phrase) for phrase, label in phrases.items()}
    places, templates_found = spare_name(found, "places"), spare_name(found, "templates_found")
    scored = found.withColumns(
        {
            places: F.array(*[F.struct(F.lit(label).alias("label"), s.alias("at")) for label, s in starts.items()]),
            templates_found: F.array(*[F.struct(F.lit(t.label).alias("label"), s.alias("share")) for t, s in zip(templates, shares, strict=True)]),
        }
    )
    all_places = F.flatten(F.transform(places, lambda p: p["at"]))
    base = F.transform(F.filter(places, lambda p: F.size(p["at"]) > 0), lambda p: p["label"])
    more = F.filter(templates_found, lambda t: t["share"].isNotNull())
    best = F.array_max(F.transform(more, lambda t: 0.5 + t["share"] / 2))
    return scored.withColumns(
        {
            "n_words": F.col(count),
            "n_base": F.size(all_places).cast("long"),
            "first_word": F.array_min(all_places).cast("long"),
            "last_word": F.array_max(all_places).cast("long"),
            "base_labels": F.array_join(F.array_sort(F.array_distinct(base)), ","),
            "labels": F.array_join(F.array_sort(F.array_distinct(F.concat(base, F.transform(more, lambda t: t["label"])))), ","),
            "score": F.coalesce(best, F.when(F.size(base) > 0, F.lit(0.5)), F.lit(0.0)),
        }
    ).drop(count, hits, places, templates_found)
