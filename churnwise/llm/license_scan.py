"""Find licence notices in text with a positional index of rare licence words.

Every template is a run of licence wording. Its words of highest inverse
document frequency, counted over the whole corpus, are its anchors, and the
index maps each anchor to its positions in the templates. A file's words are
looked up in that index; anchors that agree on where the template would begin
in the file make a candidate, and a candidate counts once the template's
mandatory key phrases stand, word for word, at their places.

A template that is a single phrase has one anchor, its rarest word, so every
place where the phrase stands is found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import textbytes as tb
from churnwise.llm.shipping import column_function, map_batches


@dataclass(frozen=True)
class Template:
    """Licence wording in lower case, words apart by one space, and the phrases it must hold."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    anchors: int = 6
    agreeing: int = 3

    @property
    def words(self) -> list[str]:
        return self.text.split(" ")


def phrase(label: str, text: str) -> Template:
    """A template that is one mandatory phrase."""
    return Template(label, text, (text,), anchors=1, agreeing=1)


#: Phrases that name a licence by themselves.
NAMING_PHRASES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)

#: Opening or central wording of common licence texts and notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction",
             ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted", ("permission to use copy modify", "with or without fee is hereby granted")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met",
             ("redistribution and use in source and binary forms", "provided that the following conditions are met")),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
             "license at http www apache org licenses license 2 0",
             ("except in compliance with the license", "apache org licenses license 2 0")),
    phrase("gpl", "gnu general public license"),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("agpl", "gnu affero general public license"),
    phrase("mpl-2", "mozilla public license version 2"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("cc-by-nc", "creative commons attribution noncommercial"),
    phrase("unlicense", "this is free and unencumbered software released into the public domain"),
)


@dataclass
class Index:
    """Anchor words in order of hash, each with its (template, position) postings."""

    templates: tuple[Template, ...]
    anchors: np.ndarray
    first_posting: np.ndarray
    template: np.ndarray
    position: np.ndarray
    filter: np.ndarray = field(repr=False)


def _low_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(0xFFFF)).astype(np.int64)


def _filter(hashes: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 16, bool)
    table[_low_bits(hashes)] = True
    return table


def _look_up(hashes: np.ndarray, known: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are known, and which known word each is."""
    at = np.flatnonzero(maybe[_low_bits(hashes)])
    which = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    same = known[which] == hashes[at]
    return at[same], which[same]


def document_frequencies(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> tuple[dict[str, int], int]:
    """In how many of all documents each word occurs, and the number of documents."""
    hashes = tb.literal_hashes(vocabulary)
    order = np.argsort(hashes)
    known, maybe = hashes[order], _filter(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for part in tb.slices(batch.column(0)):
                words = tb.words(part)
                at, which = _look_up(words.hash, known, maybe)
                text = np.searchsorted(words.offsets, at, "right") - 1
                held = np.unique(text * len(known) + which) % len(known)
                total[:-1] += np.bincount(held, minlength=len(known))
                total[-1] += part.last - part.first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["word", "n"])

    counts = dict(map_batches(docs.select(text_col), count, "word int, n long").groupBy("word").agg(F.sum("n")).collect())
    return {vocabulary[order[i]]: counts.get(i, 0) for i in range(len(known))}, counts.get(len(known), 0)


def build_index(docs: DataFrame, templates: tuple[Template, ...], text_col: str = "text") -> Index:
    """Index each template by its rarest words in ``docs``; ties go to the word that sorts first."""
    vocabulary = sorted({w for t in templates for w in t.words})
    found, n_docs = document_frequencies(docs, vocabulary, text_col)
    idf = {w: math.log((1 + n_docs) / (1 + n)) for w, n in found.items()}
    postings = []
    for i, template in enumerate(templates):
        rare = sorted(set(template.words), key=lambda w: (-idf[w], w))[:template.anchors]
        postings += [(w, i, k) for k, w in enumerate(template.words) if w in rare]
    words = sorted({w for w, _, _ in postings})
    hashes = tb.literal_hashes(words)
    rank = {words[k]: r for r, k in enumerate(np.argsort(hashes))}
    postings.sort(key=lambda x: (rank[x[0]], x[1:]))
    first = np.searchsorted([rank[w] for w, _, _ in postings], np.arange(len(words) + 1))
    return Index(templates, np.sort(hashes), first, np.array([t for _, t, _ in postings]),
                 np.array([k for _, _, k in postings]), _filter(hashes))


def licence_matches(text: Column, index: Index) -> Column:
    """A struct of ``n_words`` and ``matches`` for each text; a null text counts as empty.

    A match has the ``template``'s number in the index, the ``start`` word where the template begins
    in the text (from 0) and the ``share`` of its anchors that stand in place.
    """
    return column_function(_matcher(index),
                           "n_words long, matches array<struct<template:int, start:long, share:double>>")(text)


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence labels, and where phrases that name a licence stand.

    ``n_base`` counts all places of the naming phrases, ``first_word`` and ``last_word`` are their
    smallest and largest start (null without any); ``labels`` adds licences known by their notices.
    Documents without text, words or licence have zero places, empty labels and score 0.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    templates = NAMING_PHRASES + NOTICES
    index = build_index(docs, templates)
    found = docs.select("doc_id", licence_matches(F.col("text"), index).alias("found")).select("doc_id", "found.*")
    names = F.array(*[F.lit(t.label) for t in templates])
    base = F.filter("matches", lambda m: m["template"] < len(NAMING_PHRASES))

    def joined(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(matches, lambda m: names[m["template"]]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"), F.array_max(base["start"]).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["share"]), F.lit(0.0)).alias("score"))


def _key_phrases(template: Template) -> list[tuple[int, np.ndarray]]:
    """Position in the template and word hashes of each key phrase."""
    places = []
    for key in template.key_phrases:
        words = key.split(" ")
        at = next(i for i in range(len(template.words)) if template.words[i:i + len(words)] == words)
        places.append((at, tb.literal_hashes(words)))
    return places


def _matcher(index: Index) -> Callable[[pa.Array], pa.Array]:
    phrases = [_key_phrases(t) for t in index.templates]
    agreeing = np.array([t.agreeing for t in index.templates])
    anchored = np.bincount(index.template, minlength=len(index.templates))

    def candidates(words: tb.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template, start in the slice's words and agreeing anchors, where enough anchors agree."""
        at, which = _look_up(words.hash, index.anchors, index.filter)
        many = index.first_posting[which + 1] - index.first_posting[which]
        posting = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(index.first_posting[which], many)
        start = np.repeat(at, many) - index.position[posting]
        text = np.repeat(np.searchsorted(words.offsets, at, "right") - 1, many)
        inside = start >= words.offsets[text]
        size = len(words.hash) + 1
        keys, count = np.unique(index.template[posting][inside] * size + start[inside], return_counts=True)
        enough = count >= agreeing[keys // size]
        return keys[enough] // size, keys[enough] % size, count[enough]

    def verified(words: tb.Words, template: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether all key phrases of the template stand at their places in the same text."""
        good = np.ones(len(start), bool)
        for t in np.unique(template):
            mine = np.flatnonzero(template == t)
            for offset, key in phrases[t]:
                begin = start[mine] + offset
                fits = begin + len(key) <= end[mine]
                places = np.where(fits, begin, 0)[:, None] + np.arange(len(key))
                same = words.hash[np.minimum(places, len(words.hash) - 1)] == key
                good[mine] &= fits & same.all(axis=1)
        return good

    def match(column: pa.Array) -> pa.Array:
        n_words, n_matches, rows = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], []
        for part in tb.slices(column):
            words = tb.words(part)
            template, start, count = candidates(words)
            text = np.searchsorted(words.offsets, start, "right") - 1
            good = verified(words, template, start, words.offsets[text + 1])
            order = np.lexsort((template[good], start[good]))
            template, start, count, text = (x[good][order] for x in (template, start, count, text))
            n_words.append(np.diff(words.offsets))
            n_matches.append(np.bincount(text, minlength=part.last - part.first))
            rows.append((template, start - words.offsets[text], count / anchored[template]))
        columns = [np.concatenate(x) for x in zip(*rows)] or [np.zeros(0)] * 3
        matches = pa.StructArray.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.int64(), pa.float64()))],
            names=["template", "start", "share"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(n_matches)), pa.int32()), matches)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), lists], names=["n_words", "matches"])

    match.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return match
