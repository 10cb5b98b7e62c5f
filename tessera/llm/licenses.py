"""Licence notices in documents, found through a positional index of the usual wordings."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import ALPHANUMERIC, Words, places, words


class Notice(NamedTuple):
    """A notice's label, the phrase it can't lack, and usual wordings around that phrase."""

    label: str
    phrase: str
    wordings: tuple[str, ...]
    base: bool = False


#: Usual notices. Those marked ``base`` count by their phrase alone.
NOTICES = (
    Notice("cc-by", "cc by", ("licensed under cc by",), True),
    Notice("gpl", "general public license", (
        "licensed under the gnu general public license version",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation either version"), True),
    Notice("reserved", "all rights reserved", ("all rights reserved",), True),
    Notice("apache", "apache license", (
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license")),
    Notice("mit", "mit license", ("released under the mit license", "licensed under the mit license")),
    Notice("mit", "permission is hereby granted free of charge", (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",)),
    Notice("isc", "with or without fee is hereby granted", (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",)),
    Notice("bsd", "redistribution and use in source and binary forms", (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",)),
    Notice("mozilla", "mozilla public license", (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "licensed under the mozilla public license")),
    Notice("lgpl", "lesser general public license", ("under the terms of the gnu lesser general public license",)),
    Notice("cc-by-nc", "cc by nc", ("licensed under cc by nc",)),
    Notice("cc-by-sa", "cc by sa", ("licensed under cc by sa",)),
    Notice("cc0", "cc0 1 0 universal", ("cc0 1 0 universal public domain dedication",)),
)
#: Share of a notice's wording, weighted by rarity, that must stand around its phrase.
LEAST_SHARE = 0.5
#: How far a word may stand from its place in the wording, for notices with words added or left out.
DRIFT = 3
PLACE = pa.struct([("label", pa.string()), ("base", pa.bool_()), ("word", pa.int64()), ("share", pa.float64())])
FOUND = "n_words long, places array<struct<label:string,base:boolean,word:long,share:double>>"


class Index(NamedTuple):
    """Wordings as word numbers, and for each word the wordings that it leads to.

    ``text[first[t]:first[t + 1]]`` is wording t. Its phrase starts at word ``phrase[t]`` and
    has ``length[t]`` words, of which the one at ``rarest[t]`` is looked up. Word w leads to
    the wordings ``postings[bounds[w]:bounds[w + 1]]``. The last word number stands for all
    words outside the vocabulary: it has no weight and leads nowhere.
    """

    vocabulary: np.ndarray
    weight: np.ndarray
    text: np.ndarray
    first: np.ndarray
    notice: np.ndarray
    phrase: np.ndarray
    length: np.ndarray
    rarest: np.ndarray
    postings: np.ndarray
    bounds: np.ndarray


def _hashes(text: str) -> np.ndarray:
    return next(words(pa.array([text]), ALPHANUMERIC, fold_case=True)).hashes


def _vocabulary(notices: tuple[Notice, ...]) -> np.ndarray:
    return np.unique(np.concatenate([_hashes(w) for n in notices for w in n.wordings]))


def _index(notices: tuple[Notice, ...], vocabulary: np.ndarray, weight: np.ndarray) -> Index:
    texts, entries = [], []
    for number, notice in enumerate(notices):
        phrase = np.searchsorted(vocabulary, _hashes(notice.phrase))
        for wording in notice.wordings:
            text = np.searchsorted(vocabulary, _hashes(wording))
            at = next((i for i in range(len(text)) if np.array_equal(text[i : i + len(phrase)], phrase)), None)
            if at is None:
                raise ValueError(f"The wording {wording!r} lacks its phrase {notice.phrase!r}")
            texts.append(text)
            entries.append((number, at, len(phrase), at + int(np.argmax(weight[phrase]))))
    notice, phrase, length, rarest = np.array(entries).T
    first = np.cumsum([0] + [len(t) for t in texts])
    text = np.concatenate(texts)
    leads = text[first[:-1] + rarest]
    postings = np.argsort(leads, kind="stable")
    bounds = np.searchsorted(leads[postings], np.arange(len(vocabulary) + 2))
    return Index(vocabulary, np.append(weight, 0.0), text, first, notice, phrase, length, rarest, postings, bounds)


def _document_counts(vocabulary: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in words(batch.column("text"), ALPHANUMERIC, fold_case=True):
                at = np.flatnonzero(np.isin(block.hashes, vocabulary))
                row = np.searchsorted(block.bounds, at, "right") - 1
                word = np.searchsorted(vocabulary, block.hashes[at])
                total += np.bincount(np.unique(row * len(vocabulary) + word) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "docs"])

    return count


def _matches(block: Words, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, notice, first word of the phrase and share of the best wording, for each place of a phrase."""
    unknown = len(index.vocabulary)
    word = np.searchsorted(index.vocabulary, block.hashes)
    word[index.vocabulary[np.minimum(word, unknown - 1)] != block.hashes] = unknown

    # Every occurrence of a word that leads to wordings, once for each of them.
    leads = np.diff(index.bounds)
    at = np.flatnonzero(leads[word])
    times = leads[word[at]]
    wording = index.postings[places(index.bounds[word[at]], index.bounds[word[at] + 1])]
    at = np.repeat(at, times)
    row = np.searchsorted(block.bounds, at, "right") - 1
    origin = at - index.rarest[wording]

    def stands(i: int, drift: int = 0) -> np.ndarray:
        """Whether word i of each wording stands where it should, moved by ``drift``."""
        place = origin + i + drift
        inside = (place >= block.bounds[row]) & (place < block.bounds[row + 1])
        expected = index.text[np.minimum(index.first[wording] + i, len(index.text) - 1)]
        return inside & (word[np.where(inside, place, 0)] == expected)

    whole = np.ones(len(at), bool)
    for i in range(int((index.phrase + index.length).max())):
        needed = (i >= index.phrase[wording]) & (i < (index.phrase + index.length)[wording])
        whole &= ~needed | stands(i)
    wording, row, origin = wording[whole], row[whole], origin[whole]

    sizes = np.diff(index.first)
    found, total = np.zeros(len(row)), np.zeros(len(row))
    for i in range(int(sizes[wording].max(initial=0))):
        near = np.logical_or.reduce([stands(i, drift) for drift in range(-DRIFT, DRIFT + 1)])
        weight = np.where(i < sizes[wording], index.weight[index.text[np.minimum(index.first[wording] + i, len(index.text) - 1)]], 0.0)
        found += weight * near
        total += weight
    share, start, notice = found / total, origin + index.phrase[wording], index.notice[wording]

    order = np.lexsort((-share, notice, start))
    best = np.ones(len(order), bool)
    best[1:] = (np.diff(start[order]) != 0) | (np.diff(notice[order]) != 0)
    order = order[best]
    return row[order], notice[order], start[order] - block.bounds[row[order]], np.minimum(share[order], 1.0)


def _scanner(notices: tuple[Notice, ...], index: Index) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, base = pa.array([n.label for n in notices]), pa.array([n.base for n in notices])
        for batch in batches:
            counts, found = [np.empty(0, np.int64)], [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
            for block in words(batch.column("text"), ALPHANUMERIC, fold_case=True):
                counts.append(np.diff(block.bounds))
                if len(block.hashes):
                    row, *rest = _matches(block, index)
                    found.append((row + block.first_row, *rest))
            row, notice, word, share = (np.concatenate(x) for x in zip(*found))
            values = pa.StructArray.from_arrays([labels.take(pa.array(notice)), base.take(pa.array(notice)), pa.array(word), pa.array(share)],
                                                fields=list(PLACE))
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(offsets, values)], ["id", "n_words", "places"])

    return scan


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place of a licence notice in every document.

    The document frequency of each licence word over all of ``docs`` tells how rare it is. An
    index holds the position of each phrase's rarest word in each wording. A document's rare
    licence words are looked up in it; the phrase must then stand whole at the position they
    give, and the other words of the wording are looked for around theirs, so that edited
    notices are found too. Work grows with the rare words met, not with the number of notices.

    Returns per row its id, ``n_words`` and ``places``: label, whether it is a base notice, the
    word where the phrase starts, and the share of the best wording found, weighted by rarity.
    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
    Null and empty texts have no words. Rows are judged one by one; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = _vocabulary(notices)
    counts = rows.select("text").mapInArrow(_document_counts(vocabulary), "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    frequency = {r.word: r.docs for r in counts.collect()}
    most = max([0, *frequency.values()])
    weight = np.array([math.log((most + 2) / (frequency.get(i, 0) + 1)) + 0.1 for i in range(len(vocabulary))])
    return (rows.mapInArrow(_scanner(notices, _index(notices, vocabulary, weight)), f"id {rows.schema['id'].dataType.simpleString()}, {FOUND}")
            .withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: base phrases with their places, and all labels."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("places", lambda p: p["base"])
    certain = F.filter("places", lambda p: p["base"] | (p["share"] >= LEAST_SHARE))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["word"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(certain).alias("labels"),
        F.coalesce(F.array_max(F.transform(certain, lambda p: p["share"])), F.lit(0.0)).alias("score"))
