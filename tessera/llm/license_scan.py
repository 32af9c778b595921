"""Find license phrases, and license notices that were copied with small errors.

A notice with at most k errors leaves one of its k + 1 pieces intact. So all pieces are
looked for at once as plain strings, and only where a piece says that its notice stands is
the whole notice matched with bounded errors. That takes time in proportion to the text,
however often notices repeat.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import ALPHANUMERIC, LOWER, PolynomialHashes, add_columns, lists, text_bytes, word_spans

# Phrases whose words stand one after the other, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Opening words of common notices, and their labels.
NOTICES = {
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license, version 2.0": "apache",
    "this program is free software: you can redistribute it and/or modify": "gpl",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    "redistributions of source code must retain the above copyright notice": "bsd",
    "redistribution and use in source and binary forms, with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution": "cc",
}
# One error (a changed, missing or added character) is allowed for so many characters.
CHARACTERS_PER_ERROR = 10
# Short pieces that are counted before a whole notice is matched.
SHORT_PIECE = 5
CAPITALS = {c: c + 32 for c in range(65, 91)}


def pieces(notice: str) -> list[tuple[int, str]]:
    """Start and text of the pieces of a notice, one more than the errors it may have."""
    cuts = np.linspace(0, len(notice), len(notice) // CHARACTERS_PER_ERROR + 2).astype(int).tolist()
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


class Scanner:
    """Finds notices in lower-case texts."""

    def __init__(self, notices: dict[str, str]):
        self.notices = list(notices.items())
        self.errors = [len(n) // CHARACTERS_PER_ERROR for n in notices]
        self.patterns = [regex.compile(f"(?b)(?:{regex.escape(n)}){{e<={k}}}") for n, k in zip(notices, self.errors)]
        # An error spoils one short piece at most, so all others stand near a notice's place.
        self.short = [[n[j:j + SHORT_PIECE] for j in range(0, len(n) - SHORT_PIECE + 1, SHORT_PIECE)] for n in notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (notice, _) in enumerate(self.notices):
            for start, piece in pieces(notice):
                seeds.setdefault(piece, []).append((i, start + len(piece)))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in seeds.items():
            self.seeds.add_word(piece, uses)
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """Label, start, end and errors of each notice found, in order of start.

        Of alike notices that fit the same place, the one with the fewest errors counts.
        """
        found: list[list[tuple[int, int, int]]] = [[] for _ in self.notices]
        for last, uses in self.seeds.iter(text):
            for i, end in uses:
                own, slack, length = found[i], self.errors[i], len(self.notices[i][0])
                start = last + 1 - end
                again = bool(own) and start - own[-1][0] < length // 2
                if again and abs(start - own[-1][0]) <= own[-1][2]:
                    continue  # another piece of the notice found last
                begin = max(0, start - slack) if again or not own else max(start - slack, own[-1][1])
                stop = start + length + 2 * slack
                area = text[begin:stop]
                if sum(piece in area for piece in self.short[i]) < len(self.short[i]) - slack:
                    continue
                match = self.patterns[i].search(text, begin, stop)
                if match:
                    new = match.start(), match.end(), sum(match.fuzzy_counts)
                    if not again:
                        own.append(new)
                    elif new[2] < own[-1][2]:
                        own[-1] = new
        places: list[tuple[str, int, int, int]] = []
        for new in sorted(((self.notices[i][1], *m) for i, own in enumerate(found) for m in own), key=lambda n: (n[1], n[2], n[0])):
            if not places or 2 * (places[-1][2] - new[1]) < new[2] - new[1]:
                places.append(new)
            elif new[3] < places[-1][3]:
                places[-1] = new
        return places


def _scan(phrases: dict[str, str], notices: dict[str, str]):
    scanner = Scanner(notices)
    wanted = [(PolynomialHashes(np.frombuffer("".join(p.split()).encode(), np.uint8)), p.split(), label) for p, label in phrases.items()]

    def columns(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
        words = PolynomialHashes(LOWER[data]).ranges(starts, ends) + (ends - starts).astype(np.uint64)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        places, kinds = [], []
        for kind, (hashes, phrase, _) in enumerate(wanted):
            cuts = np.append(0, np.cumsum([len(w.encode()) for w in phrase]))
            keys = hashes.ranges(cuts[:-1], cuts[1:]) + np.diff(cuts).astype(np.uint64)
            at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == keys[0])
            for k in range(1, len(phrase)):
                at = at[(words[at + k] == keys[k]) & (owner[at + k] == owner[at])]
            places.append(at)
            kinds.append(np.full(len(at), kind))
        at, kind = np.concatenate(places), np.concatenate(kinds)
        order = np.argsort(at, kind="stable")
        at, kind = at[order], kind[order]
        cuts = np.searchsorted(at, first)
        found = [scanner.find((t or "").translate(CAPITALS)) for t in texts.to_pylist()]
        base = [sorted({wanted[k][2] for k in kind[a:b]}) for a, b in zip(cuts, cuts[1:])]
        every = [sorted({*own, *(n[0] for n in notes)}) for own, notes in zip(base, found)]
        sure = [1.0 if own else max((1 - n[3] / (n[2] - n[1]) for n in notes), default=0.0) for own, notes in zip(base, found)]
        edge = [(int(at[a] - f), int(at[b - 1] - f)) if b > a else (None, None) for a, b, f in zip(cuts, cuts[1:], first)]
        flat = [n for notes in found for n in notes]
        notes = pa.StructArray.from_arrays(
            [pa.array([n[0] for n in flat], pa.string()), *(pa.array([n[i] for n in flat], pa.int64()) for i in (1, 2, 3))],
            names=["label", "start", "end", "errors"])
        return [pa.array(np.diff(first)), pa.array(np.diff(cuts)), *(pa.array([e[i] for e in edge], pa.int64()) for i in (0, 1)),
                pa.array(base, pa.list_(pa.string())), pa.array(every, pa.list_(pa.string())), pa.array(sure, pa.float64()),
                lists(notes, np.array([len(n) for n in found], np.int64))]
    return columns


def scan(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Add what the whole text of each row says about licenses.

    New columns (input columns with these names are replaced): ``n_words``, ``n_base``
    (places of all phrases), ``first_word`` and ``last_word`` (their smallest and largest
    start, in words from 0; null without any), ``base_labels``, ``labels`` (with those of
    notices), ``score`` (1 for a phrase, else the share of right characters in the best
    notice) and ``notices`` (label, start and end in characters, errors). A null text is
    empty.
    """
    long, texts = T.LongType(), T.ArrayType(T.StringType())
    note = T.StructType([T.StructField("label", T.StringType()), *(T.StructField(n, long) for n in ("start", "end", "errors"))])
    fields = [T.StructField(n, long) for n in ("n_words", "n_base", "first_word", "last_word")]
    fields += [T.StructField("base_labels", texts), T.StructField("labels", texts), T.StructField("score", T.DoubleType()),
               T.StructField("notices", T.ArrayType(note))]
    return add_columns(docs, text, fields, lambda: _scan(phrases, notices))


def license_report(docs: DataFrame) -> DataFrame:
    """License phrases and notices of each document, with labels joined by commas."""
    return scan(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "notices")
