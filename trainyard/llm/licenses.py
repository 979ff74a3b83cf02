"""Detect license notices using templates compiled to word-level automata.

In a template, ``[...]`` marks an optional region, which may be nested, and ``<name:N>`` is a
wildcard matching one to N arbitrary words. All other words are mandatory and must match exactly,
ignoring ASCII case and ASCII punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, expr, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trainyard.execution import repartition_if_small
from trainyard.llm.texts import select_document_texts, iter_text_chunks

# (label, template) pairs for short phrases that name a license.
BASE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# (label, template) pairs for the standard wording of common license notices.
NOTICE_TEMPLATES = (
    (
        "agpl-3",
        "gnu affero general public license [as published by <steward:5> either] version 3",
    ),
    ("all-rights-reserved", "[copyright <holder:10>] all rights reserved"),
    ("apache-2", "licensed under the apache [software] license [version] 2 0"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification"
        " are permitted [<limitation:10>] provided that the following conditions are met",
    ),
    ("cc-by-4", "creative commons attribution 4 0 [international] [license]"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "[licensed under] cc by sa"),
    ("cc0", "cc0 1 0 [universal]"),
    (
        "gpl-2",
        "gnu general public license [as published by <steward:5> either] version 2",
    ),
    (
        "gpl-3",
        "gnu general public license [as published by <steward:5> either] version 3",
    ),
    (
        "isc",
        "permission to use copy modify and [or] distribute this <work:3> for any purpose"
        " with or without fee is hereby granted",
    ),
    (
        "lgpl-3",
        "gnu lesser general public license [as published by <steward:5> either] version 3",
    ),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of <work:12>"
        " to deal in the <name:3> without restriction",
    ),
    ("mpl-2", "mozilla public license [v] [version] 2 0"),
    (
        "unlicense",
        "this is free and unencumbered <work:3> released into the public domain",
    ),
)

_TEMPLATE_SYNTAX_PATTERN = re.compile(r"(\[|\]|<\w+:\d+>)")
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_WILDCARD = None
_SCAN_SCHEMA = (
    "doc_id long, n_words long,"
    " matches array<struct<label: string, is_base: boolean, start: long, stop: long>>"
)


class TemplateAutomaton:
    """An NFA in which state i consumes word i and epsilon transitions skip optional words."""

    def __init__(self, template: str):
        self._expected: list[bytes | None] = []
        epsilon_edges = []
        open_brackets = []
        mandatory = []
        for part in _TEMPLATE_SYNTAX_PATTERN.split(template):
            current_state = len(self._expected)
            if part == "[":
                open_brackets.append(current_state)
            elif part == "]":
                if not open_brackets:
                    raise ValueError(f"unbalanced brackets in {template!r}")
                epsilon_edges.append((open_brackets.pop(), current_state))
            elif _TEMPLATE_SYNTAX_PATTERN.fullmatch(part):
                max_words = int(part[:-1].partition(":")[2])
                self._expected += [_WILDCARD] * max_words
                epsilon_edges += [
                    (current_state + i, current_state + max_words)
                    for i in range(1, max_words)
                ]
            else:
                words = part.encode().translate(_NORMALIZATION_TABLE).split()
                self._expected += words
                mandatory += [] if open_brackets else words
        if open_brackets or not mandatory:
            raise ValueError(
                f"unbalanced brackets or no mandatory word in {template!r}"
            )
        self.mandatory = frozenset(mandatory)
        self._reachable = [{state} for state in range(len(self._expected) + 1)]
        for source, target in sorted(epsilon_edges, reverse=True):
            self._reachable[source] |= self._reachable[target]

    def spans(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the matching half-open word ranges, keeping the longest per start or end."""
        accept_state = len(self._expected)
        stop_by_start = {}
        starts = {}
        for position, word in enumerate(words):
            active = dict.fromkeys(self._reachable[0], position) | starts
            starts = {}
            for state, start in active.items():
                if self._expected[state] in (word, _WILDCARD):
                    for target in self._reachable[state + 1]:
                        starts[target] = min(start, starts.get(target, start))
            if accept_state in starts:
                stop_by_start[starts.pop(accept_state)] = position + 1
        return sorted(stop_by_start.items())


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICE_TEMPLATES,
    base_phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
) -> DataFrame:
    """Scan the full text of each document for license notices and base phrases.

    Returns ``doc_id``, ``n_words``, ``matches``, their distinct ``labels`` and a ``score``. Each
    match has a ``label``, ``is_base`` and a word range. The score is 1 if a notice template
    matches, 0.5 if only a base phrase matches, and 0 otherwise, including for null and empty text.
    Empty input produces an empty result.
    """
    automata = [
        (label, True, TemplateAutomaton(template)) for label, template in base_phrases
    ]
    automata += [
        (label, False, TemplateAutomaton(template)) for label, template in notices
    ]
    vocabulary = frozenset().union(*(automaton.mandatory for *_, automaton in automata))
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        present_words = vocabulary.intersection(words)
        return len(words), [
            (label, is_base, *span)
            for label, is_base, automaton in automata
            if automaton.mandatory <= present_words
            for span in automaton.spans(words)
        ]

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            word_counts, matches = zip(*map(scan_text, chunk["text"].to_pylist()))
            yield pa.record_batch(
                [chunk["doc_id"], list(word_counts), list(matches)], schema=schema
            )

    texts = repartition_if_small(select_document_texts(docs)).withColumn(
        "text", col("text").cast("binary")
    )
    score_expr = (
        "coalesce(array_max(transform(matches, one -> if(one.is_base, 0.5D, 1D))), 0D)"
    )
    return texts.mapInArrow(scan_batches, _SCAN_SCHEMA).withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": expr(score_expr),
        }
    )
