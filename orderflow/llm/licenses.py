"""Licence notice detection with a positional inverted index, using native Spark functions.

A first pass computes the document frequency of each template word. The index then maps the rarest
words of each template to their offsets in it. Each indexed word found in a document votes for a
template start position. When all of a template's indexed words vote for the same position, its key
phrases are verified word for word.

Only key phrase words are indexed, so the index has no false negatives. Matching is row-local and
does not shuffle any text.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    col,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from orderflow.llm.columns import let, lower_ascii, sanitized_text

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_TEMPLATES_TYPE = """array<struct<
    name: string, label: string, words: array<string>, weights: array<double>, indexed: int,
    phrases: array<struct<offset: int, words: array<string>>>
>>"""


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a licence notice, with required key phrases in square brackets.

    Key phrases must appear at the same relative offsets. Other mismatches only lower the score.
    """

    name: str
    label: str
    wording: str

    def __post_init__(self) -> None:
        if not self.key_phrases() or not all(words for _, words in self.key_phrases()):
            raise ValueError(
                f"template {self.name} needs key phrases, each with a word"
            )

    def words(self) -> list[str]:
        return _tokenize(self.wording)

    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """Return the word offset and words of each key phrase."""
        phrases = re.finditer(r"\[(.*?)\]", self.wording)
        return [
            (len(_tokenize(self.wording[: p.start()])), _tokenize(p[1]))
            for p in phrases
        ]


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


# Common short-form notices for three licences.
SHORT_NOTICES = (
    LicenseTemplate("mit-short", "mit", "[under the MIT License]"),
    LicenseTemplate("apache-2-short", "apache-2", "[Apache License, Version 2]"),
    LicenseTemplate("cc-by-nc-short", "cc-by-nc", "[CC BY-NC]"),
)

# Excerpts from the standard notices and texts of public licences.
STANDARD_NOTICES = (
    LicenseTemplate(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy of this "
        "software] and associated documentation files",
    ),
    LicenseTemplate(
        "apache-2-address", "apache-2", "www.[apache.org/licenses/LICENSE-2.0]"
    ),
    LicenseTemplate(
        "gpl-2-name", "gpl-2", "under the [GNU General Public License, version 2]"
    ),
    LicenseTemplate(
        "gpl-3-name", "gpl-3", "under the [GNU General Public License, version 3]"
    ),
    LicenseTemplate(
        "gpl-2-header",
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate(
        "gpl-3-header",
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate(
        "lgpl-name",
        "lgpl",
        "under the terms of the [GNU Lesser General Public License]",
    ),
    LicenseTemplate(
        "agpl-name",
        "agpl",
        "under the terms of the [GNU Affero General Public License]",
    ),
    LicenseTemplate(
        "mpl-2-header",
        "mpl-2",
        "subject to the terms of the [Mozilla Public License, v. 2]",
    ),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-sa-short", "cc-by-sa", "licensed under [CC BY-SA]"),
    LicenseTemplate(
        "cc-by-nc-name", "cc-by-nc", "[Creative Commons Attribution-NonCommercial]"
    ),
    LicenseTemplate(
        "unlicense-grant",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("rights-reserved", "all-rights-reserved", "[All rights reserved]"),
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = SHORT_NOTICES + STANDARD_NOTICES,
    indexed_words: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches ordered by position.

    Each match has ``start`` (the zero-based word offset of its first key phrase), ``template``,
    ``label`` and ``score`` (the IDF-weighted fraction of template words found at their expected
    positions). Matches may overlap. ASCII case, ASCII punctuation and line breaks are ignored.
    ``indexed_words`` is the number of words indexed per template and only affects performance.

    Each row is scanned in full and independently, regardless of its id. Null or empty text has no
    words and no matches. Empty input returns no rows.
    """
    if not templates or indexed_words < 1:
        raise ValueError("a scan needs a template, and an indexed word for each")
    idf = compute_idf(documents, sorted({w for t in templates for w in t.words()}))
    index = _TemplateIndex.of(templates, idf, indexed_words)
    return documents.withColumn("licenses", _words()).withColumns(
        {
            "n_words": size("licenses").cast("bigint"),
            "licenses": let(col("licenses"), index.matches),
        }
    )


def compute_idf(documents: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency (IDF) of each word in ``vocabulary``."""
    present_words = array_intersect(
        _nested_literal(list(vocabulary), "array<string>"), _words()
    )
    doc_freqs = dict(
        documents.select(explode(present_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    num_docs = documents.count()
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _words() -> Column:
    return regexp_extract_all(lower_ascii(sanitized_text()), lit(_WORD_PATTERN), 0)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, which the optimiser constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


@dataclass(frozen=True)
class _TemplateIndex:
    """Licence templates with an inverted index of their rarest key phrase words.

    A candidate is encoded as one integer: ``start * count + template``. A posting is the candidate
    its word would vote for at position 0.
    """

    count: int
    templates: Column
    postings: Mapping[str, list[int]]

    @classmethod
    def of(
        cls,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[str, float],
        indexed_words: int,
    ) -> _TemplateIndex:
        postings, entries = defaultdict(list), []
        for template_id, template in enumerate(templates):
            words, phrases = template.words(), template.key_phrases()
            required_offsets = [
                offset + i for offset, phrase in phrases for i in range(len(phrase))
            ]
            rarest = sorted(
                (-idf[words[offset]], offset) for offset in required_offsets
            )[:indexed_words]
            for _, offset in rarest:
                postings[words[offset]].append(template_id - offset * len(templates))
            entries.append(
                {
                    "name": template.name,
                    "label": template.label,
                    "words": words,
                    "weights": [idf[word] for word in words],
                    "indexed": len(rarest),
                    "phrases": [
                        {"offset": offset, "words": phrase}
                        for offset, phrase in phrases
                    ],
                }
            )
        return cls(len(templates), _nested_literal(entries, _TEMPLATES_TYPE), postings)

    def matches(self, words: Column) -> Column:
        candidates = let(sort_array(self._votes(words)), self._unanimous)
        verified = F.filter(
            candidates, lambda candidate: self._has_key_phrases(words, candidate)
        )
        return sort_array(
            transform(verified, lambda match: self._describe(words, match))
        )

    def _template(self, candidate: Column) -> Column:
        return self.templates[pmod(candidate, self.count).cast("int")]

    def _start(self, candidate: Column) -> Column:
        return floor(candidate / self.count).cast("int")

    def _votes(self, words: Column) -> Column:
        postings = _nested_literal(self.postings, "map<string, array<bigint>>")

        def get_word_votes(word: Column, position: Column) -> Column:
            shift = position.cast("bigint") * self.count
            votes = transform(postings[word], lambda posting: posting + shift)
            return when(word.isin(*self.postings), votes)

        return flatten(
            F.filter(transform(words, get_word_votes), lambda votes: votes.isNotNull())
        )

    def _unanimous(self, votes: Column) -> Column:
        """Return candidates with a vote from every indexed word. ``votes`` must be sorted."""
        return F.filter(
            votes,
            lambda vote, i: vote == get(votes, i + self._template(vote)["indexed"] - 1),
        )

    def _has_key_phrases(self, words: Column, candidate: Column) -> Column:
        def matches_phrase(phrase: Column) -> Column:
            start = self._start(candidate) + phrase["offset"]
            actual_words = F.slice(words, start + 1, size(phrase["words"]))
            return when(start >= 0, actual_words == phrase["words"]).otherwise(False)

        return forall(self._template(candidate)["phrases"], matches_phrase)

    def _describe(self, words: Column, match: Column) -> Column:
        template = self._template(match)
        start = self._start(match)

        def get_matched_weight(weight: Column, i: Column) -> Column:
            return when(
                get(words, start + i) == template["words"][i], weight
            ).otherwise(0.0)

        def sum_weights(weights: Column) -> Column:
            return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

        score = sum_weights(
            transform(template["weights"], get_matched_weight)
        ) / sum_weights(template["weights"])
        return struct(
            (start + template["phrases"][0]["offset"]).cast("bigint").alias("start"),
            template["name"].alias("template"),
            template["label"].alias("label"),
            score.alias("score"),
        )
