"""Detect licence notices with a positional index of their rarest words, using only built-in Spark functions."""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import ascii_lower, constant, let, with_struct_fields
from closebook.llm.license_templates import TEMPLATES, LicenseTemplate

MIN_SCORE = 0.6
SLACK_WORDS = 4

# Applied to lowercased text. Matches ASCII letters, digits and all non-ASCII characters.
_WORD = "[a-z0-9\u0080-\U0010ffff]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_ENTRIES_SCHEMA = """array<struct<
    label: string,
    terms: array<struct<word: string, weight: double>>,
    phrases: array<struct<offset: int, words: array<string>, slack: int>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
    slack_words: int = SLACK_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``labels`` and ``score`` to every document.

    The first scan computes the document frequency of each template word. Each template is then
    indexed by the two highest-IDF words of its rarest key phrase. In the second scan, each occurrence
    of these anchor words gives candidate start positions for its templates. Where both anchors agree,
    that key phrase is verified exactly, and the others within ``slack_words`` of their expected offset.
    Key phrases are mandatory, so the index has no false negatives. Only word counts are shuffled.

    ``matches`` holds (start, template, label, score) in text order: the zero-based starting word offset,
    the template's index in ``templates``, its label, and the IDF-weighted fraction of its words found
    nearby, at least ``min_score``. ``labels`` is distinct and sorted; ``score`` is the highest, or 0.

    Null or empty texts have no words or matches. Long texts are scanned in full, in time and memory
    linear in their word count. Duplicate rows are scanned independently, empty input gives empty output,
    and existing columns with the output names are overwritten.
    """
    words = F.regexp_extract_all(
        ascii_lower(F.coalesce(text_col, F.lit(""))), F.lit(_WORD), 0
    )
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.text)}
    )
    index = _TemplateIndex(
        templates, _compute_idf(docs, words, vocabulary), slack_words
    )

    def build_scan_result(words: Column) -> Column:
        return let(
            F.filter(index.matches(words), lambda match: match["score"] >= min_score),
            lambda matches: F.struct(
                F.size(words).cast("long").alias("n_words"),
                matches.alias("matches"),
                F.sort_array(F.array_distinct(matches["label"])).alias("labels"),
                F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
            ),
        )

    return with_struct_fields(docs, let(words, build_scan_result))


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_LOWER_CASE))


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word. An empty-string sentinel gives the total document count."""
    doc_terms = F.array_append(
        F.array_intersect(words, constant(vocabulary, "array<string>")), ""
    )
    doc_freqs = defaultdict(
        int,
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect(),
    )
    return {
        word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


def _extract_key_phrases(template: LicenseTemplate) -> list[tuple[int, list[str]]]:
    """Return the word offset and the words of each key phrase."""
    matches = re.finditer(r"\{\{(.*?)\}\}", template.text, re.DOTALL)
    phrases = [
        (len(_split_words(template.text[: match.start()])), _split_words(match[1]))
        for match in matches
    ]
    if not phrases or not all(words for _, words in phrases):
        raise ValueError(
            f"A template needs key phrases of at least one word: {template.text!r}"
        )
    return phrases


class _TemplateIndex:
    """An inverted index of the templates, stored as Spark literals whose size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: dict[str, float],
        slack_words: int,
    ):
        postings, entries = defaultdict(list), []
        for template_id, template in enumerate(templates):
            words, phrases = _split_words(template.text), _extract_key_phrases(template)
            weights = [idf[word] / sum(idf[other] for other in words) for word in words]
            rarest_offsets = [
                sorted(range(start, start + len(phrase)), key=weights.__getitem__)[-2:]
                for start, phrase in phrases
            ]
            anchors = max(
                rarest_offsets,
                key=lambda offsets: sum(weights[offset] for offset in offsets),
            )
            # A single-word key phrase is indexed twice, so it still produces two matching postings.
            for offset in (anchors[0], anchors[-1]):
                postings[words[offset]].append(
                    {"template": template_id, "offset": offset}
                )
            entries.append(
                {
                    "label": template.label,
                    "terms": [
                        {"word": word, "weight": weight}
                        for word, weight in zip(words, weights)
                    ],
                    "phrases": [
                        {
                            "offset": start,
                            "words": phrase,
                            "slack": 0 if offsets is anchors else slack_words,
                        }
                        for (start, phrase), offsets in zip(phrases, rarest_offsets)
                    ],
                }
            )
        self._slack_words = slack_words
        self._rare_words = list(postings)
        self._postings = constant(postings, _POSTINGS_SCHEMA)
        self._entries = constant(entries, _ENTRIES_SCHEMA)

    def matches(self, words: Column) -> Column:
        """Return a scored match for each alignment that contains all of its template's key phrases."""
        verified = F.filter(
            self._alignments(words),
            lambda alignment: self._has_key_phrases(words, alignment),
        )
        return F.transform(
            verified,
            lambda alignment: F.struct(
                F.greatest(alignment["start"], F.lit(0)).cast("long").alias("start"),
                alignment["template"].alias("template"),
                self._entries[alignment["template"]]["label"].alias("label"),
                self._score(words, alignment).alias("score"),
            ),
        )

    def _alignments(self, words: Column) -> Column:
        """Return the (start, template) pairs on which two postings agree, found as adjacent duplicates after sorting."""

        def lookup_candidates(position: Column) -> Column:
            return F.transform(
                self._postings[words[position]],
                lambda posting: F.struct(
                    (position - posting["offset"]).alias("start"),
                    posting["template"].alias("template"),
                ),
            )

        anchor_positions = F.array_compact(
            F.transform(
                words,
                lambda word, position: F.when(word.isin(self._rare_words), position),
            )
        )
        return let(
            F.sort_array(F.flatten(F.transform(anchor_positions, lookup_candidates))),
            lambda candidates: F.filter(
                candidates, lambda candidate, i: candidate == F.get(candidates, i + 1)
            ),
        )

    def _has_key_phrases(self, words: Column, alignment: Column) -> Column:
        def matches_at(phrase: Column, start: Column) -> Column:
            return (
                _slice_words(words, start, start + F.size(phrase["words"]))
                == phrase["words"]
            )

        def matches_within_slack(phrase: Column) -> Column:
            shifts = F.sequence(-phrase["slack"], phrase["slack"])
            return F.exists(
                shifts,
                lambda shift: matches_at(
                    phrase, alignment["start"] + phrase["offset"] + shift
                ),
            )

        return F.forall(
            self._entries[alignment["template"]]["phrases"], matches_within_slack
        )

    def _score(self, words: Column, alignment: Column) -> Column:
        terms = self._entries[alignment["template"]]["terms"]
        start = alignment["start"] - self._slack_words
        end = alignment["start"] + F.size(terms) + self._slack_words
        matched_terms = let(
            _slice_words(words, start, end),
            lambda window: F.filter(
                terms, lambda term: F.array_contains(window, term["word"])
            ),
        )
        return F.round(
            F.aggregate(
                matched_terms, F.lit(0.0), lambda acc, term: acc + term["weight"]
            ),
            6,
        )


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    """Return the words in ``[start, end)``, with nulls out of bounds. Unlike ``slice``, this copies only that range."""
    return F.transform(
        F.sequence(start, end - 1), lambda position: F.get(words, position)
    )
