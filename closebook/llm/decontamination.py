"""Detect and remove benchmark contamination in training text, using a suffix automaton of the test items."""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import blocks, map_arrow_slices, map_arrow_values
from closebook.llm.columns import unique_column_name, to_utf8_bytes, with_struct_fields
from closebook.llm.item_screen import NgramPrefilter, hash_item_ngrams, hash_text_ngrams
from closebook.llm.remains import NORMALIZATION_TABLE, WordLinkedList
from closebook.llm.row_notes import AddressableRows
from closebook.llm.suffix_automaton import SuffixAutomaton
from closebook.operators.reshape import union_all
from closebook.operators.skew import salted_join
from closebook.scratch import materialize, materialize_measured

SPAN_WORDS = 10
MAX_CONTAMINATION_RATIO = 0.5
# An automaton uses about 120 times as much memory as its items' text. Scale this with executor memory.
AUTOMATON_BYTES = 2 << 20
# Maximum total size of the items sent to every executor.
SUITE_BYTES = 64 << 20

BenchmarkItem = tuple[str | None, bytes]
Span = tuple[int, int]

_BYTES_PER_ITEM = 100
_SLICE_BYTES = 32 << 20
# A distributed benchmark's bitmap has at least 2^7 bits per n-gram, capped at 2^28 bits (32 MiB) in total.
_BITMAP_BITS_PER_NGRAM = 7
_MAX_BITMAP_BITS = 28
_RESULT_SCHEMA = """
    n_words long, n_hit long, spans array<struct<start: long, end: long>>, item_ids array<string>, clean_text string"""


class Benchmark:
    """Test items (id, text) and the thresholds at which a match counts as contamination.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A match counts once it reaches ``span_words`` consecutive words of an item, or ``item_coverage``
    of the item's words. By default, an item shorter than ``span_words`` must match in full.

    If the items fit in ``automaton_bytes``, every text is matched against a single automaton. Larger
    benchmarks are prefiltered, and automata are built only from the candidate items for each batch
    of texts. Both strategies give the same results.
    """

    def __init__(
        self,
        items: Iterable[BenchmarkItem],
        span_words: int = SPAN_WORDS,
        item_coverage: float = 1.0,
        automaton_bytes: int = AUTOMATON_BYTES,
    ):
        if span_words < 1 or not 0 < item_coverage <= 1:
            raise ValueError(
                "span_words must be at least 1, and item_coverage above 0 and at most 1"
            )
        self._span_words = span_words
        self._item_coverage = item_coverage
        self._automaton_bytes = automaton_bytes
        self._items = list(items)
        self._size = sum(map(_estimate_item_bytes, self._items))

    @classmethod
    def from_table(
        cls,
        items: DataFrame,
        id_col: str = "item_id",
        text_col: str = "text",
        suite_bytes: int = SUITE_BYTES,
        **limits,
    ) -> "Benchmark | StoredBenchmark":
        """Build a benchmark from an item table of any size. Items with no words never match.

        Tables up to ``suite_bytes`` are serialized with the tasks. Larger ones stay distributed and are indexed once.
        """
        rows = items.select(
            F.col(id_col).cast("string").alias("id"),
            to_utf8_bytes(text_col).alias("text"),
        ).distinct()
        if (
            rows.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
        ) > suite_bytes:
            return DistributedBenchmark(rows, **limits)
        return cls(((row.id, bytes(row.text)) for row in rows.collect()), **limits)

    def with_findings(
        self, docs: DataFrame, text_col: str, result_col: str
    ) -> DataFrame:
        """Add the ``examine`` result for each text as the struct column ``result_col``."""
        findings = map_arrow_slices(
            lambda texts: self.examine(texts.to_pylist()),
            to_utf8_bytes(text_col),
            _RESULT_SCHEMA,
            _SLICE_BYTES,
        )
        return docs.withColumn(result_col, findings)

    def examine(self, texts: list[bytes]) -> list[tuple]:
        """Return (n_words, n_hit, spans, item_ids, clean_text) per text. ``clean_text`` is None if nothing matched."""
        matches = self._find(texts)
        word_lists = {
            index: WordLinkedList(texts[index])
            for index, (spans, _) in enumerate(matches)
            if spans
        }
        removals = {
            index: [range(*span) for span in matches[index][0]] for index in word_lists
        }
        # Removing a span makes the words around it adjacent, which can create a new match. Rescan only those words.
        while removals:
            context_words = self._span_words - 1
            windows = [
                (i, positions)
                for i in removals
                for positions in word_lists[i].cut(
                    chain.from_iterable(removals[i]), context_words
                )
            ]
            removals = {}
            for (index, positions), (spans, _) in zip(
                windows,
                self._find([word_lists[i].spelled(window) for i, window in windows]),
            ):
                for start, end in spans:
                    removals.setdefault(index, []).append(positions[start:end])
        clean_texts = {
            index: word_list.text() for index, word_list in word_lists.items()
        }
        return [
            (
                _count_words(text),
                sum(end - start for start, end in spans),
                spans,
                _distinct_item_ids(items),
                clean_texts.get(index),
            )
            for index, (text, (spans, items)) in enumerate(zip(texts, matches))
        ]

    def windowed(self, texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], int]]:
        """Yield each item's words and the minimum match length, in words, that counts as contamination."""
        for text in texts:
            words = text.translate(NORMALIZATION_TABLE).split()
            yield words, min(
                self._span_words, math.ceil(self._item_coverage * len(words))
            )

    def _find(self, texts: list[bytes]) -> list[tuple[list[Span], set[BenchmarkItem]]]:
        matches = [([], set()) for _ in texts]
        for items, automaton, text_indices in self._searches(texts):
            for index in text_indices:
                spans, matched_items = matches[index]
                new_spans, item_indices = automaton.find(_iter_words(texts[index]))
                spans += new_spans
                matched_items.update(items[i] for i in item_indices)
        return [
            (_merge_spans(spans), matched_items) for spans, matched_items in matches
        ]

    def _searches(
        self, texts: list[bytes]
    ) -> Iterator[tuple[list[BenchmarkItem], SuffixAutomaton, Iterable[int]]]:
        """Yield (items, automaton, indices of texts to scan) batches that together cover every possible match."""
        if self._size <= self._automaton_bytes:
            yield self._items, self._only_automaton, range(len(texts))
            return
        text_indices, item_indices = self._screen.suspects(
            map(_iter_word_blocks, texts)
        )
        for items in _batch_items(
            (self._items[index] for index in item_indices), self._automaton_bytes
        ):
            yield items, self._automaton(items), text_indices

    @cached_property
    def _screen(self) -> NgramPrefilter:
        return NgramPrefilter(self.windowed(text for _, text in self._items))

    @cached_property
    def _only_automaton(self) -> SuffixAutomaton:
        return self._automaton(self._items)

    def _automaton(self, items: list[BenchmarkItem]) -> SuffixAutomaton:
        tokenized = list(self.windowed(text for _, text in items))
        return SuffixAutomaton(
            [words for words, _ in tokenized],
            [min_length for _, min_length in tokenized],
        )


class DistributedBenchmark:
    """A ``Benchmark`` too large to send to executors, stored as tables of items (id, text) and n-gram hashes.

    A scan emits the n-grams of each text that pass a bitmap filter of bounded size. Joining them with the item
    n-grams gives the text's candidate items, and only those are sent to its task to build an automaton. The cost
    scales with corpus size plus benchmark size. The only document text shuffled is that left after removing matches.
    """

    def __init__(self, items: DataFrame, **limits):
        tokenize_items = Benchmark([], **limits).windowed

        def hash_ngrams(texts: pa.Array) -> pa.Array:
            hashes, widths, item_indices = hash_item_ngrams(
                tokenize_items(texts.to_pylist())
            )
            entries = pa.StructArray.from_arrays(
                [hashes.view(np.int64), widths.astype(np.int32)], ["run", "width"]
            )
            return pa.ListArray.from_arrays(
                item_indices.searchsorted(np.arange(len(texts) + 1)), entries
            )

        self._limits = limits
        self._items = materialize(items.withColumn("item", F.xxhash64("text")))
        ngrams = map_arrow_slices(
            hash_ngrams, F.col("text"), "array<struct<run: long, width: int>>"
        )
        item_ngrams = self._items.select("item", ngrams.alias("runs")).select(
            "item", F.inline("runs")
        )
        self._runs, metrics = materialize_measured(
            item_ngrams, runs="count(*)", widths="collect_set(width)"
        )
        self._widths = set(metrics["widths"])
        bits = metrics["runs"].bit_length() + _BITMAP_BITS_PER_NGRAM
        self._shift = 64 - min(bits, _MAX_BITMAP_BITS)
        slots = self._runs.selectExpr(f"shiftrightunsigned(run, {self._shift}) AS slot")
        bitmap_words = (
            slots.groupBy(F.expr("slot DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
        )
        self._bitmap = np.zeros(1 << 58 - self._shift, np.uint64)
        self._bitmap[bitmap_words[0].to_numpy()] = (
            bitmap_words[1].to_numpy().view(np.uint64)
        )

    def with_findings(
        self, docs: DataFrame, text_col: str, result_col: str
    ) -> DataFrame:
        """Add the ``Benchmark.examine`` result for each text as the struct column ``result_col``."""
        addressable = AddressableRows(docs)
        matches, n_contaminated = self._leaking(
            addressable, text_col, addressable.place
        )
        pending = matches.select("origin", "findings.clean_text")
        clean_batches = []
        # Words made adjacent by a removal might match an item that wasn't in the text's automaton.
        while n_contaminated:
            new_matches, n_contaminated = self._leaking(
                AddressableRows(pending), "clean_text", F.col("origin")
            )
            clean_batches.append(pending.join(new_matches, "origin", "anti"))
            pending = new_matches.select("origin", "findings.clean_text")
        results = matches.join(union_all([pending, *clean_batches]), "origin").select(
            F.col("origin").alias("place"),
            F.col("findings").withField("clean_text", F.col("clean_text")).alias("all"),
        )

        def get_findings(text: bytes, doc_results: list[tuple]) -> tuple:
            return (
                tuple(doc_results[0][0].values())
                if doc_results
                else (_count_words(text), 0, [], [], None)
            )

        findings = addressable.over_notes(
            get_findings, to_utf8_bytes(text_col), results, _RESULT_SCHEMA
        )
        return addressable.unplaced(addressable.rows.withColumn(result_col, findings))

    def _leaking(
        self, addressable: AddressableRows, text_col: str, origin: Column
    ) -> tuple[DataFrame, int]:
        """Return (origin, findings) rows for the contaminated texts, along with the row count."""
        bitmap = self._bitmap
        shift = self._shift
        widths = self._widths
        limits = self._limits

        def prefilter_ngrams(text: bytes) -> list[int]:
            candidate_hashes = set()
            for hashes in hash_text_ngrams(_iter_word_blocks(text), widths):
                slots = hashes >> shift
                candidate_hashes.update(
                    hashes[bitmap[slots >> 6] >> (slots & 63) & 1 == 1]
                    .view(np.int64)
                    .tolist()
                )
            return list(candidate_hashes)

        def match_candidates(
            text: bytes, candidates: list[BenchmarkItem]
        ) -> tuple | None:
            return (
                Benchmark(candidates, **limits).examine([text])[0]
                if candidates
                else None
            )

        candidate_ngrams = map_arrow_values(
            prefilter_ngrams, to_utf8_bytes(text_col), "array<long>"
        ).alias("runs")
        doc_ngrams = addressable.rows.select(
            addressable.place.alias("place"), candidate_ngrams
        ).selectExpr("place", "explode(runs) AS run")
        pairs = materialize(
            salted_join(materialize(doc_ngrams), self._runs, ["run"])
            .select("place", "item")
            .distinct()
        )
        candidates = salted_join(pairs, self._items, ["item"]).select(
            "place", "id", "text"
        )
        findings = addressable.over_notes(
            match_candidates, to_utf8_bytes(text_col), candidates, _RESULT_SCHEMA
        )
        results = addressable.rows.select(
            origin.alias("origin"), findings.alias("findings")
        )
        contaminated, metrics = materialize_measured(
            results.filter("findings.n_hit > 0"), texts="count(*)"
        )
        return contaminated, metrics["texts"]


def find_contamination(
    docs: DataFrame, benchmark: Benchmark | DistributedBenchmark, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``clean_text`` to every document.

    Full texts are matched against the benchmark's automata in linear time. ``spans`` holds the
    contaminated ranges as zero-based (start, end) word offsets, ``n_hit`` counts their words, and
    ``item_ids`` lists the matched items as sorted, distinct strings. ``clean_text`` replaces each
    span with a line break and contains no remaining contamination.

    A null text has no words and stays null. Each item without an id adds a null at the end of
    ``item_ids``. Duplicate rows are each checked, empty input gives empty output, an empty benchmark
    matches nothing, and existing columns with the output names are replaced.
    """
    result_col = unique_column_name()
    annotated = with_struct_fields(
        benchmark.with_findings(docs, text_col, result_col), F.col(result_col)
    ).drop(result_col)
    return annotated.withColumn("clean_text", F.coalesce("clean_text", text_col))


def remove_contamination(
    docs: DataFrame,
    benchmark: Benchmark | DistributedBenchmark,
    text_col: str = "text",
    length_col: str | None = None,
    max_contamination_ratio: float = MAX_CONTAMINATION_RATIO,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each text, without adding columns.

    A document is dropped if more than ``max_contamination_ratio`` of its words are contaminated. For
    modified texts, ``length_col`` is set to the new character count. Clean documents are unchanged.
    """
    result_col = unique_column_name()
    findings = F.col(result_col)
    annotated = benchmark.with_findings(docs, text_col, result_col)
    updates = {text_col: F.coalesce(findings["clean_text"], text_col)}
    if length_col:
        updates[length_col] = F.coalesce(
            F.char_length(findings["clean_text"]), length_col
        )
    return (
        annotated.filter(
            findings["n_hit"] <= max_contamination_ratio * findings["n_words"]
        )
        .withColumns(updates)
        .drop(result_col)
    )


def _distinct_item_ids(items: set[BenchmarkItem]) -> list[str | None]:
    """Return the sorted distinct ids, followed by one null for each item without an id."""
    ids = [item_id for item_id, _ in items]
    return sorted(set(ids) - {None}) + [None] * ids.count(None)


def _estimate_item_bytes(item: BenchmarkItem) -> int:
    return len(item[1]) + _BYTES_PER_ITEM


def _batch_items(
    items: Iterable[BenchmarkItem], batch_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield the items in batches, closing each batch once it reaches ``batch_bytes``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += _estimate_item_bytes(item)
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _iter_word_blocks(text: bytes) -> Iterator[list[bytes]]:
    return (block.split() for block in blocks(text.translate(NORMALIZATION_TABLE)))


def _iter_words(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(_iter_word_blocks(text))


def _count_words(text: bytes) -> int:
    return sum(map(len, _iter_word_blocks(text)))


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
