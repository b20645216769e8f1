"""Find and remove documents that repeat passages of evaluation sets.

The training text is cut into shards, each small enough for a task's memory,
and every shard gets a suffix array: the places of its words, in the order of
the text that starts there. Each suffix of every evaluation item is looked up
in it by binary search on its first words, a window. All places where the
window occurs lie side by side, and comparing on from there gives the longest
verbatim match.

Only places that can begin a match enter a suffix array: the word must begin
some window, and the words after it must all occur in the evaluation set for
at least that window's length. No match is lost by this, and the arrays stay
a small fraction of the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.storage import read_table

#: Every byte of UTF-8 text that is in no word becomes a blank: words are runs of
#: digits, letters a-z in either case, and characters beyond ASCII.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SHARD_BYTES = 8 << 20
#: Characters of evaluation items that are searched for in one pass over the documents.
PASS_CHARS = 64 << 20
OVERLAP = ("struct<n_words: bigint, n_hit: bigint, longest_match: bigint, item_ids: array<string>, "
           "spans: array<struct<begin: bigint, end: bigint>>>")
OVERLAP_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest_match", pa.int64()), ("item_ids", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def sort_key(codes: np.ndarray) -> bytes:
    """Word codes as bytes that sort as the codes do; -1, a word of no item, comes first."""
    return (codes + 1).astype(">u4").tobytes()


class TestSuffixes:
    """The suffixes of evaluation items, grouped by the window that they begin with."""

    __test__ = False

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int):
        self.window, self.word_codes, self.items = window, {}, []
        names: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            code = tuple(self.word_codes.setdefault(w, len(self.word_codes)) for w in words_of(text and text.encode()))
            if code:
                names.setdefault(code, set()).update([] if item_id is None else [str(item_id)])
        owners: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for number, code in enumerate(names):
            self.items.append(np.array(code, dtype=np.int64))
            for at in range(max(len(code) - window, 0) + 1):
                owners.setdefault(code[at:at + window], []).append((number, at))
        self.names = list(names.values())
        self.windows = [(len(w), sort_key(np.array(w)), owned) for w, owned in owners.items()]
        #: For each word, the length of the shortest window that it begins; the last entry is for -1.
        self.shortest = np.full(len(self.word_codes) + 1, np.iinfo(np.int64).max)
        for w in owners:
            self.shortest[w[0]] = min(self.shortest[w[0]], len(w))


class Shard:
    """The words of several documents, and the suffix array over them."""

    def __init__(self, docs: list[list[bytes]], tests: TestSuffixes):
        self.starts = np.cumsum([0] + [len(d) + 1 for d in docs])
        self.codes = np.full(int(self.starts[-1]), -1, dtype=np.int64)
        for words, start in zip(docs, self.starts):
            self.codes[start:start + len(words)] = np.fromiter(
                map(tests.word_codes.get, words, repeat(-1)), np.int64, len(words))
        # Words from each place on before the first one that no item has; each document ends with a -1.
        stops, every = np.flatnonzero(self.codes < 0), np.arange(len(self.codes))
        self.run = np.repeat(stops, np.diff(stops, prepend=-1)) - every
        places = np.flatnonzero((self.codes >= 0) & (self.run >= tests.shortest[self.codes]))
        text, width = sort_key(self.codes), 4 * tests.window
        ordered = sorted((text[4 * at:4 * at + width], at) for at in places.tolist())
        self.keys, self.array = [key for key, _ in ordered], [at for _, at in ordered]

    def places(self, key: bytes) -> list[int]:
        """Where the window with this sort key occurs."""
        first = bisect_left(self.keys, key)
        return self.array[first:bisect_left(self.keys, key + b"\xff" * 4, first)]

    def shared_words(self, place: int, item: np.ndarray, at: int) -> int:
        """Length of the verbatim match between the text at ``place`` and ``item`` at ``at``."""
        size = min(int(self.run[place]), len(item) - at)
        differ = np.flatnonzero(self.codes[place:place + size] != item[at:at + size])
        return int(differ[0]) if len(differ) else size


def search_shard(docs: list[list[bytes]], tests: TestSuffixes, before: list[dict]) -> list[dict]:
    """What each of ``docs`` shares with the items, added to ``before``, the results of earlier passes."""
    shard = Shard(docs, tests)
    hits: list[list[tuple[int, int, list]]] = [[] for _ in docs]
    for size, key, owned in tests.windows if shard.array else []:
        for place in shard.places(key):
            hits[int(np.searchsorted(shard.starts, place, side="right")) - 1].append((place, size, owned))
    results = []
    for words, start, found, old in zip(docs, shard.starts.tolist(), hits, before):
        spans = [(s["begin"], s["end"]) for s in old.get("spans", [])]
        names, longest = set(old.get("item_ids", [])), old.get("longest_match", 0)
        reached: dict[tuple[int, int], int] = {}  # where the last match ends, by item and its offset in the text
        for place, size, owned in sorted(found, key=lambda hit: hit[:2]):
            spans.append((place - start, place - start + size))
            for number, at in owned:
                names |= tests.names[number]
                if place + size > reached.get((number, place - at), -1):
                    match = shard.shared_words(place, tests.items[number], at)
                    longest, reached[number, place - at] = max(longest, match), place + match
        merged: list[list[int]] = []
        for begin, end in sorted(spans):
            if merged and begin <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([begin, end])
        results.append({
            "n_words": len(words), "n_hit": sum(end - begin for begin, end in merged), "longest_match": longest,
            "item_ids": sorted(names), "spans": [{"begin": begin, "end": end} for begin, end in merged]})
    return results


def _searcher(tests: Broadcast):
    @F.arrow_udf(OVERLAP)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        results, docs, olds, size = [], [], [], 0
        for text, old in zip(texts.cast(pa.large_binary()), before):
            docs.append(words_of(text.as_py()))
            olds.append(old.as_py() or {})
            size += len(text.as_buffer() or b"") if text.is_valid else 0
            if size >= SHARD_BYTES:
                results += search_shard(docs, tests.value, olds)
                docs, olds, size = [], [], 0
        return pa.array(results + search_shard(docs, tests.value, olds), OVERLAP_ARROW)

    return search


def _passes(items: Iterator[tuple[object, str | None]]) -> Iterator[list[tuple[object, str | None]]]:
    """The items in lists of about ``PASS_CHARS`` characters; one empty list if there are none."""
    part, chars, first = [], 0, True
    for item in items:
        part.append(item)
        chars += len(item[1] or "")
        if chars >= PASS_CHARS:
            yield part
            part, chars, first = [], 0, False
    if part or first:
        yield part


def with_overlap(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", into: str = "overlap") -> DataFrame:
    """``docs`` with the struct ``into`` that tells what each document shares with ``items``.

    Its fields are ``n_words``, ``n_hit`` (words inside any occurrence of a
    window of ``window`` consecutive item words), ``longest_match`` (words of
    the longest verbatim match), ``item_ids`` (as sorted strings) and ``spans``
    (the hit words, by position). An item of fewer words is one window; one
    without words matches nothing. Null texts have no words. Items without an
    id mark words but name nobody; items that repeat an id count once. A column
    of ``docs`` that is called ``into`` is replaced. Evaluation sets of any size
    are searched for in passes of ``PASS_CHARS`` characters.
    """
    found = docs.withColumn(into, F.lit(None).cast(OVERLAP))
    rows = items.select(F.col(item_id), F.col(item_text)).toLocalIterator()
    for part in _passes(map(tuple, rows)):
        tests = docs.sparkSession.sparkContext.broadcast(TestSuffixes(part, window))
        found = found.withColumn(into, _searcher(tests)(F.col(text), F.col(into)))
    return found


def without_overlap(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window of words with ``items``, columns unchanged."""
    row = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return with_overlap(row, items, window).where("overlap.n_hit = 0").select("row.*")


def run_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words and evaluation items that every stored document repeats, in windows of ten words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_overlap(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"), "overlap.longest_match")
