"""Benchmark decontamination with an FM-index per shard of training texts.

Each task joins the words of a shard of documents into one sequence and indexes
it (suffix order, last column in a wavelet matrix, sampled suffix positions).
All test phrases are then searched backwards at once, their occurrences are
located, and overlapping occurrences merge into the spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palettespark.llm.shared import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: For UTF-8 bytes: A-Z to lower case; every ASCII character that is no letter or digit to a space.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
END = b"|"
SAMPLE = 8


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TO_WORDS).split()


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray):
        self.levels, rest = [], symbols
        for bit in range(int(symbols.max(initial=1)).bit_length() - 1, -1, -1):
            ones = (rest >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(rest) - int(before[-1])))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            at, start = np.where(one, zeros + before[at], at - before[at]), np.where(one, zeros + before[start], start - before[start])
        return at - start


class FMIndex:
    """A searchable index over a sequence of symbols from 1 up, in which 0 ends a run."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text + int(ends.sum()))  # each end differs from all others
        step = 1
        while True:
            following = np.concatenate([rank[step:], np.zeros(min(step, n), rank.dtype)])
            key = rank * (int(rank.max()) + 1) + following
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                break
            step *= 2
        self.last = text[order - 1]
        self.wavelet = WaveletMatrix(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = (order % SAMPLE == 0) | (self.last == 0)  # no walk crosses the start of a run
        self.positions = np.where(self.sampled, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases (rows padded with 0 on the left), the range of suffixes that start with each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in range(phrases.shape[1] - 1, -1, -1):
            on = np.flatnonzero((phrases.shape[1] - k <= lengths) & (high > low))
            symbol = phrases[on, k]
            known = symbol < len(self.before) - 1
            base = self.before[np.where(known, symbol, 0)]
            low[on] = np.where(known, base + self.wavelet.rank(symbol, low[on]), 0)
            high[on] = np.where(known, base + self.wavelet.rank(symbol, high[on]), 0)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix, by steps back to the next sampled one."""
        at, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(on := np.flatnonzero(~self.sampled[at])):
            symbol = self.last[at[on]]
            at[on] = self.before[symbol] + self.wavelet.rank(symbol, at[on])
            steps[on] += 1
        return self.positions[at] + steps


class Phrases:
    """The distinct phrases of a benchmark: every run of ``window`` words of an item, or a shorter item whole."""

    def __init__(self, items: list[tuple], window: int = 10):
        self.vocabulary = {END: -1}
        names = ["" if item is None else str(item) for item, _ in items]
        self.items = sorted(set(names))
        number, rows, owner = {item: k for k, item in enumerate(self.items)}, [np.zeros((0, window), np.int64)], []
        for name, (_, text) in zip(names, items):
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)], np.int64)
            if len(ids):
                rows.append(sliding_window_view(np.concatenate([np.zeros(max(0, window - len(ids)), np.int64), ids]), window))
                owner.append(np.full(len(rows[-1]), number[name]))
        self.symbols, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = (self.symbols > 0).sum(1)
        pairs = np.unique(phrase.ravel() * len(self.items) + np.concatenate(owner)) if owner else np.zeros(0, np.int64)
        self.owner = pairs % max(1, len(self.items))
        self.owner_start = np.searchsorted(pairs, np.arange(len(self.symbols) + 1) * len(self.items))

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases start in a sequence of word numbers (0: no benchmark has the word), and which."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths):
            return none, none
        edge = np.flatnonzero(np.diff(np.concatenate([[0], words > 0, [0]])))
        starts, ends = edge[::2], edge[1::2]
        long_enough = ends - starts >= self.lengths.min()  # shorter runs cannot hold a phrase
        starts, sizes = starts[long_enough], (ends - starts)[long_enough] + 1
        if not len(starts):
            return none, none
        first = np.cumsum(sizes) - sizes
        origin = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
        text = np.append(words, 0)[origin]
        text[first + sizes - 1] = 0
        index = FMIndex(text)
        low, high = index.search(self.symbols, self.lengths)
        n = high - low
        which = np.repeat(np.arange(len(n)), n)
        rows = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        return origin[index.locate(rows)], which

    def owners(self, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each given phrase its items: the index into ``phrase``, and the item's number."""
        n = self.owner_start[phrase + 1] - self.owner_start[phrase]
        at = np.repeat(np.arange(len(phrase)), n)
        return at, self.owner[np.arange(n.sum()) + np.repeat(self.owner_start[phrase] - (np.cumsum(n) - n), n)]


def search_shard(texts: list, phrases: Phrases) -> list[tuple]:
    """(n_words, spans, items) of each text; a span has its words and code points, ends exclusive."""
    joined = (b" " + END + b" ").join((t or "").encode("utf-8", "replace").translate(TO_WORDS) for t in texts)
    pieces = joined.split()
    words = np.fromiter(map(phrases.vocabulary.get, pieces, repeat(0)), np.int64, len(pieces))
    ends = np.append(np.flatnonzero(words == -1), len(words))
    begins = np.concatenate([[0], ends[:-1] + 1])
    found = [(int(n), [], []) for n in ends - begins]
    start, which = phrases.occurrences(words)
    if not len(start):
        return found
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + phrases.lengths[which], -1)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0])))
    span_doc = np.searchsorted(begins, edge[::2], side="right") - 1
    for d in np.unique(span_doc):
        places = [m.span() for m in WORD.finditer(texts[d])]
        for a, b in edge.reshape(-1, 2)[span_doc == d] - begins[d]:
            found[d][1].append((int(a), int(b), places[a][0], places[b - 1][1]))
    at, item = phrases.owners(which)
    doc = np.searchsorted(begins, start[at], side="right") - 1
    for pair in np.unique(doc * len(phrases.items) + item):
        found[pair // len(phrases.items)][2].append(phrases.items[pair % len(phrases.items)])
    return found


FOUND = "n_words: long, spans: array<struct<word_start:long,word_end:long,start:long,end:long>>, items: array<string>"


def joined(one: tuple, other: dict | None) -> tuple:
    """What two searches of one text for different phrases found, taken together."""
    if other is None:
        return one
    spans = []
    for span in sorted([*one[1], *(tuple(int(s[c]) for c in ("word_start", "word_end", "start", "end")) for s in other["spans"])]):
        if spans and span[0] <= spans[-1][1]:
            last = spans.pop()
            span = last if last[1] >= span[1] else (last[0], span[1], last[2], span[3])
        spans.append(span)
    return one[0], spans, sorted({*one[2], *other["items"]})


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, column: str = "passages",
                  block_bytes: int = 8_000_000, shard_chars: int = 8_000_000) -> DataFrame:
    """Add to each document a struct with its number of words, the merged spans of
    words that occur in ``benchmark`` (item_id, text), and the ids of those items.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Null texts have no words; empty items match nothing; an empty benchmark
    finds nothing; a null item_id counts as an empty one. Every task holds the
    phrases searched for, so a benchmark of more than ``block_bytes`` of text is
    searched in several blocks of about that size, one pass over the documents each.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    items = benchmark.select("item_id", "text").distinct()
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        search = _search(Phrases([tuple(r) for r in part.collect()], window), shard_chars)
        if block:
            documents = stored(documents, "searched")
        documents = documents.withColumn(column, search("text", F.col(column) if block else F.lit(None).cast(f"struct<{FOUND}>")))
    return documents


def _search(phrases: Phrases, shard_chars: int):
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            texts, found, shard, chars = texts.tolist(), [], [], 0
            for k, text in enumerate(texts):
                shard.append(text)
                chars += len(text or "")
                if chars >= shard_chars or k == len(texts) - 1:
                    found += search_shard(shard, phrases)
                    shard, chars = [], 0
            if before["n_words"].notna().any():
                found = [joined(one, other) for one, other in zip(found, before.to_dict("records"))]
            yield pd.DataFrame(found, columns=["n_words", "spans", "items"])
    return search


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Cut all benchmark passages out of the texts; the columns stay the same.

    Each removed span leaves a line break. A document of which no word is left
    goes; one without passages stays exactly as it is. ``n_chars``, where
    present, follows the new text.
    """
    marked = find_passages(documents, benchmark, window, "__found")
    spans = F.col("__found.spans")
    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda k: F.substring(
        F.col("text"), F.when(k == 0, 1).otherwise(F.get(spans, k - 1)["end"] + 1).cast("int"),
        (F.coalesce(F.get(spans, k)["start"], F.char_length("text").cast("long"))
         - F.when(k == 0, 0).otherwise(F.get(spans, k - 1)["end"])).cast("int")))
    hit = F.size(spans) > 0
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["word_end"] - s["word_start"])
    kept = marked.where(~hit | (removed < F.col("__found.n_words")))
    cleaned = kept.withColumn("text", F.when(hit, F.array_join(pieces, "\n")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(hit, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.drop("__found")
