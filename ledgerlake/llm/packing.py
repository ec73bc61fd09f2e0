"""Packing of tokenized documents into training sequences of a fixed window.

Documents are cut at multiples of the window; what remains of each is shorter.
The lengths of these remainders form a histogram of at most ``window`` bins,
whatever the size of the corpus. All combinations of up to three lengths that
fill the window are enumerated on a coarse grid, non-negative least squares
finds how often to repeat each so that together they use up the histogram, and
the rounded solution is laid out. A greedy best-fit packs the few lengths left.

The plan says which numbers of each length go where. Pieces are numbered per
length within their task while they are written, and a small table of counts
turns that into numbers over the whole corpus, so no step sorts the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from typing import Optional

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import spans
from ledgerlake.llm.workspace import Workspace

#: Bins of the grid on which combinations of lengths are enumerated.
GRID = 256
#: Distinct words whose ids a task remembers; beyond that, it forgets those it met only once.
REMEMBERED = 1 << 21
#: Words of letters that are tokenized as one text.
JOINED = 100

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, task int, turn long"
RUNS = "length long, first long, last long, sequence long, each long, at long"


_ALPHANUMERIC = np.zeros(256, dtype=bool)
_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = True
#: Small letters of ASCII and Latin-1.
_SMALL = "".join(c for c in map(chr, range(0x100)) if c.islower() and c not in "\u00aa\u00b5\u00ba")
_SIGN = ~_ALPHANUMERIC & ~spans.BLANKS & (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)


def _latin(data: np.ndarray) -> np.ndarray:
    """Places of the second bytes of Latin-1 letters: two-byte characters from U+00C0, but the signs for times and divided by."""
    at = np.flatnonzero(data[:-1] == 0xC3) + 1
    return at[(data[at] != 0x97) & (data[at] != 0xB7)]


def _small_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to small letters of ASCII or Latin-1."""
    small = (data >= 0x61) & (data <= 0x7A)
    latin = _latin(data)
    latin = latin[data[latin] >= 0x9F]
    small[latin], small[latin - 1] = True, True
    return small


class WordIds:
    """Token ids of words, tokenized once each.

    The tokenizers this serves never join text across white space, so a text's
    ids are those of its words in a row. Most also split letters from the signs
    after them and ignore case; then ``word,`` and ``Word.`` share the ids of ``word``.
    Only words of ASCII and Latin-1 letters are lower-cased here: elsewhere a capital and
    the marks after it may have to be composed first, which is left to the tokenizer.

    A tokenizer takes far longer to start a text than to read a word. So where its
    vocabulary marks the ends of words, words of small letters, which it would leave as
    they are, are given to it many at a time, and the marks part their ids again.
    """

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.markers = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        whole, parts = self._ids(["Word,", "Été.-"]), self._ids(["word", ",", "été", ".-"])
        self.splits = whole == [parts[0] + parts[1], parts[2] + parts[3]]
        self.plain, self.closes = self._plain()
        self.keys = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros(0, dtype=np.int64)
        # Word 0 stands for the end of a document.
        self.starts, self.sizes = np.zeros(1, dtype=np.int64), np.ones(1, dtype=np.int64)
        self.ids, self.again = np.array([end_id], dtype=np.uint32), np.ones(1, dtype=bool)

    def _plain(self) -> tuple[Optional[Tokenizer], np.ndarray]:
        """The tokenizer for words that it wouldn't normalize, and which ids end a word; none if ids don't tell."""
        settings = json.loads(self.tokenizer.to_str())
        mark = settings["model"].get("end_of_word_suffix")
        normalizer = self.tokenizer.normalizer
        if not self.splits or not mark or (normalizer and normalizer.normalize_str(_SMALL) != _SMALL):
            return None, np.zeros(0, dtype=bool)
        closes = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        closes[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(mark)]] = True
        return Tokenizer.from_str(json.dumps(settings | {"normalizer": None})), closes

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_ids(self, words: list[str], small: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has; ``small`` tells the words of small letters."""
        if self.plain is not None and small.any():
            chosen = [words[i] for i in np.flatnonzero(small)]
            texts = [" ".join(chosen[i: i + JOINED]) for i in range(0, len(chosen), JOINED)]
            found = self.plain.encode_batch_fast(texts, add_special_tokens=False)
            joined = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
            ends = np.flatnonzero(self.closes[joined]) + 1
            if len(ends) == len(chosen) and ends[-1] == len(joined):
                others = self._ids([words[i] for i in np.flatnonzero(~small)])
                sizes = np.empty(len(words), dtype=np.int64)
                sizes[small] = np.diff(ends, prepend=0)
                sizes[~small] = [len(x) for x in others]
                ids = np.empty(sizes.sum(), dtype=np.uint32)
                of_small = np.repeat(small, sizes)
                ids[of_small] = joined
                ids[~of_small] = np.fromiter(chain.from_iterable(others), np.uint32)
                return ids, sizes
        ids = self._ids(words)
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _forget(self) -> None:
        """Drop the words that were met in one slice only."""
        kept = np.flatnonzero(self.again)
        stay = self.again[self.places]
        self.keys, self.places = self.keys[stay], (np.cumsum(self.again) - 1)[self.places[stay]]
        sizes = self.sizes[kept]
        starts = np.cumsum(sizes) - sizes
        self.ids = self.ids[np.repeat(self.starts[kept] - starts, sizes) + np.arange(sizes.sum())]
        self.starts, self.sizes = starts, sizes
        self.again = np.zeros(len(kept), dtype=bool)
        self.again[0] = True

    def _parted(self, part: spans.Slice) -> tuple[spans.Slice, spans.Words]:
        """The text to tokenize and its words, parted where a sign follows a letter or digit."""
        found = spans.words(part)
        if not self.splits or any(m in part.data.tobytes() for m in self.markers):
            return part, found
        data = spans.LOWER[part.data]
        plain = _ALPHANUMERIC[data]
        latin = _latin(data)
        plain[latin] = True
        # The second byte of a capital is 0x20 less than that of its small letter.
        data[latin[data[latin] < 0x9F]] += 0x20
        other = part.data >= 0x80
        other[latin], other[latin - 1] = False, False
        other = np.flatnonzero(other)
        cuts = np.flatnonzero(plain[:-1] & _SIGN[data[1:]]) + 1
        cuts = cuts[~np.isin(cuts, part.bounds)]
        starts, ends = np.sort(np.r_[found.starts, cuts]), np.sort(np.r_[found.ends, cuts])
        if len(other):
            # Give words with other characters their capitals back.
            mixed = np.unique(np.searchsorted(starts, other, side="right") - 1)
            sizes = ends[mixed] - starts[mixed]
            at = np.repeat(starts[mixed] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            data[at] = part.data[at]
        return part._replace(data=data), spans.Words(starts, ends, np.searchsorted(starts, part.bounds))

    def _places_of(self, part: spans.Slice, found: spans.Words) -> np.ndarray:
        """The place of each word in ``starts`` and ``sizes``."""
        keys = spans.hash_ranges(part.data, found.starts, found.ends)
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        within = at < len(self.keys)
        known[within] = self.keys[at[within]] == distinct[within]
        self.again[self.places[at[known]]] = True
        new = np.flatnonzero(~known)
        if len(new):
            text = part.data.tobytes()
            chosen = first[new]
            starts, ends = found.starts[chosen], found.ends[chosen]
            other = np.r_[0, np.cumsum(~_small_letters(part.data))]
            words = [text[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
            ids, sizes = self._new_ids(words, other[starts] == other[ends])
            ends = len(self.ids) + np.cumsum(sizes)
            self.ids = np.concatenate([self.ids, ids])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.places = np.insert(self.places, at[new], len(self.starts) + np.arange(len(new)))
            self.starts = np.concatenate([self.starts, ends - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.again = np.concatenate([self.again, np.zeros(len(new), dtype=bool)])
        return self.places[np.searchsorted(self.keys, distinct)][inverse]

    def encode(self, part: spans.Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, each closed by the end id, and the range of them for each row."""
        part, found = self._parted(part)
        words = np.insert(self._places_of(part, found), found.bounds[1:], 0)
        sizes = self.sizes[words]
        before = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.starts[words] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[found.bounds + np.arange(len(found.bounds))]


_tokenizers: dict[tuple[str, int], WordIds] = {}


def _cut(path: str, end_id: int, window: int):
    """Pieces of at most ``window`` ids, numbered per length within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizers.get((path, end_id)) or _tokenizers.setdefault((path, end_id), WordIds(path, end_id))
        task = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, dtype=np.int64)
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                ids, bounds = encoder.encode(part)
                totals = np.diff(bounds)
                n_pieces = -(-totals // window)
                rows = np.repeat(np.arange(len(totals)), n_pieces)
                starts = (np.arange(len(rows)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * window
                lengths = np.minimum(totals[rows] - starts, window)
                order = np.argsort(lengths, kind="stable")
                sorted_lengths = lengths[order]
                turns = np.empty(len(rows), dtype=np.int64)
                turns[order] = np.arange(len(rows)) - np.searchsorted(sorted_lengths, sorted_lengths) + seen[sorted_lengths]
                seen += np.bincount(lengths, minlength=window + 1)
                offsets = np.r_[bounds[rows] + starts, len(ids)] * ids.itemsize
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(totals)).take(pa.array(rows)),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array(totals[rows]),
                        pa.Array.from_buffers(
                            pa.binary(), len(rows), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                        ),
                        pa.array(np.full(len(rows), task, dtype=np.int32)),
                        pa.array(turns),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids", "task", "turn"],
                )

    return run


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """``x >= 0`` with least ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active: list[int] = []
    gram, target = a.T @ a, a.T @ b
    limit = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(rounds):
        gain = target - gram[:, active] @ x[active]
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= limit:
            break
        active.append(best)
        while active:
            own = gram[np.ix_(active, active)] + 1e-9 * np.eye(len(active))
            solved = np.linalg.solve(own, target[active])
            if solved.min() > 0:
                x[active] = solved
                break
            now = x[active]
            low = solved <= 0
            step = np.min(now[low] / np.maximum(now[low] - solved[low], 1e-300))
            now = now + step * (solved - now)
            x[active] = now
            gone = low & (now <= 1e-12)
            gone |= now == now[low].min()
            x[np.array(active)[gone]] = 0
            active = [c for c, g in zip(active, gone) if not g]
    return x


def combinations(bins: np.ndarray, total: int) -> np.ndarray:
    """All ways to reach ``total`` with two or three of ``bins``, as rows; a pair has a 0."""
    have = np.zeros(total + 1, dtype=bool)
    have[bins[bins <= total]] = True
    found = [(a, total - a, 0) for a in bins if 2 * a >= total and a < total and have[total - a]]
    for a in bins:
        second = bins[(bins <= a) & (2 * bins >= total - a) & (bins < total - a)]
        found += [(a, b, total - a - b) for b in second if have[total - a - b]]
    return np.array(found, dtype=np.int64).reshape(-1, 3)


class Layout:
    """Runs of pieces: which numbers of a length go to which sequences, and where in them."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.used = np.zeros_like(counts)
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0

    def place(self, members: list[tuple[int, int]], repeats: int) -> None:
        """Lay out ``repeats`` sequences that hold ``n`` pieces of each ``length``."""
        at = 0
        for length, n in members:
            first = int(self.used[length])
            self.runs.append((length, first, first + n * repeats - 1, self.sequences, n, at))
            self.used[length] += n * repeats
            self.left[length] -= n * repeats
            at += n * length
        self.sequences += repeats


def _solve(layout: Layout, window: int) -> None:
    """Lay out combinations of up to three lengths by the least-squares solution."""
    unit = -(-window // GRID)
    total = window // unit
    cells = -(-np.arange(window) // unit)
    histogram = np.bincount(cells, weights=layout.left[:window], minlength=total + 1)[: total + 1].astype(np.int64)
    histogram[0] = 0
    ways = combinations(np.flatnonzero(histogram), total)
    if not len(ways):
        return
    matrix = np.zeros((total + 1, len(ways)))
    for column in ways.T:
        np.add.at(matrix, (column, np.arange(len(ways))), 1)
    matrix[0] = 0
    repeats = np.rint(nonnegative_least_squares(matrix, histogram.astype(float))).astype(np.int64)
    of_cell = {c: [int(x) for x in np.flatnonzero(cells == c)] for c in np.flatnonzero(histogram)}
    for i in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[i])
        if not wanted:
            break
        way = [int(c) for c in ways[i] if c]
        while wanted:
            members: dict[int, int] = {}
            for cell in way:
                length = next((x for x in reversed(of_cell[cell]) if layout.left[x] > members.get(x, 0)), None)
                if length is None:
                    break
                members[length] = members.get(length, 0) + 1
            else:
                now = min(wanted, *(int(layout.left[x]) // n for x, n in members.items()))
                layout.place(list(members.items()), now)
                wanted -= now
                continue
            break


def _fill(layout: Layout, window: int) -> None:
    """Pack what is left, the longest first, each time with the longest that still fits."""
    while layout.left[:window].any():
        room, members = window, []
        left = layout.left[:window].copy()
        while room:
            fits = np.flatnonzero(left[: room + 1])
            if not len(fits):
                break
            length = int(fits[-1])
            n = min(int(left[length]), room // length)
            members.append((length, n))
            left[length] = 0
            room -= n * length
        layout.place(members, min(int(layout.left[x]) // n for x, n in members))


def plan(counts: np.ndarray) -> Layout:
    """A layout for ``counts[length]`` pieces of each length up to the window."""
    window = len(counts) - 1
    layout = Layout(counts.astype(np.int64))
    if counts[window]:
        layout.place([(window, 1)], int(counts[window]))
    _solve(layout, window)
    _fill(layout, window)
    return layout


def pack_documents(
    spark: SparkSession, documents: DataFrame, tokenizer: Optional[str] = None, window: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``window`` tokens.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``tokenizer`` is a file of the tokenizers library, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Each row's ids
    are closed by ``end_id``; a null or empty text has only that one.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (ids of the
    row before it), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned
    32-bit), ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there, without
    gaps). Rows are packed one by one, so repeated rows, repeated ids and null ids
    are packed like any other.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    space = Workspace(spark, "packing")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = space.keep(texts.mapInArrow(_cut(path, end_id, window), PIECES).withColumn("ids_crc32", F.crc32("ids")))
    by_task = space.keep(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = np.zeros(window + 1, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    runs = F.broadcast(spark.createDataFrame(plan(counts).runs, RUNS))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["length", "task"]).withColumn("number", F.col("base") + F.col("turn"))
    turn = F.col("number") - F.col("first")
    return (
        numbered.join(runs, "length")
        .where("number between first and last")
        .select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "ids",
            "ids_crc32",
            (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
            (F.col("at") + turn % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents of ``folder`` lies in the packed sequences."""
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet")).drop("ids")
