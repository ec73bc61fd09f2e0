"""Search for benchmark passages in documents by a prefix-filtered containment join.

Every 13 consecutive words of a benchmark item form a window; a shorter item is
one window. A document contains a window only if it contains all of its shingles
(4 words, or the whole window if that is shorter), so it is enough to look for one
of them. The shingles are ordered by how often the documents use them, and each
window is indexed under its rarest. Where a document has that shingle, the
window's place follows from the shingle's; places that would reach beyond the
document are dropped, and the rest are compared over the whole window.

The items are a stated set of searches: they are taken in blocks of bounded size,
and every document is held against each block where it is read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import spans
from ledgerlake.llm.workspace import Workspace

WINDOW = 13
SHINGLE = 4
#: Windows of a block at most; the driver and each task hold one block.
BLOCK_WINDOWS = 1 << 19

#: Bytes between words, after A-Z are lower-cased: all of ASCII but digits and letters.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

WINDOWS = "item string, key long, size int, width int, shingles array<long>"
FOUND = "doc_id long, text string, n_words long, spans array<struct<start:int,length:int>>, items array<string>"


class Index(NamedTuple):
    """Windows of a block, sorted by the shingle under which they are found."""

    shingles: np.ndarray
    widths: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    names: list


def _hashed(part: spans.Slice) -> tuple[spans.Words, np.ndarray]:
    lowered = spans.LOWER[part.data]
    found = spans.words(part._replace(data=lowered), SEPARATORS)
    return found, spans.hash_ranges(lowered, found.starts, found.ends)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each item with their shingles."""
    for batch in batches:
        items, keys, sizes, widths, shingles = [], [], [], [], []
        names = batch.column("item").to_pylist()
        for part in spans.slices(batch.column("text")):
            found, hashes = _hashed(part)
            for row in range(len(part.bounds) - 1):
                own = hashes[found.bounds[row]: found.bounds[row + 1]]
                if not len(own):
                    continue
                size = min(WINDOW, len(own))
                width = min(SHINGLE, size)
                parts = spans.window_hashes(own, width).view(np.int64)
                for at, key in enumerate(spans.window_hashes(own, size).view(np.int64)):
                    items.append(names[part.first + row])
                    keys.append(int(key))
                    sizes.append(size)
                    widths.append(width)
                    shingles.append(parts[at: at + size - width + 1])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(items, pa.string()),
                pa.array(keys, pa.int64()),
                pa.array(sizes, pa.int32()),
                pa.array(widths, pa.int32()),
                pa.array(shingles, pa.list_(pa.int64())),
            ],
            ["item", "key", "size", "width", "shingles"],
        )


def _places(values: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` stand in the sorted ``index``, and which are there at all."""
    at = np.minimum(np.searchsorted(index, values), len(index) - 1)
    hit = np.flatnonzero(index[at] == values)
    return hit, at[hit]


def _uses(known: dict[int, np.ndarray]):
    """How often the documents use each of the items' shingles, by width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {width: np.zeros(len(index), dtype=np.int64) for width, index in known.items()}
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                _, hashes = _hashed(part)
                for width, index in known.items():
                    _, at = _places(spans.window_hashes(hashes, width), index)
                    totals[width] += np.bincount(at, minlength=len(index))
        for width, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([spans.as_long(known[width][used]), pa.array(total[used])], ["shingle", "uses"])

    return run


def _find(index: Index, more: bool):
    """Occurrences of the block's windows in each document, added to those of earlier blocks."""
    heads = {w: np.unique(index.shingles[index.widths == w]) for w in np.unique(index.widths)}
    groups = {w: np.flatnonzero(index.widths == w) for w in heads}
    order = {w: g[np.argsort(index.shingles[g], kind="stable")] for w, g in groups.items()}
    first = {w: np.searchsorted(index.shingles[order[w]], heads[w]) for w in heads}

    def occurrences(hashes: np.ndarray, found: spans.Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and windows."""
        rows_end = spans.room(found.bounds) + np.arange(len(hashes))
        at_all, of_all = [], []
        whole: dict[int, np.ndarray] = {}
        for width, head in heads.items():
            hit, at = _places(spans.window_hashes(hashes, int(width)), head)
            ends = np.r_[first[width], len(order[width])]
            n = ends[at + 1] - ends[at]
            positions = np.repeat(hit, n)
            window = order[width][np.repeat(ends[at] - np.r_[0, np.cumsum(n)][:-1], n) + np.arange(n.sum())]
            start = positions - index.offsets[window]
            size = index.sizes[window]
            fits = start >= 0
            # The row that holds the shingle must hold the whole window.
            fits[fits] &= rows_end[start[fits]] == rows_end[positions[fits]]
            fits &= start + size <= rows_end[positions]
            start, window, size = start[fits], window[fits], size[fits]
            for own in np.unique(size):
                if own not in whole:
                    whole[own] = spans.window_hashes(hashes, int(own))
                chosen = np.flatnonzero(size == own)
                same = chosen[whole[own][start[chosen]] == index.keys[window[chosen]]]
                at_all.append(start[same])
                of_all.append(window[same])
        if not at_all:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(at_all), np.concatenate(of_all)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = batch.schema.get_field_index("spans") >= 0
            for part in spans.slices(batch.column("text")):
                n_rows = len(part.bounds) - 1
                found, hashes = _hashed(part)
                at, window = occurrences(hashes, found)
                row = np.searchsorted(found.bounds, at, side="right") - 1
                stretches: list[list] = [[] for _ in range(n_rows)]
                items: list[list] = [[] for _ in range(n_rows)]
                if earlier:
                    stretches = batch.column("spans").slice(part.first, n_rows).to_pylist()
                    items = batch.column("items").slice(part.first, n_rows).to_pylist()
                for i in np.unique(row):
                    own = row == i
                    begins = at[own] - found.bounds[i]
                    pairs = sorted({*zip(begins.tolist(), index.sizes[window[own]].tolist()), *((s["start"], s["length"]) for s in stretches[i])})
                    stretches[i] = _merged(pairs)
                    names = {index.names[x] for x in index.items[window[own]]} - {None}
                    items[i] = sorted(names | set(items[i]))
                kept = batch.column("text").slice(part.first, n_rows) if more else pa.nulls(n_rows, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, n_rows),
                        kept,
                        pa.array(np.diff(found.bounds).astype(np.int64)),
                        pa.array(stretches, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    ["doc_id", "text", "n_words", "spans", "items"],
                )

    return run


def _merged(pairs: list[tuple[int, int]]) -> list[dict]:
    """Overlapping or touching stretches of words as one."""
    out: list[dict] = []
    for start, length in pairs:
        if out and start <= out[-1]["start"] + out[-1]["length"]:
            out[-1]["length"] = max(out[-1]["length"], start + length - out[-1]["start"])
        else:
            out.append({"start": start, "length": length})
    return out


def _index(texts: DataFrame, block: DataFrame) -> Index:
    """Windows of one block, each under the shingle that the documents use least."""
    rows = block.toPandas()
    known = {w: np.unique(np.concatenate(list(g)).view(np.uint64)) for w, g in rows.groupby("width")["shingles"]}
    counted = texts.select("text").mapInArrow(_uses(known), "shingle long, uses long")
    uses = {r["shingle"]: r["uses"] for r in counted.groupBy("shingle").agg(F.sum("uses").alias("uses")).collect()}
    offsets = np.array([min(range(len(s)), key=lambda i: (uses.get(int(s[i]), 0), int(s[i]), i)) for s in rows["shingles"]])
    names, items = np.unique(rows["item"].fillna("").to_numpy(dtype=object).astype(str), return_inverse=True)
    missing = rows["item"].isna().to_numpy()
    return Index(
        np.array([s[i] for s, i in zip(rows["shingles"], offsets)], dtype=np.int64).view(np.uint64),
        rows["width"].to_numpy(),
        offsets.astype(np.int64),
        rows["key"].to_numpy().view(np.uint64),
        rows["size"].to_numpy().astype(np.int64),
        np.where(missing, len(names), items),
        [*map(str, names), None],
    )


def find_benchmark_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every occurrence of a benchmark window in every document.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored. Words are runs of ASCII
    digits, ASCII letters (A-Z lower-cased) and any other characters outside ASCII.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_words``, ``spans``
    (the words that lie in occurrences, as ``start`` and ``length``) and ``items``
    (ids of the items that occur, as sorted strings). A null text has no words;
    a null ``item_id`` counts in ``spans`` but isn't listed; repeated rows change
    nothing.
    """
    space = Workspace(spark, "contamination")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    windows = space.keep(items.mapInArrow(_windows, WINDOWS))
    n_blocks = max(1, -(-windows.count() // (BLOCK_WINDOWS // 2)))
    frame = texts
    if windows.isEmpty():
        none = Index(*[np.zeros(0, np.int64)] * 6, [None])
        return frame.mapInArrow(_find(none, False), FOUND).drop("text")
    for i in range(n_blocks):
        block = windows.where(F.pmod(F.xxhash64("key"), F.lit(n_blocks)) == i)
        if n_blocks == 1 or not block.isEmpty():
            frame = frame.mapInArrow(_find(_index(texts, block), i < n_blocks - 1), FOUND)
    return frame.drop("text")


def judged(found: DataFrame) -> DataFrame:
    """Add ``n_hit``, the words in occurrences, and ``contaminated``: at least a twentieth of all words."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    found = found.withColumn("n_hit", n_hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``folder`` comes from its benchmark items."""
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    return judged(find_benchmark_passages(spark, read("documents"), read("benchmark"))).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
