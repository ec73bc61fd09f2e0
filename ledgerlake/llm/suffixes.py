"""Removal of byte strings that occur earlier, by suffix arrays over blocks.

Two equal strings of ``length`` bytes have the same anchor, the least hash among
the 20-byte grams in them. So text is only compared where an anchor occurs twice.
There, the stretch of text whose strings share the anchor is cut out. Stretches
that are the same from end to end are settled by their hash, first one aside; of
those with one anchor and different text, one copy each goes to the block of that
anchor. A block is sorted in two stages: suffixes that are smaller than their
successor are sorted directly, and scanning the buckets of first bytes in order
puts all others in place. Neighbours that agree on ``length`` bytes are repeats.

An anchor with more text than a block, as of a passage in very many contexts, is
not sorted: the strings around it are hashed, and the least place of each hash is
found by an aggregate, which no single task has to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import spans
from ledgerlake.llm.passages import marked
from ledgerlake.llm.workspace import Workspace

GRAM = 20
#: Text of a block, in bytes, on average; also the most that one anchor brings to a block.
BLOCK_BYTES = 1 << 20
#: Text that is hashed at a time, in bytes; the numbers made of it stay in a processor's cache.
HASHED_BYTES = 1 << 17

STRETCHES = "key long, same long, doc_id long, version long, start long, stop long, twice boolean, text binary"
STRINGS = "key long, same long, doc_id long, version long, start long"
REPEATS = "doc_id long, version long, start long, stop long"


def _anchors(part: spans.Slice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes its anchor and whether it fits its row; the grams, and which are anchors."""
    gram = min(GRAM, length)
    grams = spans.window_hashes(part.data, gram) | np.uint64(1)
    width = length - gram + 1
    least = spans.sliding_min(grams, width) if len(grams) >= width else grams[:0]
    fits = spans.room(part.bounds)[: len(least)] >= length
    around = np.concatenate([np.zeros(width - 1, np.uint64), np.where(fits, least, np.uint64(0)), np.zeros(width - 1, np.uint64)])
    used = ~spans.sliding_min(~around, width)[: len(grams)] == grams if len(least) else np.zeros(len(grams), bool)
    return least, fits, grams, used


def _rows_of(part: spans.Slice, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(part.bounds, at, side="right") - 1


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text"), HASHED_BYTES):
                _, _, grams, used = _anchors(part, length)
                at = np.flatnonzero(used)
                ids = batch.column("doc_id").take(pa.array(_rows_of(part, at) + part.first))
                yield pa.RecordBatch.from_arrays([spans.as_long(grams[at]), ids], ["key", "doc_id"])

    return run


def _stretches(length: int):
    """Stretches of text whose strings share an anchor that occurs elsewhere too."""
    width = length - min(GRAM, length) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text"), HASHED_BYTES):
                least, fits, grams, used = _anchors(part, length)
                # Strings that fit end with their row, so those of two rows are never neighbours.
                new = np.r_[True, (least[1:] != least[:-1]) | (fits[1:] != fits[:-1])][: len(least)]
                begins = np.flatnonzero(new)
                ends = np.r_[begins[1:], len(least)][: len(begins)] - 1 + length
                begins, ends = begins[fits[begins]], ends[fits[begins]]
                row = _rows_of(part, begins)
                own = marked(least[begins], row, batch.column("anchors"), part) >= 0
                begins, ends, row = begins[own], ends[own], row[own]
                if not len(begins):
                    continue
                # An anchor that a stretch holds twice may repeat within it.
                places = np.flatnonzero(used)
                close = (np.diff(places) <= width) & (grams[places[1:]] == grams[places[:-1]])
                doubled = np.zeros(len(part.data) + 2, dtype=np.int64)
                doubled[places[:-1][close] + 1] = 1
                doubled = np.cumsum(doubled)
                text = part.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        spans.as_long(least[begins]),
                        spans.as_long(spans.hash_ranges(part.data, begins, ends)),
                        batch.column("doc_id").take(pa.array(row + part.first)),
                        batch.column("version").take(pa.array(row + part.first)),
                        pa.array(begins - part.bounds[row]),
                        pa.array(ends - part.bounds[row]),
                        pa.array(doubled[ends] > doubled[begins]),
                        pa.array([text[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["key", "same", "doc_id", "version", "start", "stop", "twice", "text"],
                )

    return run


def suffix_array(text: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` suffixes of ``text`` (bytes) in the order of their first ``depth`` bytes.

    Stage one sorts the suffixes smaller than their successor; stage two takes the
    buckets of first bytes in order and puts the predecessor of each suffix next.
    So a wanted suffix takes with it all up to the next one that is sorted directly.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    change = np.r_[np.flatnonzero(text[1:] != text[:-1]), n - 1]
    end = change[np.searchsorted(change, np.arange(n))]
    smaller = (end < n - 1) & (text[end] < text[np.minimum(end + 1, n - 1)])
    direct = np.flatnonzero(smaller)
    last = np.flatnonzero(wanted & ~np.r_[wanted[1:], False])
    steps = np.bincount(last, minlength=n + 1) - np.bincount(np.r_[direct, n - 1][np.searchsorted(direct, last)] + 1, minlength=n + 1)
    used = wanted | (np.cumsum(steps)[:n] > 0)
    direct = direct[used[direct]]
    keys = np.ascontiguousarray(sliding_window_view(padded, depth)[direct]).view(f"S{depth}").ravel()
    direct = direct[np.argsort(keys, kind="stable")]
    starts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.flatnonzero(used[n - 1:]) + n - 1)
    out = []
    for byte in range(256):
        own = []
        level = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(level):
            own.append(level)
            before = level[level > 0] - 1
            level = before[(text[before] == byte) & used[before]]
        bucket = np.concatenate([*own, direct[starts[byte]: starts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & used[before]]
        before = before[np.argsort(text[before], kind="stable")]
        values, cuts = np.unique(text[before], return_index=True)
        for value, piece in zip(values, np.split(before, cuts[1:])):
            waiting[value].append(piece)
    order = np.concatenate(out)
    return order[wanted[order]]


def _agree(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has ``length`` bytes in common with the one before it."""
    windows = sliding_window_view(text, length)
    same = np.zeros(len(order), dtype=bool)
    for i in range(1, len(order), 1 << 16):
        stop = min(i + (1 << 16), len(order))
        same[i:stop] = (windows[order[i:stop]] == windows[order[i - 1: stop - 1]]).all(axis=1)
    return same


def _sorted_block(length: int):
    def run(block: pa.Table) -> pa.Table:
        ids, starts = block["doc_id"].to_numpy(), block["start"].to_numpy()
        pieces = block["text"].to_pylist()
        sizes = np.array([len(p) for p in pieces])
        text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        offsets = np.cumsum(sizes) - sizes
        piece_at = np.repeat(np.arange(len(pieces)), sizes)
        position_at = np.arange(len(text)) + np.repeat(starts - offsets, sizes)
        # One number for document and position; texts are shorter than 2^32 bytes.
        place_at = np.repeat(np.unique(ids, return_inverse=True)[1] << 32, sizes) + position_at
        fits = np.arange(len(text)) + length <= np.repeat(offsets + sizes, sizes)
        order = suffix_array(text, length, fits)
        # The earliest place of each group of equal strings stays.
        heads = np.flatnonzero(~_agree(text, order, length))
        place = place_at[order]
        earliest = np.repeat(np.minimum.reduceat(place, heads), np.diff(np.r_[heads, len(order)]))
        gone = np.zeros(len(text), dtype=bool)
        gone[order[place != earliest]] = True
        gone = np.flatnonzero(gone)
        piece, position = piece_at[gone], position_at[gone]
        new = np.ones(len(piece), dtype=bool)
        new[1:] = (np.diff(piece) > 0) | (np.diff(position) > 1)
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(piece)][: len(first)] - 1
        return pa.table(
            {
                "doc_id": ids[piece[first]],
                "version": block["version"].to_numpy()[piece[first]],
                "start": position[first],
                "stop": position[last] + length,
            }
        )

    return run


def _strings(length: int):
    """Each string of ``length`` bytes in the given stretches, by its hash, with its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                at = np.flatnonzero(spans.room(part.bounds)[: max(len(part.data) - length + 1, 0)] >= length)
                row = _rows_of(part, at)
                of = pa.array(row + part.first)
                starts = batch.column("start").to_numpy()[row + part.first] + at - part.bounds[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(of),
                        spans.as_long(spans.window_hashes(part.data, length)[at]),
                        batch.column("doc_id").take(of),
                        batch.column("version").take(of),
                        pa.array(starts),
                    ],
                    ["key", "same", "doc_id", "version", "start"],
                )

    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("repeats")
        offsets = lists.offsets.to_numpy()
        begins, stops = (lists.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for part in spans.slices(batch.column("text")):
            n_rows = len(part.bounds) - 1
            own = slice(offsets[part.first], offsets[part.first + n_rows])
            base = np.repeat(part.bounds[:-1], np.diff(offsets[part.first: part.first + n_rows + 1]))
            size = len(part.data) + 1
            depth = np.bincount(base + begins[own], minlength=size) - np.bincount(base + stops[own], minlength=size)
            gone = np.cumsum(depth)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            filled = part.bounds[:-1][np.diff(part.bounds) > 0]
            opens[filled] = gone[filled]
            count = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][part.bounds])
            kept = np.r_[0, np.cumsum(~gone)][part.bounds].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(part.first, n_rows),
                    pa.array(np.diff(part.bounds)),
                    pa.array(count(gone)),
                    pa.array(count(opens)),
                    pa.Array.from_buffers(pa.binary(), n_rows, [None, pa.py_buffer(kept), pa.py_buffer(part.data[~gone])]),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeated_bytes(spark: SparkSession, documents: DataFrame, length: int = 100) -> DataFrame:
    """Cut from each document the bytes of every ``length``-byte string that also starts earlier.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Earlier means in a document with a smaller id, or further up in the same one.
    Strings are judged on the texts as given and never span two documents.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes, which may break a
    character. A null text is empty. A row without id is returned whole and is
    nobody's source; of rows that share an id, none is earlier than another.
    """
    space = Workspace(spark, "suffixes")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Tells rows with the same id but different texts apart.
    texts = texts.withColumn("version", F.xxhash64("text"))
    named = texts.where("doc_id is not null")
    anchors = space.keep(named.mapInArrow(_anchor_rows(length), "key long, doc_id long"))
    shared = space.keep(anchors.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    listed = space.keep(anchors.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias("anchors")))
    space.drop(anchors, shared)
    stretches = space.keep(named.join(listed, "doc_id").mapInArrow(_stretches(length), STRETCHES))
    place = F.struct("doc_id", "start")
    first = F.min(place).alias("first")
    size = F.max(F.col("stop") - F.col("start")).alias("size")
    firsts = space.keep(stretches.groupBy("key", "same").agg(first, size, F.max("twice").alias("twice")))
    open_keys = firsts.groupBy("key").agg(F.count("*").alias("n"), F.max("twice").alias("twice"), F.sum("size").alias("size"))
    open_keys = space.keep(open_keys.where("n > 1 or twice").select("key", "size", (F.col("size") > BLOCK_BYTES).alias("wide")))
    ranked = stretches.join(firsts.select("key", "same", "first"), ["key", "same"])
    copies = ranked.where(place != F.col("first")).select("doc_id", "version", "start", "stop")
    single = ranked.where(place == F.col("first")).join(open_keys.select("key", "wide"), "key")
    single = space.keep(single.select("key", "doc_id", "version", "start", "wide", "text"))
    n_blocks = 1 + (open_keys.where("not wide").agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64("key"), F.lit(n_blocks))
    edges = single.where("not wide").groupBy(block.alias("block")).applyInArrow(_sorted_block(length), REPEATS)
    strings = space.keep(single.where("wide").mapInArrow(_strings(length), STRINGS))
    earliest = strings.groupBy("key", "same").agg(first, F.count("*").alias("n"))
    earliest = space.keep(earliest.where("n > 1").select("key", "same", "first"))
    later = strings.join(earliest, ["key", "same"]).where(place != F.col("first"))
    later = later.select("doc_id", "version", "start", (F.col("start") + length).alias("stop"))
    repeats = space.keep(copies.union(edges).union(later).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("repeats")))
    space.drop(listed, stretches, firsts, open_keys, single, strings, earliest)
    none = F.array().cast("array<struct<start:long,stop:long>>")
    return (
        texts.join(repeats, ["doc_id", "version"], "left")
        .select("doc_id", "text", F.coalesce("repeats", none).alias("repeats"))
        .mapInArrow(_cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of ``folder`` without repeated byte strings: counts and a digest."""
    result = remove_repeated_bytes(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
