"""Removal of passages that an earlier document holds already.

The reference is every document with a smaller id. Its index lists, for each
sequence of ``length`` words that several documents share, the first document
that has it; the index is split into blocks by the sequence's hash, and each
document is looked up in all of them. All words of sequences found there are
removed. Neighbouring sequences with the same first document form a factor, so a
stretch copied from one document is split where an even earlier one holds a part
of it: factors name first sources, and aren't the fewest that cover the text.

Only a small part of all sequences is shuffled. Of each sequence, the least
hash among its five-word groups is its anchor. Equal sequences have equal
anchors, and neighbouring sequences mostly have the same one, so a first pass
compares anchors only, and a second pass indexes just those sequences whose
anchor occurs in several documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import spans
from ledgerlake.llm.workspace import Workspace

ANCHOR_WORDS = 5
RESULT = "doc_id long, n_words long, n_removed long, kept string, factors array<struct<start:int,length:int,source:long>>"


def _sequences(part: spans.Slice, length: int) -> tuple[spans.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, each sequence's hash, whether it stays within its row, its row, and the hash of each word."""
    found = spans.words(part)
    hashes = spans.hash_ranges(part.data, found.starts, found.ends)
    sequences = spans.window_hashes(hashes, length)
    whole = spans.room(found.bounds)[: len(sequences)] >= length
    rows = np.repeat(np.arange(len(part.bounds) - 1), np.diff(found.bounds))[: len(sequences)]
    return found, sequences, whole, rows, hashes


def _anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    group = min(ANCHOR_WORDS, length)
    return spans.sliding_min(spans.window_hashes(hashes, group), length - group + 1)


def _first_of_runs(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return new


def _keys(ids: pa.Array, values: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([spans.as_long(values), ids.take(pa.array(rows))], ["key", "doc_id"])


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                _, sequences, whole, rows, hashes = _sequences(part, length)
                if len(sequences):
                    anchors = _anchors(hashes, length)[whole]
                    rows = rows[whole]
                    new = _first_of_runs(anchors, rows)
                    yield _keys(batch.column("doc_id"), anchors[new], rows[new] + part.first)

    return run


def marked(values: np.ndarray, rows: np.ndarray, lists: pa.ListArray, part: spans.Slice) -> np.ndarray:
    """Where each value stands in the list of its own row (a position in all lists' values), or -1."""
    offsets = lists.offsets.to_numpy()[part.first: part.first + len(part.bounds)]
    listed = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    keys = listed.field(0) if pa.types.is_struct(listed.type) else listed
    keys = keys.to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if not len(keys):
        return np.full(len(values), -1)
    tag = lambda key, row: spans.mix(key + row.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    tags = tag(keys, owner)
    order = np.argsort(tags)
    wanted = tag(values, rows)
    at = np.searchsorted(tags, wanted, sorter=order)
    at = order[np.minimum(at, len(order) - 1)]
    return np.where(tags[at] == wanted, at + offsets[0], -1)


def _sequence_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                _, sequences, whole, rows, hashes = _sequences(part, length)
                if len(sequences):
                    shared = marked(_anchors(hashes, length), rows, batch.column("anchors"), part) >= 0
                    shared &= whole
                    yield _keys(batch.column("doc_id"), sequences[shared], rows[shared] + part.first)

    return run


def _parse(length: int):
    """Factors of each document against the index, and its text without them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("found")
            sources = lists.values.field(1).to_numpy(zero_copy_only=False)
            for part in spans.slices(batch.column("text")):
                found, sequences, whole, rows, _ = _sequences(part, length)
                n_rows = len(part.bounds) - 1
                at = marked(sequences, rows, lists, part) if len(sequences) else np.zeros(0, int)
                hit = (at >= 0) & whole
                gone = spans.covered(hit, length, len(found.starts))
                starts = np.flatnonzero(hit)
                source = sources[at[starts]] if len(starts) else np.zeros(0, np.int64)
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (np.diff(starts) > 1) | (source[1:] != source[:-1]) | (np.diff(rows[starts]) > 0)
                first = np.flatnonzero(new)
                sizes = np.diff(np.r_[first, len(starts)]) + length - 1
                of = rows[starts[first]]
                factors = pa.StructArray.from_arrays(
                    [
                        pa.array((starts[first] - found.bounds[of]).astype(np.int32)),
                        pa.array(sizes.astype(np.int32)),
                        pa.array(source[first].astype(np.int64)),
                    ],
                    ["start", "length", "source"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, n_rows),
                        pa.array(np.diff(found.bounds).astype(np.int64)),
                        pa.array(np.diff(np.r_[0, np.cumsum(gone)][found.bounds]).astype(np.int64)),
                        joined(part, found, ~gone),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n_rows + 1)).astype(np.int32)), factors),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept", "factors"],
                )

    return run


def joined(part: spans.Slice, found: spans.Words, stay: np.ndarray) -> pa.StringArray:
    """The words of each row that stay, joined by single blanks."""
    at = np.flatnonzero(stay)
    rows = np.searchsorted(found.bounds, at, side="right") - 1
    last = np.ones(len(at), dtype=bool)
    last[:-1] = rows[1:] != rows[:-1]
    ends = found.ends[at]
    steps = np.zeros(len(part.data) + 2, dtype=np.int8)
    steps[found.starts[at]] += 1
    steps[ends + ~last] -= 1
    taken = np.cumsum(steps[:-2], dtype=np.int8) > 0
    text = part.data.copy()
    text[ends[~last]] = 0x20
    before = np.zeros(len(taken) + 1, dtype=np.int32)
    np.cumsum(taken, out=before[1:])
    return pa.StringArray.from_buffers(len(part.bounds) - 1, pa.py_buffer(before[part.bounds]), pa.py_buffer(text[taken]))


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, length: int = 13) -> DataFrame:
    """Cut from each document the words of every ``length``-word sequence that an earlier document has.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A document is earlier if its id is smaller. Sequences are judged on the texts
    as given, not on what is left of them, and words are runs of anything but
    ASCII white space, compared unchanged.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept`` (the remaining words, joined by single blanks) and ``factors`` (the copied
    stretches in word positions, each with the first document that has it; they
    may overlap). A null text has no words. A row without id is returned whole and
    is nobody's source; rows that share an id never count as each other's source.
    """
    space = Workspace(spark, "passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = texts.where("doc_id is not null")
    anchors = named.mapInArrow(_anchor_rows(length), "key long, doc_id long")
    shared = space.keep(_sources(anchors).select("key"))
    listed = space.keep(anchors.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias("anchors")))
    sequences = space.keep(
        named.join(listed, "doc_id").mapInArrow(_sequence_rows(length), "key long, doc_id long")
    )
    index = space.keep(_sources(sequences))
    copied = sequences.join(index, "key").where("doc_id > source")
    found = space.keep(copied.groupBy("doc_id").agg(F.collect_set(F.struct("key", "source")).alias("found")))
    space.drop(shared, listed, sequences, index)
    none = F.array().cast("array<struct<key:long,source:long>>")
    return (
        texts.join(found, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("found", none).alias("found"))
        .mapInArrow(_parse(length), RESULT)
    )


def _sources(rows: DataFrame) -> DataFrame:
    """Keys that several documents have, each with the first of these."""
    return (
        rows.groupBy("key")
        .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
        .where("source < last")
        .select("key", "source")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of ``folder`` without passages of earlier ones: counts and a digest."""
    result = remove_repeated_passages(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return result.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.size("factors").alias("n_factors"),
    )
