"""Ranked lexical search: the best documents for each of a set of texts.

Words count more the rarer they are, and repeated ones less each time, in relation
to the length of the document. All figures are whole numbers, so every machine
gives the same scores.

The documents are read once, for how often each holds the words that are asked for.
Tasks then index them by the thousand. The documents that have a word are grouped by
how alike they are, and each group gets a summary: the highest value of any of its
members for every word. With the summary in place of a document, a text's score is
at least that of each member, so a group is passed over only if not even this could
reach the best ones found so far. A document that was scored or passed over for a
text need not be looked at again for its other words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import spans
from ledgerlake.llm.contamination import SEPARATORS
from ledgerlake.llm.workspace import Workspace

#: Texts that are searched for at the same time; the driver and each task hold their words.
BLOCK_TEXTS = 512
#: Documents that a task indexes at the same time.
SHARD = 4096
#: Documents of a group, on average.
GROUP = 32
#: Dimensions in which documents are compared when they are grouped.
DIMENSIONS = 16

PROFILES = "doc_id long, n long, words array<int>, uses array<int>"
NO_ID = np.iinfo(np.int64).max


class Searches(NamedTuple):
    """Texts to search for: of each the distinct words, as places in ``words``, and how often it has them."""

    words: np.ndarray
    places: list[np.ndarray]
    uses: list[np.ndarray]


def _hashes(part: spans.Slice) -> tuple[spans.Words, np.ndarray]:
    lowered = spans.LOWER[part.data]
    found = spans.words(part._replace(data=lowered), SEPARATORS)
    return found, spans.hash_ranges(lowered, found.starts, found.ends)


def _searches(texts: list) -> Searches:
    own = []
    for part in spans.slices(pa.array(texts, pa.string())):
        found, hashes = _hashes(part)
        own += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(found.bounds, found.bounds[1:])]
    words = np.unique(np.concatenate([np.zeros(0, np.uint64), *[w for w, _ in own]]))
    return Searches(words, [np.searchsorted(words, w) for w, _ in own], [n for _, n in own])


def _profiles(words: np.ndarray):
    """The length of each document and how often it has each of ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                found, hashes = _hashes(part)
                n = np.diff(found.bounds)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                row = np.repeat(np.arange(len(n)), n)
                known = words[at] == hashes
                pairs, uses = np.unique(row[known] * len(words) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(n) + 1) * len(words)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(n)),
                        pa.array(n.astype(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array((pairs % len(words)).astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(uses.astype(np.int32))),
                    ],
                    ["doc_id", "n", "words", "uses"],
                )

    return run


class Best:
    """The highest scores of each text so far, equal ones by id."""

    def __init__(self, n_texts: int, top: int):
        self.top = top
        self.scores = [np.zeros(0)] * n_texts
        self.ids = [np.zeros(0, np.int64)] * n_texts
        self.least = np.ones(n_texts)

    def add(self, text: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[text]
        if good.any():
            scores, ids = np.r_[self.scores[text], scores[good]], np.r_[self.ids[text], ids[good]]
            order = np.lexsort((ids, -scores))[: self.top]
            self.scores[text], self.ids[text] = scores[order], ids[order]
            if len(order) == self.top:
                self.least[text] = scores[order[-1]]


class Shard:
    """Some documents, indexed by word. Values and scores are whole numbers below 2^53."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, words: np.ndarray, values: np.ndarray, weights: np.ndarray):
        self.ids, self.starts, self.sizes, self.words, self.values = ids, ends[:-1], np.diff(ends), words, values
        document = np.repeat(np.arange(len(ids)), self.sizes)
        order = np.argsort(words, kind="stable")
        self.members = np.split(document[order], np.searchsorted(words[order], np.arange(1, len(weights))))
        self.table = np.zeros((len(weights), len(ids)), np.float32)
        self.table[words, document] = values
        directions = np.random.default_rng(7).normal(size=(len(weights), DIMENSIONS)) * weights[:, None]
        sketches = self.table.T @ directions.astype(np.float32)
        self.sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)

    def groups(self, members: np.ndarray) -> np.ndarray:
        """A group for each of the documents: that of the nearest of some of them."""
        return np.argmax(self.sketches[members] @ self.sketches[members[::GROUP]].T, axis=1)

    def summaries(self, members: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """For each group the highest value of its members for every word."""
        sizes = self.sizes[members]
        at = np.repeat(self.starts[members] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        highest = np.zeros((-(-len(members) // GROUP), len(self.table)), np.float32)
        np.maximum.at(highest.reshape(-1), np.repeat(groups, sizes) * len(self.table) + self.words[at], self.values[at])
        return highest

    def search(self, searches: Searches, weights: np.ndarray, best: Best) -> None:
        """Add the documents that belong to the best of any text."""
        asking: list[list[int]] = [[] for _ in weights]
        for text, places in enumerate(searches.places):
            for word in places:
                asking[word].append(text)
        factors = [weights[p] * n for p, n in zip(searches.places, searches.uses)]
        settled = np.zeros((len(factors), len(self.ids)), bool)
        lengths = np.array([len(m) for m in self.members])
        # Short lists are scored as they are and set a standard; of the others, the longest settle most.
        short = lengths <= 2 * GROUP
        for word in np.lexsort((np.where(short, -weights, -lengths), ~short)):
            texts = asking[word]
            members = self.members[word]
            if len(members) and not short[word]:
                members = members[~settled[np.ix_(texts, members)].all(axis=0)]
            if not len(members):
                continue
            groups = highest = None
            if len(members) > 2 * GROUP:
                groups = self.groups(members)
                highest = self.summaries(members, groups)
            for text in texts:
                places, factor = searches.places[text], factors[text]
                left = ~settled[text, members]
                if groups is not None:
                    left &= (highest[:, places] @ factor >= best.least[text])[groups]
                settled[text, members] = True
                chosen = members[left]
                if len(chosen):
                    best.add(text, factor @ self.table[np.ix_(places, chosen)], self.ids[chosen])


def _search(searches: Searches, weights: np.ndarray, documents: int, words: int, top: int):
    """The best documents of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(searches.places), top)
        for whole in batches:
            for first in range(0, len(whole), SHARD):
                batch = whole.slice(first, SHARD)
                n = batch.column("n").to_numpy()
                length = 75 + 25 * n * documents // words
                lists = batch.column("words")
                ends = lists.offsets.to_numpy().astype(np.int64)
                uses = batch.column("uses").flatten().to_numpy().astype(np.int64)
                values = 1_000_000_000 * uses // (1000 * uses + 12 * np.repeat(length, np.diff(ends)))
                ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
                Shard(ids, ends - ends[0], lists.flatten().to_numpy(), values, weights).search(searches, weights, best)
        sizes = [len(s) for s in best.scores]
        ids = np.concatenate(best.ids)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)),
                pa.array(ids, mask=ids == NO_ID),
                pa.array(np.concatenate(best.scores).astype(np.int64)),
            ],
            ["search", "doc_id", "score"],
        )

    return run


def _ranked(space: Workspace, texts: DataFrame, block: DataFrame, top: int) -> DataFrame:
    """The best documents for one block of texts."""
    rows = block.collect()
    searches = _searches([r["text"] for r in rows])
    found = "search int, doc_id long, score long"
    nothing = space.spark.createDataFrame([], found)
    totals = None
    if len(searches.words):
        profiles = space.keep(texts.mapInArrow(_profiles(searches.words), PROFILES).where("n > 0"))
        totals = profiles.agg(F.count("*").alias("documents"), F.sum("n").alias("words")).first()
    if totals and totals["documents"]:
        having = np.zeros(len(searches.words))
        for row in profiles.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            having[row["word"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * h + 1))) for h in having], dtype=float)
        best = profiles.mapInArrow(_search(searches, weights, totals["documents"], totals["words"], top), found)
    else:
        best = nothing
    order = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = space.spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"search int, item_id {block.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest scores for the text of each item.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored. Words are runs of ASCII digits, ASCII
    letters (A-Z lower-cased) and any other characters outside ASCII.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` for documents with
    a score above 0; equal scores rank by ``doc_id``, null last. Null and empty texts
    have no words and find nothing. Every row is searched for, and found, by itself,
    so repeated ids and rows have their own results.
    """
    space = Workspace(spark, "search")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = space.keep(items.select("item_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row")))
    n_blocks = -(-asked.count() // BLOCK_TEXTS)
    blocks = [asked.where(F.pmod(F.xxhash64("row"), F.lit(n_blocks)) == i) for i in range(n_blocks)]
    filled = [b for b in blocks if not b.isEmpty()] or [asked]
    return reduce(DataFrame.union, [_ranked(space, texts, b, top) for b in filled])


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents of ``folder`` for each of its benchmark items."""
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    return rank_documents(spark, read("documents"), read("benchmark"))
