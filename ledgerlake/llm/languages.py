"""Language identification by cross-parsing.

For each language, labelled text is turned into a suffix automaton. A document is
parsed against each of them: every phrase is the longest stretch that occurs in
the language's text, and the next phrase begins where it ends. The better the
language fits, the longer the phrases, so the language that needs the fewest
phrases wins, each count weighed by the logarithm of its reference length.

Documents are parsed in pieces that advance together, one symbol a step, so the
automata are walked with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import spans

#: Labelled documents per language that are read for learning, and characters taken of each.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARS = 2_000
#: Symbols of reference text per language.
REFERENCE_SYMBOLS = 24_000
#: Symbols that are parsed in one go; a phrase ends where such a piece does.
PIECE = 512

PREDICTED = "doc_id long, held_out boolean, lang_pred string, score double"


class Model(NamedTuple):
    """Languages, the symbol of each code point, and the automata's steps as ``state * symbols + symbol``.

    A step below 0 ends a phrase; its complement is the state after the symbol that starts the next one.
    """

    languages: list
    symbol_of: np.ndarray
    steps: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    symbols: int


def _automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``; -1 where there is none."""
    following: list[dict] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(following)
        following.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = links[at]
        if at >= 0:
            target = following[at][symbol]
            if lengths[target] == lengths[at] + 1:
                links[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = links[at]
                links[target] = links[new] = copy
        last = new
    table = np.full((len(following), symbols), -1, dtype=np.int32)
    for state, out in enumerate(following):
        table[state, list(out)] = list(out.values())
    return table


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _without_repeated_blanks(symbols: np.ndarray) -> np.ndarray:
    """Where to keep ``symbols``: not at a blank (0) after another."""
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    return keep


def learn(samples: dict[str, list[str]]) -> Optional[Model]:
    """A model of each language's sample texts; letters that no sample has count as one symbol."""
    texts = {k: " ".join(v).lower() for k, v in sorted(samples.items())}
    texts = {k: v for k, v in texts.items() if any(c.isalpha() for c in v)}
    if not texts:
        return None
    known = sorted({c for text in texts.values() for c in text if c.isalpha()})
    number = {c: i + 1 for i, c in enumerate(known)}
    strange, symbols = len(known) + 1, len(known) + 2
    symbol_of = np.zeros(0x110000, dtype=np.int16)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            symbol_of[point] = number.get(char.lower()[:1], strange)
    tables, weights, base = [], [], 0
    roots = []
    for text in texts.values():
        reference = symbol_of[_code_points(text)]
        reference = reference[_without_repeated_blanks(reference)][:REFERENCE_SYMBOLS]
        table = _automaton(reference, symbols)
        table = np.where(table >= 0, table + base, -1)
        restart = np.where(table[0] >= 0, table[0], base)
        tables.append(np.where(table >= 0, table, ~restart).astype(np.int32))
        roots.append(base)
        weights.append(np.log(len(reference) + 1))
        base += len(table)
    return Model(list(texts), symbol_of, np.concatenate(tables).ravel(), np.array(roots), np.array(weights), symbols)


def _phrases(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Phrases of each row (second axis) in each language (first axis)."""
    sizes = np.diff(bounds)
    n_pieces = -(-sizes // PIECE)
    rows = np.repeat(np.arange(len(sizes)), n_pieces)
    starts = bounds[:-1][rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * PIECE
    lengths = np.minimum(bounds[1:][rows] - starts, PIECE)
    order = np.argsort(-lengths, kind="stable")
    rows, starts, lengths = rows[order], starts[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(PIECE), side="left")
    state = np.repeat(model.roots[:, None], len(rows), axis=1)
    ended = np.ones((len(model.roots), len(rows)), dtype=np.int32)
    for step in range(PIECE):
        n = running[step]
        if not n:
            break
        after = model.steps[state[:, :n] * model.symbols + symbols[starts[:n] + step]]
        over = after < 0
        ended[:, :n] += over
        state[:, :n] = after ^ -over.astype(np.int32)
    return np.stack([np.bincount(rows, weights=counts, minlength=len(sizes)) for counts in ended])


def _predict(model) -> "callable":
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned: Optional[Model] = model.value
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                n_rows = len(part.bounds) - 1
                names, scores = np.full(n_rows, "und", dtype=object), np.zeros(n_rows)
                if learned:
                    symbols = learned.symbol_of[_code_points(part.data.tobytes().decode("utf-8", "replace"))]
                    before = np.r_[0, np.cumsum((part.data & 0xC0) != 0x80)][part.bounds]
                    keep = _without_repeated_blanks(symbols)
                    bounds = np.r_[0, np.cumsum(keep)][before]
                    letters = np.diff(np.r_[0, np.cumsum(symbols > 0)][before])
                    cost = _phrases(learned, symbols[keep].astype(np.int64), bounds) * learned.weights[:, None]
                    best = np.argmin(cost, axis=0)
                    ranked = np.sort(cost, axis=0)
                    margin = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(ranked) > 1 else np.ones(n_rows)
                    some = letters > 0
                    names[some] = np.array(learned.languages, dtype=object)[best[some]]
                    scores[some] = np.clip(margin, 0, 1)[some]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, n_rows),
                        batch.column("held_out").slice(part.first, n_rows),
                        pa.array(names, pa.string()),
                        pa.array(scores),
                    ],
                    ["doc_id", "held_out", "lang_pred", "score"],
                )

    return run


def identify_languages(spark: SparkSession, documents: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of each document from its text alone.

    ``documents`` needs ``doc_id`` (long), ``text`` and ``lang``; other columns are
    ignored. The model learns from rows with a ``lang`` for which ``held_out`` is
    not true: of each language, the ``SAMPLE_DOCUMENTS`` first ones by a hash of
    their id, at most ``SAMPLE_CHARS`` characters each.

    Returns a row for each row of ``documents``: ``doc_id``, ``held_out``,
    ``lang_pred`` (``und`` for a text that is null or has no letter, or if there was
    nothing to learn from) and ``score``, by how much the best language beats the
    next one, from 0 to 1.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("lang"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    labelled = rows.where("not held_out and lang is not null and text is not null")
    labelled = labelled.select("lang", F.xxhash64("doc_id").alias("turn"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn", "text"))
    samples: dict[str, list[str]] = {}
    for row in labelled.withColumn("place", place).where(F.col("place") <= SAMPLE_DOCUMENTS).orderBy("lang", "place").collect():
        samples.setdefault(row.lang, []).append(row.text)
    model = spark.sparkContext.broadcast(learn(samples))
    return rows.select("doc_id", "text", "held_out").mapInArrow(_predict(model), PREDICTED)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``; a quarter of them is kept out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(spark, spark.read.parquet(f"{folder}/documents.parquet"), held_out)
