"""Personal data in texts: fixed patterns, and a tagger that finds what they miss.

Email and IP addresses, card and phone numbers all hold a digit or an ``@``, so
only text around such characters is looked at closely. A sequence tagger learns
from labelled spans what these kinds look like in context. It decodes windows of
64 characters that overlap by half. Of each window, the middle half counts, so
every character has one verdict with context on both sides; verdicts are joined
over the whole text before spans are read off.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import spans
from ledgerlake.llm.tagger import Tagger, decode, train

KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like. Runs are taken whole, and an IP address starts where its digits do, so that long
#: runs aren't searched again from each of their characters. Email addresses are found from their ``@``.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
MAILBOX = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

#: Documents with a digit or ``@`` that labelled spans for training are taken from, and windows used of them.
TRAINING_DOCUMENTS = 1_000
TRAINING_CHARS = 20_000
TRAINING_WINDOWS = 6_000
STRIDE, WINDOW = 32, 64

FOUND = "array<struct<kind:string,start:int,end:int,fixed:boolean>>"
RESULT = f"doc_id long, found {FOUND}, redacted string"

_SIGNS = "@.-+() _%:/=\"'\n"
_CLASSES = np.full(128, 5, dtype=np.int64)
_CLASSES[48:58], _CLASSES[65:91], _CLASSES[97:123] = 1, 2, 3
for _i, _sign in enumerate(_SIGNS):
    _CLASSES[ord(_sign)] = 6 + _i
N_CLASSES = 6 + len(_SIGNS)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * v, 10)) for v in values[1::2]) % 10


def _holds(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in text.split(".")))
    digits = re.sub("[^0-9]", "", text)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each email address: what may stand before an ``@``, as far back as the last address or ``@``."""
    at = 0
    while (sign := text.find("@", at)) >= 0:
        start = at + len(text[at:sign].rstrip(MAILBOX))
        domain = DOMAIN.match(text, sign)
        at = sign + 1
        if domain and start < sign:
            yield start, domain.end()
            at = domain.end()


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans that the patterns find: start, place of the kind in ``KINDS``, and end."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern in PATTERNS.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if _holds(kind, m.group())]
    return sorted(found)


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(points < 128, _CLASSES[np.minimum(points, 127)], 4)


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the middles of all windows near a digit or ``@``, and the character classes of the windows."""
    classes = _classes(text)
    near = np.unique(np.flatnonzero((classes == 1) | (classes == 6)) // STRIDE)
    near = np.unique(np.concatenate([near - 1, near, near + 1]))
    near = near[(near >= 0) & (near * STRIDE < len(classes))] * STRIDE
    padded = np.concatenate([np.zeros(STRIDE // 2, int), classes, np.zeros(WINDOW, int)])
    return near, padded[near[:, None] + np.arange(WINDOW)]


def learn(texts: list[str], labelled: list[list[tuple[int, int, int]]]) -> Tagger:
    """A tagger from texts and the labelled spans of each."""
    x, tags = [], []
    for text, own in zip(texts, labelled):
        marks = np.zeros(len(text) + 2 * WINDOW, dtype=np.int64)
        for start, kind, end in own:
            marks[STRIDE // 2 + start: STRIDE // 2 + end] = kind + 1
        starts, windows = _windows(text)
        x.append(windows)
        tags.append(marks[starts[:, None] + np.arange(WINDOW)])
    if not x:
        return train(np.zeros((0, WINDOW), int), np.zeros((0, WINDOW), int), N_CLASSES, len(KINDS) + 1)
    return train(np.concatenate(x)[:TRAINING_WINDOWS], np.concatenate(tags)[:TRAINING_WINDOWS], N_CLASSES, len(KINDS) + 1)


def _learned_spans(text: str, starts: np.ndarray, tags: np.ndarray, fixed: list) -> list[tuple[int, int, int]]:
    """Spans of the tagger that hold enough of an address or number and touch no fixed span."""
    verdict = np.zeros(len(text) + STRIDE, dtype=np.int8)
    verdict[starts[:, None] + np.arange(STRIDE)] = tags
    verdict = verdict[: len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], verdict, [0]])))
    found = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        kind = int(verdict[start]) - 1
        if kind < 0:
            continue
        own = text[start:end]
        start, end = start + len(own) - len(own.lstrip()), end - len(own) + len(own.rstrip())
        own = text[start:end]
        enough = "@" in own if kind == 0 else sum(c in "0123456789" for c in own) >= 7
        if enough and all(end <= a or b <= start for a, _, b in fixed):
            found.append((start, kind, end))
    return found


def _detect(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(256, dtype=bool)
        marks[[*range(48, 58), 64]] = True
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                n_rows = len(part.bounds) - 1
                marked = np.diff(np.r_[0, np.cumsum(marks[part.data])][part.bounds]) > 0
                texts = batch.column("text").slice(part.first, n_rows).to_pylist()
                rows = np.flatnonzero(marked)
                windows = [_windows(texts[i]) for i in rows]
                joined = [w for _, w in windows]
                tags = [decode(model.value, x) for x in _blocks(joined)]
                tags = np.concatenate(tags)[:, STRIDE // 2: STRIDE // 2 + STRIDE] if tags else None
                found: list[list] = [[] for _ in range(n_rows)]
                at = 0
                for i, (starts, _) in zip(rows, windows):
                    fixed = fixed_spans(texts[i])
                    more = _learned_spans(texts[i], starts, tags[at: at + len(starts)], fixed)
                    at += len(starts)
                    found[i] = sorted([(*s, True) for s in fixed] + [(*s, False) for s in more])
                    texts[i] = _redacted(texts[i], found[i])
                named = [[{"kind": KINDS[k], "start": a, "end": b, "fixed": f} for a, k, b, f in own] for own in found]
                kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, n_rows), pa.array(named, pa.list_(kind)), pa.array(texts, pa.string())],
                    ["doc_id", "found", "redacted"],
                )

    return run


def _blocks(windows: list[np.ndarray], size: int = 4096) -> Iterator[np.ndarray]:
    if windows:
        every = np.concatenate(windows)
        for i in range(0, len(every), size):
            yield every[i: i + size]


def _redacted(text: str, found: list) -> str:
    """The text with each span replaced by its kind; of overlapping spans, the first names the gap."""
    out, at = [], 0
    for start, kind, end, _ in found:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Find email and IP addresses, card and phone numbers in every document.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    The tagger is trained on spans that the patterns label in up to
    ``TRAINING_DOCUMENTS`` documents, the first by a hash of id and text.

    Returns a row for each row of ``documents``: ``doc_id``, ``found`` (spans in
    characters, the end exclusive; ``fixed`` if a pattern found them) and
    ``redacted``, the text with each span replaced by its kind in brackets. A null
    text has no spans and stays null.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = texts.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("doc_id", "text").alias("turn"), F.substring("text", 1, TRAINING_CHARS).alias("text"))
    # Each task sends its first rows to the driver, so these hold no text; the texts of the few chosen ones follow.
    last = chosen.select("turn").orderBy("turn").limit(TRAINING_DOCUMENTS).agg(F.max("turn")).first()[0]
    drawn = chosen.where(F.col("turn") <= F.lit(last).cast("long")).dropDuplicates(["turn"])
    sample = [r.text for r in sorted(drawn.collect(), key=lambda r: r.turn)]
    model = spark.sparkContext.broadcast(learn(sample, [fixed_spans(t) for t in sample]))
    return texts.mapInArrow(_detect(model), RESULT)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document of ``folder``."""
    result = find_personal_data(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    fixed = F.filter("found", lambda s: s["fixed"])
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return result.select("doc_id", *map(count, KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
