"""Exact encoding and decoding with the merge-type vocabularies of the sentencepiece library.

Such a vocabulary says what merging gives: the characters of a text are joined
pair by pair, the best-scored pair first and the leftmost of equals. The result
can be told without merging the whole text: it is the only way to cut the text
into pieces of which every two neighbours, merged again from their characters,
stay these two. So the pieces are looked for from left to right, always the
longest one first; where none fits its left neighbour, the position is marked as
failed and the search goes back by one piece. A position fails once at most, so
the time grows with the length of the text, however long it is.

No piece of a usual vocabulary goes on from letters to other characters or to the
next blank. Words are then encoded by themselves, and each distinct one once.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from typing import Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import spans

#: Stands for a blank in the vocabulary.
BLANK = "▁"
#: Blanks with the letters, or the other characters, that follow them.
WORDS = re.compile(f"{BLANK}*(?:[^\\W\\d_¹²³]+|(?:[^{BLANK}\\w]|[\\d_¹²³])+)|{BLANK}+")
#: Distinct words and pairs of pieces that a task remembers; it then starts anew.
REMEMBERED = 1 << 19
#: Longer words are encoded each time.
REMEMBERED_LENGTH = 64
#: A text on which a vocabulary of another kind, or with its own normalisation, gives other ids.
PROBE = f"  The  Ａﬁx é of 12,500 {BLANK}words\n\t\U0001f600 aaaaa ... "

codecs.register_error("each byte", lambda error: ("�", error.start + 1))


class Vocabulary:
    """The pieces of a vocabulary file, and what tells which of them may stand side by side."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        self.scores = {names[i]: model.get_score(i) for i in ids if not special[i]}
        self.codes = {names[i]: i.to_bytes(4, "little") for i in ids if not special[i]}
        self.bytes = {int(names[i][1:-1], 16): i.to_bytes(4, "little") for i in ids if model.is_byte(i)}
        self.texts = [
            bytes([int(name[1:-1], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i)
            else " ⁇ ".encode() if model.is_unknown(i)
            else name.replace(BLANK, " ").encode()
            for i, name in enumerate(names)
        ]
        self.blank_first = {i for i in ids if not special[i] and names[i].startswith(BLANK)}
        self.by_words = all(WORDS.fullmatch(name) for name in self.scores)
        # Some pieces can't come out of merging; the others are searched for.
        reached = {name for name in self.scores if self.merged(name) == [name]}
        self.matches = ahocorasick.Automaton()
        for name in reached:
            self.matches.add_word(name, name)
        self.matches.make_automaton()
        self.shorter = {
            name: next((name[:n] for n in range(len(name) - 1, 0, -1) if name[:n] in reached), None) for name in reached
        }
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = _Words(self)
        if len(self.bytes) < 256 or self.encode(PROBE).tolist() != model.encode(PROBE):
            raise ValueError(f"{path} is no merge-type vocabulary with bytes for unknown characters and plain normalisation")

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text."""
        score, never = self.scores.get, -np.inf
        parts = list(text)
        scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > never:
            at = scores.index(best)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], never)
        return parts

    def fit(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces stay as they are when their text is merged again."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[pair] = self.merged(pair[0] + pair[1]) == list(pair)
        return known

    def cut(self, text: str) -> list[str]:
        """The pieces of a text, and its unknown characters one by one."""
        longest: list[Optional[str]] = list(text)
        for end, piece in self.matches.iter(text):
            longest[end + 1 - len(piece)] = piece
        failed = bytearray(len(text) + 1)
        found: list[str] = []
        left, at, piece = "", 0, longest[0]
        longest.append(None)
        known, shorter = self.pairs.get, self.shorter.get
        while at < len(text):
            while piece:
                end = at + len(piece)
                if not failed[end] and (not left or (fits := known(pair := (left, piece))) or (fits is None and self.fit(pair))):
                    break
                piece = shorter(piece)
            if piece:
                found.append(piece)
                left, at, piece = piece, end, longest[end]
            else:
                failed[at] = 1
                piece = found.pop()
                left, at = found[-1] if found else "", at - len(piece)
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if not text:
            return np.zeros(0, dtype="<i4")
        marked = BLANK + text.replace(" ", BLANK)
        words = WORDS.findall(marked) if self.by_words else [marked]
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<i4")

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the blank that encoding puts before it; bytes that are no character become U+FFFD."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "each byte")
        return text[1:] if next((i for i in ids if self.texts[i]), None) in self.blank_first else text


class _Words(dict):
    """The ids of words, as bytes."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        v = self.vocabulary
        code = b"".join([v.codes.get(p) or b"".join(v.bytes[b] for b in p.encode()) for p in v.cut(word)])
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = code
        return code


_loaded: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once by each Python process."""
    if path not in _loaded:
        _loaded[path] = Vocabulary(path)
    return _loaded[path]


def _default(model: Optional[str]) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model: Optional[str] = None, decoded: bool = False) -> DataFrame:
    """Encode every whole text.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``model`` is a file of the sentencepiece library, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Returns a row for each row of ``documents``, repeated ones and those without an
    id included: ``doc_id`` and ``ids``, as the library gives them without begin
    or end ids. A null or empty text has none. With ``decoded`` there is also
    ``text``, which the ids are decoded to in the same task.
    """
    path = _default(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                data, bounds = part.data.tobytes(), part.bounds.tolist()
                found = [known.encode(data[a:b].decode()) for a, b in zip(bounds, bounds[1:])]
                ends = np.cumsum([0] + [len(ids) for ids in found], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                columns = [batch.column("doc_id").slice(part.first, len(found)), ids]
                if decoded:
                    columns.append(pa.array([known.decode(ids.tolist()) for ids in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"][: len(columns)])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, model: Optional[str] = None) -> DataFrame:
    """Add ``text``, the text of each row's ``ids``; null ``ids`` have the empty text.

    ``encoded`` needs ``doc_id`` and ``ids``; other columns are left out.
    """
    path = _default(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            column = batch.column("ids")
            texts = pa.array([known.decode(ids.as_py() or []) for ids in column], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, texts], ["doc_id", "ids", "text"])

    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of every document of ``folder``, and of the text that they decode to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_documents(documents, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
