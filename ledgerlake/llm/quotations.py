"""Conversations from loose messages, linked by what they quote.

A line that begins with ``>`` is quoted; the number of these signs is its level.
Lines of one level in a row form a passage. The passages of level 0 are what the
author wrote, and a message answers the one whose own words its outermost quote
repeats; where nothing known wrote these, the next deeper quote counts.

Passages are compared as a whole, by line and by sentence, so a quote may be a part
of the original or be interrupted by answers. Of a passage in parts, at least half
must be known, so that a greeting alone links nothing. Each part is hashed without
regard to case and white space and stands once, under the first message that wrote
it; so a phrase that everybody quotes makes no more links than there are quotes.

All of it is built-in functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.workspace import Workspace

_MARKS = r"^[ \t]*((?:>[ \t]?)+)"
SENTENCE_END = r"(?<=[.!?]) |(?<=[。！？])"


def passages(text: Column) -> Column:
    """Passages of a text in order, as structs of ``level`` and ``text``; quote signs are taken off."""
    marks = lambda line: F.regexp_extract(line, _MARKS, 1)
    level = lambda line: F.length(F.regexp_replace(marks(line), "[^>]", ""))
    lines = F.transform(F.split(text, "\r?\n"), lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, _MARKS, "").alias("text")))
    # A line joins the last passage if it has the same level.
    start = F.array().cast("array<struct<level:int,text:string>>")

    def add(done: Column, line: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(line["level"].alias("level"), F.concat(last["text"], F.lit("\n"), line["text"]).alias("text"))
        grown = F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        return F.when(last["level"] == line["level"], grown).otherwise(F.concat(done, F.array(line)))

    return F.filter(F.aggregate(lines, start, add), lambda p: F.trim(F.regexp_replace(p["text"], r"\s+", " ")) != "")


def readings(text: Column) -> Column:
    """A passage as lists of parts: itself, its lines and its sentences, without regard to case and white space."""
    plain = lambda x: F.trim(F.lower(F.regexp_replace(x, r"\s+", " ")))
    filled = lambda parts: F.filter(parts, lambda x: x != "")
    return F.array_distinct(F.array(F.array(plain(text)), filled(F.transform(F.split(text, "\n"), plain)), filled(F.split(plain(text), SENTENCE_END))))


def quoted_parents(messages: DataFrame, originals: DataFrame, level: Column) -> DataFrame:
    """The message that each of ``messages`` answers by its quotes of the given levels, the outermost that is known."""
    quotes = messages.select("message_id", F.posexplode("parts").alias("place", "p")).where(level)
    quotes = quotes.select("message_id", "place", F.col("p.level").alias("level"), F.posexplode(readings(F.col("p.text"))).alias("reading", "parts"))
    size = F.length(F.array_join("parts", "")).alias("size")
    parts = quotes.select("message_id", "place", "level", "reading", size, F.explode("parts").alias("part"))
    parts = parts.select("message_id", "place", "level", "reading", "size", F.xxhash64("part").alias("key"), F.length("part").alias("length"))
    known = parts.join(originals, "key").where("parent_id < message_id").groupBy("message_id", "place", "level", "reading", "size")
    known = known.agg(F.max("parent_id").alias("parent_id"), F.sum("length").alias("known")).where("2 * known >= size")
    best = F.max(F.struct(-F.col("level"), "parent_id"))["parent_id"]
    return known.groupBy("message_id").agg(best.alias("parent_id"))


def link_quotations(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Order messages into conversations by their quotes, and take the quotes out.

    ``messages`` needs ``message_id`` (long, rising with time) and ``text``; other
    columns are ignored. Only earlier messages can be answered. If several wrote the
    quoted words, the first counts; if a quote has words of several, the last of these.

    Returns a row for each row of ``messages``: ``conversation_id`` (its first
    message), ``depth`` (answers between the two), ``message_id``, ``parent_id`` (null
    if it answers nothing known) and ``text`` without quotes. A null text is empty. A
    row without id quotes nobody and stands alone; rows that share an id share a place.
    """
    space = Workspace(spark, "quotations")
    read = space.keep(
        messages.select(F.col("message_id").cast("long").alias("message_id"), passages(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("parts"))
    )
    own = F.filter("parts", lambda p: p["level"] == 0)
    texts = read.select("message_id", F.array_join(F.transform(own, lambda p: p["text"]), "\n").alias("text"))
    named = read.where("message_id is not null")
    written = named.select("message_id", F.explode(own).alias("p")).select("message_id", F.explode(F.array_distinct(F.flatten(readings(F.col("p.text"))))).alias("part"))
    originals = space.keep(written.groupBy(F.xxhash64("part").alias("key")).agg(F.min("message_id").alias("parent_id")))
    links = space.keep(quoted_parents(named, originals, F.col("p.level") == 1))
    # Deeper quotes are only looked up where the outermost ones lead nowhere.
    rest = named.where(F.exists("parts", lambda p: p["level"] > 1)).join(links, "message_id", "left_anti")
    links = space.keep(links.union(quoted_parents(rest, originals, F.col("p.level") > 1)))

    # Each round doubles how far a message looks up its line of parents; those that see its start are done.
    answers = links.select(F.col("message_id").alias("above"), F.lit(True).alias("answers"))
    reached = links.select("message_id", F.col("parent_id").alias("above"), F.lit(1).cast("long").alias("depth"))
    reached = reached.join(answers, "above", "left").select("message_id", "above", "depth", F.col("answers").isNull().alias("done"))
    reached = space.keep(reached)
    places = reached.where("done")
    while not (climbing := reached.where("not done")).isEmpty():
        higher = places.union(climbing).toDF("above", "next", "more", "done")
        reached = climbing.drop("done").join(higher, "above")
        reached = space.keep(reached.select("message_id", F.col("next").alias("above"), (F.col("depth") + F.col("more")).alias("depth"), "done"))
        places = places.union(reached.where("done"))
    places = places.drop("done")
    found = space.keep(links.join(places, "message_id"))
    return texts.join(found, "message_id", "left").select(
        F.coalesce("above", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "text"
    )
