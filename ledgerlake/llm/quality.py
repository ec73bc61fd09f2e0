"""Quality filter: base rules, and a likelihood ratio of n-grams.

Two multinomials over terms and pairs of neighbouring words describe trusted
documents and the corpus as a whole; a document counts once for each different
n-gram. A document's score is the mean logarithm of their ratio over its n-grams,
so it doesn't depend on its length: text as in trusted documents scores around 0,
other text below. As a few abusive words hardly move the mean of a long text, the
share of terms is judged too that the corpus uses and trusted documents all but avoid.

Every term has a count of its own. Pairs are far more numerous and are counted in
buckets, whose number grows with the square root of the corpus, as vocabularies do.
N-grams of very few texts say nothing about either side and count as neutral, so the
table of ratios is small next to the corpus and is usually sent to all tasks, which
then score texts where they read them. Everything is built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.workspace import Workspace

#: Counts added to each n-gram; keeps rarely used ones from deciding.
PRIOR = 3.0
#: Least score of a document that is kept.
LEAST_SCORE = -0.25
#: A term is avoided if its ratio is below this; the share of such terms that a kept document may reach.
AVOIDED = -1.5
AVOIDED_SHARE = 0.001
#: Texts that must have an n-gram before it counts. Below 3 * (e^1.5 - 1) no term can be avoided.
LEAST_TEXTS = 10
#: Buckets of pairs for each square root of the number of texts, rounded up to a power of two.
BUCKETS = 512
#: Trusted texts that are counted at most; of more, a part is chosen by a hash of their ids.
TRUSTED_TEXTS = 1 << 20
#: Ratios up to this number are sent to all tasks; beyond it, n-grams are shuffled to them.
SENT_RATIOS = 1 << 23
#: Step that logarithms are rounded to.
UNIT = 1e-6

WORD_GAP = r"[\x20\x09-\x0D]+"
#: Between terms: white space and common punctuation; other signs are text.
TERM_GAP = r"[\x20\x09-\x0D.,;:!?()'\"-]+"
_POSITION_BITS = 26


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def repeated_words(grams: Column) -> Column:
    """Words within windows of three that occur twice or more, from the hash of the window at each word.

    Most texts repeat none, which a count of distinct windows tells. For the others,
    windows are sorted by a short hash with their position, so that equal ones are
    neighbours, and neighbours are compared by their full hashes.
    """
    mask = (1 << _POSITION_BITS) - 1

    def marked(order: Column) -> Column:
        place = lambda x: x.bitwiseAND(F.lit(mask)).cast("int")
        alike = F.zip_with(
            order,
            F.slice(order, 2, F.size(order)),
            lambda x, y: F.when(F.shiftright(x.bitwiseXOR(y), _POSITION_BITS) == 0, F.array(place(x), place(y))),
        )
        same = F.filter(alike, lambda p: p.isNotNull() & (F.get(grams, p[0]) == F.get(grams, p[1])))
        at = F.sort_array(F.array_distinct(F.flatten(same)))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
        step = lambda s, p: F.struct((s["n"] + p + 3 - F.greatest(s["end"], p)).alias("n"), (p + 3).cast("long").alias("end"))
        return F.aggregate(at, start, step, lambda s: s["n"])

    order = F.sort_array(F.transform(grams, lambda h, i: F.shiftleft(h, _POSITION_BITS).bitwiseOR(i.cast("long"))))
    no_repeats = F.size(F.array_distinct(grams)) == F.size(grams)
    return F.when(no_repeats, F.lit(0).cast("long")).otherwise(let(order, marked))


def with_measures(documents: DataFrame) -> DataFrame:
    """Add the base measures of ``text`` and ``base_failed``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # The last two windows are short; no other window has their hashes.
    after = lambda n: F.slice("hashes", n + 1, F.size("hashes"))
    join = lambda a, b: F.xxhash64(a, b)
    measured = (
        documents.select("doc_id", "text", word_list(text).alias("words"))
        .select(
            "doc_id",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        )
        .withColumn("grams", F.zip_with(F.zip_with("hashes", after(1), join), after(2), join))
        .withColumn("n_repeat_words", repeated_words(F.col("grams")))
        .drop("hashes", "grams")
    )
    return measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def with_grams(documents: DataFrame, buckets: int, *columns: Column | str) -> DataFrame:
    """``columns`` and ``grams``: a hash of each term of ``text``, which is odd, and the bucket of each pair, which is even.

    ``grams`` is never empty. Use ``explode_outer`` on it: for ``explode``, Spark first
    filters out empty lists, and computes every list once more for that.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), TERM_GAP)
    terms = documents.select(*columns, F.transform(words, lambda t: F.xxhash64(t).bitwiseOR(F.lit(1))).alias("terms"))
    pair = lambda a, b: F.xxhash64(a, b).bitwiseAND(F.lit(2 * (buckets - 1)))
    pairs = F.zip_with(F.slice("terms", 1, F.size("terms") - 1), F.slice("terms", 2, F.size("terms")), pair)
    kept = [c for c in terms.columns if c != "terms"]
    return terms.select(*kept, F.concat("terms", pairs).alias("grams"))


def likelihood_ratios(space: Workspace, documents: DataFrame, trusted: DataFrame) -> tuple[DataFrame, int]:
    """How much likelier trusted text uses each n-gram, as a logarithm in ``UNIT``, and the number of buckets."""
    buckets = 1 << math.ceil(math.log2(BUCKETS * math.sqrt(documents.count() + 1)))
    chosen = space.keep(trusted.select("doc_id").distinct())
    parts = -(-chosen.count() // TRUSTED_TEXTS) or 1
    chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0).withColumn("trusted", F.lit(1))
    # At most about TRUSTED_TEXTS ids are sent to all tasks, so no text is moved to find the trusted ones.
    each = with_grams(documents.join(F.broadcast(chosen), "doc_id", "left"), buckets, "trusted")
    counts = each.select("trusted", F.explode_outer(F.array_distinct("grams")).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"), F.count("trusted").alias("target"))
    # The totals take all n-grams in, also those that are too rare for a ratio.
    counts = counts.groupBy(F.when(F.col("n") >= LEAST_TEXTS, F.col("gram")).alias("gram")).agg(F.sum("n").alias("n"), F.sum("target").alias("target"))
    counts = space.keep(counts)
    totals = counts.agg(F.sum("n").alias("n"), F.sum("target").alias("target")).first()
    share = (totals["target"] or 0) / (totals["n"] or 1)
    ratio = F.round(F.log((F.col("target") + PRIOR) / (F.col("n") * share + PRIOR)) / UNIT).cast("int")
    return counts.where("gram is not null").select("gram", ratio.alias("ratio")), buckets


def text_scores(documents: DataFrame, ratios: DataFrame, buckets: int) -> DataFrame:
    """For each text, by its hash, the mean ratio of its n-grams and the share of its terms that trusted documents avoid.

    Ratios are whole numbers of ``UNIT``, so sums don't depend on the order of rows.
    Copies of a text are summed together, which changes neither.
    """
    each = with_grams(documents, buckets, F.xxhash64("text").alias("text_hash")).select("text_hash", F.explode_outer("grams").alias("gram"))
    ratios = F.broadcast(ratios) if ratios.count() <= SENT_RATIOS else ratios
    term = F.col("gram").bitwiseAND(F.lit(1)) == 1
    return each.join(ratios, "gram", "left").groupBy("text_hash").agg(
        (F.coalesce(F.sum("ratio"), F.lit(0)) * UNIT / F.count("*")).alias("score"),
        (F.count(F.when(term & (F.col("ratio") < AVOIDED / UNIT), 1)) / F.count(F.when(term, 1))).alias("avoided"),
    )


def filter_documents(spark: SparkSession, documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Measure each document and decide whether to keep it.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``trusted`` has the ``doc_id``
    of documents known to be good; other columns are ignored. The corpus
    distribution covers all documents, the trusted one up to ``TRUSTED_TEXTS``.

    Returns a row for each row of ``documents``: ``doc_id``, the base measures,
    ``base_failed``, ``score``, ``avoided`` and ``kept``. A null text has no words and fails.
    Without trusted documents all scores are 0. Texts may have up to 2^26 words.
    """
    space = Workspace(spark, "quality")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ratios, buckets = likelihood_ratios(space, texts, trusted.where("doc_id is not null"))
    scores = space.keep(text_scores(texts, ratios, buckets))
    measured = with_measures(texts).withColumn("text_hash", F.xxhash64("text")).drop("text")
    scored = measured.join(scores, "text_hash", "left").drop("text_hash").fillna(0.0, ["score", "avoided"])
    good = (F.col("score") >= LEAST_SCORE) & (F.col("avoided") <= AVOIDED_SHARE)
    return scored.withColumn("kept", ~F.col("base_failed") & good)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Labelled documents of good quality that aren't toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of ``folder``, with its labelled good ones as the target."""
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    return filter_documents(spark, read("documents"), trusted_documents(read("labels")))
