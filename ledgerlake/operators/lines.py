"""From raw line extracts to validated documents and posting lines.

A document (voucher) is keyed by the raw text of (HYEAR, HDBK, HDOCNO), so
'9' and '009' are two documents. Its header comes from its *opener*: the
first ledger row of the key, by ``seq``, that passes every validation test.

Validation tests, in order, with the reason reported for the first failure:

* ``year``: HYEAR is a 32-bit number. Rows of excluded years then leave
  silently, before anything else is decided.
* ``amount``: HAMOUNT is a plain decimal below 10^13.
* ``match``: HMATCHNO is '' or a number.
* ``header``: HMONTH and HDOCNO are numbers and HDOCDATE is a real date.

A row only needs a valid header when it opens a document: ledger rows after
their key's opener, and party rows whose key has a ledger opener, need the
first three tests only.

Plan shape: openers are one grouped aggregate over the ledger rows (combined
map-side, so a document with millions of lines never lands in one task);
every line then meets its opener through one equi-join on the key. As the
openers come from an aggregate, adaptive execution doesn't split that join: all
lines of one document meet in one task. The lines carry their
document header from that join, so reports need no second join against the
document table.

A job that stores every decided row uses :func:`decide` instead: it needs all fields
of all rows, so it tests each row once and finds the opener as it passes over the
rows of a key in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import fiscal_period, match_status, split_amount
from ledgerlake.functions.text import is_amount, is_date, is_int32, is_year, parse_amount, parse_date, parse_int
from ledgerlake.operators.ids import sequential_ids

KEY = ["HYEAR", "HDBK", "HDOCNO"]
LEDGER, PARTY = 0, 1
# Document fields that stand on every posting line, so that reports by period or journal need no documents.
LINE_HEADER = ["period_id", "journal_id", "number", "dt"]
# Columns that callers may attach to tested rows and that follow them into lines.
CARRIED_COLUMNS = ("bucket",)

# Session setting: partitions over which line extracts are validated.
INPUT_PARTITIONS = "spark.ledgerlake.inputPartitions"


def tested_rows(raw: DataFrame, origin: Column, remark: str, party_ref: Column, excluded_years: tuple[int, ...]) -> DataFrame:
    """Tag each row with its parsed fields and test results; drop excluded years.

    ``origin`` says which extract a row comes from, 0 (ledger) or 1 (party).

    The four test flags are computed once in a first projection; the
    combined flags and the reason are derived from them in a second one, so
    each regular expression runs once per field.
    """
    exported = F.col("exported_at") if "exported_at" in raw.columns else F.lit(None).cast("timestamp")
    tallied, tally_number = match_status(F.col("HSTATUS"), F.col("HMATCHNO"))
    tested = raw.select(
        origin.alias("origin"),
        F.col("seq"),
        exported.alias("exported_at"),
        *KEY,
        parse_int(F.col("HYEAR")).alias("year"),
        parse_int(F.col("HMONTH")).alias("month"),
        parse_int(F.col("HDOCNO")).alias("number"),
        parse_date(F.col("HDOCDATE")).alias("dt"),
        F.col(remark).alias("remark"),
        F.col("HID").alias("line_ref"),
        party_ref.alias("party_ref"),
        parse_amount(F.col("HAMOUNT")).alias("amount"),
        tallied.alias("tallied"),
        tally_number.alias("tally_number"),
        is_year(F.col("HYEAR")).alias("ok_year"),
        is_amount(F.col("HAMOUNT")).alias("ok_amount"),
        ((F.col("HMATCHNO") == "") | is_int32(F.col("HMATCHNO"))).alias("ok_match"),
        (is_int32(F.col("HMONTH")) & is_int32(F.col("HDOCNO")) & is_date(F.col("HDOCDATE"))).alias("ok_header"),
        *[c for c in CARRIED_COLUMNS if c in raw.columns],
    )
    tested = exclude_years(tested, excluded_years)
    pass3 = F.col("ok_year") & F.col("ok_amount") & F.col("ok_match")
    reason = (
        F.when(~F.col("ok_year"), "year")
        .when(~F.col("ok_amount"), "amount")
        .when(~F.col("ok_match"), "match")
        .when(~F.col("ok_header"), "header")
    )
    return tested.select(
        *[c for c in tested.columns if not c.startswith("ok_")],
        pass3.alias("pass3"),
        (pass3 & F.col("ok_header")).alias("pass4"),
        reason.alias("reason"),
    )


def spread(raw: DataFrame) -> DataFrame:
    """Spread a scan over as many partitions as the session setting ``INPUT_PARTITIONS`` says.

    Validation parses every field with regular expressions. An extract of few row
    groups would run it in as few tasks; who imports such extracts can set the
    number of cores here. Without the setting, the scan is left as it is.
    """
    wanted = None if raw.isStreaming else raw.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return raw.repartition(int(wanted)) if wanted else raw


def exclude_years(rows: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """Drop rows whose year is a valid number listed in ``years``; invalid years stay."""
    if not years:
        return rows
    return rows.filter(~(F.col("ok_year") & F.col("year").isin(*years)))


def checked_rows(ledger: DataFrame, party_lines: DataFrame, excluded_years: tuple[int, ...]) -> DataFrame:
    """Both line extracts as one frame of tested rows, ``origin`` 0 (ledger) or 1 (party)."""
    no_party = F.lit(None).cast("string")
    return tested_rows(spread(ledger), F.lit(LEDGER), "HREM", F.col("HCUSSUP"), excluded_years).unionByName(
        tested_rows(spread(party_lines), F.lit(PARTY), "HREMINT", no_party, excluded_years)
    )


def openers_of_decided(decided: DataFrame) -> DataFrame:
    """The openers again, read off already-decided rows (each opener row carries its header)."""
    opener = (F.col("origin") == LEDGER) & (F.col("seq") == F.col("opener_seq"))
    return decided.filter(opener).select(
        *KEY, "opener_seq", "period_id", F.col("doc_number").alias("number"), F.col("doc_dt").alias("dt"),
        "description", "opener_exported_at",
    )


def openers(rows: DataFrame) -> DataFrame:
    """One row per ledger document key with the header of its opener.

    One ``min_by`` per header field rather than the minimum of one struct:
    a report that does not use a field (say the long remark) lets column
    pruning drop its aggregate, and when only fixed-width fields remain
    Spark picks a hash aggregate.
    """
    seq = F.col("seq")
    return (
        rows.filter((F.col("origin") == LEDGER) & F.col("pass4"))
        .groupBy(*KEY)
        .agg(
            F.min(seq).alias("opener_seq"),
            F.min_by(fiscal_period(F.col("year"), F.col("month")), seq).alias("period_id"),
            F.min_by(F.col("number"), seq).alias("number"),
            F.min_by(F.col("dt"), seq).alias("dt"),
            F.min_by(F.col("remark"), seq).alias("description"),
            F.min_by(F.col("exported_at"), seq).alias("opener_exported_at"),
        )
    )


def _kept(has_opener: Column) -> Column:
    ledger_kept = F.col("pass4") | (F.col("pass3") & has_opener & (F.col("opener_seq") < F.col("seq")))
    party_kept = F.col("pass4") | (F.col("pass3") & has_opener)
    return F.when(F.col("origin") == LEDGER, ledger_kept).otherwise(party_kept)


@dataclass(frozen=True)
class LineSet:
    """Outcome of matching the tested rows with their documents."""

    decided: DataFrame  # every non-excluded row with its opener (if any) and ``kept``

    @property
    def quarantined(self) -> DataFrame:
        """Rows left out of the model, with the first failed test."""
        return self.decided.filter(~F.col("kept")).select(
            F.when(F.col("origin") == LEDGER, "ledger").otherwise("party").alias("extract"),
            "seq",
            "reason",
            *self._carried(),
        )

    def _carried(self) -> list[str]:
        """Extra columns a caller attached to the decided rows (e.g. a key bucket)."""
        return [c for c in CARRIED_COLUMNS if c in self.decided.columns]

    @property
    def lines(self) -> DataFrame:
        """Kept lines with their document header; no ids yet.

        ``doc_origin``/``doc_seq`` identify the document: the ledger opener's
        ``seq``, or the party row's own ``seq`` when it opens its own document.
        """
        d = self.decided.filter(F.col("kept"))
        attached = F.col("opener_seq").isNotNull()
        debit, credit = split_amount(F.col("amount"))
        own_period = fiscal_period(F.col("year"), F.col("month"))
        return d.select(
            "origin",
            "seq",
            "exported_at",
            F.col("HDBK").alias("journal_id"),
            F.when(attached, LEDGER).otherwise(PARTY).alias("doc_origin"),
            F.when(attached, F.col("opener_seq")).otherwise(F.col("seq")).alias("doc_seq"),
            F.when(attached, F.col("period_id")).otherwise(own_period).alias("period_id"),
            F.when(attached, F.col("doc_number")).otherwise(F.col("number")).alias("number"),
            F.when(attached, F.col("doc_dt")).otherwise(F.col("dt")).alias("dt"),
            F.when(attached, F.col("description")).otherwise(F.col("remark")).alias("description"),
            F.when(attached, F.col("opener_exported_at")).alias("opener_exported_at"),
            F.when(F.col("origin") == LEDGER, F.col("line_ref")).alias("account_id"),
            F.when(F.col("origin") == LEDGER, F.nullif(F.col("party_ref"), F.lit(""))).otherwise(
                F.col("line_ref")
            ).alias("party_id"),
            debit.alias("debit"),
            credit.alias("credit"),
            "tallied",
            "tally_number",
            *self._carried(),
        )


def match_documents(rows: DataFrame, opener_rows: DataFrame) -> LineSet:
    """Join every tested row to its key's ledger document and decide what is kept."""
    docs = opener_rows.select(
        *KEY,
        "opener_seq",
        "period_id",
        F.col("number").alias("doc_number"),
        F.col("dt").alias("doc_dt"),
        "description",
        "opener_exported_at",
    )
    joined = rows.join(docs, KEY, "left")
    decided = joined.withColumn("kept", _kept(F.col("opener_seq").isNotNull()))
    return LineSet(decided)


def decide(rows: DataFrame, once: bool = False) -> DataFrame:
    """Every tested row with its document, like :func:`match_documents`, with one shuffle and no join.

    The rows of a key are read with possible openers first, by ``seq``, so the first row holds
    the header if there is one. With ``once``, a line that stands there several times counts once.
    """
    opens = (F.col("origin") == LEDGER) & F.col("pass4")
    # The document number differs most between keys, so sorting by it first compares little else.
    in_order = Window.partitionBy("HDOCNO", "HDBK", "HYEAR").orderBy(~opens, "origin", "seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Plain columns only: what a window computes from others would be shuffled and sorted with the rows.
    first = lambda name: F.first(name).over(so_far)
    again = F.lag("seq").over(in_order).eqNullSafe(F.col("seq")) & F.lag("origin").over(in_order).eqNullSafe(F.col("origin"))
    found = (first("origin") == LEDGER) & first("pass4")
    header = {
        "opener_seq": first("seq"),
        "period_id": fiscal_period(first("year"), first("month")),
        "doc_number": first("number"),
        "doc_dt": first("dt"),
        "description": first("remark"),
        "opener_exported_at": first("exported_at"),
    }
    decided = rows.withColumns({name: F.when(found, value) for name, value in header.items()} | ({"_again": again} if once else {}))
    if once:
        decided = decided.filter(~F.col("_again")).drop("_again")
    return decided.withColumn("kept", _kept(F.col("opener_seq").isNotNull()))


def _document_rows(opener_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per document: ledger documents from their openers, then party-opened ones.

    Every opener is a kept ledger line, so ledger documents come straight
    from the opener aggregate; only party lines can open a document of
    their own, so only the party branch of the lines is read for them.
    """
    ledger_docs = opener_rows.select(
        F.lit(LEDGER).alias("doc_origin"),
        F.col("opener_seq").alias("doc_seq"),
        F.col("HDBK").alias("journal_id"),
        "period_id",
        "number",
        "dt",
        "description",
        "HYEAR",
        "HDOCNO",
    )
    no_key = F.lit(None).cast("string")
    own_docs = lines.filter((F.col("origin") == PARTY) & (F.col("doc_origin") == PARTY)).select(
        "doc_origin", "doc_seq", "journal_id", "period_id", "number", "dt", "description",
        no_key.alias("HYEAR"), no_key.alias("HDOCNO"),
    )
    return ledger_docs.unionByName(own_docs)


def document_headers(opener_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Documents without ids: origin, opening seq and header fields."""
    return _document_rows(opener_rows, lines)


def documents(opener_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The document table: ledger documents, then one per party line opening its own.

    Ledger documents are numbered by their opener's ``seq`` and party
    documents after them by the party line's ``seq``. ``HYEAR`` and ``HDOCNO``, with
    ``journal_id``, are the raw key of a ledger document.
    """
    numbered = sequential_ids(_document_rows(opener_rows, lines), "doc_origin", "doc_seq", "id")
    return numbered.select(
        "id",
        "period_id",
        "journal_id",
        "number",
        "dt",
        F.lit(None).cast("date").alias("duedt"),
        "description",
        "doc_origin",
        "doc_seq",
        "HYEAR",
        "HDOCNO",
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Kept lines with their line ``id``: ledger lines by seq, then party lines by seq."""
    return sequential_ids(lines, "origin", "seq", "id")


def history(numbered: DataFrame, document_table: DataFrame) -> DataFrame:
    """The posting-line table from numbered lines.

    Each line finds its document id by the document's opening row
    (``doc_origin``, ``doc_seq``), a unique key of the document table, and takes
    the fields of ``LINE_HEADER`` from it.
    """
    docs = document_table.select("doc_origin", "doc_seq", F.col("id").alias("document_id"), *LINE_HEADER)
    return numbered.drop(*LINE_HEADER).join(docs, ["doc_origin", "doc_seq"], "inner").select(
        "id",
        "document_id",
        "account_id",
        "party_id",
        F.lit(None).cast("string").alias("comment"),
        "debit",
        "credit",
        "tallied",
        "tally_number",
        "origin",
        "seq",
        *LINE_HEADER,
    )
