"""Quotation linking on a few made-up messages."""

from pyspark.sql import functions as F

from ledgerlake.llm.quotations import link_quotations, passages


def test_passages(spark):
    text = "hi\n> a\n>  b\n>> c\n> > d\n\n> e\nbye"
    row = spark.range(1).select(passages(F.lit(text)).alias("p")).first()
    assert [(p.level, p.text) for p in row.p] == [(0, "hi"), (1, "a\n b"), (2, "c\nd"), (1, "e"), (0, "bye")]


def test_conversations(spark):
    rows = [
        (1, "Shall we meet?", "x"),
        (2, "> shall  we\n> meet?\nYes, at noon.", "x"),
        (3, "> Yes, at noon.\n>> Shall we meet?\nFine.", "x"),
        (4, "> Shall we meet?\nNo.", "x"),
        (5, "> never said\nWhat?", "x"),
        (6, "> Fine.\nGood.", "x"),
        (7, "Fine.", "x"),
        (8, None, "x"),
        (None, "> Fine.\nHm.", "x"),
    ]
    got = link_quotations(spark, spark.createDataFrame(rows, "message_id long, text string, parent_id string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [
            (1, 0, 1, None, "Shall we meet?"),
            (1, 1, 2, 1, "Yes, at noon."),
            (1, 2, 3, 2, "Fine."),
            (1, 1, 4, 1, "No."),
            (5, 0, 5, None, "What?"),
            (1, 3, 6, 3, "Good."),
            (7, 0, 7, None, "Fine."),
            (8, 0, 8, None, ""),
            (None, 0, None, None, "Hm."),
        ],
        key=str,
    )


def test_partial_and_deeper_quotes(spark):
    rows = [
        (1, "Hi,\nthe boat leaves at nine. Bring a coat!\nWho has the\nkeys?", None),
        (2, "> Bring a\n> coat!\nI will.", 1),
        (3, "> the boat leaves at nine. Bring a coat!\nGood.\n> Who has the\nNot me.\n> keys?\nNor these.", 1),
        (4, "> A lost message.\n>> I will.\n>>> Bring a coat!\nSure?", 2),
        (5, "> Hi,\n> this was never sent to anybody here.\nWhat?", None),
        (6, "> Not me.\n> [...]\nThen who?", 3),
    ]
    messages = spark.createDataFrame([r[:2] for r in rows], "message_id long, text string")
    assert {r.message_id: r.parent_id for r in link_quotations(spark, messages).collect()} == {i: parent for i, _, parent in rows}


def test_long_thread_and_empty_table(spark):
    rows = [(i, f"> line {i - 1}\nline {i}" if i else "line 0") for i in range(40)]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    assert {(r.message_id, r.conversation_id, r.depth) for r in link_quotations(spark, messages).collect()} == {(i, 0, i) for i in range(40)}
    assert link_quotations(spark, messages.limit(0)).count() == 0
