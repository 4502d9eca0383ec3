"""Threads of made-up messages."""

from kestrel.llm.conversations import threads


def test_nested_quotes_give_reply_order(spark):
    # Invented messages for the test.
    rows = [(1, "Shall we meet?\nAt noon.", "x"), (2, "Yes, gladly.\n> shall  we meet?", "x"), (3, "Where?\n> Yes, gladly.\n>> Shall we meet?\n> > At noon.", "x"),
            (4, "No idea\n> never written", "x"), (5, "> > Shall we meet?\nLate reply", "x"), (6, None, "x"), (7, "", "x"), (None, "> Where?", "x"), (3, "Where?\n> Yes, gladly.\n>> Shall we meet?\n> > At noon.", "x"), (8, "Here.\n> Where?", "x")]
    messages = spark.createDataFrame(rows, "message_id long, text string, parent_id string")
    got = sorted(((r.message_id, r.thread_id, r.parent_id, r.depth, r.text) for r in threads(messages).collect()), key=str)
    three = (3, 1, 2, 2, "Where?")
    assert got == sorted([(1, 1, None, 0, "Shall we meet?\nAt noon."), (2, 1, 1, 1, "Yes, gladly."), three, three, (4, 4, None, 0, "No idea"), (5, 1, 1, 1, "Late reply"),
                          (6, 6, None, 0, ""), (7, 7, None, 0, ""), (None, None, None, 0, ""), (8, 1, 3, 3, "Here.")], key=str)
    assert threads(messages.limit(0)).count() == 0


def parents(spark, rows):
    messages = spark.createDataFrame(rows, "message_id long, text string")
    return {r.message_id: r.parent_id for r in threads(messages).collect()}


def test_repeated_texts_keep_their_own_replies(spark):
    # Invented messages for the test: short answers, a copied conversation, and two conversations that run side by side.
    rows = [(1, "Hello"), (2, "Hi.\n> Hello"), (3, "Bye.\n> Hi.\n> > Hello"),
            (11, "Hello"), (12, "Hi.\n> Hello"), (13, "Bye.\n> Hi.\n> > Hello"),
            (21, "Tea?"), (22, "Coffee?"), (23, "Yes.\n> Tea?"), (24, "Yes.\n> Coffee?"), (25, "Green.\n> Yes.\n> > Tea?"), (26, "Black.\n> Yes.\n> > Coffee?"),
            (31, "Thanks.\nThe cat sat.\nSee you."), (32, "Thanks."), (33, "Where?\n> Thanks.\n> The cat sat.")]
    assert parents(spark, rows) == {1: None, 2: 1, 3: 2, 11: None, 12: 11, 13: 12, 21: None, 22: None, 23: 21, 24: 22, 25: 23, 26: 24, 31: None, 32: None, 33: 31}


def test_nearest_original_is_found_across_id_ranges(spark):
    # Made-up messages: 3,000 equal pairs of a greeting and its answer, dealt into many ranges of ids.
    rows = [r for k in range(0, 60_000, 20) for r in ((k, "Hello"), (k + 7, f"Hi {k}.\n> Hello"))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = parents(spark, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {k: None if k % 20 == 0 else k - 7 for k, _ in rows}
