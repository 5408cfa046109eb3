"""Reply order from quotes.  All messages are made up."""

from heldout.llm.quoted_chats import order_by_replies, split_quotes

ROWS = [
    (1, 0, "user", "How do trees grow?\n\nAnd why?"),
    (1, 1, "assistant", "From seeds."),
    (1, 2, "user", "Ada wrote:\n> And why?\nBecause of light."),
    (1, 3, "user", "> > How do trees\n> > grow?\n>\n> From  SEEDS.\nWhich seeds?"),
    (1, 4, "assistant", "> Which seeds?\nSmall ones."),
    (2, 0, "user", "> And why?\nNobody here asked that."),
    (2, 0, "user", "> And why?\nNobody here asked that."),
    (None, None, None, None),
]


def test_levels_are_told_apart():
    own, passages = split_quotes(ROWS[3][3])
    assert own == "Which seeds?"
    assert passages == {2: ["how do trees grow?"], 1: ["from seeds."], 0: ["which seeds?"]}


def test_replies_follow_what_they_quote(spark):
    messages = spark.createDataFrame([(*r, 1) for r in ROWS], "conv_id long, turn long, role string, text string, place int")
    rows = order_by_replies(messages).collect()
    assert len(rows) == len(ROWS)
    first = sorted((r.place, r.turn, r.reply_to, r.content) for r in rows if r.conv_id == 1)
    assert [r[:3] for r in first] == [([0], 0, None), ([0, 2], 2, 0), ([1], 1, None), ([1, 3], 3, 1), ([1, 3, 4], 4, 3)]
    assert [r[3] for r in first][1::2] == ["Because of light.", "Which seeds?"]
    assert all(">" not in r.content for r in rows if r.conv_id == 1)
    # nobody wrote what this message seems to quote
    assert {r.content for r in rows if r.conv_id == 2} == {ROWS[5][3]}
    assert order_by_replies(messages.limit(0)).count() == 0


def test_trimmed_and_deeper_quotes_find_their_message(spark):
    # made-up messages
    rows = [
        (1, 0, "Trees need light.\nThey also need water. And\nthey need time."),
        (1, 1, "> They also need water. And\nHow much?"),
        (1, 2, "> And they need\n> time.\nHow long?"),
        (1, 3, "Ten years, I think.\nBen wrote:\n> Trees need light.\nNot all."),
        (1, 4, ">> Trees need light.\nFerns do not."),
        (1, 5, "> Ten years, I think.\nSo long?"),
        (1, 6, ">>> They also need water.\nOnly some."),
        (1, 7, "> }\n> Said elsewhere.\nNo reply."),
        (2, 0, "Trees need light."),
    ]
    messages = spark.createDataFrame([(c, t, "user", text) for c, t, text in rows], "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): r.reply_to for r in order_by_replies(messages).collect()}
    assert got == {(1, 0): None, (1, 1): 0, (1, 2): 0, (1, 3): 0, (1, 4): 3, (1, 5): 3, (1, 6): 1, (1, 7): None, (2, 0): None}


def test_only_linked_passages_are_removed(spark):
    # made-up messages
    texts = [
        "  Python says:\n>>> x = 1 / 0\nWhy?",
        "Eve wrote:\n> Why?\nNobody can divide by 0. Try\n>>> x = 1 / 2\n  then.",
        "  indented\n\n",
    ]
    messages = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    got = {r.turn: r.content for r in order_by_replies(messages).collect()}
    assert got == {0: texts[0], 1: "Nobody can divide by 0. Try\n>>> x = 1 / 2\n  then.", 2: texts[2]}
