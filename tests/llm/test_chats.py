"""Conversation logs folded and rendered; all events and texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from hearth.llm import chats

LOG = "conv_id long, seq long, kind string, target long, role string, text string"


def turns(df):
    out = df.select("conv_id", chats.read_turns(chats.whole_text("pieces")).alias("t"), chats.trained_text("pieces").alias("loss"))
    return {r.conv_id: ([(t.role, t.text) for t in r.t], r.loss) for r in out.collect()}


def test_deltas_edits_and_regenerations(spark):
    log = [
        (1, 1, "message", None, "user", "Helo"), (1, 2, "edit", 1, None, "Hello"),
        (1, 3, "message", None, "assistant", None), (1, 4, "delta", 3, None, "Wrong"), (1, 5, "regenerate", 3, None, None),
        (1, 7, "delta", 3, None, " there"), (1, 6, "delta", 3, None, "Hi"), (1, 6, "delta", 3, None, "Hi"),  # out of order, and sent again
        (1, 8, "message", None, "user", "Bye"), (1, 9, "message", None, "assistant", "So long"), (1, 10, "delta", 9, None, "!"),
        (2, 1, None, None, None, None), (2, 2, "delta", 7, "tool", "lost start"),
    ]
    random.Random(1).shuffle(log)
    got = turns(chats.render(chats.fold_events(spark.createDataFrame(log, LOG).withColumn("again", F.lit(1)))))
    assert got == {1: ([("user", "Hello"), ("assistant", "Hi there"), ("user", "Bye"), ("assistant", "So long!")], "Hi thereSo long!"),
                   2: ([("", ""), ("tool", "lost start")], "")}


@pytest.mark.parametrize("seed", range(3))
def test_any_text_comes_back(spark, seed):
    rnd = random.Random(seed)
    bits = ["<turn user>", "</turn>", "\n</turn>\n", "<\\turn", "<\\\\/turn", "<", "\\", "\n", "turn", "é", "💡", "$1", "assistant>", "", " "]
    text = lambda: "".join(rnd.choice(bits) for _ in range(rnd.randrange(9)))
    want = {c: [(rnd.choice(["user", "assistant", text()]), text()) for _ in range(rnd.randrange(1, 9))] for c in range(60)}
    want[99] = [("assistant", "long <turn " * 100_000), ("user", "x" * 1_000_000)]
    log = [(c, i, "message", None, role, t) for c, rows in want.items() for i, (role, t) in enumerate(rows)]
    got = turns(chats.render(chats.fold_events(spark.createDataFrame(log, LOG))))
    assert got == {c: (rows, "".join(t for role, t in rows if role == "assistant")) for c, rows in want.items()}


def test_empty_log(spark):
    assert chats.render(chats.fold_events(spark.createDataFrame([], LOG))).count() == 0
