"""Chat formatting: event folding, exact round trips and the loss mask. All turns here are made up for the test."""

import hashlib
import itertools
import random

from tagcast.llm.chat import fold_events
from tagcast.llm.queries import format_conversations


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_events_fold_into_final_messages(spark):
    log = [("a", 1, 1, "message", "user", "hi"), ("a", 2, 2, "message", "assistant", "He"), ("a", 2, 3, "delta", None, "llo"),
           ("a", 2, 3, "delta", None, "llo"), ("a", 1, 4, "edit", None, "hey"), ("a", 2, 5, "regenerate", None, None),
           ("a", 2, 6, "delta", None, "Good "), ("a", 2, 7, "delta", None, "day"), ("b", 1, 1, "delta", "user", "late start")]
    random.Random(1).shuffle(log)
    events = spark.createDataFrame(log, "conversation string, message int, seq int, kind string, role string, text string")
    assert sorted(map(tuple, fold_events(events).collect())) == [
        ("a", 1, "user", "hey"), ("a", 2, "assistant", "Good day"), ("b", 1, "user", "late start")]


def test_texts_come_back_exactly(spark):
    draw = random.Random(4)
    pieces = ["<", "|", "\\", "<|im_end|>", "<|im_start|>", "<|im_sep|>", "</s>[INST]", "é", "\n", "assistant", " ", "<\\|", "$1"]
    rows = [(conversation, turn, draw.choice(["user", "assistant", "system", None, "<|"]),
             draw.choice([None, ""]) if draw.random() < 0.1 else "".join(draw.choices(pieces, k=draw.randrange(12))))
            for conversation in range(40) for turn in range(draw.choice([1, 5, 600 if conversation == 3 else 9]))]
    rows += rows[:4] + [(None, None, "user", "x")]
    table = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, Message int")
    rows = [(c, t, role or "", text or "") for c, t, role, text in rows]
    order = lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or 0, row[2].encode(), row[3].encode())
    expected = {}
    for conversation, turns in itertools.groupby(sorted(rows, key=order), key=lambda row: row[0]):
        turns = list(turns)
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        expected[conversation] = (len(turns), digest("".join(f"{role}\n{text}\n" for _, _, role, text in turns)),
                                  len(learned), digest(learned))
    out = format_conversations(table).collect()
    assert {row["conv_id"]: tuple(row)[1:5] for row in out} == expected
    assert format_conversations(table.limit(0)).count() == 0
