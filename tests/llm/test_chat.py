"""Chat formatting: every layout, and an exact way back. All turns are made up for the test."""
import json
import random

from pyspark.sql import functions as F

from dutytrace.llm import chat

TALK = [("user", "hi"), ("assistant", "yes")]
RECORDS = [
    {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
    {"messages": [{"role": "user", "content": [{"text": "h"}, {"text": "i"}]}, {"role": "assistant", "content": [{"text": "yes"}]}]},
    {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
    {"turns": [{"role": "user", "text": "hi"}, {"role": "bot", "text": "yes"}]},
    {"instruction": "hi", "input": "", "output": "yes"},
    {"prompt": "hi", "completion": "yes"},
    {"prompt": "hi", "response": "yes"},
    {"question": "hi", "answer": "yes", "extra": {"a": [1]}},
]


def test_layouts_give_the_same_turns(spark):
    df = spark.createDataFrame([(json.dumps(r),) for r in RECORDS], "record string")
    found = chat.read_chats(chat.format_chats(df)).collect()
    assert [[tuple(t) for t in r["turns"]] for r in found] == [TALK] * len(RECORDS)
    assert {r["loss_text"] for r in found} == {"yes"} and len({r["fingerprint"] for r in found}) == len(RECORDS)


def test_texts_that_imitate_control_strings_come_back_whole(spark):
    rng = random.Random(1)
    parts = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "<", "|", "\\", "<\\|", "\n", "é", "x", "|>"]
    talks = [[(rng.choice(["user", "assistant", "<|im_sep|>", ""]), "".join(rng.choices(parts, k=rng.randint(0, 8)))) for _ in range(rng.randint(1, 6))] for _ in range(2000)]
    rows = [(k, json.dumps({"messages": [{"role": r, "content": t} for r, t in talk]})) for k, talk in enumerate(talks)]
    found = chat.read_chats(chat.format_chats(spark.createDataFrame(rows, "k long, record string"))).collect()
    for row in found:
        talk = talks[row["k"]]
        assert [tuple(t) for t in row["turns"]] == talk
        assert row["loss_text"] == "".join(t for r, t in talk if r == "assistant")


def test_odd_records(spark):
    odd = [None, "", "no json", "[1]", "{}", '{"other": 1}', '{"messages": [{"role": null, "content": null}]}']
    df = spark.createDataFrame([(x,) for x in odd], "record string").withColumn("turns", F.lit("clash"))
    found = chat.read_chats(chat.format_chats(df)).collect()
    assert [r["turns"] for r in found[:6]] == [None] * 6 and [tuple(t) for t in found[6]["turns"]] == [("", "")]
    assert chat.format_chats(df.limit(0)).count() == 0
