"""Personal data: exact rules against plain patterns, and what the fitted field adds. All data is made up for the test."""
import random
import re

import pytest
from pyspark.sql import functions as F

from dutytrace.llm import privacy

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(x // 10 + x % 10 for x in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


@pytest.mark.parametrize("seed", range(4))
def test_rules_match_plain_patterns_on_noise(seed):
    rng = random.Random(seed)
    parts = ["1.2.3.4", "4111111111111111", "4111 1111-1111 1111", "+1 (555) 010-9999", "a.b@c.de", "@", ".", "-", "+", " ", "9", "0001", "256", "x", "é", "(", ")", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert privacy.rule_spans(text) == plain(text), text


def test_rules_match_plain_patterns_on_tables(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for row in privacy.find(df).select("text", "spans").collect():
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["by_rule"]] == plain(row["text"])


def test_field_finds_what_rules_miss_and_leaves_numbers_alone():
    field = privacy.fitted()
    right = 0
    cases = list(privacy._examples(600, random.Random(99)))
    for text, (start, end, kind) in cases:
        spans = privacy.field_spans(text, field)
        right += any(k == kind and a < end and b > start for k, a, b in spans) if kind else not spans
    assert right >= 0.9 * len(cases)


@pytest.mark.parametrize("text, secret", [
    ("password: correcthorse", "correcthorse"), ("log in with password=hunter now", "hunter"),
    ('api_key = "QWERTYUIOPASDFGH"', "QWERTYUIOPASDFGH"), ('{"accessToken": "QwErTyUiOpAsDfGh", "x": 1}', "QwErTyUiOpAsDfGh"),
    ("monkey: bananasandmore", None), ("the key to success: hard work", None), ("Password:\nUsername: somebody", None), ("password=&user=somebody", None),
])
def test_secrets_of_letters_only_are_found_after_their_name(text, secret):
    found = privacy.spans_of(text, privacy.fitted())
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found] == ([("secret", secret)] if secret else [])


def test_field_finds_secrets_without_digits():
    cases = [(text, start, end) for text, (start, end, kind) in privacy._examples(2000, random.Random(5))
             if kind == "secret" and not re.search("[0-9@]", text[start:end])]
    right = sum(("secret", start, end) in privacy.field_spans(text, privacy.fitted()) for text, start, end in cases)
    assert len(cases) > 50 and right >= 0.9 * len(cases)


def test_odd_rows_and_masking(spark):
    rows = [(1, None), (2, ""), (3, "mail a@b.org or +49 30 1234567, é 10.0.0.1"), (3, "mail a@b.org or +49 30 1234567, é 10.0.0.1"), (4, "no data"), (5, "x " * 200_000 + "a@b.org")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    found = privacy.find(df).withColumn("text", privacy.masked("text")).orderBy("doc_id").collect()
    assert [r["text"] for r in found[:5]] == [None, "", *["mail <email> or <phone>, é <ip>"] * 2, "no data"]
    assert found[5]["text"] == "x " * 200_000 + "<email>"
    assert privacy.find(df.limit(0)).count() == 0
