"""Token ids against the tokenizers library."""
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dutytrace.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return model


def check(df, path, library):
    coded = bpe.encode(df, path)
    for row in bpe.decode(coded, path).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, row["text"]
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_tables(spark, data_root, path, library):
    check(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), path, library)


def test_odd_texts(spark, path, library):
    rng = random.Random(2)
    letters = list("abcdeEÉéßΣσςİıǅ 　\t\n\x00\x1c\x85​ '’0123.,!<|>🙂न́ﬁ") + ["<|startoftext|>", "<|endoftext|>", "'s", "n't"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "a" * 20_000, "ab" * 5_000 + "!" * 3_000, "same", "same"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", F.lit("clash"))
    check(df, path, library)
    assert bpe.encode(df.limit(0), path).count() == 0
