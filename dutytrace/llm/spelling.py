"""Spelling variants: each word's neighbours at one edit, found by walking a trie as a table.

The trie of each word length is a table of edges, spread over the cluster. A walk is a row
(word, position, node, edits). Up to the edit a walk follows its own word, so it starts
there: one letter dropped or passed over, then the letters that follow must lead on. All
walks take one edge a level in a join with the edge table; those that end at a whole word
are its neighbours. Two words that differ in their first half agree in the second one, so
they are found in a trie of reversed words, and no walk starts near a root, where
branches are many.

An edge carries up to ``SHORT`` letters, or half of those left, so a word of any length
takes few levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .exact_copies import lower_ascii
from .frames import scratch, stored

LETTERS = "a-zÀ-ÿ"
SHORT = 4


def runs(df: DataFrame, text: str = "text", least: int = 7, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (none by default) and ``word``: every maximal run of at least ``least`` letters, A-Z in lower case."""
    found = F.regexp_extract_all(lower_ascii(text), F.lit(f"([{LETTERS}]{{{least},}})"), F.lit(1))
    return df.select(*(keep or []), F.explode(found).alias("word"))


def _label(left: Column) -> Column:
    """Letters on the edge of a node that has ``left`` letters below it."""
    return F.when(left <= SHORT, left).otherwise(F.shiftright(left + 1, 1))


def _node(length: Column, path: Column) -> Column:
    """A node is known by its trie, that of words of one length, and the letters that lead to it."""
    return F.xxhash64("back", length, path)


def _cut(at: Column, size: Column) -> Column:
    return F.substring(F.col("x"), at + 1, size)


def _places(words: DataFrame, last: int) -> DataFrame:
    """Each word and its reverse, ``x``, at every position ``at`` of its later half; ``last`` is 1 to add the end."""
    ways = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("x")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("x")))
    both = words.select("id", F.length("word").alias("size"), F.explode(ways).alias("w")).select("id", "size", "w.*")
    half = F.shiftright(F.col("size") + F.col("back").cast("int"), 1)
    return both.select("*", F.explode(F.sequence(half, F.col("size") - 1 + last)).alias("at"))


def _edges(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges by their node and letters, ``step``: those that follow each letter, and those that pass over one first."""
    at, size = F.col("at"), F.col("size")
    plain = _places(words, 1).withColumn("n", _label(size - at)).select(
        F.xxhash64(_node(size, _cut(F.lit(0), at)), _cut(at, F.col("n"))).alias("step"), _node(size, _cut(F.lit(0), at + F.col("n"))).alias("node"))
    return plain.distinct(), _skips(words).select("step", F.col("own").alias("node")).distinct()


def _skips(words: DataFrame) -> DataFrame:
    at, size = F.col("at"), F.col("size")
    return _places(words, 0).withColumn("n", _label(size - at - 1)).select(
        "id", "back", (at + 1 + F.col("n")).alias("at"),
        F.xxhash64(_node(size, _cut(F.lit(0), at)), F.lit("any"), _cut(at + 1, F.col("n"))).alias("step"),
        _node(size, _cut(F.lit(0), at + 1 + F.col("n"))).alias("own"))


def _drops(words: DataFrame) -> DataFrame:
    at, size = F.col("at"), F.col("size")
    return _places(words, 0).withColumn("n", _label(size - at - 1)).select(
        "id", "back", (at + 1 + F.col("n")).alias("at"),
        F.xxhash64(_node(size - 1, _cut(F.lit(0), at)), _cut(at + 1, F.col("n"))).alias("step"))


def _begun(words: DataFrame, edges: DataFrame, skips: DataFrame) -> DataFrame:
    """Walks after their edit.

    Spark takes the rows of ``_places`` to be about as large as the words they come from, so it
    is told to sort and merge them; it would gather them on the driver to broadcast them.
    """
    # Two words with one letter replaced meet at the same step; one of the two walks is enough.
    replaced = _skips(words).hint("merge").join(skips, "step").where("node > own").select("id", "back", "at", "node")
    return replaced.unionByName(_drops(words).hint("merge").join(edges, "step").select("id", "back", "at", "node"))


def neighbours(words: DataFrame, folder: str) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose words differ by one inserted, deleted or replaced code point, both ways round.

    ``words`` has a unique ``id`` and a distinct ``word``. Tables on the way go to ``folder``.
    """
    edges, skips = _edges(words)
    edges = stored(edges, "edges", folder)
    walks = stored(_begun(words, edges, skips), "walks", folder)
    spelled = words.select("id", "word", F.length("word").alias("size"))
    ended = []
    while True:
        placed = walks.join(spelled.hint("merge"), "id")
        ended.append(placed.where("at = size").select("id", "node"))
        onward = placed.where("at < size").withColumn("x", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
        onward = onward.withColumn("n", _label(F.col("size") - F.col("at"))).select(
            "id", "back", (F.col("at") + F.col("n")).alias("at"), F.xxhash64("node", _cut(F.col("at"), F.col("n"))).alias("step"))
        walks = stored(onward.join(edges, "step").select("id", "back", "at", "node"), "walks", folder)
        if walks.isEmpty():
            break
    reached = ended[0]
    for more in ended[1:]:
        reached = reached.union(more)
    whole = words.select(F.col("id").alias("b"), "word", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    whole = whole.select("b", _node(F.length("word"), F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))).alias("node"))
    met = reached.join(whole.hint("merge"), "node").select(F.col("id").alias("a"), "b").where("a <> b")
    return met.union(met.select("b", "a")).distinct()


def variants(words: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """Per distinct word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence in ``word``; null words and those with fewer than
    ``least`` occurrences are left out. ``n_near`` counts the words one edit away. The most
    frequent of them (ties: the first by code points) is the word's ``form`` if it occurs
    at least ``ratio`` times as often. ``root`` is the end of the chain of forms.
    """
    with scratch(words.sparkSession) as folder:
        counted = words.where("word is not null").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
        known = stored(counted.withColumn("id", F.monotonically_increasing_id()), "words", folder)
        a, b = known.select(F.col("id").alias("a"), F.col("word").alias("word_a")), known.select(F.col("id").alias("b"), "word", "n")
        # Steps are compared by hashes, so each pair is checked on its letters.
        near = neighbours(known, folder).join(b.hint("merge"), "b").join(a.hint("merge"), "a").where(F.levenshtein("word_a", "word", 1) == 1)
        near = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "word")).alias("best"))
        found = known.join(near, known["id"] == near["a"], "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(-F.col("best.col1") >= ratio * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("f"))
        found = stored(found.select("word", "n", "n_near", "f.*"), "forms", folder)
        ends = _ends(found.where("form is not null").select("word", F.col("form").alias("root")), folder)
        return stored(found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "variants")


def _ends(chains: DataFrame, folder: str) -> DataFrame:
    """``word`` and the ``root`` of its chain. Each round doubles how far a word sees, and a form is always more frequent, so chains are short."""
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(chains.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots", folder)
        chains = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return chains
