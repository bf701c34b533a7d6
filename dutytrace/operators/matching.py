"""Fuzzy matching of SKU style codes to PO style codes under one master PO.

A SKU line whose style finds no PO style gets no product code. Many misses are
typing differences (a dropped hyphen, a colour spelt differently), so each missed
style is compared with the styles of received factory POs under the same master
PO by the Jaccard similarity of their character trigrams.

Candidates meet through shared (master PO, trigram) keys, but only through the
trigrams of each code's prefix filter: the codes' trigrams are ordered rarest first
within the master PO, and two codes whose similarity reaches a threshold must share
a trigram of both prefixes. Most styles have a close match, so a high threshold comes
first; only styles still without a match are searched again at lower ones, at last
through every trigram. Every candidate pair is scored exactly, so each style gets its
closest PO style however far it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import first_row
from ..sources.store import cut_lineage

GRAM = 3


def trigrams(col: str) -> F.Column:
    """Distinct character trigrams of a code padded with one space on each side."""
    padded = F.concat(F.lit(" "), F.col(col), F.lit(" "))
    n = F.greatest(F.length(padded) - GRAM + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(padded, i, GRAM)))


def fuzzy_style_match(sku_map_df: DataFrame, po_map: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Most similar PO style, under the same master PO, for each SKU style that found none.

    Columns: master PO, SKU style, best PO style, its product code, the similarity,
    and ``accepted``, whether the similarity reaches ``min_similarity``. Match columns
    are NULL only where no PO style of the master PO shares a trigram. Ties go to the
    lower PO style, then the lower product code.
    """
    missed = (sku_map_df.where(F.col("productcode").isNull() & F.col("po_numbers").isNotNull()
                               & F.col("alliancestylecode").isNotNull() & (F.col("alliancestylecode") != ""))
              .select(F.col("po_numbers").alias("masterfponum"), F.col("alliancestylecode").alias("sku_style"))
              .distinct())
    targets = (po_map.where(F.col("masterfponum").isNotNull() & F.col("alliancestylecode").isNotNull())
               .select("masterfponum", F.col("alliancestylecode").alias("po_style"), "productcode")
               .distinct())
    ids = ["masterfponum", "sku_style"]
    # Trigram frequency within each master PO orders the trigrams, rarest first.
    grams = (missed.select("masterfponum", F.explode(trigrams("sku_style")).alias("g"))
             .unionByName(targets.select("masterfponum", F.explode(trigrams("po_style")).alias("g"))))
    freq = grams.groupBy("masterfponum", "g").agg(F.count(F.lit(1)).alias("f"))
    a = cut_lineage(_ordered(missed, ids, "sku_style", freq))
    b = cut_lineage(_ordered(targets, ["masterfponum", "po_style", "productcode"], "po_style", freq))
    best = None
    for least in (min_similarity, min_similarity / 2, 0.0):
        if best is not None:
            a = a.join(best, ids, "left_anti")
        found = cut_lineage(_closest(a, b, least))
        best = found if best is None else best.unionByName(found)
    return missed.join(best, ids, "left").select(
        *ids, F.col("b.row.po_style").alias("po_style"), F.col("b.row.productcode").alias("productcode"),
        F.round("b.row.similarity", 6).alias("similarity"),
        F.coalesce(F.col("b.row.similarity") >= F.lit(min_similarity), F.lit(False)).alias("accepted"))


def _closest(a: DataFrame, b: DataFrame, least: float) -> DataFrame:
    """The most similar code of ``b`` for each code of ``a`` that has one at ``least`` or above.

    A pair that meets through several trigrams is scored for each: the aggregate takes it once,
    and each task sends on only the best match it saw for a code, never the pairs.
    """
    pairs = _prefix(a, least).join(_prefix(b, least), ["masterfponum", "g"])
    ga, gb = trigrams("sku_style"), trigrams("po_style")
    common = F.size(F.array_intersect(ga, gb))
    scored = (pairs.select("masterfponum", "sku_style", "po_style", "productcode",
                           (common / F.size(F.array_union(ga, gb))).alias("similarity"))
              .where(F.col("similarity") >= F.lit(least)))
    types = {f.name: f.dataType for f in scored.schema.fields}
    return scored.groupBy("masterfponum", "sku_style").agg(
        first_row([("similarity", True), ("po_style", False), ("productcode", False)],
                  ["po_style", "productcode", "similarity"], types).alias("b"))


def _ordered(df: DataFrame, ids: list[str], code: str, freq: DataFrame) -> DataFrame:
    """``ids`` of each code and its trigrams, rarest first, joined to one string, ``grams``.

    The trigram list of a code is as short as the code, so sorting it per code is cheap.
    """
    rows = df.select(*ids, F.explode(trigrams(code)).alias("g")).join(freq, ["masterfponum", "g"])
    ordered = F.array_sort(F.collect_list(F.struct("f", "g")))
    return rows.groupBy(*ids).agg(F.array_join(ordered["g"], "").alias("grams"))


def _prefix(df: DataFrame, t: float) -> DataFrame:
    """The (id, trigram) rows of each code's prefix under the rarest-first order.

    A code of n trigrams keeps its first n - ceil(t * n) + 1: two codes with Jaccard
    similarity of at least t share a trigram of both prefixes.
    """
    n = F.ceil(F.length("grams") / GRAM)
    keep = F.least(n, F.greatest(n - F.ceil(F.lit(t) * n - F.lit(1e-9)) + 1, F.lit(1)))
    first = F.transform(F.sequence(F.lit(1), keep.cast("int")), lambda i: F.substring("grams", (i - 1) * GRAM + 1, GRAM))
    return df.select(*[c for c in df.columns if c != "grams"], F.explode(first).alias("g"))
