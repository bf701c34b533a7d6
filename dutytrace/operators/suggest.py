"""Suggesting a base tariff code for SKU lines delivered without one.

The model is a back-off lookup learned from the lines that carry a code: the most
frequent code of the line's style; failing that, of its product name; then of its
vendor and category; then of its vendor; then overall. Each level is one aggregate and one equi-join, so
training and scoring scale with the data and never pair rows with each other.
Quality is measured on a held-out fifth of the labelled lines, chosen by a hash
of the row, with a model learned from the other four fifths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ..config import ClaimConfig, DEFAULT
from ..functions import keys as K
from ..functions.ordering import first_row

LEVELS = [["style"], ["product"], ["vendor", "category"], ["vendor"]]
HOLDOUT = 5


def features(sku_lines: DataFrame) -> DataFrame:
    """Style, product name, vendor and category of each SKU line, normalised; a blank product name is NULL."""
    clean = F.replace(F.replace(F.col("sku"), F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))
    vendor = F.upper(F.trim(F.element_at(F.split(K.field(clean, ",", 1), "/"), -1)))
    return sku_lines.select(
        "*",
        K.strip_all(F.upper(F.trim(K.field(clean, ",", 3))), " ").alias("style"),
        F.nullif(F.upper(F.trim(F.regexp_replace("product_name", r"\s+", " "))), F.lit("")).alias("product"),
        vendor.alias("vendor"),
        F.upper(F.trim(K.field(clean, ",", 2))).alias("category"),
    )


def labelled(sku_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Lines with the base code of their first tariff pair, when it is a 10-digit code."""
    pairs = K.hs_pairs(K.pair_hs_codes(), cfg.max_hs_pairs)
    code = K.hs_code_part(F.element_at(pairs, 1), 1)
    return (features(sku_lines).withColumn("code", F.when(F.size(pairs) > 0, code))
            .where(F.col("code").rlike("^[0-9]{10}$")))


def _vote(train: DataFrame, keys: list[str]) -> DataFrame:
    counts = train.groupBy(*keys, "code").agg(F.count(F.lit(1)).alias("n"))
    types = {"n": LongType(), "code": StringType()}
    return counts.groupBy(*keys).agg(first_row([("n", True), ("code", False)], ["code"], types).alias("v")) \
        .select(*keys, F.col("v.row.code").alias("_code_" + "_".join(keys)))


def predict(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``suggested``: the first level of the back-off that knows the line."""
    out, picks = rows, []
    for keys in LEVELS:
        out = out.join(_vote(train, keys), keys, "left")
        picks.append(F.col("_code_" + "_".join(keys)))
    overall = _vote(train.withColumn("_all", F.lit(1)), ["_all"]).select("_code__all").scalar()
    return out.withColumn("suggested", F.coalesce(*picks, overall))


def hs_code_suggestion(sku_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Suggested base code for every line with a blank or NULL tariff list.

    ``heading_accuracy`` is the share of held-out labelled lines whose suggestion
    has the right first four digits.
    """
    lab = labelled(sku_lines, cfg).withColumn(
        "_fold", F.pmod(F.xxhash64("flex_id", "sku", "po_numbers", "entry_number", "line_num", "hs_code"),
                        F.lit(HOLDOUT)))
    held = predict(lab.where("_fold != 0"), lab.where("_fold = 0"))
    accuracy = held.select(F.avg((F.left("suggested", F.lit(4)) == F.left("code", F.lit(4))).cast("double"))).scalar()
    blank = features(sku_lines).where(F.col("hs_code").isNull() | (F.trim("hs_code") == ""))
    scored = predict(lab, blank)
    return scored.select("flex_id", "sku", "suggested", accuracy.alias("heading_accuracy"))
