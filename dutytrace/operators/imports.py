"""Import side of the claim: SKU detail, tariff lines, pricing and eligibility.

Stage order: ``sku_map`` (cleaned SKU lines with product codes) → ``imports_final``
(priced import lines with surcharges and SKU detail, over all import dates) →
``eligible_imports`` (one period, blocked vendors removed) → ``import_report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..config import ClaimConfig, DEFAULT
from ..functions import keys as K
from ..sources.tables import with_row_id
from .common import in_period


# ---------------------------------------------------------------- SKU detail

def clean_sku_po(sku_lines: DataFrame) -> DataFrame:
    """Raw PO and SKU next to their cleaned forms."""
    return sku_lines.select(
        "po_numbers", "sku",
        K.sku_po().alias("po_clean"),
        K.sku_text().alias("sku_clean"),
    )


def pair_hs_codes(sku_lines: DataFrame) -> DataFrame:
    """Each line's ``;`` tariff list regrouped into comma pairs."""
    return sku_lines.select("hs_code", K.pair_hs_codes().alias("hs_code_raw"))


def explode_hs_pairs(sku_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """One row per SKU line and distinct non-blank tariff pair.

    The pairs come from an array built per row, so identical input lines each keep
    their own rows and no shuffle is needed.
    """
    return (
        sku_lines
        .select("entry_number", "hs_code",
                F.explode(K.hs_pairs(K.pair_hs_codes(), cfg.max_hs_pairs)).alias("hs_code_parsed"))
        .select("entry_number", "hs_code", "hs_code_parsed",
                K.hs_code_part("hs_code_parsed", 1).alias("hs_code_clean"),
                K.hs_code_part("hs_code_parsed", 2).alias("hs_code2"))
    )


def sku_style_code(sku_lines: DataFrame) -> DataFrame:
    """Style-and-colour code of each SKU line, next to its raw SKU text."""
    return sku_lines.select("sku", K.sku_style("sku").alias("alliancestylecode"))


def po_style_code(po_items: DataFrame, factory_pos: DataFrame) -> DataFrame:
    """Style-and-colour code of each PO item and each of its factory POs."""
    p, f = po_items.alias("p"), factory_pos.alias("f")
    return (
        p.join(f, F.col("f.poitem_id") == F.col("p.id"), "left")
        .select(F.col("p.id").alias("id"), F.col("f.fponum").alias("fponum"),
                K.po_style("f.alliancestylecode", "p.alliancestylecode",
                           "p.stylenum", "p.color").alias("alliancestylecode"))
    )


def _received_po_styles(po_items: DataFrame, factory_pos: DataFrame, cfg: ClaimConfig) -> DataFrame:
    f = factory_pos.where(F.col("fpostatus") == cfg.received_status).alias("f")
    p = po_items.alias("p")
    return f.join(p, F.col("f.poitem_id") == F.col("p.id"), "inner").select(
        K.norm("f.masterfponum").alias("masterfponum"),
        K.po_style("f.alliancestylecode", "p.alliancestylecode", "p.stylenum", "p.color")
        .alias("alliancestylecode"),
        F.col("p.productcode").alias("productcode"),
    )


def po_product_map(po_items: DataFrame, factory_pos: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """(master PO, style) → the greatest product code among received factory POs.

    Several products under one key keep only the greatest as text (``P9`` beats
    ``P10``); ``po_style_conflicts`` lists those keys.
    """
    return (_received_po_styles(po_items, factory_pos, cfg)
            .groupBy("masterfponum", "alliancestylecode")
            .agg(F.max("productcode").alias("productcode")))


def po_style_conflicts(po_items: DataFrame, factory_pos: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Keys of ``po_product_map`` that stand for two or more product codes."""
    return (_received_po_styles(po_items, factory_pos, cfg)
            .where(F.col("productcode").isNotNull())
            .groupBy("masterfponum", "alliancestylecode")
            .agg(F.array_sort(F.collect_set("productcode")).alias("products"),
                 F.max("productcode").alias("chosen"))
            .where(F.size("products") >= 2))


def sku_map(staged_sku_lines: DataFrame, po_items: DataFrame, factory_pos: DataFrame,
            cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Cleaned SKU lines, one row per line and tariff pair, with master PO and product.

    ``staged_sku_lines`` must carry the staging ``id``. Lines whose PO and style find
    no received factory PO keep NULL ``masterfponum`` and ``productcode``.
    """
    lines = staged_sku_lines.select(
        "id", "flex_id", "shipment_name",
        K.sku_po().alias("po_numbers"),
        K.sku_text().alias("sku"),
        "product_name", "quantity", "entry_number", "cleared_customs_date",
        K.pair_hs_codes().alias("hs_code_raw"),
    )
    pairs = (
        lines.withColumn("hs_code_parsed", F.explode(K.hs_pairs("hs_code_raw", cfg.max_hs_pairs)))
        .withColumn("hs_code_clean", K.hs_code_part("hs_code_parsed", 1))
        .withColumn("hs_code2", K.hs_code_part("hs_code_parsed", 2))
        .withColumn("alliancestylecode", K.sku_style("sku"))
    )
    lookup = po_product_map(po_items, factory_pos, cfg).alias("m")
    joined = pairs.alias("s").join(
        lookup,
        (K.norm("s.po_numbers") == F.col("m.masterfponum"))
        & (F.col("s.alliancestylecode") == F.col("m.alliancestylecode")),
        "left",
    )
    return joined.select(*[F.col(f"s.{c}") for c in schemas.names(schemas.SKU_MAP)[:14]],
                         F.col("m.masterfponum"), F.col("m.productcode"))


# ---------------------------------------------------------------- tariff lines

def _recent(entry_lines: DataFrame, cfg: ClaimConfig) -> DataFrame:
    return entry_lines.where(F.col("import_date") >= F.lit(cfg.min_import_date))


def _base_lines(entry_lines: DataFrame, cfg: ClaimConfig) -> DataFrame:
    return _recent(entry_lines, cfg).where(
        ~F.col("tariff_no").isin(list(cfg.surcharge_codes) + list(cfg.ignored_codes)))


def _surcharge_lines(entry_lines: DataFrame, cfg: ClaimConfig) -> DataFrame:
    return _recent(entry_lines, cfg).where(F.col("tariff_no").isin(list(cfg.surcharge_codes)))


def classify_tariff_lines(entry_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Entry rows from ``min_import_date`` on, tagged ``base`` or ``surcharge``.

    NULL tariffs and the ignored code are dropped; repeated rows stay.
    """
    return (
        _recent(entry_lines, cfg)
        .where(F.col("tariff_no").isNotNull() & ~F.col("tariff_no").isin(list(cfg.ignored_codes)))
        .select("entry_no", "line", "tariff_no", "adv_rate", "import_date",
                F.when(F.col("tariff_no").isin(list(cfg.surcharge_codes)), F.lit("surcharge"))
                .otherwise(F.lit("base")).alias("kind"))
    )


def attach_surcharges(entry_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Every base line with each surcharge filed on the same entry and line.

    A base line without a surcharge keeps one row with ``hs_code2`` NULL; two
    surcharges give two rows; surcharges without a base line vanish.
    """
    sur = _surcharge_lines(entry_lines, cfg).select(
        "entry_no", "line", F.col("tariff_no").alias("hs_code2"), F.col("adv_rate").alias("adv_rate2"))
    base = _base_lines(entry_lines, cfg).withColumnRenamed("tariff_no", "hs_code")
    return base.join(sur, ["entry_no", "line"], "left")


def priced_lines(entry_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Every column of the base lines plus units, claim unit, other fees and unit price."""
    return _base_lines(entry_lines, cfg).select(
        "*",
        K.units().alias("units"),
        K.sku_uom().alias("sku_uom"),
        _other_fees().alias("other_fees"),
        K.unit_price().alias("importunitprice"),
    )


def price_import_lines(entry_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Units, claim unit of measure, other fees and unit price of every base line."""
    return priced_lines(entry_lines, cfg).select(
        "entry_no", "line", F.col("tariff_no").alias("hs_code"), "quantity_1", "unit_1",
        "units", "sku_uom", "other_fees", "importunitprice")


def _other_fees():
    return (F.coalesce(F.col("cotton_fee_056"), F.lit(0.0))
            + F.coalesce(F.col("harbor_maintenance_fee_501"), F.lit(0.0)))


def imports_final(entry_lines: DataFrame, sku_map_df: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Priced import lines with surcharge and SKU detail, over all import dates.

    A line meets the SKU map on entry and base code, and also on the second code
    when it has a surcharge. Lines meet SKUs without the line number, so the join is
    many-to-many and amounts repeat: never sum amounts over this table.
    """
    lines = attach_surcharges(entry_lines, cfg).alias("t")
    skus = sku_map_df.select(
        "entry_number", "hs_code_clean", F.col("hs_code2").alias("sku_hs_code2"),
        "po_numbers", "flex_id", "productcode", "alliancestylecode",
        F.col("quantity").alias("skuquantity"),
    ).alias("s")
    cond = (
        (F.col("t.entry_no") == F.col("s.entry_number"))
        & (F.col("t.hs_code") == F.col("s.hs_code_clean"))
        & (F.col("t.hs_code2").isNull() | (F.col("t.hs_code2") == F.col("s.sku_hs_code2")))
    )
    j = lines.join(skus, cond, "left")
    return j.select(
        "t.entry_no", "t.entry_port", "t.import_date", "t.importer", "t.total_value",
        "t.total_duty", "t.total_mpf", "t.total_hmf", "t.line", "t.hs_code", "t.hs_code2",
        "t.quantity_1", "t.unit_1", "t.entered_value", "t.adv_rate", "t.adv_rate2",
        _other_fees().alias("other_fees"),
        "s.po_numbers", "s.flex_id", "s.productcode", "s.alliancestylecode", "t.description",
        "s.skuquantity",
        K.sku_uom(F.col("t.unit_1")).alias("sku_uom"),
        K.unit_price("t.entered_value", "t.quantity_1", "t.unit_1").alias("importunitprice"),
        "t.entry_date",
    )


def entry_unit_quantities(entry_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Imported units per entry, line and base code (dozens as pieces)."""
    return (
        _base_lines(entry_lines, cfg)
        .groupBy("entry_no", "line", F.col("tariff_no").alias("hs_code"))
        .agg(F.max("unit_1").alias("unit_1"),
             F.sum(K.units()).alias("units"),
             F.sum("entered_value").alias("entered_value"))
    )


# ---------------------------------------------------------------- eligibility

def blocked_entries(sku_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """Distinct entry numbers carrying a SKU line from a blocked vendor.

    The raw PO field is tested, so a PO recovered from the SKU text never blocks. A
    NULL entry number of a blocked line is kept as one NULL row.
    """
    return (sku_lines
            .where(K.blocked_po("po_numbers", cfg.blocked_po_prefixes, cfg.blocked_po_substrings))
            .select("entry_number").distinct())


def drop_blocked(rows: DataFrame, blocked: DataFrame, sql_null_rules: bool = True) -> DataFrame:
    """``rows`` whose ``entry_no`` is ``NOT IN`` the blocked entry numbers.

    SQL ``NOT IN`` semantics without a forced broadcast: the non-NULL blocked keys
    are removed by an ordinary anti join, which Spark may shuffle; a scalar summary
    of the blocked set applies the NULL rules (a NULL blocked key empties the result;
    a NULL ``entry_no`` survives only when nothing is blocked). With
    ``sql_null_rules`` False only the anti join applies: NULLs block nothing.
    """
    keys = blocked.where(F.col("entry_number").isNotNull())
    if not sql_null_rules:
        return rows.join(keys, rows["entry_no"] == keys["entry_number"], "left_anti")
    mode = blocked.select(
        F.when(F.count_if(F.col("entry_number").isNull()) > 0, F.lit(0))
        .when(F.count(F.lit(1)) == 0, F.lit(2))
        .otherwise(F.lit(1))).scalar()
    kept = rows.join(keys, rows["entry_no"] == keys["entry_number"], "left_anti")
    return kept.where((mode == 2) | ((mode == 1) & F.col("entry_no").isNotNull()))


def eligible_imports(imports_final_df: DataFrame, sku_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """The period's import lines whose entry has no SKU line from a blocked vendor."""
    rows = imports_final_df.where(in_period("entry_date", cfg.period))
    return drop_blocked(rows, blocked_entries(sku_lines, cfg)).select(*schemas.names(schemas.IMPORTS_FINAL))


def eligible_imports_all(imports_final_df: DataFrame, sku_lines: DataFrame, cfg: ClaimConfig = DEFAULT,
                         sql_null_rules: bool = True) -> DataFrame:
    """Union of ``eligible_imports`` over every period: all dated lines, unblocked.

    Blocking does not depend on the period, so the union over quarters is a single
    pass instead of one job per quarter.
    """
    rows = imports_final_df.where(F.col("entry_date").isNotNull())
    return drop_blocked(rows, blocked_entries(sku_lines, cfg), sql_null_rules).select(
        *schemas.names(schemas.IMPORTS_FINAL))


def import_report(history: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """The period's history rows by entry date, entry number and numeric line."""
    return (history.where(in_period("entry_date", cfg.period))
            .orderBy(F.col("entry_date").asc_nulls_last(), F.col("entry_no").asc_nulls_last(),
                     F.col("line").try_cast("int").asc_nulls_last()))


# ---------------------------------------------------------------- quarterly deliveries

def _of_delivery(df: DataFrame, entry: str, date: str) -> DataFrame:
    """Dated rows with the quarter they are delivered in put before their entry number, so joins by entry stay within a delivery."""
    return df.where(F.col(date).isNotNull()).withColumn(
        entry, F.concat(F.trunc(date, "quarter").cast("string"), F.lit("|"), F.col(entry)))


def delivered_imports(entry_lines: DataFrame, sku_lines: DataFrame, po_items: DataFrame, factory_pos: DataFrame,
                      cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """``imports_final`` of every quarterly delivery, in one pass.

    A delivery holds the entry lines of one quarter by entry date and the SKU lines
    cleared in it. Each sees nothing of the others; rows without a date never arrive.
    """
    skus = sku_map(with_row_id(_of_delivery(sku_lines, "entry_number", "cleared_customs_date")), po_items, factory_pos, cfg)
    rows = imports_final(_of_delivery(entry_lines, "entry_no", "entry_date"), skus, cfg)
    return rows.withColumn("entry_no", F.substr("entry_no", F.lit(len("2023-04-01|") + 1)))


def eligible_deliveries(imports: DataFrame, sku_lines: DataFrame, cfg: ClaimConfig = DEFAULT) -> DataFrame:
    """``eligible_imports`` of every delivery. A blocked line without entry number empties its own quarter only."""
    blocked = sku_lines.where(K.blocked_po("po_numbers", cfg.blocked_po_prefixes, cfg.blocked_po_substrings)).select(
        F.trunc("cleared_customs_date", "quarter").alias("_quarter"), F.col("entry_number").alias("_entry")).distinct()
    quarters = blocked.groupBy(F.col("_quarter").alias("_of")).agg(F.max(F.col("_entry").isNull()).alias("_unknown"))
    rows = imports.withColumn("_q", F.trunc("entry_date", "quarter"))
    rows = rows.join(blocked, (F.col("_q") == F.col("_quarter")) & (F.col("entry_no") == F.col("_entry")), "left_anti")
    rows = rows.join(quarters, F.col("_q") == F.col("_of"), "left")
    return rows.where(F.col("_unknown").isNull() | (~F.col("_unknown") & F.col("entry_no").isNotNull())).select(*imports.columns)
