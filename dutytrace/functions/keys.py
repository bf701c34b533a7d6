"""Normal forms of the text keys that link SKU lines, entries, POs and serials.

Every function returns a ``Column`` built from built-in Spark expressions, so the
rules run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """``upper(trim(c))``: the normal form used for PO numbers and product codes."""
    return F.upper(F.trim(_c(c)))


def field(c: str | Column, delimiter: str, n: int) -> Column:
    """The ``n``-th ``delimiter``-separated field, counted from 1; ``''`` past the end."""
    return F.split_part(_c(c), F.lit(delimiter), F.lit(n))


def strip_all(c: str | Column, text: str) -> Column:
    return F.replace(_c(c), F.lit(text), F.lit(""))


def sku_po(po_numbers: str | Column = "po_numbers", sku: str | Column = "sku") -> Column:
    """Normalised master PO of a SKU line.

    A blank PO field falls back to the SKU text before its first ``/`` (the whole SKU
    when it has none). A NULL field stays NULL: the fallback fires on blank only.
    """
    po = _c(po_numbers)
    return F.when(F.trim(po) == "", norm(field(sku, "/", 1))).otherwise(norm(po))


def sku_text(sku: str | Column = "sku") -> Column:
    """SKU text with each line feed replaced by one space (carriage returns stay)."""
    return F.replace(_c(sku), F.lit("\n"), F.lit(" "))


def pair_hs_codes(hs_code: str | Column = "hs_code") -> Column:
    """Regroup a ``;`` list of tariff codes into ``a,b`` or ``a,b | c,d``.

    No ``;``: the text unchanged. One: ``trim(f1),trim(f2)``. More: the first four
    fields as two pairs; later codes are lost.
    """
    hs = _c(hs_code)
    k = F.regexp_count(hs, F.lit(";"))
    f = lambda n: F.trim(field(hs, ";", n))
    first = F.concat(f(1), F.lit(","), f(2))
    return (
        F.when(k == 1, first)
        .when(k > 1, F.concat(first, F.lit(" | "), f(3), F.lit(","), f(4)))
        .otherwise(hs)
    )


def hs_pairs(hs_code_raw: str | Column = "hs_code_raw", max_pairs: int = 2) -> Column:
    """Distinct non-blank tariff pairs of a regrouped code list, trimmed and lower-cased.

    An array column: exploding it gives one row per pair, and a line without pairs
    (blank or NULL code list) gives none.
    """
    raw = _c(hs_code_raw)
    parts = F.array(*[F.lower(F.trim(field(raw, "|", n))) for n in range(1, max_pairs + 1)])
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def hs_code_part(hs_code_parsed: str | Column, n: int) -> Column:
    """Comma field ``n`` of a tariff pair with dots removed, trimmed; ``''`` if absent."""
    return F.trim(field(strip_all(hs_code_parsed, "."), ",", n))


def sku_style(sku: str | Column = "sku") -> Column:
    """Style-and-colour code from SKU text: comma field 3, then field 4 without hyphens,
    upper-cased, with spaces, line feeds and carriage returns removed.

    Example: ``x,y, MCK16-F21 ,Caramel-Brown`` gives ``MCK16-F21CARAMELBROWN``.
    """
    code = F.concat(field(sku, ",", 3), strip_all(field(sku, ",", 4), "-"))
    for space in (" ", "\n", "\r"):
        code = strip_all(code, space)
    return F.upper(code)


def po_style(factory_style: str | Column, item_style: str | Column,
             stylenum: str | Column, color: str | Column) -> Column:
    """Style-and-colour code of a PO item, from the first of three sources that is set.

    1. the factory PO's style, upper-cased, without spaces;
    2. the PO item's style without spaces, upper-cased;
    3. ``stylenum`` with spaces as hyphens followed by ``color``, upper-cased. Spaces
       inside the colour stay, so multi-word colours never meet a SKU style here.
    """
    first = F.nullif(strip_all(norm(factory_style), " "), F.lit(""))
    second = F.nullif(strip_all(F.trim(_c(item_style)), " "), F.lit(""))
    third = F.concat(F.replace(F.trim(_c(stylenum)), F.lit(" "), F.lit("-")), F.trim(_c(color)))
    return F.coalesce(first, F.upper(F.coalesce(second, third)))


def blocked_po(po_numbers: str | Column, prefixes: Sequence[str], substrings: Sequence[str]) -> Column:
    """True when a raw PO field names a vendor excluded from direct identification."""
    po = _c(po_numbers)
    test = F.when(po.isNotNull(), F.lit(False))
    for p in prefixes:
        test = test | norm(po).startswith(p)
    for s in substrings:
        test = test | po.ilike(f"%{s}%")
    return test


def serial_key(serialnumber: str | Column = "serialnumber") -> Column:
    """Join key of a shipped serial: the text with every lower-case ``s`` removed."""
    return strip_all(serialnumber, "s")


def unit_region(ismexicoserial: str | Column = "ismexicoserial") -> Column:
    """Region of a received unit: ``-MX`` for Mexico serials, else ``-US``."""
    return F.when(_c(ismexicoserial) == 1, F.lit("-MX")).otherwise(F.lit("-US"))


def factory_region(masterfponum: str | Column = "masterfponum") -> Column:
    """Region of a factory PO from the suffix of its master number; ``-US`` by default."""
    tail = F.right(norm(masterfponum), F.lit(3))
    return F.when(tail.isin("-US", "-MX"), tail).otherwise(F.lit("-US"))


def units(quantity: str | Column = "quantity_1", unit: str | Column = "unit_1") -> Column:
    """Whole imported units: dozens converted to pieces, rounded half up."""
    mult = F.when(_c(unit) == "DOZ", F.lit(12)).otherwise(F.lit(1))
    return F.round(_c(quantity) * mult, 0)


def sku_uom(unit: str | Column = "unit_1") -> Column:
    """Unit of measure on the claim: pairs stay pairs, dozens and numbers become pieces."""
    u = _c(unit)
    return F.when(u == "PRS", F.lit("PRS")).when(u.isin("DOZ", "NO"), F.lit("PCS")).otherwise(F.lit(""))


def unit_price(value: str | Column = "entered_value", quantity: str | Column = "quantity_1",
               unit: str | Column = "unit_1") -> Column:
    """Entered value per whole unit; NULL when the units round to 0 or are unknown."""
    return _c(value) / F.nullif(units(quantity, unit), F.lit(0.0))
