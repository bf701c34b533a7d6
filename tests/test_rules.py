"""Rule cases on small made-up rows, one behaviour each."""

import datetime as dt

from pyspark.sql import functions as F

from dutytrace import schemas
from dutytrace.functions import keys as K
from dutytrace.operators import claims, exports, imports


def one(spark, expr, schema, *rows):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_po_clean(spark):
    got = one(spark, K.sku_po(), "po_numbers string, sku string",
              (" ab1 ", "x"), (" ", "m9/x,y"), (None, "m9/x,y"), ("", "NOSLASH,x"))
    assert got == ["AB1", "M9", None, "NOSLASH,X"]


def test_hs_pairs(spark):
    df = spark.createDataFrame([("6204.43.4030",), ("6204.43.4030; 9903.88.15",), ("1;2;3",), ("1;2;3;4;5",),
                                ("1;2;1;2",), ("1;2;",), ("",), (None,)], "hs_code string")
    rows = (df.select("hs_code", F.explode_outer(K.hs_pairs(K.pair_hs_codes())).alias("p"))
            .select("hs_code", K.hs_code_part("p", 1).alias("a"), K.hs_code_part("p", 2).alias("b")).collect())
    got = {}
    for r in rows:
        got.setdefault(r.hs_code, []).append((r.a, r.b) if r.a is not None else None)
    assert got["6204.43.4030"] == [("6204434030", "")]
    assert got["6204.43.4030; 9903.88.15"] == [("6204434030", "99038815")]
    assert got["1;2;3"] == [("1", "2"), ("3", "")]
    assert got["1;2;3;4;5"] == [("1", "2"), ("3", "4")]
    assert got["1;2;1;2"] == [("1", "2")]
    assert got["1;2;"] == [("1", "2"), ("", "")]
    assert got[""] == [None] and got[None] == [None]


def test_sku_style(spark):
    got = one(spark, K.sku_style("sku"), "sku string", ("x,y, MCK16-F21 ,Caramel-Brown\r",), ("x,y",),
              ("x,y,ab 1,é-x",))
    assert got == ["MCK16-F21CARAMELBROWN", "", "AB1ÉX"]


def test_po_style_tiers(spark):
    schema = "f string, p string, n string, c string"
    got = one(spark, K.po_style("f", "p", "n", "c"), schema,
              ("", None, "AB12 F21", "Sky Blue"), ("", "", "AB12", None), ("x y", "p", "n", "c"),
              (None, " ab c ", "n", "c"))
    assert got == ["AB12-F21SKY BLUE", None, "XY", "ABC"]


def test_blocked_po(spark):
    pred = K.blocked_po("po", ["BENNE", "SOVSK", "LANIA", "MASON", "EXFTC"], ["EXFTC", "SOVSK"])
    got = one(spark, pred, "po string", (" benne1",), ("x-exftc-1",), ("x-mason-1",), ("",), (None,))
    assert got == [True, True, False, False, None]


def test_serial_key(spark):
    got = one(spark, K.serial_key("s"), "s string", ("s12",), ("1s2",), ("S12",), ("s",))
    assert got == ["12", "12", "S12", ""]


def test_unit_price_rounding(spark):
    df = spark.createDataFrame([(0.58, "DOZ", 70.0), (0.04, "DOZ", 70.0), (3.0, None, 9.0)],
                               "quantity_1 double, unit_1 string, entered_value double")
    rows = df.select(K.unit_price(), K.sku_uom()).collect()
    assert [tuple(r) for r in rows] == [(10.0, "PCS"), (None, "PCS"), (3.0, "")]


def test_surcharge_fan_out_and_ignored_code(spark):
    base = dict.fromkeys(schemas.names(schemas.ENTRY_LINES))
    def row(tariff, line="1"):
        r = dict(base, entry_no="E", line=line, tariff_no=tariff, import_date=dt.date(2023, 1, 1))
        return tuple(r[c] for c in schemas.names(schemas.ENTRY_LINES))
    lines = spark.createDataFrame([row("6204434030"), row("99038815"), row("99038803"), row("99038809"),
                                   row(None), row("99038841", "2")], schemas.ENTRY_LINES)
    paired = imports.attach_surcharges(lines).collect()
    assert sorted(r.hs_code2 for r in paired) == ["99038803", "99038815"]


def test_not_in_null_rules(spark):
    rows = spark.createDataFrame([("A",), ("B",), (None,)], "entry_no string")
    blocked = lambda *v: spark.createDataFrame([(x,) for x in v], "entry_number string")
    assert sorted(r[0] for r in imports.drop_blocked(rows, blocked("A")).collect()) == ["B"]
    assert imports.drop_blocked(rows, blocked("A", None)).count() == 0
    got = imports.drop_blocked(rows, blocked()).collect()
    assert sorted((r[0] or "") for r in got) == ["", "A", "B"]


def test_latest_row_tie_breaks(spark):
    t = dt.datetime(2023, 5, 1, 12)
    cols = schemas.names(schemas.ENRICHED_SHIPMENTS)
    def row(shipmentid, us, country):
        r = dict.fromkeys(cols)
        r.update(serialnumber_join="1", shipmentid=shipmentid, rdate=t, us=us, customercountrycode=country,
                 sstatus="shipped")
        return tuple(r[c] for c in cols)
    df = spark.createDataFrame([row(5, 1, "US"), row(9, 0, "CA")], schemas.ENRICHED_SHIPMENTS)
    facts = exports.serial_facts(df).collect()[0]
    assert facts.latest.shipmentid == 9 and facts.firstshipmentcountry_us == 1
    hist = {r.shipmentid: r.rn for r in exports.serial_history(df).collect()}
    assert hist == {9: 1, 5: 2}


def test_pull_date_in_los_angeles():
    from dutytrace.config import ClaimConfig
    cfg = ClaimConfig(as_of=dt.datetime(2023, 7, 1, 6, 59, 59, tzinfo=dt.timezone.utc))
    assert cfg.pull_instant == dt.datetime(2023, 7, 1, 6, 59, 59)


def test_pull_date_column(spark):
    from dutytrace.config import ClaimConfig
    cfg = ClaimConfig(as_of=dt.datetime(2023, 7, 1, 6, 59, 59, tzinfo=dt.timezone.utc))
    assert spark.range(1).select(claims.pull_date(cfg)).first()[0] == dt.date(2023, 6, 30)


def test_each_vendor_prefix_is_compared_at_its_own_length(spark):
    df = spark.createDataFrame([("abc123",), ("BENNE1",), ("BENN",), ("x of one",), (None,)], "po string")
    found = [r[0] for r in df.select(K.blocked_po("po", ["BENNE", "ABC"], ["of one"])).collect()]
    assert found == [True, True, False, True, None]
