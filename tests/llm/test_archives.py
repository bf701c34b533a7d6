"""Web archives: what is written can be read back, byte for byte."""
import hashlib
import io
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from dutytrace.llm import archives


def test_round_trip(spark, workspace):
    long = "é" * 60
    rows = [(5, "http://a/x", long), (2, None, long), (9, "http://b/ c", long), (3, "http://b", "short"), (4, "http://b", "short"),
            (7, "http://b", None), (8, "http://b", ""), (1, "http://b", "z" * 3_000_000 + "\r\n\r\n"), (6, "http://b", "y" * 100), (10, "u", "y" * 99)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash")).repartition(3)
    found = {r["id"]: r for r in archives.read(archives.write(df, f"{workspace}/archives")).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        body, row = (html or "").encode(), found[page]
        assert (row["payload_bytes"], row["digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        revisit = html == long and page != 2
        assert (row["kind"], row["refers_to"]) == (("revisit", 2) if revisit else ("response", None))
        assert row["payload"] == (None if revisit else html or "")


def test_empty_table(spark, workspace):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read(archives.write(df, f"{workspace}/archives")).count() == 0


def test_members_agree_with_zipfile():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        with package.open("big", "w", force_zip64=True) as member:
            member.write(b"0123")
        package.writestr("packed", b"a" * 1000, zipfile.ZIP_DEFLATED)
        package.writestr("ü", b"xyz")
        package.comment = b"closing words"
    file = pa.PythonFile(io.BytesIO(data.getvalue()), "r")
    found = archives.members(file)
    assert {n: file.read_at(m.size, m.start) for n, m in found.items()} == {"big": b"0123", "ü": b"xyz"}
