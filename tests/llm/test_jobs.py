"""The digests that the jobs return."""
import hashlib

from dutytrace.llm import jobs


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made up for the test: no address, number or key below is real.
    texts = ["write to a.b@example.org or 10.0.0.1, then c@example.org", "call +1 (555) 010-9999", "nothing here", None, ""]
    rows = [(k, x, "en", "web", 0) for k, x in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    assert [tuple(found[k][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")) for k in range(5)] == [
        (2, 1, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert found[0].base_sha256 == hashlib.sha256(b"email:9:24,email:43:56,ip:28:36").hexdigest()
    assert found[3].spans == "" and found[3].base_sha256 == hashlib.sha256(b"").hexdigest()
