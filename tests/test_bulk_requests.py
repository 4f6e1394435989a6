import glob
import json
from collections import Counter

from changelens import jobs
from changelens.sinks import documents
from tests.conftest import data_dir


def test_requests_stay_below_the_limit(spark):
    """Made-up documents, some longer than a request may be."""
    sizes = [10, 300, 900, 40, 2500, 501, 499, 77, 1100] * 30
    rows = [(f"i{k % 2}", f"é{k}", json.dumps("x" * n)) for k, n in enumerate(sizes)]
    packed = documents.packed(spark.createDataFrame(rows, "index_name string, doc_id string, doc string"), limit=1000).collect()
    assert sorted((r.index_name, r.doc_id, r.doc) for r in packed) == sorted(rows)
    total, count = Counter(), Counter()
    for r in packed:
        action = json.dumps({"index": {"_index": r.index_name, "_id": r.doc_id}}, ensure_ascii=False, separators=(",", ":"))
        total[r.index_name, r.request_no] += len(f"{action}\n{r.doc}\n".encode())
        count[r.index_name, r.request_no] += 1
    assert all(n <= 1000 or count[key] == 1 for key, n in total.items())
    for index in ("i0", "i1"):
        assert sum(key[0] == index for key in total) <= 1 + sum(n for key, n in total.items() if key[0] == index) / 500


def test_bodies_hold_each_document_once(spark, scratch_dir):
    base = data_dir("odd")
    docs = documents.revenue_documents(jobs.revenue_by_window_booked(spark, base)).unionByName(documents.order_documents(jobs.enriched_orders(spark, base)))
    rows = documents.write_requests(spark, docs, scratch_dir)
    found = []
    for path in glob.glob(f"{scratch_dir}/requests/*/*.txt"):
        text = open(path, encoding="utf-8").read()
        assert text.endswith("\n") and not text.endswith("\n\n")
        lines = text[:-1].split("\n")
        found += [(json.loads(a)["index"]["_index"], json.loads(a)["index"]["_id"], doc) for a, doc in zip(lines[::2], lines[1::2], strict=True)]
    assert sorted(found) == sorted((r.index_name, r.doc_id, r.doc) for r in rows.collect())
    assert any(i.endswith("_HOME") and i[10] == "T" for _, i, _ in found)
