"""Fill-in-the-middle outputs against a plain arrangement of the same draws."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from palettespark.llm import fill_in_middle

DOCUMENTS = "doc_id long, text string, place string"  # ``place`` also is a name that the operator uses


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def arranged(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(units), form, len(p), len(m), sha(output), sha(text)


def test_outputs_and_restored_texts(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choice("aB cé\n<PSM>😀1") for _ in range(draw.randint(0, 90))) for _ in range(300)]
    texts += [None, "", "one", "<", "a<P>b", "<<P", " ", "".join(draw.choice("ab é") for _ in range(70_000))]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[3]), (4, "same id, other text"), (None, "no id"), (None, None), (2 ** 60 + 1, "far id")]
    documents = spark.createDataFrame([(k, t, "x") for k, t in rows], DOCUMENTS).repartition(5)
    got = fill_in_middle.fill_in_middle(documents)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((arranged(k, t or "") for k, t in rows), key=repr)
    assert fill_in_middle.fill_in_middle(documents.limit(0)).count() == 0


def test_pieces_join_to_the_output(spark):
    text = "The quick brown fox " * 2000
    documents = spark.createDataFrame([(k, text, "x") for k in range(8)], DOCUMENTS)
    joined = (fill_in_middle.output_pieces(documents).groupBy("doc_id")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "piece"))), lambda p: p["piece"]), "").alias("text")))
    assert {r["doc_id"]: sha(r["text"]) for r in joined.collect()} == {k: arranged(k, text)[5] for k in range(8)}


def test_units_across_slices(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "SLICE", 3)
    text = "abcd ef1ghijkl  Zz"
    starts = [int(s) for part in fill_in_middle.unit_starts(text) for s in part]
    assert starts == [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
