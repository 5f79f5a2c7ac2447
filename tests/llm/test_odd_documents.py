"""Documents without an id, repeated rows and different texts under one id; long lists of rules and large benchmarks."""

import random
from collections import Counter

import pytest

from palettespark.llm import fm_index, pivotal_mixing, simhash_trie, url_cascade

DOCUMENTS = "doc_id long, text string, source string, __text string"


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(8)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(30))
    same = text()
    rows = [(1, text(), "s", ""), (1, text(), "s", ""), (None, text(), "s", ""), (None, text(), None, ""), (2, same, "t", ""), (3, same, "t", ""), (None, same, "t", ""),
            (4, None, "t", ""), (None, None, "t", "")] + [(9, text(), "t", "")] * 4
    return spark.createDataFrame(rows, DOCUMENTS)


def test_each_text_keeps_one_document(documents):
    kept = simhash_trie.keep_one_each(documents).collect()
    rows = documents.collect()
    assert Counter(r["text"] for r in kept) == Counter({r["text"] for r in rows})
    assert {r["doc_id"] for r in kept if r["text"] == rows[4]["text"]} == {2} and {r["doc_id"] for r in kept if r["text"] is None} == {4}


def test_the_mix_has_a_row_per_document(documents):
    rows = pivotal_mixing.mix(documents).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in documents.collect())
    assert all(r["copies"] is not None and r["size"] == (30 if r["size"] else 0) for r in rows)
    wanted = Counter()
    for r in rows:
        wanted[r["doc_id"]] += r["copies"]
    taken = pivotal_mixing.take(documents)
    assert Counter(r["doc_id"] for r in taken.collect()) == +wanted and taken.columns == documents.columns


def test_long_rule_lists_match_brute_force(spark):
    draw = random.Random(9)
    host = lambda: ".".join(draw.choice(["a", "b", "c", "d1", "e2"]) for _ in range(draw.randint(1, 4)))
    rules = {(host(), "/" + draw.choice(["", "x/", "y/", "x/y/"])): draw.choice(["allow", "block"]) for _ in range(600)}
    urls = [f"http://{host()}/{draw.choice(['', 'x/', 'y/', 'x/y/', 'z'])}" for _ in range(2000)]
    judged = url_cascade.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [(v, h, p) for (h, p), v in rules.items()])
    for r in judged.collect():
        name, path = r["url"][7:].split("/", 1)
        fits = [(len(h + p), len(h), v, h + p) for (h, p), v in rules.items() if ("." + name).endswith("." + h) and ("/" + path).startswith(p)]
        assert (r["verdict"], r["rule"]) == (max(fits)[2:] if fits else ("allow", None))


def test_a_benchmark_in_blocks_gives_the_same_passages(spark):
    draw = random.Random(10)
    text = lambda n: " ".join(draw.choice(["a", "b", "c"]) for _ in range(n))
    benchmark = spark.createDataFrame([(draw.choice([k, None]), text(draw.randint(0, 9))) for k in range(30)], "item_id long, text string")
    documents = spark.createDataFrame([(k, text(draw.randint(0, 60))) for k in range(40)] + [(99, None)], "doc_id long, text string")
    whole = fm_index.find_passages(documents, benchmark, 5).collect()
    assert sorted(fm_index.find_passages(documents, benchmark, 5, block_bytes=100).collect()) == sorted(whole)
    assert sum(len(r["passages"]["spans"]) for r in whole) > 40
