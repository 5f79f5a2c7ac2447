"""Corpus operators on small made-up rows, against brute-force answers."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from palettespark.llm import (char_tagger, fm_index, fuzzy_lines, graph_search, page_layout, pivotal_mixing, private_spans,
                              rule_ensemble, simhash_trie, url_cascade, vector_packing)
from palettespark.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, source string, size string"  # ``size`` also is a name that operators use


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 60))) for _ in range(60)]
    texts += texts[:5] + [texts[7]] * 20 + [None, "", "  \n ", " ".join(word() for _ in range(30_000))]
    return spark.createDataFrame([(k, t, ["s1", "s2", None][k % 3], "x") for k, t in enumerate(texts)], DOCUMENTS).cache()


def test_packing_balances_and_numbers_without_gaps(spark, documents):
    rows = vector_packing.shard_slots(documents, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(documents.count()))
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert vector_packing.shard_slots(documents.limit(0), 4).count() == 0
    assert set(vector_packing.shard_documents(documents, 4).columns) == {*documents.columns, "shard"}


def test_placing_evens_out_bytes():
    items = np.random.default_rng(0).pareto(1.5, (2000, 3)) + 1
    loads = np.bincount(vector_packing.place(items, 8), items[:, 0], 8)
    assert loads.max() / loads.min() < 1.01


def test_trie_finds_all_near_pairs():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([prints, prints ^ np.uint64(5), prints ^ np.uint64(1 << 40)]))
    i, j = simhash_trie.trie_pairs(prints, np.array([0]), np.array([len(prints)]), 3)
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 3, 1))
    assert {tuple(sorted(p)) for p in zip(i.tolist(), j.tolist())} == set(map(tuple, near.tolist()))


def test_large_buckets_are_split_without_losing_links(spark):
    prints = np.random.default_rng(3).integers(0, 1 << 48, 40)  # all agree on the first block of bits
    prints = np.unique(np.concatenate([prints, prints[:20] ^ 7, prints[:10] ^ (1 << 45) ^ 1]))
    links = simhash_trie.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints], "print long"), most=50)
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    root = {int(p): int(p) for p in prints}
    for _ in prints:
        root = {p: min(root[q] for q in root if (p ^ q).bit_count() <= 3) for p in root}
    assert got == {p: r for p, r in root.items() if sum(r == x for x in root.values()) > 1}


def test_near_duplicates_keep_one(spark, documents):
    groups = {r["doc_id"]: r["component_id"] for r in simhash_trie.near_duplicates(documents).collect()}
    assert groups[60] == 0 and groups[70] == 7 and groups[85] == groups[86] == groups[87]
    kept = simhash_trie.keep_one_each(documents.union(documents))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values())) and kept.columns == documents.columns


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "b.a.com", "/x/")]
    urls = {"http://A.com/x/1": "block", "http://b.a.com/x/?q": "allow", "http://aa.com/x/": "allow", "ftp://a.com": "allow", None: "allow",
            "no address": "allow", "http://c.a.com/x/y#z": "block", "http://a.com/X/": "allow"}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    got = {r["url"]: (r["verdict"], r["rule"]) for r in url_cascade.judge_urls(pages, rules).collect()}
    assert {u: v for u, (v, _) in got.items()} == urls and got["ftp://a.com"][1] is None and got["http://aa.com/x/"][1] == "com/"


def test_rules_learn_a_conjunction(spark):
    x = np.random.default_rng(5).random((3000, len(rule_ensemble.STATISTICS)))
    y = ((x[:, 1] > 0.4) & (x[:, 4] <= 0.7)).astype(float)
    model = rule_ensemble.fit_rules(x[:2000], y[:2000])
    held_out = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x[2000:], y[2000:])], [*rule_ensemble.STATISTICS, "y"])
    row = F.struct(*rule_ensemble.STATISTICS)
    assert held_out.where((model.score(row) >= 0.5).cast("int") == F.col("y")).count() > 950
    assert rule_ensemble.fit_rules(x[:0], y[:0]).intercept == 0


def test_passages_equal_brute_force():
    draw = random.Random(3)
    for _ in range(20):
        texts = [None, "", *(" ".join(draw.choice(["a", "B", "dé", "x1", "zz"]) for _ in range(draw.randint(0, 40))) for _ in range(12))]
        items = [(k, " ".join(draw.choice(["a", "b", "dé", "X1"]) for _ in range(draw.randint(0, 7)))) for k in range(5)]
        for text, (n, spans, found) in zip(texts, fm_index.search_shard(texts, fm_index.Phrases(items, 4))):
            words, hit, names = (text or "").lower().split(), set(), set()
            for name, item in items:
                item = item.lower().split()
                for phrase in (item[k: k + 4] for k in range(max(1, len(item) - 3)) if item):
                    for at in range(len(words) - len(phrase) + 1):
                        if words[at: at + len(phrase)] == phrase:
                            hit.update(range(at, at + len(phrase)))
                            names.add(str(name))
            assert (n, {k for a, b, *_ in spans for k in range(a, b)}, found) == (len(words), hit, sorted(names))


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two, THREE four! and that"), (2, "one two three four"), (3, None), (4, "clean")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in fm_index.remove_passages(docs, spark.createDataFrame([(1, "one two three four")], "item_id long, text string"), 4).collect()}
    assert got == {1: "Keep this. \n! and that", 3: None, 4: "clean"}


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog and then it runs back home to sleep under the old tree"
    docs = spark.createDataFrame([(1, f"first\n{line}\n"), (2, f"{line}!\nother words here"), (3, None), (4, "First"), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["dropped"]) for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert got == {1: (f"first\n{line}\n", []), 2: ("other words here", [0]), 3: (None, []), 4: ("", [0]), 5: ("", [])}


def test_repeated_lines_are_those_that_all_pairs_would_link(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6)))
    seeds = [[word() for _ in range(60)] for _ in range(4)]
    chain, texts = list(seeds[0]), []
    for _ in range(40):  # each line differs little from the one before it, the last wholly from the first
        chain[draw.randrange(60)] = word()
        texts.append(" ".join(chain))
    for _ in range(80):
        line = list(draw.choice(seeds[1:]))
        line[draw.randrange(60)] = word()
        texts.append(" ".join(line))
    for words in (2, 3, 5, 10, 20, 50):
        for _ in range(12):
            line = [word() for _ in range(words)]
            one_word, typing = list(line), list(" ".join(line))
            one_word[draw.randrange(words)] = word()
            for at in draw.sample(range(len(typing)), len(typing) // 10):
                typing[at] = draw.choice("abcdefgh")
            texts += [" ".join(line), " ".join(one_word), "".join(typing)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    pairs = docs.toDF("a", "x").join(docs.toDF("b", "y"), F.expr("a < b AND levenshtein(x, y) <= 0.2 * greatest(length(x), length(y))"))
    root = {k: k for k in range(len(texts))}
    for a, b in pairs.select("a", "b").collect():
        low, high = sorted((root[a], root[b]))
        root = {k: low if r == high else r for k, r in root.items()}
    want = {k for k, r in root.items() if r != k}
    assert 200 < len(want) < len(texts) - 40
    assert {r["doc_id"] for r in fuzzy_lines.repeated_lines(docs).collect()} == want


def test_mix_meets_targets(spark, documents):
    rows = pivotal_mixing.mix(documents, group=8).collect()
    assert len(rows) == documents.count() and {r["doc_id"]: r["copies"] for r in rows} == {r["doc_id"]: r["copies"] for r in pivotal_mixing.mix(documents, group=8).collect()}
    for source in ("s1", "s2", None):
        own = [r for r in rows if r["source"] == source]
        assert all(0 <= r["copies"] <= 3 for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert pivotal_mixing.mix(documents.limit(0)).count() == 0


def test_tagger_gradient_matches_differences():
    """Hidden states are single precision, which bounds how closely differences can agree."""
    draw = np.random.default_rng(0)
    model, x, y = char_tagger.CharTagger(5, 3, 4), draw.integers(0, 5, (7, 3)), draw.integers(0, 3, (7, 3))
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    _, grad = model.gradient(x, y)
    for name, value in model.p.items():
        at = tuple(draw.integers(0, n) for n in value.shape)
        value[at] += 1e-3
        up = model.gradient(x, y)[0]
        value[at] -= 2e-3
        assert abs((up - model.gradient(x, y)[0]) / 2e-3 - grad[name][at]) < 1e-3
        value[at] += 1e-3


def test_exact_spans():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice("a@.b1 -") for _ in range(draw.randint(0, 25)))
        assert [s[1:] for s in private_spans.exact_spans(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)]
    # made-up values
    text = "é jo@x.org, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (415) 555-0199"
    assert [(k, text[a:b]) for k, a, b in private_spans.exact_spans(text)] == [
        ("email", "jo@x.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-0199")]


def test_tagger_finds_whole_addresses(spark):
    # made-up addresses
    draw = random.Random(4)
    name = lambda least, most: "".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(least, most)))
    texts = [f"{name(3, 9)} {name(2, 6)} {name(3, 12)}.{name(3, 12)}@{name(4, 9)}-{name(4, 9)}.{draw.choice(['com', 'de', 'org'])} {name(2, 7)} {name(3, 9)}" for _ in range(400)]
    tagger = char_tagger.CharTagger(private_spans.CLASSES, 2 * len(private_spans.KINDS) + 1).fit(*private_spans.training_windows(texts))
    for address in ("jane @ example-company.com", "maximilian.mustermann @ gmx.de"):
        text = f"please write to {address}, about the garden"
        (start, end), = private_spans.regions(text)
        assert address in text[start:end]
        found = private_spans.find_private(spark.createDataFrame([(text,)], "text string"), tagger).first()["private"]
        assert [text[s["start"]: s["end"]] for s in found] == [address]
    assert private_spans.regions("a1" * 50_000) == [(0, 100_000)]


def test_layout():
    page = """<head><title>no</title></head><h1>Head <b>line</b></h1><p>One<br>two<p hidden>no<ul><li>a<li>b<ol start=3><li>i<li>j</ol></ul>
<table><tr><th>Name<th>N<tr><td>long name<td>1</table><div style="display: none">no<p>no</div>&copy; end"""
    assert page_layout.visible_text(page) == "Head line\n\nOne\ntwo\n\n- a\n- b\n  3. i\n  4. j\nName       N\nlong name  1\n© end"
    assert page_layout.visible_text(None) == page_layout.visible_text("<script>x") == ""
    assert page_layout.visible_text("<b>" * 5000 + "deep") == "deep"


def test_layout_of_pages_that_leave_out_the_end_of_the_head():
    assert page_layout.visible_text("<html><head><title>T</title><h1>Hi</h1><p>text") == "Hi\n\ntext"
    assert page_layout.visible_text("<head>\n<meta charset=utf-8><style>p {}</style><template><p>no</template>\nText <b>only</b>") == "Text only"


def test_layout_shows_formulas_drawn_text_and_form_values():
    shown = {"<p style='color: red; backface-visibility: hidden'>front": "front", "<p style='color: red; Visibility:hidden'>no": "",
             "so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math>.": "so x=1.",
             "<svg><title>no</title><defs><text>no</text></defs>no<text>Jan</text><text>F<tspan>eb</tspan></text></svg> end": "Jan Feb end",
             "<p>Note<textarea>one\n  two</textarea>": "Note\none\n  two",
             "In <select><option>red<option selected>blue</select> or <select><option disabled>pick<option>S<option>M</select>": "In blue or S",
             "<select multiple><option>a</option><option>b</option></select>": "a b"}
    assert {page: page_layout.visible_text(page) for page in shown} == shown


def test_layout_of_folded_and_hidden_parts():
    shown = {"a<details>no<summary>more</summary>no<p>no</details>b": "a\nmore\nb", "<details open><summary>more</summary>yes</details>b": "more\nyes\nb",
             "x<dialog>no</dialog><dialog open>yes</dialog>": "x\nyes", "<input type=submit value=Go><input type=reset><input type=hidden value=no>": "Go Reset",
             "<div style='visibility: hidden'>no <b style='visibility: visible'>yes</b> no</div>end": "yes\nend",
             "<div style='display: none'>no <b style='visibility: visible'>no</b></div>end": "end"}
    assert {page: page_layout.visible_text(page) for page in shown} == shown


def test_cells_over_several_columns():
    page = "<table><tr><td colspan=2>both<td>x<tr><td>first<td>second<td>y<tr><td colspan=1000>all<td>z</table>"
    assert page_layout.visible_text(page) == "both           x\nfirst  second  y\n" + "all".ljust(17) + "z"


def test_layout_time_grows_with_the_page():
    """Each of these pages would take minutes if a tag looked at all open elements."""
    assert page_layout.visible_text("<b>" * 100_000 + "deep") == "deep"
    assert page_layout.visible_text("<i><table><td>" + "<b>" * 50_000 + "</i>" * 50_000 + "deep") == "deep"


def test_nearest(spark):
    draw = np.random.default_rng(2)
    points = [[float(x) for x in draw.standard_normal(8).astype(np.float32)] for _ in range(400)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None], [float("inf")] * 8]
    vectors = spark.createDataFrame(list(enumerate(points + [points[0]] * 30 + odd)), "id long, vector array<float>")
    found = graph_search.nearest(vectors, vectors.where("id % 40 = 0").withColumnRenamed("id", "query_id"), 5).collect()
    every, hits = np.array(points + [points[0]] * 30), 0
    for query in range(0, 430, 40):
        away = np.sqrt(((every - every[query]) ** 2).sum(1))
        away[query] = np.inf
        want = np.lexsort((np.arange(len(away)), away))[:5].tolist()
        hits += len(set(want) & {r["id"] for r in found if r["query_id"] == query})
    assert hits >= 0.9 * 5 * 11 and [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == [400, 401, 402, 403, 404]


def test_repeated_and_nameless_vectors(spark):
    """A row that occurs twice is asked and found once; one id may stand for two vectors."""
    rows = [(k, [float(k), 1.0]) for k in range(1, 8)] + [(1, [1.0, 1.0])] * 3 + [(2, [2.0, 1.0]), (5, [1.0, 1.5]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    found = graph_search.nearest(vectors, vectors.where("id IN (1, 7) OR id IS NULL").withColumnRenamed("id", "query_id"), 3).collect()
    assert sorted((r["query_id"], r["rank"], r["id"], r["score"]) for r in found) == [
        (1, 1, 5, 0.5), (1, 2, 2, 1.0), (1, 3, 3, 2.0), (7, 1, 6, 1.0), (7, 2, 5, 2.0), (7, 3, 4, 3.0)]
    assert graph_search.nearest(vectors.limit(0), vectors.limit(0).withColumnRenamed("id", "query_id")).count() == 0
