"""Secrets in texts. All credentials here are made up for the tests."""

import random
import re

from palettespark.llm import credential_links

DOCUMENTS = "doc_id long, text string, row string, kind string"  # ``row`` and ``kind`` also are names that the operator uses
KEY = "AKIA" + "ABCDEFGH12345678"
RANDOM = "Zx81mQpLr47TvWc09bNd"


def found(spark, texts):
    rows = spark.createDataFrame([(k, t, "r", "k") for k, t in enumerate(texts)], DOCUMENTS)
    result = credential_links.find_secrets(rows)
    assert result.columns == ["doc_id", "row", "kind", "secrets"]
    return {r["doc_id"]: r["secrets"] for r in result.collect()}


def named(text, secrets):
    return [(s["kind"], text[s["start"]:s["end"]]) for s in secrets]


def test_certain_kinds_match_brute_force(spark):
    """Each kind's leftmost matches in turn, without retries inside a match that is too short."""
    draw = random.Random(7)
    bits = ["token", "Secret", "api_key", "PASSWD", "=", ": ", ' = "', "'", "AKIA", "AKIAAKIA", "0123456789abcdef", "abcdef", "XYZ123", "é", " ", "\n", "ſecret"]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randint(0, 40))) for _ in range(400)] + [None, "", "a" * 100_000]
    got = found(spark, texts)
    assign = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for k, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), 1, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        spans += [(m.start(), 2, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 3, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [tuple(s)[:4] for s in got[k] if s["kind"] in credential_links.CERTAIN] == sorted(spans)


def test_weak_parts_count_only_together(spark):
    texts = [
        "pwd = hunter2",  # alone
        "user = anna\npwd = hunter2",
        f"see {RANDOM} for details",  # alone
        f"id {KEY} and {RANDOM}",
        f"https://api.example.com/v1 wants {RANDOM}",
        "user: anna wrote this text",  # no secret
        "https://example.com is a page",
        "user = anna\n\npwd = hunter2",  # other paragraph
        "user = anna" + " word" * 60 + " pwd = hunter2",  # too far
        "psql postgres://anna:hunter2@db.example.com/main",
        "user = anna and token = 0123456789abcdefXYZ",
    ]
    got = {k: named(texts[k], s) for k, s in found(spark, texts).items()}
    assert got == {
        0: [], 1: [("login", "anna"), ("pass", "hunter2")], 2: [], 3: [("access", KEY), ("random", RANDOM)], 4: [("random", RANDOM)],
        5: [], 6: [], 7: [], 8: [], 9: [("login", "anna"), ("pass", "hunter2")],
        10: [("login", "anna"), ("assign", "token = 0123456789abcdefXYZ"), ("hex", "0123456789abcdef")]}


def test_secrets_name_the_nearest_parts(spark):
    text = f"user = anna ... user = otto pwd = hunter2 at https://a.example.com and https://b.example.com"
    secret = next(s for s in found(spark, [text])[0] if s["kind"] == "pass")
    assert text[slice(*secret["who"])] == "otto" and text[slice(*secret["where"])] == "https://a.example.com"


def test_a_long_text_of_parts_is_linked_throughout(spark):
    """Every pair of lines makes a credential; no part sees more than its own surroundings."""
    text = "".join(f"user = u{k}\npwd = p{k}x\n\n" for k in range(5000))
    assert len(found(spark, [text, text])[1]) == 10_000
    assert credential_links.find_secrets(spark.createDataFrame([], DOCUMENTS)).count() == 0
