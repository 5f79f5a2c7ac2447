"""The tagger on texts it has not seen. All values in them are made up for the test."""

from collections import Counter

import numpy as np
import pytest

from palettespark.llm import private_spans
from palettespark.llm.loose_values import LETTERS, Values


@pytest.fixture(scope="module")
def tagger():
    return private_spans.train_on([])


def test_held_out_values_are_found_and_harmless_numbers_left_alone(tagger):
    values = Values(np.random.default_rng(99))
    words = [values.chars(LETTERS, 2, 9) for _ in range(400)]
    texts = [private_spans.made_up_text(words, values) for _ in range(1200)]
    wanted, found, right = Counter(), Counter(), Counter()
    for (text, spans), got in zip(texts, private_spans.all_spans([t for t, _ in texts], tagger)):
        exact = private_spans.exact_spans(text)
        wanted.update(kind for kind, *_ in spans)
        found.update(s[0] for s in got if s[:3] not in exact or s[:3] in spans)
        right.update(s[0] for s in got if s[:3] in spans)
    for kind in private_spans.KINDS:
        assert wanted[kind] > 50 and right[kind] >= 0.9 * wanted[kind] and right[kind] >= 0.9 * found[kind], (kind, wanted, found, right)


def test_no_number_or_word_is_cut(tagger):
    for text in ("a number 8007782375593431 in a text", "number 80077823755934310000000000 here", "order x4111111111111y now", ""):
        for kind, start, end, exact in private_spans.all_spans([text], tagger)[0]:
            assert exact or text[start - 1: start] in ("", " ") and text[end: end + 1] in ("", " ")


def test_known_forms(tagger):
    text = 'Call (152) 555-8590 or write to ann.lee @ example.org on 2024-05-17; token = "e03422dad6b454724135a384f69ba12c7de6c8f4", version 1.20.3'
    assert [(s[0], text[s[1]: s[2]]) for s in private_spans.all_spans([text], tagger)[0]] == [
        ("email", "ann.lee @ example.org"), ("phone", "(152) 555-8590"), ("secret", "e03422dad6b454724135a384f69ba12c7de6c8f4")]
