"""Personal data in texts: exact patterns, and a tagger for what they miss.

E-mail addresses, IP addresses, card and phone numbers in their plain forms are
found by patterns. Those spans also label the windows that a character tagger is
trained on, together with made-up values that are written more loosely (a phone
number without its plus, a card number with dots), secrets next to their names,
and numbers that are no personal data, so that the tagger tells them apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palettespark.llm.char_tagger import CharTagger
from palettespark.llm.loose_values import LETTERS, Values
from palettespark.llm.shared import unit_hash

#: Kinds that have exact patterns; the tagger also knows secrets.
EXACT = ("email", "ip", "card", "phone")
KINDS = (*EXACT, "secret")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
NO_ADDRESS = '@<>()[],;:"'
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Every kind of personal data here has one of these characters.
SIGN = re.compile(r"[0-9@]")
SIGNS, SPACE = re.compile(r"[0-9@]+"), re.compile(r"\s")
WINDOW, REACH = 64, 16

#: Character classes: digits, lower and upper case, other letters, each of these marks, everything else.
MARKS = " \n@.+-()_%=:/,"
CLASSES = len(MARKS) + 5
LOOKUP = np.full(128, 0)
LOOKUP[[ord(c) for c in MARKS]] = np.arange(len(MARKS)) + 5
LOOKUP[48:58], LOOKUP[97:123], LOOKUP[65:91] = 1, 2, 3


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> list[tuple]:
    """The leftmost match of each run before an @; each part of the text is looked at once."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start, last = at, max(end, text.rfind("@", end, at) + 1)
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    return found


def exact_spans(text: str) -> list[tuple]:
    """(kind, start, end) of all plain personal data, by kind and place; ends are exclusive."""
    if not SIGN.search(text):
        return []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = _emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and luhn(d)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def classes_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < 128, LOOKUP[np.minimum(codes, 127)], 4)


def regions(text: str) -> list[tuple[int, int]]:
    """The parts of a text that can hold personal data, with some context around them; no part cuts a word."""
    out: list[list[int]] = []
    for m in SIGNS.finditer(text):
        start, end, last = max(0, m.start() - REACH), min(len(text), m.end() + REACH), out[-1][1] if out else 0
        if out and end <= last:
            continue
        while start > last and not (text[start].isspace() or text[start - 1].isspace()):
            start -= 1
        if end < len(text) and not text[end - 1].isspace():
            space = SPACE.search(text, end)
            end = space.start() if space else len(text)
        if out and start <= last:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [tuple(r) for r in out]


def tagged_spans(texts: list[str], tagger: CharTagger, at_once: int = 4096) -> list[list[tuple]]:
    """Spans that the tagger finds in each text.

    Windows overlap by half. Each character takes its tag from the window in
    which it lies nearest the middle, and spans are read off the joined tags, so
    none is cut or found twice.
    """
    found: list[list[tuple]] = [[] for _ in texts]
    def flush(parts: list[tuple]) -> None:
        step = WINDOW // 2
        rows, places = [], []
        for k, start, codes in parts:
            padded = np.concatenate([np.zeros(step // 2, int), codes, np.zeros(WINDOW, int)])
            n = -(-len(codes) // step)
            rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[: n * step: step])
            places.append((k, start, len(codes), n))
        if not rows:
            return
        tags, at = tagger.decode(np.concatenate(rows).T).T[:, step // 2: step // 2 + step], 0
        for k, start, n, windows in places:
            tag = tags[at: at + windows].ravel()[:n]
            at += windows
            kind = (tag + 1) // 2  # 0: none; a kind's first character and its others have two tags
            new = np.flatnonzero(np.concatenate([[True], (kind[1:] != kind[:-1]) | ((tag[1:] % 2 == 1) & (tag[1:] > 0))]))
            for a, b in zip(new, np.append(new[1:], n)):
                if kind[a]:
                    found[k].append((KINDS[kind[a] - 1], int(start + a), int(start + b)))
    parts, size = [], 0
    for k, text in enumerate(texts):
        for start, end in regions(text):
            parts.append((k, start, classes_of(text[start:end])))
            size += (end - start) // (WINDOW // 2) + 1
            if size >= at_once:
                flush(parts)
                parts, size = [], 0
    flush(parts)
    return found


def is_plausible(kind: str, value: str) -> bool:
    """Whether a tagged value has the parts that its kind needs."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        return bool(re.fullmatch(r"\S+ ?@ ?[^\s@]+\.[^\s@]+", value))
    if kind == "ip":
        return bool(re.fullmatch(r"[0-9]{1,3}(?:[., -]{1,3}[0-9]{1,3}){3}", value))
    if kind == "secret":
        return bool(re.fullmatch(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_.=-]{16,}", value))
    if re.search(r"[A-Za-z@\n]", value):
        return False
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """The span of the address that a tagged part with an @ belongs to; one space may stand on each side of the @."""
    at = text.find("@", start, end)
    if at < 0:
        return start, end
    start = at - (text[at - 1: at] == " ")
    while start > 0 and not (text[start - 1].isspace() or text[start - 1] in NO_ADDRESS):
        start -= 1
    end = at + 1 + (text[at + 1: at + 2] == " ")
    while end < len(text) and not (text[end].isspace() or text[end] in NO_ADDRESS):
        end += 1
    return start, end


def whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without marks at its ends, and with the rest of the words and numbers that it cuts."""
    while start < end and not text[start].isalnum() and text[start] not in "(+":
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    while start < end and start > 0 and text[start].isalnum() and text[start - 1].isalnum():
        start -= 1
    while start < end < len(text) and text[end].isalnum():
        end += 1
    return start, end


def made_up_text(words: list[str], values: Values) -> tuple[str, list[tuple]]:
    """A few of ``words`` around one to three loosely written values or harmless numbers, and the spans of the values."""
    some = lambda: " ".join(values.one_of(*words) for _ in range(values.draw.integers(1, 7)))
    text, spans = some(), []
    for _ in range(values.draw.integers(1, 4)):
        kind = KINDS[values.draw.integers(len(KINDS))] if values.draw.random() < 0.6 else None
        text += values.one_of(" ", " ", " ", ": ", "\n", ", ", " (") + (values.key_name() if kind == "secret" else "")
        value = getattr(values, kind or "harmless")()
        spans += [(kind, len(text), len(text) + len(value))] if kind else []
        text += value + values.one_of(" ", " ", ". ", ", ", "\n", '" ', "; ", ") ") + some()
    return text, spans


def training_windows(texts: list[str], made_up: int = 4000, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character classes and their tags around every region of ``texts``, and of ``made_up`` texts from their words."""
    values, x, y = Values(np.random.default_rng(seed)), [], []
    words = sorted({w for text in texts for w in re.findall(r"[^\W\d_]+[,.]?", text)}) or [values.chars(LETTERS, 2, 9) for _ in range(500)]
    words = [words[k] for k in values.draw.permutation(len(words))[:5000]]
    for text, spans in [(text, exact_spans(text)) for text in texts] + [made_up_text(words, values) for _ in range(made_up)]:
        tags = np.zeros(len(text), int)
        for kind, a, b in spans:
            first = 2 * KINDS.index(kind) + 1
            tags[a:b] = first + 1
            tags[a] = first
        for start, end in regions(text):
            code, tag = classes_of(text[start:end]), tags[start:end]
            for k in range(0, max(1, len(code) - WINDOW // 2), WINDOW // 2):
                shift = int(values.draw.integers(0, WINDOW // 2)) if len(code) - k < WINDOW else 0
                row = np.zeros((2, WINDOW), int)
                part = slice(k, k + WINDOW - shift)
                row[:, shift: shift + len(code[part])] = code[part], tag[part]
                x.append(row[0])
                y.append(row[1])
    return np.array(x, int).reshape(-1, WINDOW), np.array(y, int).reshape(-1, WINDOW)


def train_on(texts: list[str]) -> CharTagger:
    """A tagger trained on the personal data of ``texts`` and on made-up values between their words."""
    return CharTagger(CLASSES, 2 * len(KINDS) + 1).fit(*training_windows(texts))


def train(documents: DataFrame, max_texts: int = 3000, max_chars: int = 20_000) -> CharTagger:
    """Train the tagger on the regions of about ``max_texts`` documents, drawn by a hash of their ids.

    Only texts with a digit or an @ and of at most ``max_chars`` characters are
    drawn, which bounds what reaches the driver. This concerns training only.
    """
    signed = documents.where(F.col("text").rlike("[0-9@]") & (F.char_length("text") <= max_chars)).select("doc_id", "text")
    share = max_texts / max(1, signed.count())
    texts = signed.where(unit_hash("doc_id", F.lit("training texts")) < share) if share < 1 else signed

    @F.pandas_udf("array<string>")
    def around(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: [t[max(0, a - 8): b + 8] for a, b in regions(t)])

    parts = texts.select("doc_id", around("text").alias("parts")).orderBy("doc_id").collect()
    return train_on([p for row in parts for p in row["parts"]])


def all_spans(texts: list[str], tagger: CharTagger) -> list[list[tuple]]:
    """(kind, start, end, exact) of all personal data in each text, by kind and place."""
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        spans = [(*s, True) for s in exact_spans(text)]
        taken = [s[1:3] for s in spans]
        for kind, a, b in tagged:
            a, b = whole_words(text, *(whole_address(text, a, b) if kind == "email" else (a, b)))
            if is_plausible(kind, text[a:b]) and not any(s < b and a < e for s, e in taken):
                spans.append((kind, a, b, False))
                taken.append((a, b))
        out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def private_spans(text, tagger: CharTagger) -> Column:
    """All spans of a text column: kind, start, end (code points, end exclusive) and whether a pattern found it."""
    @F.pandas_udf("array<struct<kind:string,start:long,end:long,exact:boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(all_spans([t or "" for t in batch], tagger))
    return find(text)


def find_private(documents: DataFrame, tagger: CharTagger, column: str = "private") -> DataFrame:
    """Add the spans of personal data in every whole text; null and empty texts have none.

    Pattern spans always stay; a tagged span is added where it overlaps none of them.
    """
    return documents.withColumn(column, private_spans("text", tagger))
