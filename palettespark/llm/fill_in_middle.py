"""Fill-in-the-middle texts, assembled by a secondary sort.

A text is cut into units (a word, or any other single character), and two draws
that depend on the document's id alone divide it into prefix, middle and suffix.
The three change places, with a mark before each, so that a model learns to fill
the gap. Texts travel as short pieces keyed by document and place in the output.
One shuffle brings a document's pieces together and sorts them; a task then
streams them through a digest, whatever the text's length. Sorting the same
pieces again, by the places that the marks in the output give them, restores the
text, which a second digest proves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks before prefix, middle and suffix, in the order of the restored text.
MARKS = ("<P>", "<M>", "<S>")
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Characters in a piece, so that a batch of pieces fits in memory however long its texts are.
PIECE = 1 << 13
SLICE = 1 << 20

ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
_KEY = "doc_id long, print long"
_FACTS = "n long, form string, prefix_chars long, middle_chars long"
PIECES = f"{_KEY}, place long, piece string, {_FACTS}"
SORTED_OUTPUT = f"{_KEY}, home int, place long, piece string, {_FACTS}, output_sha256 string, copies long"
DIGESTS = f"doc_id long, {_FACTS}, output_sha256 string, restored_sha256 string"


def unit_starts(text: str) -> Iterator[np.ndarray]:
    """Where the units of a text begin, in characters, a slice of the text at a time."""
    inside = False
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at:at + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
        before = np.concatenate([[inside], letter[:-1]])
        inside = letter[-1]
        yield np.flatnonzero(~(letter & before)) + at


def divide(text: str, draws: tuple[int, int]) -> tuple[int, int, int]:
    """The number of units, and the characters at which prefix and middle end."""
    n = sum(map(len, unit_starts(text)))
    ends, passed = sorted(d % (n + 1) for d in draws), 0
    found = [len(text)] * 2
    for starts in unit_starts(text):
        for k, unit in enumerate(ends):
            if passed <= unit < passed + len(starts):
                found[k] = int(starts[unit - passed])
        passed += len(starts)
    return n, found[0], found[1]


def arrange(text: str, draw: str, rate: int, spm_rate: int) -> tuple[list[str], tuple]:
    """The sections of a text's output in order, and its facts (n, form, prefix_chars, middle_chars)."""
    h = [int(draw[k:k + 8], 16) for k in range(0, 32, 8)]
    n, first, second = divide(text, (h[0], h[1]))
    if not text or any(m in text for m in MARKS) or h[2] % 100 >= rate:
        return [text], (n, "plain", None, None)
    form = "spm" if h[3] % 100 < spm_rate else "psm"
    parts = (text[:first], text[first:second], text[second:])
    return [MARKS[k] + parts[k] for k in ORDERS[form]], (n, form, first, second - first)


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    columns, rows = [column.split() for column in schema.split(", ")], iter(rows)
    while held := list(islice(rows, 4096)):
        yield pa.RecordBatch.from_arrays([pa.array(values, ARROW[kind]) for values, (_, kind) in zip(zip(*held), columns)],
                                         [name for name, _ in columns])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _cut(rate: int, spm_rate: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for doc_id, key, draw, text in _rows(batches):
                sections, facts = arrange(text, draw, rate, spm_rate)
                place = 0
                for section in sections:
                    for at in range(0, len(section) or 1, PIECE):
                        yield doc_id, key, place, section[at:at + PIECE], *(facts if place == 0 else (None,) * 4)
                        place += 1
        return _batches(pieces(), PIECES)
    return run


def _digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest sorted pieces into one output per document; pass each piece on with its place in the original.

    Rows that agree in id and text share a key: their pieces lie side by side and count once.
    """
    def passed() -> Iterator[tuple]:
        key, last, copies, facts, home, digest = None, -1, 0, None, 0, None
        for doc_id, mark, place, piece, *now in _rows(batches):
            if (doc_id, mark) != key or digest is None:
                if digest is not None:
                    yield *key, len(MARKS), 0, None, *facts, digest.hexdigest(), copies
                key, last, copies, facts, home, digest = (doc_id, mark), -1, 0, now, 0, hashlib.sha256()
            copies += place == 0
            if place == last:
                continue
            last = place
            digest.update(piece.encode("utf-8", "surrogatepass"))
            if facts[1] != "plain" and piece[:3] in MARKS:
                home, piece = MARKS.index(piece[:3]), piece[3:]
            yield doc_id, mark, home, place, piece, *(None,) * 6
        if digest is not None:
            yield *key, len(MARKS), 0, None, *facts, digest.hexdigest(), copies
    return _batches(passed(), SORTED_OUTPUT)


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest pieces sorted by their original places; the row that ends a document carries its facts."""
    def digests() -> Iterator[tuple]:
        digest = hashlib.sha256()
        for doc_id, _, home, _, piece, *facts, output, copies in _rows(batches):
            if home < len(MARKS):
                digest.update(piece.encode("utf-8", "surrogatepass"))
                continue
            for _ in range(copies):
                yield doc_id, *facts, output, digest.hexdigest()
            digest = hashlib.sha256()
    return _batches(digests(), DIGESTS)


def output_pieces(documents: DataFrame, rate: int = 90, spm_rate: int = 20, seed: int = 1) -> DataFrame:
    """The output of every document as pieces: joining ``piece`` by ``place`` for each (doc_id, print) gives the text.

    ``print`` is a hash of the text. The first piece also carries n, form, prefix_chars and middle_chars.
    """
    text = F.coalesce("text", F.lit(""))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64(text, F.char_length(text)), draw, text)
    return keyed.toDF("doc_id", "print", "draw", "text").mapInArrow(_cut(rate, spm_rate), PIECES)


def fill_in_middle(documents: DataFrame, rate: int = 90, spm_rate: int = 20, seed: int = 1) -> DataFrame:
    """Transform every text of ``documents`` (doc_id, text; other columns are not read) and prove that it can be restored.

    Of 100 texts about ``rate`` are rearranged, and of 100 of those about
    ``spm_rate`` begin with the suffix. Returns one row per document: doc_id, n
    (units), form (``plain``, ``psm`` or ``spm``), prefix_chars and middle_chars
    (null if plain), output_sha256 and restored_sha256. Empty texts and those
    that hold a mark stay plain; a null text is empty, and a null id draws like an
    empty one. Repeated rows each get their row. ``output_pieces`` has the texts.
    """
    pieces = output_pieces(documents, rate, spm_rate, seed)
    output = pieces.repartition("doc_id", "print").sortWithinPartitions("doc_id", "print", "place").mapInArrow(_digest_output, SORTED_OUTPUT)
    return output.sortWithinPartitions("doc_id", "print", "home", "place").mapInArrow(_digest_restored, DIGESTS)
