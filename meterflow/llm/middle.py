"""Fill-in-the-middle training texts, assembled and restored by a secondary sort.

A text is cut into prefix, middle and suffix, and the parts are put in another order
behind marks. Every part is emitted in pieces of bounded size, keyed by document and
by place in the output. Spark brings the pieces of a document together and sorts
them, and tasks stream them into digests, so no task holds a whole text after the
cut. Sorting the same partitions once more, by place in the original, restores it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import slices, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Order of the parts in the original, by mark.
ORIGINAL = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}
#: Code points of a piece, and pieces handled at a time.
PIECE = 8192
PIECES = 2000

OUTPUT = "row bigint, id bigint, form string, place int, text string"
RESTORED = "row bigint, id bigint, form string, part int, place int, text string, digest binary"
CHECKED = "id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, restored_sha256 string"


def arranged(text: str, key: int | None, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple[str, list[tuple[str, str]]]:
    """The form of a text's output and its parts in order, each with the mark before it."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    first, second, plain, order = (int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12))
    if not text or plain % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", [("", text)]
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    prefix, middle, suffix = (PREFIX, text[:a]), (MIDDLE, text[a:b]), (SUFFIX, text[b:])
    return ("spm", [suffix, prefix, middle]) if order % 100 < suffix_first_percent else ("psm", [prefix, suffix, middle])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], schema=schema)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """The output texts as pieces ``(row, id, form, place, text)``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` for a text that stays as it is: ``plain_percent`` of them, empty and null
    texts, and texts that contain a mark. Cuts and forms depend on ``seed`` and the id
    only. ``row`` numbers the rows of ``docs``, so repeated rows and ids stay apart; other
    columns are ignored. All pieces of a row lie in one partition, in the order of
    ``place``.
    """
    schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("form", pa.string()), ("place", pa.int32()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for row, key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                form, parts = arranged((value or b"").decode(), key, seed, plain_percent, suffix_first_percent)
                pieces = [(mark if not at else "") + part[at:at + PIECE] for mark, part in parts for at in range(0, max(1, len(part)), PIECE)]
                for place, piece in enumerate(pieces):
                    rows.append((row, key, form, place, piece))
                    if len(rows) == PIECES:
                        yield _batch(rows, schema)
                        rows = []
            yield _batch(rows, schema)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return numbered.mapInArrow(run, OUTPUT).repartition("row").sortWithinPartitions("row", "place")


def restored(pieces: DataFrame) -> DataFrame:
    """The pieces of ``fill_in_middle`` without marks and in the order of the original texts.

    Only the form and the marks in the output say where a piece belongs. ``part`` is 0
    for the prefix, 1 for the middle, 2 for the suffix. ``digest`` is the SHA-256 of the
    output up to and with the piece.
    """
    schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("form", pa.string()), ("part", pa.int32()), ("place", pa.int32()), ("text", pa.binary()), ("digest", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, digest = None, 0, hashlib.sha256()
        for batch in slices(batches, PIECES):
            rows = []
            for row, key, form, place, text in zip(*(batch.column(i).to_pylist() for i in range(4)), utf8(batch.column(4))):
                if row != current:
                    current, part, digest = row, 0, hashlib.sha256()
                digest.update(text)
                if form != "plain" and (mark := text[:3]) in ORIGINAL:
                    part, text = ORIGINAL[mark], text[3:]
                rows.append((row, key, form, part, place, text, digest.digest()))
            found = _batch(rows, schema)
            yield found.set_column(5, "text", found.column(5).cast(pa.string()))

    return pieces.mapInArrow(run, RESTORED).sortWithinPartitions("row", "part", "place")


def texts(pieces: DataFrame) -> DataFrame:
    """``(id, form, text)`` with whole texts, from the pieces of either function above."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in slices(batches, PIECES) for row in zip(*(batch.column(i).to_pylist() for i in range(4))))
        for (_, key, form), rows in groupby(stream, key=itemgetter(0, 1, 2)):
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([form]), pa.array(["".join(r[3] for r in rows)])], names=["id", "form", "text"])
    return pieces.select("row", "id", "form", "text").mapInArrow(run, "id bigint, form string, text string")


def digests(pieces: DataFrame) -> DataFrame:
    """One row for each text of ``fill_in_middle``, to check the output and what is restored from it.

    ``n`` counts the code points of the restored text, ``prefix_chars`` and
    ``middle_chars`` those of its parts (null for ``plain``).
    """
    names = [x.split()[0] for x in CHECKED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in slices(batches, PIECES) for row in zip(*(batch.column(i).to_pylist() for i in range(5)), utf8(batch.column(5)), batch.column(6).to_pylist()))
        done = []
        for (_, key, form), rows in groupby(stream, key=itemgetter(0, 1, 2)):
            chars, whole, last = [0, 0, 0], hashlib.sha256(), (-1, b"")
            for *_, part, place, text, digest in rows:
                chars[part] += len(text.decode())
                whole.update(text)
                last = max(last, (place, digest))
            split = chars[:2] if form != "plain" else [None, None]
            done.append((key, sum(chars), form, *split, last[1].hex(), whole.hexdigest()))
            if len(done) == PIECES:
                yield _batch(done, schema)
                done = []
        yield _batch(done, schema)

    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()])))
    return restored(pieces).mapInArrow(run, CHECKED)
