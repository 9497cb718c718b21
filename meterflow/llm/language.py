"""Language of a text from labelled spans of words.

Every word is scored for each language by its character sequences. The script of
a word narrows the languages that come into question. A Viterbi pass over the
words, with a penalty for each switch, labels spans of mixed-language text, and
the language with the most labelled words is the language of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.frames import slices, stored, utf8, with_text_results

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"
#: First code point of each script range; a range ends where the next begins.
SCRIPTS = {"latin": 0x0, "greek": 0x370, "cyrillic": 0x400, "armenian": 0x530, "hebrew": 0x590, "arabic": 0x600,
           "indic": 0x900, "thai": 0xE00, "tibetan": 0xF00, "georgian": 0x10A0, "hangul": 0x1100, "ethiopic": 0x1200,
           "latin more": 0x1E00, "greek more": 0x1F00, "kana": 0x3040, "han": 0x3100, "hangul more": 0xAC00, "other": 0xD7B0}
STARTS = np.array(list(SCRIPTS.values()))
LAST_WORD = regex.compile(r"(?r)\p{L}[\p{L}\p{M}]*")
#: Words of a text labelled in one go; a longer text is labelled in pieces.
PIECE_WORDS = 20_000
#: Most scores (words times languages) worked on at once, and most remembered between texts.
BLOCK_SCORES, REMEMBERED_SCORES = 2_000_000, 20_000_000
#: Characters of the texts split into words together.
BLOCK_CHARS = 2_500_000
RULED_OUT = 50.0


def script(word: str) -> int:
    """Index of the script range of a word's first letter."""
    k = int(np.searchsorted(STARTS, ord(word[0]), "right")) - 1
    return {12: 0, 13: 1, 16: 10}.get(k, k)


def features(word: str) -> list[str]:
    """The sequences of two and three characters of a word, its borders included."""
    edged = f" {word} "
    return [*map("".join, pairwise(edged)), *map("".join, zip(edged, edged[1:], edged[2:]))]


@dataclass
class Model:
    """Log-probabilities of character sequences by language, and each script's languages.

    ``unseen`` is the log-probability in each language of a sequence not learned for it.
    Sequence ``k`` was learned for the languages ``known_to[starts[k]:starts[k + 1]]``, where
    it is more likely by ``gains``. The last sequence stands for all that ``rows`` lacks and
    no language knows. So the model grows in proportion to the number of languages.
    """

    langs: list[str]
    rows: dict[str, int]
    starts: np.ndarray
    known_to: np.ndarray
    gains: np.ndarray
    unseen: np.ndarray
    scripts: dict[int, np.ndarray]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample_rows: int = 3000,
          sequences: int = 20_000, least_script_share: float = 0.001) -> Model:
    """Learn every language of the rows with text and language, from about ``sample_rows`` rows of each.

    A language with fewer rows is learned from all of them. The samples are drawn by
    a hash of id and text, so they do not depend on the order of the rows. Counting
    runs in the tasks; the driver gets the ``sequences`` most frequent ones of each
    language, in one job for all languages. A language comes into question for words of a script if more
    than ``least_script_share`` of its sampled words are written in it.
    """
    labelled = (docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
                .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("place")))
    # places are even over all 64-bit integers; the least one keeps a language whose rows are all alike
    share = F.when(F.col("n") > sample_rows, (sample_rows / F.col("n") * 2.0 ** 64 - 2.0 ** 63).cast("bigint")).otherwise(F.lit(2 ** 63 - 1))
    last = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("least")).select("lang", F.greatest("least", share).alias("last"))
    chosen = labelled.join(F.broadcast(last), "lang").filter("place <= last")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sums: dict[str, Counter] = {}
            for value, lang in zip(utf8(part.column(0)), part.column(1).to_pylist()):
                own = sums.setdefault(lang, Counter())
                words = WORD.findall(value.decode("utf-8", "replace").lower())
                own["\t"] += 1
                own.update(f"\t{script(x)}" for x in words)
                own.update(chain.from_iterable(map(features, set(words))))
            rows = [(lang, x, n) for lang, own in sums.items() for x, n in own.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))], names=["lang", "feature", "n"])

    counts = stored(chosen.select("text", "lang").mapInArrow(count, "lang string, feature string, n bigint")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")), "language-counts")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("feature").startswith("\t").desc(), F.desc("n"), "feature"))
    first = counts.withColumn("rank", rank).filter(F.col("rank") <= sequences).select("lang", "feature", "n").toArrow()
    return _model(first, least_script_share)


def _model(counts: pa.Table, least_script_share: float) -> Model:
    """The model of counted sequences and, marked by a tab, of the words in each script."""
    langs = sorted(pc.unique(counts["lang"]).to_pylist())
    counts = counts.append_column("place", pc.index_in(counts["lang"], value_set=pa.array(langs, pa.string())))
    marked = pc.starts_with(counts["feature"], "\t")
    scripts: dict[int, np.ndarray] = {}
    for r in counts.filter(marked).to_pylist():
        if r["feature"] != "\t":
            scripts.setdefault(int(r["feature"][1:]), np.zeros(len(langs)))[r["place"]] = r["n"]
    words = sum(scripts.values())
    learned = counts.filter(pc.invert(marked))
    distinct = pc.unique(learned["feature"])
    row = pc.index_in(learned["feature"], value_set=distinct).to_numpy()
    order = np.argsort(row, kind="stable")
    place, n = learned["place"].to_numpy()[order], learned["n"].to_numpy()[order]
    ends = np.cumsum(np.bincount(row, minlength=len(distinct) + 1))
    totals = np.bincount(place, n, minlength=len(langs)) + len(distinct) + 1
    return Model(langs, {x: k for k, x in enumerate(distinct.to_pylist())}, np.concatenate([[0], ends]).astype(np.int64), place,
                 np.log(2.0 * n + 1), np.log(0.5 / totals), {k: x > least_script_share * words for k, x in scripts.items()})


class Rows(dict):
    """A row number for each word; new words are noted for scoring."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = k = len(self)
        return k


class Labeller:
    """Labels the words of many texts at once."""

    def __init__(self, model: Model, switch_penalty: float):
        self.model, self.penalty = model, switch_penalty
        self.rows = Rows()
        self.table = np.zeros((0, len(model.langs)), np.float32)
        self.foreign = np.zeros(0, bool)

    def _score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of words by language, 0 for the best, and which words no language's script has.

        Languages of other scripts are ruled out.
        """
        model, size = self.model, len(self.model.langs)
        found = list(map(features, words))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        rows = np.fromiter(map(model.rows.get, chain.from_iterable(found), repeat(len(model.rows))), np.int64)
        first, n = model.starts[rows], np.diff(model.starts)[rows]
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        word = np.repeat(np.repeat(np.arange(len(words)), lengths), n)
        gains = np.bincount(word * size + model.known_to[at], model.gains[at], minlength=len(words) * size)
        sums = gains.reshape(-1, size) + lengths[:, None] * model.unseen
        nobody = np.zeros(size, bool)
        here = np.array([model.scripts.get(script(x), nobody) for x in words])
        sums = np.where(here, sums / 2, -np.inf)
        best = sums.max(axis=1, keepdims=True)
        foreign = np.isinf(best)
        return np.where(foreign, 0, np.maximum(sums - np.where(foreign, 0, best), -RULED_OUT)).astype(np.float32), foreign[:, 0]

    def _numbered(self, words: list[str]) -> np.ndarray:
        """The row of each word in the table of scores, which gets the words that it lacks."""
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        if new := self.rows.new:
            step = max(1, BLOCK_SCORES // 8 // len(self.model.langs))
            scores, foreign = zip(*(self._score(new[i:i + step]) for i in range(0, len(new), step)))
            self.table, self.foreign = np.concatenate([self.table, *scores]), np.concatenate([self.foreign, *foreign])
            self.rows.new = []
        return rows

    def label(self, texts: list[list[str]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the best language of every word, and a mask of the words in a script of no language.

        A text of more than ``PIECE_WORDS`` words is labelled in pieces, and switching
        from one piece to the next is free.
        """
        most = max(1, BLOCK_SCORES // len(self.model.langs))
        size = min(PIECE_WORDS, most)
        out: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in texts]
        group: list[tuple[int, list[str]]] = []
        held = 0
        for i, words in enumerate(texts):
            for start in range(0, len(words), size):
                piece = words[start:start + size]
                if held + len(piece) > most:
                    self._label_group(group, out)
                    group, held = [], 0
                group.append((i, piece))
                held += len(piece)
        self._label_group(group, out)
        empty = (np.zeros(0, np.int16), np.zeros(0, bool))
        return [tuple(map(np.concatenate, zip(*pieces))) if pieces else empty for pieces in out]

    def _label_group(self, group: list[tuple[int, list[str]]], out: list[list[tuple[np.ndarray, np.ndarray]]]) -> None:
        if not group:
            return
        if len(self.rows) * len(self.model.langs) > REMEMBERED_SCORES:
            self.rows, self.table, self.foreign = Rows(), self.table[:0], self.foreign[:0]
        ends = np.cumsum([len(words) for _, words in group])
        rows = np.split(self._numbered(list(chain.from_iterable(words for _, words in group))), ends[:-1])
        for (i, _), own, labels in zip(group, rows, self._best_path(rows)):
            out[i].append((labels, self.foreign[own]))

    def _best_path(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """The best language of every word, given the penalty for switching.

        Pieces are ordered by length and advance together, one word at a step.
        """
        order = sorted(range(len(rows)), key=lambda i: -len(rows[i]))
        sizes = np.array([len(rows[i]) for i in order])
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), "left")
        starts = np.concatenate([[0], np.cumsum(active)])
        packed = np.empty(starts[-1], np.int64)
        for k, i in enumerate(order):
            packed[starts[:len(rows[i])] + k] = rows[i]
        scores = self.table[packed]
        best = np.zeros((len(rows), len(self.model.langs)), np.float32)
        stays = np.empty(scores.shape, bool)
        source = np.empty(len(packed), np.int16)
        for t in range(longest):
            a, b = starts[t], starts[t + 1]
            now = best[:b - a]
            top = now.argmax(axis=1)
            source[a:b] = top
            switched = now[np.arange(b - a), top][:, None] - self.penalty
            np.greater_equal(now, switched, out=stays[a:b])
            np.maximum(now, switched, out=now)
            now += scores[a:b]
        labels, state = np.empty(len(packed), np.int16), best.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            a, b = starts[t], starts[t + 1]
            own = state[:b - a]
            labels[a:b] = own
            state[:b - a] = np.where(stays[a:b][np.arange(b - a), own], own, source[a:b])
        out: list[np.ndarray] = [np.zeros(0, np.int16)] * len(rows)
        for k, i in enumerate(order):
            out[i] = labels[starts[:len(rows[i])] + k]
        return out


def _spans(text: str, labels: np.ndarray, langs: list[str]) -> list[dict]:
    """Character range and language of each run of words with one label."""
    edges = np.flatnonzero(np.diff(labels)) + 1
    if not len(edges):
        return [{"start": WORD.search(text).start(), "end": LAST_WORD.search(text).end(), "lang": langs[labels[0]]}]
    found = [m.span() for m in WORD.finditer(text)]
    return [{"start": found[a][0], "end": found[b - 1][1], "lang": langs[labels[a]]} for a, b in zip([0, *edges], [*edges, len(labels)])]


def predict(docs: DataFrame, model: Model, text_col: str = "text", switch_penalty: float = 12.0, spans: bool = True, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and, if asked for, ``lang_spans``.

    ``lang_score`` is the share of words labelled with the predicted language, those in a
    script that no learned language uses left out; a text of such words alone has score 0.
    ``lang_spans`` gives the character range and language of each span. Texts that
    are null or have no letter get ``und``, score 0 and no spans, and so does every
    text if the model has no language. Ties go to the first language in name order.
    Columns of ``docs`` with the names of the results are replaced; without
    ``keep_text`` the texts are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("lang", T.StringType())]))
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), *([T.StructField("lang_spans", span)] if spans else [])]

    def start():
        labeller, langs = Labeller(sent.value, switch_penalty), sent.value.langs

        def run(texts: list[bytes | None]) -> list:
            rows = []
            for block in _blocks(texts):
                split = [WORD.findall(x.lower()) if langs else [] for x in block]
                for text, found, (labels, foreign) in zip(block, split, labeller.label(split) if langs else repeat(((), ()))):
                    if not found:
                        rows.append((UNDETERMINED, 0.0, []))
                        continue
                    counts = np.bincount(labels, minlength=len(langs))
                    k = int(counts.argmax())
                    rows.append((langs[k], float(((labels == k) & ~foreign).mean()), _spans(text, labels, langs) if spans else []))
            return [[r[i] for r in rows] for i in range(len(fields))]
        return run

    return with_text_results(docs, text_col, fields, start, keep_text)


def with_letters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a letter, told without a model."""
    def start():
        return lambda texts: [[WORD.search((x or b"").decode("utf-8", "replace")) is not None for x in texts]]
    found = with_text_results(docs, text_col, [T.StructField("__letters", T.BooleanType())], start)
    return found.filter("__letters").drop("__letters")


def _blocks(texts: list[bytes | None]) -> Iterator[list[str]]:
    block, size = [], 0
    for x in texts:
        block.append((x or b"").decode("utf-8", "replace"))
        size += len(block[-1])
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block
