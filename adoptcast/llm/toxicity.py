"""Toxicity scores for texts whose words may be disguised.

Writers hide words by leetspeak, by spaces or signs between letters and by repeated letters.  Each such
token opens a lattice of characters that may have been meant; a Viterbi search finds the likeliest reading
under a character language model counted over the whole corpus.  A logistic model on the restored words
and their beginnings then scores the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.session import materialize

LABELLED_ROWS = 20_000  # most labelled documents the classifier is fitted on
FEATURES = 4096
CLEAR, LIFT = 4.0, 3.0  # a feature is this many standard errors, and times, commoner in toxic documents
OTHER = 0x2E80  # letters from here on, mostly ideographs and syllables, count as one
ALPHABET = 52  # letters among which the language model spreads what it has not seen

# What a sign can stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
        "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¥": "y"}
LEET_COST, DROP_COST, FILLER_COST, REPEAT_COST, KEEP_COST = 1.0, 4.0, 0.2, 0.5, 6.0

_SPACED = re.compile(r"(?<!\S)(?:\S[ ]){2,}\S(?!\S)")
_EDGES = ".,;:?\"'()[]{}<>«»“”‘’…-–—/\\*_~`^%&#="
_REPEATED = re.compile(r"([^\W\d_])\1\1")


def _code(a, b, c):
    """One number for a trigram; those that begin with the same two letters are neighbours."""
    return (a << 28) + (b << 14) + c


class LetterModel:
    """Character trigrams with add-one smoothing; a boundary counts as character 0."""

    def __init__(self, counts: tuple[np.ndarray, np.ndarray]):
        self.codes, n = counts
        self.sums = np.append(0, np.cumsum(n))
        self.costs: dict[tuple[int, int, int], float] = {}

    def _seen(self, first: int, end: int) -> int:
        a, b = np.searchsorted(self.codes, [first, end])
        return int(self.sums[b] - self.sums[a])

    def cost(self, a: int, b: int, c: int) -> float:
        """Negative log probability of c after a and b."""
        found = self.costs.get((a, b, c))
        if found is None:
            start = _code(min(a, OTHER), min(b, OTHER), 0)
            code = start + min(c, OTHER)
            found = self.costs[a, b, c] = (math.log(self._seen(start, start + (1 << 14)) + ALPHABET)
                                           - math.log(self._seen(code, code + 1) + 1))
        return found


def count_letters(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All letter trigrams of the texts (column ``text``), as sorted codes, and how often each occurs.

    Their number grows with the alphabets and words in use, not with the length of the texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = np.array([min(c, OTHER) if chr(c).isalpha() else 0 for c in range(0x110000)])
        for batch in batches:
            for part in common.slices(batch, "text", 2 << 20):
                joined = "  " + " ".join(t for t in part.column(0).to_pylist() if t).lower() + " "
                codes = letter[np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")]
                a, b, c = codes[:-2], codes[1:-1], codes[2:]
                a = np.where(b == 0, 0, a)
                found, n = np.unique(_code(a, b, c)[(b > 0) | (c > 0)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["code", "n"])

    counts = (docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
              .toArrow().sort_by("code"))
    return counts["code"].to_numpy(), counts["n"].to_numpy()


def restore(token: str, model: LetterModel) -> str:
    """The likeliest reading of a lower-case token.  Plain words and tokens without letters are their own reading."""
    core = token.strip(_EDGES)
    if not any(c.isalpha() for c in core) or core.isalpha() and not _REPEATED.search(core):
        return core
    best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}  # last two characters: cost and reading
    i = 0
    while i < len(core):
        c, run = core[i], 1
        while i + run < len(core) and core[i + run] == c:
            run += 1
        i += run
        meant = [c] if c.isalpha() else list(LEET.get(c, ""))
        price = 0.0 if c.isalpha() else LEET_COST
        options = [(m * n, price + (REPEAT_COST if n < run else 0.0)) for m in meant for n in {1 if run > 2 else run, min(run, 2)}]
        if not c.isalpha():
            options.append(("", DROP_COST if meant else FILLER_COST))
            options.append((" ", KEEP_COST))
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in best.items():
            for out, extra in options:
                x, y, total = a, b, cost + extra
                for o in out:
                    z = 0 if o == " " else ord(o)
                    if y or z:
                        total += model.cost(x, y, z)
                    x, y = (0, 0) if not z else (y, z)
                if (x, y) not in reached or total < reached[x, y][0]:
                    reached[x, y] = total, text + out
        best = reached
    return min((cost + model.cost(a, b, 0) if b else cost, text) for (a, b), (cost, text) in best.items())[1].strip()


def tokens(text: str | None) -> set[str]:
    """Distinct lower-case tokens; letters spaced out one by one are one token."""
    text = (text or "").lower()
    return {*text.split(), *_SPACED.findall(text)}


def features(reading: str) -> list[str]:
    """A restored token's words and their beginnings of 4 to 7 letters."""
    return [f for w in reading.split() for f in (w, *("^" + w[:n] for n in range(4, min(7, len(w)) + 1)))]


class Readings(dict):
    """Remembers what each token gives, up to a number of tokens."""

    def __init__(self, read, most: int = 300_000):
        super().__init__()
        self.read, self.most = read, most

    def __missing__(self, token: str):
        if len(self) >= self.most:
            self.clear()
        found = self[token] = self.read(token)
        return found


def select_features(sample: DataFrame, letters, most: int = FEATURES) -> list[str]:
    """The features most clearly commoner in toxic documents of the sample (text, toxic)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LetterModel(letters.value)
        readings = Readings(lambda t: features(restore(t, model)))
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic].update({f for t in tokens(text) for f in readings[t]})
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([seen[0][f] for f in names], pa.int64()),
                                          pa.array([seen[1][f] for f in names], pa.int64())], ["feature", "clean", "toxic"])

    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return []
    share = (F.col("clean") + F.col("toxic")) / (n[0] + n[1])
    spread = F.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1])) + 1e-9
    chosen = (sample.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 1")
              .withColumn("z", (F.col("toxic") / n[1] - F.col("clean") / n[0]) / spread)
              .where((F.col("z") > CLEAR) & ((F.col("toxic") + 0.5) / n[1] > LIFT * (F.col("clean") + 0.5) / n[0]))
              .orderBy(F.desc("z"), "feature").limit(most))
    return [r["feature"] for r in chosen.collect()]


def fit_weights(rows: list[tuple[int, list[int]]], n_features: int, steps: int = 1000) -> tuple[float, np.ndarray]:
    """Logistic regression with non-negative weights on sparse 0/1 features."""
    y = np.array([label for label, _ in rows], float)
    at = np.concatenate([np.full(len(f), i) for i, (_, f) in enumerate(rows)]).astype(int)
    f = np.concatenate([np.array(f, int) for _, f in rows]).astype(int)
    w, bias, speed, past = np.zeros(n_features), -2.0, np.zeros(n_features + 1), 0.9
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(bias + np.bincount(at, w[f], len(y)))))
        g = (p - y) / len(y)
        gradient = np.append(np.bincount(f, g[at], n_features) + 1e-5 * w, g.sum())
        speed = past * speed + gradient
        w, bias = np.maximum(0, w - 2 * speed[:-1]), min(-1.0, bias - 2 * speed[-1])
    return bias, w


def fit(docs: DataFrame, labelled: DataFrame):
    """Count the language model over ``docs`` (text) and fit the classifier on ``labelled`` (text, toxic).

    ``labelled`` is a sample of bounded size.  Returns shared letter counts, the bias and the weights by feature.  Without labels of both kinds every text scores low.
    """
    spark = docs.sparkSession
    letters = spark.sparkContext.broadcast(count_letters(docs))
    sample = materialize(labelled.select("text", F.col("toxic").cast("int").alias("toxic")), spark, "labelled_sample")
    chosen = select_features(sample, letters)
    number = {f: i for i, f in enumerate(chosen)}
    if not chosen:
        return letters, -2.0, {}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LetterModel(letters.value)
        readings = Readings(lambda t: [number[f] for f in features(restore(t, model)) if f in number])
        for batch in batches:
            found = [sorted({f for t in tokens(text) for f in readings[t]}) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    rows = [(r["toxic"], r["found"]) for r in sample.mapInArrow(find, "toxic int, found array<int>").collect()]
    bias, w = fit_weights(rows, len(chosen))
    return letters, float(bias), {f: float(x) for f, x in zip(chosen, w) if x > 0}


def score_texts(docs: DataFrame, model, text_col: str = "text", result: str = "score") -> DataFrame:
    """Add a double ``result`` to every document: 0 to 1, higher where it is more likely toxic.

    Null and empty texts score low; repeated documents score alike; other columns pass unchanged.
    """
    letters, bias, weights = model
    position = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_model = LetterModel(letters.value)
        readings = Readings(lambda t: [f for f in features(restore(t, letter_model)) if f in weights])
        for batch in batches:
            for part in common.slices(batch, batch.schema.names[position]):
                total = np.array([bias + sum(weights[f] for f in {f for t in tokens(text) for f in readings[t]})
                                  for text in part.column(position).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-total)))],
                                                 [f"c{i}" for i in range(part.num_columns + 1)])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias(result)).schema)


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept from training, to measure the scores on it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_tables(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS):
    """Fit on ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text), without the held-out documents.

    At most ``most_rows`` labels are used, picked by a hash of their id.
    """
    known = (labels.select("doc_id", "toxic").where("toxic in (0, 1)").where(~held_out(F.col("doc_id")))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    # At most most_rows pairs of numbers, so they can be sent to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return fit(docs, labelled)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    score = common.free_name(docs, "toxicity")
    return score_texts(docs, fit_on_tables(docs, labels), result=score).where(F.col(score) < threshold).drop(score)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled part of the corpus."""
    docs = common.columns(common.table(spark, data_dir, "documents"), doc_id="doc_id", text="text")
    scores = score_texts(docs, fit_on_tables(docs, common.table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
