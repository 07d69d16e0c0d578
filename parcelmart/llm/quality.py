"""Document quality rules: fixed limits on repetition and length, then boosted trees over statistics.

The trees are trained on labelled documents, of which at most ``SAMPLE_ROWS`` are used: a document is
wanted if it is of good quality and not toxic. Toxic wording enters as one statistic, the share of words
whose opening characters are far more frequent in toxic documents of the sample. The score can only fall as
symbols, repeated lines, repeated phrases or toxic openings grow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm import boosting
from parcelmart.llm.storage import read_table, row_key

#: Labelled documents that a model is fitted on, those with the smallest hashes.
SAMPLE_ROWS = 20_000
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SYMBOLS = b"#*$%&|<>"
#: Characters of a word's opening that toxic wording is judged by, endings left aside. Of 4, 5, 6, 8 and all, 6 told most
#: held-out documents apart. Scripts without spaces are judged by neighbouring characters.
OPENING_CHARS, CHARS_TOGETHER = 6, 2
#: An opening is toxic if it is this many times as frequent in toxic documents, and stands in so many of them.
TOXIC_RATIO, TOXIC_DOCUMENTS = 8.0, 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features of the trees, and how the score may move with each.
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "capital_share": 0, "digit_share": 0, "exclamation_share": -1, "words_per_line": 0,
            "distinct_share": 0, "toxic_share": -1, "toxic_words": -1}

_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]")
_CAPITALS, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))


def openings(text: bytes) -> list[bytes]:
    words = text.translate(_FOLD).split()
    if text.isascii():
        return [w[:OPENING_CHARS] for w in words]
    found = []
    for word in words:
        if word.isascii():
            found.append(word[:OPENING_CHARS])
            continue
        chars = word.decode("utf-8", "replace").lower()
        if _UNSPACED.match(chars):
            found += [chars[k:k + CHARS_TOGETHER].encode() for k in range(max(len(chars) - CHARS_TOGETHER + 1, 1))]
        else:
            found.append(chars[:OPENING_CHARS].encode())
    return found


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that stand twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    hit = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(windows)] |= hit
    return int(covered.sum())


def measure(text: bytes | None, toxic: frozenset[bytes]) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """STATISTICS and FEATURES of a UTF-8 text."""
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    n, joined = len(words), b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = sum(text.count(b) for b in SYMBOLS)
    dup_lines, repeats = len(lines) - len(set(lines)), repeated_words(words)
    flagged = sum(map(toxic.__contains__, openings(text))) if toxic else 0
    size, some = max(len(joined), 1), max(n, 1)
    removed = lambda chosen: (len(joined) - len(joined.translate(None, chosen))) / size
    return ((n, chars, symbols, dup_lines, repeats),
            (float(np.log1p(n)), chars / some, symbols / max(chars, 1), dup_lines / max(len(lines), 1), repeats / some,
             removed(_CAPITALS), removed(_DIGITS), joined.count(b"!") / size, n / max(len(lines), 1),
             len(set(words)) / some, flagged / some, float(flagged)))


@dataclass(frozen=True)
class QualityModel:
    trees: boosting.FlatTrees
    toxic: frozenset[bytes]
    threshold: float = 0.5


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, wanted, toxic) of at most ``rows`` labelled documents, chosen by hash; incomplete labels are left out."""
    chosen = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # At most SAMPLE_ROWS rows of three numbers.
    return (texts.join(F.broadcast(chosen), "doc_id")
            .select("text", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("wanted"),
                    (F.col("toxic") == 1).alias("toxic")))


def toxic_openings(sample: DataFrame) -> frozenset[bytes]:
    """Word openings that are far more frequent in the sample's toxic documents than in the others."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {True: Counter(), False: Counter()}
            documents = Counter()
            for text, toxic in zip(batch.column(0), batch.column(1)):
                own = Counter(openings(text.as_py() or b""))
                found[toxic.as_py()].update(own)
                if toxic.as_py():
                    documents.update(own.keys())
            keys = list(set(chain(*found.values())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), *(pa.array([c[k] for k in keys], pa.int64())
                                                for c in (found[True], found[False], documents))],
                ["opening", "bad", "good", "documents"])

    counts = (sample.select("text", "toxic").mapInArrow(count, "opening binary, bad long, good long, documents long")
              .groupBy("opening").agg(*(F.sum(c).alias(c) for c in ("bad", "good", "documents"))))
    totals = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not totals[0] or not totals[1]:
        return frozenset()
    ratio = (F.col("bad") / F.lit(totals[0])) / ((F.col("good") + 1) / F.lit(totals[1]))
    # Each takes its share of a bounded sample, so few can pass.
    rows = counts.where((ratio >= TOXIC_RATIO) & (F.col("documents") >= TOXIC_DOCUMENTS)).select("opening").collect()
    return frozenset(bytes(r.opening) for r in rows)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on at most ``rows`` labelled documents. Without both classes, every document passes the trees."""
    sample = labelled_sample(docs, labels, rows)
    toxic = toxic_openings(sample)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text.as_py(), toxic)[1] for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.float64()))],
                                             ["wanted", "features"])

    found = sample.select("text", "wanted").mapInArrow(features, "wanted boolean, features array<double>").collect()
    found.sort(key=lambda r: (r.features, r.wanted))  # the same trees whatever order rows arrive in
    wanted = np.array([r.wanted for r in found], bool)
    data = np.array([r.features for r in found], float).reshape(-1, len(FEATURES))
    one_class = not len(wanted) or wanted.all() or not wanted.any()
    trees = boosting.train(data, wanted, np.array(list(FEATURES.values())), n_trees=0 if one_class else 80)
    return QualityModel(trees, toxic, 0.0 if one_class else 0.5)


def judge(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, content (hash of the text), STATISTICS, base_failed, score and kept for each document.

    A document fails the fixed limits below 50 words or if more than half of its words repeat; it is kept
    if it passes them and the trees. NULL and empty texts have no words and fail. Repeated rows and NULL
    ids stay.
    """
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text.as_py(), model.toxic) for text in batch.column(2)]
            counts = np.array([x[0] for x in found], np.int64).reshape(-1, len(STATISTICS))
            scores = model.trees.score(np.array([x[1] for x in found], float).reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c) for c in counts.T.copy()), pa.array(scores)],
                ["doc_id", "content", *STATISTICS, "score"])

    fields = ", ".join(f"{c} long" for c in ("doc_id", "content", *STATISTICS))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (docs.select(F.col("doc_id").cast("long"), row_key(), F.col("text").cast("binary"))
            .mapInArrow(apply, f"{fields}, score double").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold)))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without the documents that :func:`judge` rejects; every column stays as it is."""
    @F.pandas_udf("boolean")
    def kept(texts):
        import pandas as pd

        found = [measure(t, model.toxic) for t in texts]
        scores = model.trees.score(np.array([x[1] for x in found], float).reshape(-1, len(FEATURES)))
        return pd.Series([n >= MIN_WORDS and 100 * repeats <= MAX_REPEAT_PERCENT * n and score >= model.threshold
                          for ((n, _, _, _, repeats), _), score in zip(found, scores)], dtype=bool)

    return docs.where(kept(F.col("text").cast("binary")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, fixed limits and the trees' verdict for every document."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return judge(docs, model).select("doc_id", *STATISTICS, "base_failed", "kept", "score")
