"""Finding benchmark items inside training documents.

Benchmark items are held in a BM25 index. Every document is cut into overlapping passages, twice as long as
the items of a length class, and each passage queries the index for all items of which it holds at least
``THRESHOLD`` of the weight. As in block-max WAND, most passages are skipped on upper bounds: first on the
class's highest weight of each word, then on that of each block of items. What is retrieved counts only
if both the item's question and its answer overlap with the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.storage import broadcast_if_small, packed, read_table, row_key, stored, union_all

THRESHOLD = 0.6
#: Share of the question's, and of the answer's, word shingles that must stand in the passage.
OVERLAP, SHINGLE_WORDS = 0.5, 3
#: BM25's saturation of repeated words and correction for length.
K1, B = 1.2, 0.75
BLOCK_ITEMS = 256
#: Benchmark text indexed at once; a larger benchmark takes several passes over the documents.
INDEX_BYTES = 4 << 20

_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))
_SENTENCE_END = re.compile(r"[.!?]\s+(?=\S)")


def passage_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_FOLD).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's words before its last sentence and in it; of a single sentence, its last third answers."""
    ends = [m.end() for m in _SENTENCE_END.finditer(text.strip())]
    if ends:
        question, answer = (passage_words(x) for x in (text.strip()[:ends[-1]], text.strip()[ends[-1]:]))
        if question and answer:
            return question, answer
    words = passage_words(text)
    return words[:len(words) - len(words) // 3], words[len(words) - len(words) // 3:]


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    n = min(SHINGLE_WORDS, len(words))
    return set(zip(*(words[k:] for k in range(n)))) if n else set()


class Block:
    """Some items' BM25 weights by word, as shares of each item's own full score."""

    def __init__(self, items: list[int], weights: list[dict[int, float]], n_words: int) -> None:
        self.items = np.array(items)
        own = sorted({w for item in items for w in weights[item]})
        self.row = np.zeros(n_words + 1, np.int32)  # row 0: words of no item here
        self.row[own] = np.arange(1, len(own) + 1)
        self.weights = np.zeros((len(own) + 1, len(items)), np.float32)
        for place, item in enumerate(items):
            self.weights[self.row[list(weights[item])], place] = list(weights[item].values())
        self.highest = self.weights.max(axis=1)

    def search(self, words: np.ndarray) -> Iterator[tuple[int, float]]:
        """(item, score) at or above the threshold for a passage's distinct words."""
        rows = self.row[words]
        if self.highest[rows].sum() >= THRESHOLD - 1e-4:
            scores = self.weights[rows].sum(axis=0)
            for place in np.flatnonzero(scores >= THRESHOLD - 1e-4).tolist():
                yield int(self.items[place]), float(scores[place])


class LengthClass:
    """Blocks of items of up to ``length`` words."""

    def __init__(self, length: int, items: list[int], weights: list[dict[int, float]], n_words: int) -> None:
        self.length = length
        self.blocks = [Block(items[k:k + BLOCK_ITEMS], weights, n_words) for k in range(0, len(items), BLOCK_ITEMS)]
        self.highest = np.zeros(n_words + 1)
        for block in self.blocks:
            self.highest = np.maximum(self.highest, block.highest[block.row])

    def search(self, words: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(start of passage, item, score) for all items at or above the threshold."""
        sums = np.concatenate([[0.0], np.cumsum(self.highest[words])])
        starts = np.arange(0, max(len(words) - self.length, 1), self.length)
        bounds = sums[np.minimum(starts + 2 * self.length, len(words))] - sums[starts]
        for start in starts[bounds >= THRESHOLD - 1e-4].tolist():
            own = np.sort(words[start:start + 2 * self.length])
            own = own[np.append(True, own[1:] != own[:-1])]
            for block in self.blocks:
                for item, score in block.search(own):
                    yield start, item, score


class BenchmarkIndex:
    """An index of ``texts``, some or all of the ``items`` items of a benchmark that have ``mean`` words each on average.

    ``seen`` tells for each word of the texts how many of all items have it.
    """

    def __init__(self, texts: list[str], seen: dict[bytes, int], items: int, mean: float) -> None:
        counts = [Counter(passage_words(t)) for t in texts]
        idf = {w: math.log(1 + (items - n + 0.5) / (n + 0.5)) for w, n in seen.items()}
        self.ids = {w: k for k, w in enumerate(seen, 1)}  # 0: a word of no item
        self.parts = [tuple(map(shingles, question_and_answer(t))) for t in texts]
        weights = []
        for count in counts:
            scale = K1 * (1 - B + B * count.total() / mean) if count else K1
            weight = {self.ids[w]: idf[w] * n * (K1 + 1) / (n + scale) for w, n in count.items()}
            full = sum(weight.values())
            weights.append({w: x / full for w, x in weight.items()})
        # Items that share their commonest word, so mostly a language, lie together: their bounds are tighter.
        order = sorted((i for i, c in enumerate(counts) if c), key=lambda i: (max((seen[w], w) for w in counts[i]), i))
        by_length: dict[int, list[int]] = defaultdict(list)
        for item in order:
            by_length[1 << (counts[item].total() - 1).bit_length()].append(item)
        self.classes = [LengthClass(n, items, weights, len(self.ids)) for n, items in sorted(by_length.items())]

    def find(self, text: str | None) -> dict[int, tuple[float, float, float, int]]:
        """Item: (score, question overlap, answer overlap, first word) of its best verified passage."""
        words = passage_words(text)
        numbers = np.array(list(map(self.ids.get, words, repeat(0))), np.int64)
        found: dict[int, tuple[float, float, float, int]] = {}
        for group in self.classes if numbers.any() else ():
            for start, item, score in group.search(numbers):
                here = shingle_sets(words[start:start + 2 * group.length])
                shares = [len(part & here[min(map(len, part))]) / len(part) if part else 1.0 for part in self.parts[item]]
                if min(shares) >= OVERLAP:
                    found[item] = max(found.get(item, (0.0,)), (score, *shares, start))
        return found


def shingle_sets(words: list[bytes]) -> dict[int, set[tuple[bytes, ...]]]:
    """Shingles of each length up to SHINGLE_WORDS, for questions or answers shorter than that."""
    return {n: set(zip(*(words[k:] for k in range(n)))) for n in range(1, SHINGLE_WORDS + 1)}


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Function for mapInArrow: (part, text) to one row per item and word of it: part, word, and the item's length on one row."""
    for batch in batches:
        parts, words, lengths = [], [], []
        for part, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = Counter(passage_words(text))
            parts += [part] * len(found)
            words += found
            lengths += [found.total(), *[None] * (len(found) - 1)][:len(found)]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(words, pa.binary()), pa.array(lengths, pa.int64())],
                                         ["part", "word", "length"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, content, item_id, score, overlaps, first_word.

    ``score`` is the share of the item's BM25 weight that the passage holds, ``first_word`` where the
    passage starts, in words from 0. Items with a NULL or wordless text match nothing; equal items each
    give a row, as do repeated documents. NULL ids stay.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(1.5 * size / index_bytes))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    # BM25's statistics are those of the whole benchmark, so an item scores alike in any part.
    words = stored(items.select("part", "text").mapInArrow(_distinct_words, "part long, word binary, length long"))
    seen = stored(words.groupBy("word").agg(F.count("*").alias("seen"), F.collect_set("part").alias("parts")))
    n_items, mean = items.count(), words.agg(F.sum("length")).first()[0] or 0
    mean /= max(n_items, 1)
    schema = ("doc_id long, content long, item_id long, score double, question_overlap double, "
              "answer_overlap double, first_word long")

    def search(part: int) -> DataFrame:
        chosen = items.where(F.col("part") == part).orderBy("item_id", "text").collect()
        ids, texts = [r.item_id for r in chosen], [r.text for r in chosen]
        own_words = {bytes(r.word): r.seen for r in seen.where(F.array_contains("parts", part)).orderBy("word").collect()}

        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(texts, own_words, n_items, mean)
            for batch in batches:
                rows = [(batch.column(0)[k].as_py(), batch.column(1)[k].as_py(), ids[item], *hit)
                        for k, text in enumerate(batch.column(2)) for item, hit in index.find(text.as_py()).items()]
                columns = list(zip(*rows)) or [()] * 7
                kinds = [pa.int64()] * 3 + [pa.float64()] * 3 + [pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 [x.split()[0] for x in schema.split(", ")])

        return docs.select(F.col("doc_id").cast("long"), row_key(), "text").mapInArrow(apply, schema)

    return union_all([search(part) for part in range(passes)])


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    hits = stored(benchmark_hits(docs, benchmark).select(F.col("doc_id").alias("hit_id"), F.col("content").alias("hit_content"))
                  .distinct())
    rows = packed(docs, F.col("doc_id").cast("long").alias("own_id"), row_key().alias("own_content"))
    same = F.col("own_id").eqNullSafe(F.col("hit_id")) & (F.col("own_content") == F.col("hit_content"))
    return rows.join(broadcast_if_small(hits), same, "left_anti").select("row.*")


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the passage's score and overlaps."""
    return benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("content")
