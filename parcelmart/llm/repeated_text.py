"""Removing passages that repeat byte for byte anywhere in the corpus.

A passage is any string of ``WINDOW`` bytes. All suffixes are sorted by their first ``WINDOW`` bytes only, as a
radix sort does it: by the most significant digit first, and further only within groups that still have
more than one member. Groups that are equal in all digits are exactly the repeated passages.

The digits are chosen so that neighbouring suffixes share them, and so most are sorted together:

1. the anchor, the 64-byte string in the passage with the smallest hash. A run of neighbouring suffixes has
   the same one, about 170 at a time. A run that is alone with its anchor is unique.
2. the run's whole text. Runs that are equal in it, and alone with their anchor otherwise, repeat entirely.
3. the passage itself, for runs with the same anchor but different surroundings. One run of each kind is
   compared with the others of its anchor in one task, or, where an anchor has very many kinds, passage by
   passage over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmart.llm.storage import read_table, row_key, stored

WINDOW, ANCHOR = 400, 64
#: Bytes hashed at once; longer texts are cut into overlapping pieces.
PIECE = 1 << 17
#: Kinds of run with one anchor that a single task compares; their text is a few megabytes at most.
LOCAL_KINDS = 2000
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hasher:
    """Polynomial hashes of substrings of one buffer at a time."""

    def __init__(self, size: int) -> None:
        self.power, self.inverse = (np.append(np.uint64(1), np.cumprod(np.full(size, x, np.uint64), dtype=np.uint64))
                                    for x in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.letter = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

    def load(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letter[data] * self.power[:len(data)], out=self.sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """Hash of every string of ``size`` bytes, by start."""
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size])

    def strings(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return _mixed(_mixed((self.sums[end] - self.sums[start]) * self.inverse[start]) + length)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def pieces(texts: Iterable[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Buffers of at most about two PIECEs: bytes, and for each piece its text, offset in it and place here."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(len(text) - window + 1, 0), PIECE):
            part = text[offset:offset + PIECE + window - 1]
            held.append((number, offset, size, part))
            size += len(part)
            if size >= PIECE:
                yield np.frombuffer(b"".join(h[3] for h in held), np.uint8), *np.array([h[:3] for h in held]).T
                held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(h[3] for h in held), np.uint8), *np.array([h[:3] for h in held]).T


def starts(place: np.ndarray, size: int, window: int) -> np.ndarray:
    """Where a passage can start in a buffer of ``size`` bytes without leaving its piece."""
    inside = np.zeros(size - window + 2, np.int8)
    inside[place] += 1
    np.add.at(inside, np.append(place[1:], size) - window + 1, -1)
    return np.flatnonzero(np.cumsum(inside[:-1]))


def runs(texts: Iterable[bytes], hasher: Hasher, window: int = WINDOW, anchor: int = ANCHOR) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, passages, anchor, whole, tied) of runs of neighbouring passages with one anchor.

    ``tied`` says that the anchor stands in the run twice, so passages in it may equal each other.
    """
    width = window - anchor + 1
    for data, number, offset, place in pieces(texts, window):
        hasher.load(data)
        small = hasher.windows(anchor)
        least = _least(small, width)
        at = starts(place, len(data), window)
        new = np.flatnonzero((np.diff(at) > 1) | (least[at[1:]] != least[at[:-1]])) + 1
        first, last = at[np.append(0, new)], at[np.append(new - 1, len(at) - 1)]
        value, span = least[first], np.arange(width)
        leftmost = (small[first[:, None] + span] == value[:, None]).argmax(1) + first
        rightmost = last + width - 1 - (small[last[:, None] + span[::-1]] == value[:, None]).argmax(1)
        piece = np.searchsorted(place, first, side="right") - 1
        yield (number[piece], offset[piece] + first - place[piece], last - first + 1, value.view(np.int64),
               hasher.strings(first, last + window).view(np.int64), leftmost != rightmost)


def _find_runs(window: int, anchor: int):
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(2 * PIECE + 2 * window)
        for batch in batches:
            for number, *columns in runs((x.as_py() or b"" for x in batch.column(2)), hasher, window, anchor):
                own = pa.array(number)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), *map(pa.array, columns)],
                                                 ["doc_id", "content", "start", "passages", "anchor", "whole", "tied"])

    return apply


def passages(texts: Iterable[bytes], hasher: Hasher, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, hash) of every passage."""
    found = [(np.zeros(0, np.int64),) * 3]
    for data, number, offset, place in pieces(texts, window):
        hasher.load(data)
        at = starts(place, len(data), window)
        piece = np.searchsorted(place, at, side="right") - 1
        found.append((number[piece], offset[piece] + at - place[piece], hasher.windows(window)[at].view(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def _run_texts(window: int):
    """Function for mapInArrow: documents and some of their runs to one row per run with its text."""
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(0), batch.column(1)):
                text = unpack(text.as_py())
                rows += [(r["anchor"], r["whole"], r["copies"], text[r["start"]:r["start"] + r["passages"] + window - 1])
                         for r in found.as_py()]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
                                             ["anchor", "whole", "copies", "text"])

    return apply


def _list_passages(window: int):
    """Function for mapInArrow: runs' texts to one row per passage."""
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(2 * PIECE + 2 * window)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                number, at, value = passages(part.column(3).to_pylist(), hasher, window)
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(number)) for c in range(3)), pa.array(at),
                                                  pa.array(value)], ["anchor", "whole", "copies", "at", "passage"])

    return apply


def _compare_runs(window: int):
    """Function for mapInArrow: runs' texts, those of an anchor together, to ranges of repeated passages."""
    names = ["anchor", "whole", "low", "high"]

    def compare(anchor: list[int], whole: list[int], copies: list[int], texts: list[bytes], hasher: Hasher) -> pa.RecordBatch:
        anchor, whole, copies = (np.array(x, np.int64) for x in (anchor, whole, copies))
        number, at, value = passages(texts, hasher, window)
        order = np.lexsort((value, anchor[number]))
        a, v = anchor[number[order]], value[order]
        new = np.append(True, (a[1:] != a[:-1]) | (v[1:] != v[:-1]))[:len(a)]
        group = np.cumsum(new) - 1
        total = np.bincount(group, copies[number[order]]) if len(group) else np.zeros(0)
        repeated = np.zeros(len(number), bool)
        repeated[order] = total[group] > 1
        number, at = number[repeated], at[repeated]  # still by run and start
        edge = np.flatnonzero((np.diff(number) != 0) | (np.diff(at) != 1))
        first, last = (np.append(0, edge + 1), np.append(edge, len(at) - 1)) if len(at) else (edge, edge)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[number[first]], whole[number[first]], at[first], at[last])], names)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = Hasher(2 * PIECE + 2 * window), [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= 1 << 20 and row[0] != held[-1][0]:
                    yield compare(*zip(*held), hasher)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield compare(*zip(*held), hasher)

    return apply


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("content"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def _pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array([pack(x.as_py()) for x in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["doc_id", "content", "text"])


def _packed_documents(docs: DataFrame) -> DataFrame:
    """Documents with compressed texts, which halves what their shuffle moves."""
    return _documents(docs).mapInArrow(_pack_texts, "doc_id long, content long, text binary")


def _join_by_document(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "found_id", "content": "found_content"})
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("content") == F.col("found_content")), how)


def repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, content, spans): per document, the byte ranges [low, high) that repeated passages cover.

    Ranges are sorted by start and may overlap. Documents without any have no row; equal rows share one.
    """
    texts = _packed_documents(docs)
    found = stored(_documents(docs).mapInArrow(_find_runs(window, anchor),
                                    "doc_id long, content long, start long, passages long, anchor long, whole long, tied boolean"))
    wholes = found.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.max("tied").alias("tied"), F.max("passages").alias("passages"),
        F.min(F.struct("doc_id", "content", "start")).alias("place"))
    anchors = (wholes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("runs"), F.max("tied").alias("any_tied"))
               .where("runs > 1 or any_tied"))
    shared = stored(wholes.join(anchors, "anchor").withColumn("settled", F.expr("kinds = 1 and not any_tied")))

    def texts_of(kinds: DataFrame) -> DataFrame:
        places = (kinds.groupBy("place.doc_id", "place.content")
                  .agg(F.collect_list(F.struct("place.start", "passages", "anchor", "whole", "copies")).alias("runs")))
        return (_join_by_document(texts, places, "left").where("runs is not null").select("text", "runs")
                .mapInArrow(_run_texts(window), "anchor long, whole long, copies long, text binary"))

    ranges = "anchor long, whole long, low long, high long"
    parts = (texts_of(shared.where(f"not settled and kinds <= {LOCAL_KINDS}")).repartition("anchor")
             .sortWithinPartitions("anchor").mapInArrow(_compare_runs(window), ranges))
    many = shared.where(f"not settled and kinds > {LOCAL_KINDS}")
    if not many.isEmpty():
        listed = stored(texts_of(many).mapInArrow(
            _list_passages(window), "anchor long, whole long, copies long, at long, passage long"))
        repeated = listed.groupBy("anchor", "passage").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
        # Neighbouring repeated passages of a run become one range.
        order = F.dense_rank().over(Window.partitionBy("anchor", "whole").orderBy("at"))
        parts = parts.unionByName(listed.join(repeated, ["anchor", "passage"]).withColumn("range", F.col("at") - order)
                                  .groupBy("anchor", "whole", "range").agg(F.min("at").alias("low"), F.max("at").alias("high"))
                                  .drop("range"))
    entire = shared.where("settled and copies > 1").select(
        "anchor", "whole", F.lit(0).cast("long").alias("low"), (F.col("passages") - 1).alias("high"))
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + window).alias("high"))
    return (found.select("doc_id", "content", "start", "anchor", "whole").join(parts.unionByName(entire), ["anchor", "whole"])
            .groupBy("doc_id", "content").agg(F.sort_array(F.collect_list(span)).alias("spans")))


def kept_ranges(size: int, spans: list[dict] | None) -> list[tuple[int, int]]:
    """What is left of ``size`` bytes without ``spans``, which are sorted by start."""
    kept, at = [], 0
    for span in spans or ():
        if span["low"] > at:
            kept.append((at, span["low"]))
        at = max(at, span["high"])
    return kept + [(at, size)] if at < size else kept


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, content, n_bytes, n_removed, n_spans, kept) for each document; kept is what is left, in bytes.

    Every byte that a string of ``window`` bytes covers goes if that string starts anywhere else too, in the
    same document or another; the first copy goes like any other. NULL counts as empty, and shorter texts
    stay whole. Repeated rows are copies of each other; NULL ids stay.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(2), batch.column(3)):
                text = unpack(text.as_py())
                kept = kept_ranges(len(text), spans.as_py())
                edges = bool(kept) and (kept[0][0] > 0) + (kept[-1][1] < len(text))
                removed = len(text) - sum(b - a for a, b in kept)
                rows.append((len(text), removed, len(kept) - 1 + edges if kept else int(removed > 0),
                             b"".join(text[a:b] for a, b in kept)))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns, kinds)],
                                             ["doc_id", "content", "n_bytes", "n_removed", "n_spans", "kept"])

    return (_join_by_document(_packed_documents(docs), repeated_passages(docs, window, anchor), "left")
            .select("doc_id", "content", "text", "spans")
            .mapInArrow(cut, "doc_id long, content long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans removed from every document as repeats, and the SHA-256 of what is left."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
