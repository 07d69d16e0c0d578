"""SimHash near-duplicate groups, compared at the anchor points of a covering code.

Each document gets a 64-bit fingerprint by majority vote over the hashes of its word shingles.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and groups are the
connected components of those links.

Candidates come from a covering code. Two fingerprints within ``max_bits`` bits differ in at most half
as many bits in one of their 32-bit halves. On each half the anchors are the perfect 23-bit Golay code
(every point lies within 3 bits of exactly one code word) beside the 9 remaining bits. A fingerprint
lives at its nearest anchor and is copied to every anchor that a point within half the threshold could
live at. Linked fingerprints therefore meet at an anchor for certain. The other half is cut into one block
more than bits may differ, so one block is equal too, and fingerprints are compared only where an anchor and
such a block agree. For 3 bits that makes 40 bits in common, so few unlinked ones meet, also in very large tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.components import connected_components
from parcelmart.llm.storage import packed, read_table, row_key, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the 23-bit Golay code.
GOLAY_POLYNOMIAL = 0b110001110101
GOLAY_BITS, GOLAY_RADIUS, HALF_BITS = 23, 3, 32
#: An odd number that spreads blocks over the 64 bits of a place.
PLACE_FACTOR = 0x9E3779B97F4A7C1
#: Shingles hashed and counted at once, which bounds memory for very long texts.
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    total = len(words) - shingle_words + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLE_BLOCK):
        part = words[start:start + SHINGLE_BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits of a word, and the error pattern of each remainder."""
    def remainder(word: int) -> int:
        for bit in range(GOLAY_BITS - 1, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    low = np.array([remainder(x) for x in range(1 << 12)], np.int64)
    high = np.array([remainder(x << 12) for x in range(1 << 11)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    for weight in range(GOLAY_RADIUS + 1):
        for bits in combinations(range(GOLAY_BITS), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)] = pattern
    return low, high, errors


def nearest_anchor(half: np.ndarray, tables: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The code word nearest to the low 23 bits of each 32-bit value, beside its other 9 bits."""
    low, high, errors = tables
    return half ^ errors[low[half & 0xFFF] ^ high[(half >> 12) & 0x7FF]]


def _blocks(half: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` blocks of each 32-bit value, each with its number above it."""
    edges = [HALF_BITS * k // n for k in range(n + 1)]
    return np.stack([k << HALF_BITS | (half >> a) & ((1 << b - a) - 1) for k, (a, b) in enumerate(zip(edges, edges[1:]))], axis=-1)


def _anchor_rows(max_bits: int):
    """Function for mapInArrow: fingerprints to (place, home, fingerprint) rows, a place being anchor and block."""
    flips = np.array([sum(1 << b for b in bits) for n in range(max_bits // 2 + 1)
                      for bits in combinations(range(HALF_BITS), n)], np.int64)

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _golay_tables()
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for start in range(0, len(prints), max(1, (1 << 19) // len(flips))):
                part = prints[start:start + max(1, (1 << 19) // len(flips))]
                for side in (0, 1):
                    half = (part >> (HALF_BITS * side)) & 0xFFFFFFFF
                    home = nearest_anchor(half, tables)
                    near = np.sort(nearest_anchor(half[:, None] ^ flips, tables), axis=1)
                    first = np.ones(near.shape, bool)
                    first[:, 1:] = near[:, 1:] != near[:, :-1]
                    row, _ = np.nonzero(first)
                    anchor = near[first]
                    blocks = _blocks((part >> (HALF_BITS * (1 - side))) & 0xFFFFFFFF, max_bits + 1)[row]
                    # Different places may get one number; that adds candidates, but no links.
                    place = (anchor | side << HALF_BITS)[:, None] ^ blocks * PLACE_FACTOR
                    repeated = lambda values: pa.array(np.repeat(values, max_bits + 1))
                    yield pa.RecordBatch.from_arrays([pa.array(place.ravel()), repeated(anchor == home[row]), repeated(part[row])],
                                                     ["place", "home", "fingerprint"])

    return expand


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) for every two different fingerprints that differ in at most ``max_bits`` bits."""
    placed = (prints.select("fingerprint").where("fingerprint is not null").distinct()
              .mapInArrow(_anchor_rows(max_bits), "place long, home boolean, fingerprint long"))
    homes = placed.where("home").select("place", F.col("fingerprint").alias("a"))
    copies = placed.select("place", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark judges both sides by the few fingerprints they come from, and would broadcast many times as many places.
    return homes.hint("merge").join(copies, "place").where((F.col("a") < F.col("b")) & near).select("a", "b")


def _fingerprints(shingle_words: int):
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["doc_id", "content", "fingerprint"])

    return apply


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, content (hash of its text), fingerprint, component and component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included.
    Letters A-Z count as lower case and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; NULL and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay and share a group. A group without any ``doc_id`` has a NULL ``component_id``;
    ``component``, its smallest linked fingerprint, always tells groups apart.
    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long"), row_key().alias("content"),
                                F.col("text").cast("binary"))
                    .mapInArrow(_fingerprints(shingle_words), "doc_id long, content long, fingerprint long"))
    groups = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    # One row per fingerprint before the groups are joined, so copies never meet in one task.
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    named = stored(least.join(groups, "fingerprint", "left")
                   .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(named.join(names, "component").select("fingerprint", "component", "component_id"), "fingerprint")
            .select("doc_id", "content", "fingerprint", "component", "component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = (groups.groupBy("component")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")).alias("least"))
            .select("least.*"))
    rows = packed(docs, F.col("doc_id").cast("long").alias("own_id"), row_key().alias("own_content"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_content") == F.col("content"))
    return rows.join(kept, same).dropDuplicates(["own_id", "own_content"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
