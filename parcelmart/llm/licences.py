"""Licence notices in documents, found by a positional index of their rarest words.

Each notice template is indexed by word and position. A document's highest-IDF licence words are looked
up, and postings whose positions in document and template differ by the same offset are intersected: a
notice stands where enough of its weight agrees on one offset. It counts only if the template's
mandatory key phrases stand there too. Document frequencies come from the whole corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.licence_notices import NOTICES, Notice
from parcelmart.llm.storage import read_table

#: Phrases that name a licence family wherever they stand, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Share of a notice's IDF weight that must agree on one offset.
AGREEMENT = 0.6

#: Bytes below 0x80 that are no letter or digit end a word; A-Z count as lower case.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def licence_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def places(words: list[bytes], joined: bytes, phrase: bytes) -> list[int]:
    """Word positions where ``phrase`` stands in ``joined``, the words with a space around each."""
    found, at = [], joined.find(b" " + phrase + b" ")
    counted, seen = 0, 0
    while at >= 0:
        counted, seen = counted + joined.count(b" ", seen, at), at
        found.append(counted)
        at = joined.find(b" " + phrase + b" ", at + 1)
    return found


class NoticeIndex:
    """Positional postings of the notices' words, rarest first."""

    def __init__(self, notices: tuple[Notice, ...], document_counts: dict[str, int], n_documents: int) -> None:
        self.notices = notices
        self.words = [n.text.encode().split() for n in notices]
        self.idf = {w: math.log(1 + n_documents / (1 + document_counts.get(w.decode(), 0)))
                    for words in self.words for w in words}
        self.weight = [sum(self.idf[w] for w in words) for words in self.words]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for n, words in enumerate(self.words):
            for at, word in enumerate(words):
                self.postings[word].append((n, at))
        # A notice that agrees holds one of its rarest words: the others alone weigh too little.
        self.rare = set()
        for n, words in enumerate(self.words):
            missing = 0.0
            for word in sorted(set(words), key=lambda w: (-self.idf[w], w)):
                self.rare.add(word)
                missing += words.count(word) * self.idf[word]
                if missing > (1 - AGREEMENT) * self.weight[n]:
                    break

    def find(self, words: list[bytes], joined: bytes) -> dict[int, float]:
        """Notices that stand in a document, with the share of their weight that agrees on one offset."""
        present = self.rare.intersection(words)
        if not present:
            return {}
        starts = {(n, p - at) for word in present for p in places(words, joined, word) for n, at in self.postings[word]}
        found: dict[int, float] = {}
        for n, start in starts:
            notice = self.words[n]
            agreed = sum(self.idf[w] for k, w in enumerate(notice) if 0 <= start + k < len(words) and words[start + k] == w)
            share = agreed / self.weight[n]
            if share >= AGREEMENT and share > found.get(n, 0):
                here = b" " + b" ".join(words[max(0, start):start + len(notice)]) + b" "
                if all(b" " + key.encode() + b" " in here for key in self.notices[n].keys):
                    found[n] = share
        return found


def licence_word_counts(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> tuple[dict[str, int], int]:
    """In how many documents each word of the notices stands, and the number of documents."""
    vocabulary = {w.encode() for n in notices for w in n.text.split()}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            seen[b""] += batch.num_rows
            for text in batch.column(0):
                for word in vocabulary.intersection(licence_words(text.as_py())):
                    seen[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()),
                                          pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    rows = (docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # one row per word of the notices
    counts = {r.word: r.n for r in rows}
    return counts, counts.pop("", 0)


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence phrases and verified notices of each document.

    n_base counts all places of PHRASES; first_word and last_word are the smallest and largest word
    position among them, NULL without any. ``labels`` adds the verified notices' labels to
    ``base_labels``; both are sorted, comma-joined and empty without any. ``score`` is the largest share
    of a notice's weight that stands in place, 0 without a verified notice. A NULL or empty text has no
    words. Repeated rows and NULL ids stay.
    """
    index = NoticeIndex(notices, *licence_word_counts(docs, notices))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = licence_words(text.as_py())
                joined = b" " + b" ".join(words) + b" "
                base = {p: places(words, joined, p.encode()) for p in PHRASES} if b" license " in joined else {}
                at = sorted(x for found in base.values() for x in found)
                labels = {PHRASES[p] for p, found in base.items() if found}
                shares = index.find(words, joined)
                every = labels | {notices[n].label for n in shares}
                rows.append((len(words), len(at), at[0] if at else None, at[-1] if at else None,
                             ",".join(sorted(labels)), ",".join(sorted(every)), min(1.0, max(shares.values(), default=0.0))))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        apply, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
               "labels string, score double")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, verified notices and their labels for every document."""
    return scan_licences(read_table(spark, folder, "documents"))
