"""Aligning two tokenizers over a corpus: where their tokens end together, and which tokens correspond.

A document is encoded by a byte-level vocabulary (A) and by a SentencePiece vocabulary (B). Byte offsets where
tokens of both end cut it into groups; the two tokens that end a group are linked. How good a link is shows only
over the whole corpus: it depends on how often its two ids are linked, and whether B's id is linked to any other
id more often.

These counts never gather one pair's documents anywhere. A few thousand documents form a run, in which links
are counted beforehand. Runs are stored, compressed, and their counts are dealt to tasks by B's id and sorted by
pair. There each pair's total and each B id's highest total come out in one sweep, and both go back to the runs
that hold the pair. So a pair that stands in every document is one row per run.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelmart.llm.bpe import portions
from parcelmart.llm.storage import read_table, stored

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A pair is kept as one number, B's id above these bits and A's below.
A_BITS = 24
#: Distinct words whose alignment is kept between texts of one task, and words that are encoded in one text.
MEMORY_WORDS, WORDS_AT_ONCE = 1 << 17, 1000
#: Documents of a run at most.
RUN_ROWS = 2000
_MARK = "▁"
#: A space between anything but white space and more text: both vocabularies start a token there.
_WORD_START = re.compile(r"(?<=\S) (?!\Z)")


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: printable ones as they are, others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Groups and links of texts under a tokenizers file (A) and a SentencePiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        self.a_bytes = [bytes(alphabet[c] for c in self.a.id_to_token(i)) if set(self.a.id_to_token(i)) <= set(alphabet)
                        else self.a.id_to_token(i).encode() for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_MARK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        # Each token's id as text, by what follows it: the next id of its side, the other side, a group or nothing.
        self.names = pa.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(max(len(self.a_bytes), len(self.b_bytes)))])
        self.splits = not any(re.search(f"[^{_MARK}]{_MARK}", p) for p in pieces)
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def align(self, texts: list[str]) -> list[tuple[int, int, str | None, np.ndarray]]:
        """Tokens of A and of B, groups as text, and linked pairs of each text.

        Groups read ``a1,a2|b1;a3|b2,b3``, ids of A before those of B. A text whose tokens don't give back its
        bytes, one space in front, counts as having none; its groups are None.
        """
        split = [_WORD_START.split(text) if self.splits else [text] for text in texts]
        if len(self.known) > MEMORY_WORDS:
            self.known = {}
        fresh = [w for w in set(chain.from_iterable(split)) if w not in self.known]
        # A word that ends in white space could share a token with the next.
        joinable = [w for w in fresh if self.splits and w and not w[-1].isspace()]
        for k in range(0, len(joinable), WORDS_AT_ONCE):
            self._learn(joinable[k:k + WORDS_AT_ONCE])
        for word in fresh:
            if word not in self.known:
                self._learn([word])
        results = []
        for text, words in zip(texts, split):
            found = [self.known[w] for w in words]
            if not text or None in found:
                results.append((0, 0, None, np.zeros(0, np.int64)))
            else:
                n_a, n_b, groups, pairs = zip(*found)
                results.append((sum(n_a), sum(n_b), ";".join(groups), np.frombuffer(b"".join(pairs), np.int64)))
        return results

    def _learn(self, words: list[str]) -> None:
        """Align ``words`` as one text and cut the result at their ends."""
        text = " ".join(words)
        a = np.array(self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self.b.encode(text), np.int64)
        if not b"".join(self.a_bytes[i] for i in a) == b"".join(self.b_bytes[i] for i in b) == b" " + text.encode():
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                self._learn(words[::2])
                self._learn(words[1::2])
            return
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        stops = np.cumsum([len(w.encode()) + 1 for w in words])
        # All tokens in the order in which their ids are written, each with what follows it.
        follows_a, follows_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        follows_a[last_a], follows_b[last_b] = 1, np.where(np.isin(ends, stops), 3, 2)
        group = np.concatenate([2 * np.searchsorted(ends, ends_a), 2 * np.searchsorted(ends, ends_b) + 1])
        order = np.argsort(group, kind="stable")
        names = self.names.take(pa.array((np.concatenate([a, b]) + np.concatenate([follows_a, follows_b]) * (len(self.names) // 4))[order]))
        cuts_a, cuts_b, cuts = (np.append(0, np.searchsorted(x, stops, "right")) for x in (ends_a, ends_b, ends))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts_a + cuts_b, pa.int32()), names), "").to_pylist()
        pairs, cut = (b[last_b] << A_BITS | a[last_a]).tobytes(), (8 * cuts).tolist()
        self.known.update(zip(words, zip(np.diff(cuts_a).tolist(), np.diff(cuts_b).tolist(), groups,
                                         (pairs[x:y] for x, y in zip(cut, cut[1:])))))


def _run(links: list[np.ndarray]) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """Per document its distinct pairs, as places in the run's list, and their links; that list and its counts."""
    sizes = np.fromiter(map(len, links), np.int64, len(links))
    flat = np.concatenate(links)
    keys, place, total = np.unique(flat, return_inverse=True, return_counts=True)
    own, times = np.unique(np.repeat(np.arange(len(links)), sizes) * max(len(keys), 1) + place, return_counts=True)
    document, place = np.divmod(own, max(len(keys), 1))
    ends = pa.array(np.searchsorted(document, np.arange(len(links) + 1)), pa.int32())
    # The run's own list stands on its first row; the others have NULL.
    whole, others = pa.array([0] + [len(keys)] * len(links), pa.int32()), pa.array([k > 0 for k in range(len(links))])
    lists = lambda values: pa.ListArray.from_arrays(whole, pa.array(values, pa.int64()), mask=others)
    return (pa.ListArray.from_arrays(ends, pa.array(place, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
            lists(keys), lists(total))


def aligned(docs: DataFrame, vocabulary: str, piece_model: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b and n_links, groups as text, and the columns that link_counts reads.

    ``vocabulary`` is a byte-level tokenizers file, ``piece_model`` a SentencePiece model that puts a space in
    front. NULL and empty texts, and those that an encoding doesn't give back, have no tokens and NULL ``groups``.
    Strings of special tokens are plain text. Repeated rows and NULL doc_ids stay. A group ends in one link, so
    ``n_links`` is the number of groups too.
    """
    definition, model = Path(vocabulary).read_text(), Path(piece_model).read_bytes()
    schema = ("doc_id long, n_a long, n_b long, n_links long, groups string, run long, places array<int>, links array<int>, "
              "run_pairs array<long>, run_links array<long>")

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        parts = (b.slice(k, RUN_ROWS) for b in batches for k in range(0, b.num_rows, RUN_ROWS))
        for number, batch in enumerate(parts):
            found = chain.from_iterable(map(aligner.align, portions(batch.column(1))))
            n_a, n_b, groups, pairs = zip(*found)
            run = TaskContext.get().partitionId() << 32 | number
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(map(len, pairs), pa.int64()),
                 pa.array(groups, pa.string()), pa.array([run] * len(pairs), pa.int64()), *_run(pairs)],
                [x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, schema)


def pair_counts(runs: DataFrame) -> DataFrame:
    """(run, at, total, best) for each pair of each run in ``runs(run, run_pairs, run_links)``.

    ``total`` is the pair's number of links in all runs, ``best`` tells whether no other pair of its B id has more.
    """
    rows = (runs.select("run", F.posexplode(F.arrays_zip("run_pairs", "run_links")).alias("at", "pair"))
            .select("run", "at", F.col("pair.run_pairs").alias("pair"), F.col("pair.run_links").alias("links"))
            .withColumn("side", F.shiftright("pair", A_BITS)).repartition("side"))
    total = rows.withColumn("total", F.sum("links").over(Window.partitionBy("side", "pair")))
    highest = F.max("total").over(Window.partitionBy("side"))
    return total.select("run", "at", "total", (F.col("total") == highest).alias("best"))


def with_link_counts(rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`aligned` beside n_best and count_sum; the columns of runs are dropped.

    ``count_sum`` adds up, over a document's links, how often their pair is linked in all documents; ``n_best``
    counts those whose pair is the most frequent one of its B id, ties included.
    """
    rows = stored(rows)
    counts = pair_counts(rows.where("run_pairs is not null").select("run", "run_pairs", "run_links"))
    own = rows.drop("run_pairs", "run_links")
    kept = [f for f in own.schema if f.name not in ("run", "places", "links")]

    def apply(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        total, best = (np.zeros(pairs.num_rows, np.int64) for _ in range(2))
        at = pairs["at"].to_numpy()
        total[at], best[at] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
        places, links = (documents[c].combine_chunks() for c in ("places", "links"))
        place, times = places.values.to_numpy(), links.values.to_numpy()
        ends = places.offsets.to_numpy()
        sums = [np.diff(np.append(0, np.cumsum(x[place] * times))[ends]) for x in (best, total)]
        table = documents.select([f.name for f in kept])
        return table.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = own.select(*[f.name for f in kept], F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return own.groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(apply, schema)


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document under both vocabularies, with the links' counts in the corpus."""
    path = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = aligned(read_table(spark, folder, "documents"), os.path.join(path, BYTE_VOCABULARY), os.path.join(path, PIECE_MODEL))
    digest = F.coalesce(F.sha2(F.col("groups").cast("binary"), 256), F.lit(""))
    return with_link_counts(rows.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
