"""Ids of a word-end BPE vocabulary for whole documents, and the text that ids stand for.

White space ends a word for such a vocabulary, so a document's ids are those of its words one after another,
and each distinct word of a batch is encoded once. Text without white space can be of any length. There, halves
of halves are encoded in parallel and joined as a tree: around each join, a growing window is encoded anew until
its first and last token agree with those that stand there. A sequence of tokens is the vocabulary's own encoding
if every two neighbours are, and after the agreement every two neighbours stem from one encoding, so the result is
exact.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from parcelmart.llm.storage import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Characters of unsplit text that are encoded at once; longer text is cut into halves.
LEAF_CHARS = 4096
#: Tokens on each side of a join that are encoded anew at first.
WINDOW_TOKENS = 8
#: Distinct words whose ids are kept between texts of one task, and words that are encoded in one text.
MEMORY_WORDS, WORDS_AT_ONCE = 1 << 18, 1000
#: Bytes of text whose words are held at once.
PORTION_BYTES = 1 << 21


def portions(texts: pa.Array) -> Iterator[list[bytes | str]]:
    """The texts of a column, NULL as empty, in lists that hold about PORTION_BYTES or one longer text."""
    part, size, empty = [], 0, "" if pa.types.is_string(texts.type) else b""
    for text in texts:
        part.append(text.as_py() or empty)
        size += len(part[-1])
        if size >= PORTION_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


class WordEncoder:
    """Encodes texts as the tokenizers library does with the vocabulary in ``definition`` (its JSON file)."""

    def __init__(self, definition: str, leaf_chars: int = LEAF_CHARS):
        self.definition, self.leaf_chars = definition, leaf_chars
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.mark = (json.loads(definition)["model"]["end_of_word_suffix"] or "").encode()
        tokens = [self.library.id_to_token(i) for i in range(self.library.get_vocab_size())]
        self.sizes = np.array([len(t.removesuffix(self.mark.decode())) for t in tokens])  # a character stands for a byte
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.known: dict[bytes, bytes] = {}  # ids as 32-bit numbers

    @cached_property
    def _merges(self) -> tuple[Tokenizer, Tokenizer, list[int]]:
        """The bare merges for text inside a word, those for text that ends one, and the tokens' lengths."""
        model = json.loads(self.definition)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        sizes = {i: len(token) for token, i in model["vocab"].items()}
        return (Tokenizer(models.BPE(model["vocab"], merges)),
                Tokenizer(models.BPE(model["vocab"], merges, end_of_word_suffix=model["end_of_word_suffix"])),
                [sizes.get(i, 0) for i in range(max(sizes) + 1)])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of UTF-8 texts, without added special tokens; their strings in a text are special tokens."""
        split = [text.split() for text in texts]
        if len(self.known) > MEMORY_WORDS:
            self.known = {}
        fresh = [w for w in set(chain.from_iterable(split)) if w not in self.known]
        plain = [w for w in fresh if len(w) <= self.leaf_chars and self.mark not in w]
        for k in range(0, len(plain), WORDS_AT_ONCE):
            self._plain_words(plain[k:k + WORDS_AT_ONCE])
        for word in fresh:
            if word not in self.known:
                ids = (self._long_word(word.decode()) if len(word) > self.leaf_chars
                       else self.library.encode(word.decode(), add_special_tokens=False).ids)
                self.known[word] = np.array(ids, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def _plain_words(self, words: list[bytes]) -> None:
        """Learn the words' ids from one text that holds them all, where its tokens have as many bytes as each word."""
        text = b" ".join(words).decode()
        ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        plain = (self.library.normalizer.normalize_str(text) if self.library.normalizer else text).encode().split(b" ")
        ends, stops = np.cumsum(self.sizes[ids]), np.cumsum([len(w) for w in plain])
        cuts = np.searchsorted(ends, stops, "right")
        if len(plain) == len(words) and len(ids) and ends[-1] == stops[-1] and (ends[cuts - 1] == stops).all():
            data, cuts = ids.tobytes(), (4 * cuts).tolist()
            self.known.update(zip(words, (data[a:b] for a, b in zip([0, *cuts], cuts))))
        elif len(words) > 1:
            self._plain_words(words[::2])
            self._plain_words(words[1::2])

    def _long_word(self, word: str) -> list[int]:
        """Ids of text without ASCII white space, part by part as the library splits it."""
        cut = regex.compile(r"(\L<special>)", special=list(self.special)) if self.special else None
        ids: list[int] = []
        for part in cut.split(word) if cut else [word]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                plain = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self.encode_unsplit(piece)
        return ids

    def encode_unsplit(self, text: str) -> list[int]:
        """Ids of one piece that the vocabulary's split rules leave whole: halves are encoded, then joined."""
        inner, last, _ = self._merges
        halvings = ((len(text) - 1) // self.leaf_chars).bit_length()
        cuts = [len(text) * k >> halvings for k in range((1 << halvings) + 1)]
        # The library encodes a batch in parallel.
        parts = [e.ids for e in inner.encode_batch_fast([text[a:b] for a, b in zip(cuts[:-2], cuts[1:])])]
        parts.append(last.encode(text[cuts[-2]:]).ids)
        while len(parts) > 1:
            parts = [self._joined(text, *place, *halves)
                     for *place, halves in zip(cuts[::2], cuts[1::2], cuts[2::2], zip(parts[::2], parts[1::2]))]
            cuts = cuts[::2]
        return parts[0]

    def _joined(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of ``text[start:end]`` from those of its halves, which meet at ``middle``."""
        inner, last, sizes = self._merges
        width = WINDOW_TOKENS
        while True:
            begin = start if width >= len(left) else middle - sum(sizes[t] for t in left[-width:])
            stop = end if width >= len(right) else middle + sum(sizes[t] for t in right[:width])
            fresh = (last if stop == len(text) else inner).encode(text[begin:stop]).ids
            if (begin == start or fresh[0] == left[-width]) and (stop == end or fresh[-1] == right[width - 1]):
                return left[:-width] + fresh + right[width:]
            width *= 2


def with_ids(docs: DataFrame, vocabulary: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """doc_id and ids (array<int>) of each document, for the tokenizers file ``vocabulary``.

    The vocabulary must drop white space, as those with word ends do. NULL and empty texts have no ids; repeated
    rows and NULL doc_ids stay. Only ``doc_id`` and ``text`` are read. The file is read where the query is declared
    and travels with the tasks.
    """
    definition = Path(vocabulary).read_text()

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition, leaf_chars)
        for batch in batches:
            ids = list(chain.from_iterable(map(encoder.encode, portions(batch.column(1)))))
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(apply, "doc_id long, ids array<int>"))


def with_decoded_text(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded(doc_id, ids)`` beside ``decoded``, the text that the library gives for the ids, special tokens included."""
    definition = Path(vocabulary).read_text()

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_str(definition)
        tokens = pa.array([library.id_to_token(i) for i in range(library.get_vocab_size())])
        for batch in batches:
            ids = batch.column(1)
            if library.decoder is None:  # such tokens are joined by spaces
                text = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), " ")
            else:
                text = pa.array(library.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, text], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(apply, "doc_id long, ids array<int>, decoded string")


def document_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    texts = with_decoded_text(with_ids(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
