"""Exact token counts of a SentencePiece BPE vocabulary, without merging most words.

White space becomes the mark U+2581 before merging, one mark in front of the text. Where no piece of
the vocabulary has a mark behind another character, no merge can cross the start of a word, so a text's
count is the sum over its words. Words that the vocabulary holds whole, and that encode as that single
piece, count one without merging; every other distinct word of a batch is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.storage import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
MARK = "▁"
#: A word with the white space before it, or white space that ends the text.
_SEGMENT = re.compile(" +[^ ]+| +")
#: Distinct words whose counts are kept between texts of one batch.
MEMORY_WORDS = 1 << 20


def whole_words(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Words that encode as one token, each proven by encoding it."""
    words = [p[1:] for p in map(model.id_to_piece, range(model.get_piece_size())) if p[:1] == MARK and MARK not in p[1:]]
    return {w: 1 for w, ids in zip(words, model.encode(words)) if w and len(ids) == 1}


def splits_at_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether counts of words add up: no piece spans a word's start, and text is taken as it is."""
    spans = any(re.search(f"[^{MARK}]{MARK}", model.id_to_piece(i)) for i in range(model.get_piece_size()))
    as_is = all(model.decode(model.encode(x)) == x for x in ("a  b ", "ﬁ A", "é é"))
    return not spans and as_is and len(model.encode("a  b")) > len(model.encode("a b"))


def token_counter(model: sentencepiece.SentencePieceProcessor) -> Callable[[list[str]], list[int]]:
    """Function from texts to their token counts, equal to the lengths of the model's own encodings."""
    if not splits_at_words(model):
        return lambda texts: [len(model.encode(t)) for t in texts]
    proven = whole_words(model)
    known = dict(proven)

    def count(texts: list[str]) -> list[int]:
        nonlocal known
        counts = []
        for text in texts:
            text = text.replace(MARK, " ")
            if not text:
                counts.append(0)
                continue
            if "  " in text or text[0] == " " or text[-1] == " ":
                words = [s[1:] for s in _SEGMENT.findall(" " + text)]
            else:
                words = text.split(" ")
            if len(known) > MEMORY_WORDS:
                known = dict(proven)
            fresh = [w for w in set(words) if w not in known]
            known.update(zip(fresh, map(len, model.encode(fresh, num_threads=1))))
            known[""] = 1  # a lone mark at the end
            counts.append(sum(map(known.__getitem__, words)))
        return counts

    return count


def with_token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each document.

    Whole texts are counted, without begin, end or padding tokens; strings that look like special tokens
    are ordinary text. NULL and empty texts have no bytes and no tokens; repeated rows and NULL ids stay.
    The model file is read where the query is declared and travels with the tasks.
    """
    proto = Path(model_path).read_bytes()

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(sentencepiece.SentencePieceProcessor(model_proto=proto))
        for batch in batches:
            tokens = [count([x.as_py() or ""])[0] for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text")
            .mapInArrow(apply, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document; the vocabulary lies in ``tokenizer_dir`` or in TOKENIZER_DIR."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return with_token_counts(read_table(spark, folder, "documents"), model)
