"""Ids, decoded text and aligned tokens against the tokenizer libraries on texts made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from parcelmart.llm import alignment, bpe, token_counts
from tests.llm.test_operators import documents, odd_rows, prose

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "\n\t", "a", " a", "a ", "It's  here.\n\nAnd there", "née é é ﬁ Σας 漢字かな", "a　 b\x85c \x1c d", "x▁y z",
         "one<|endoftext|>two <s> </w> <0x0A>", "tabs\tand\r\nlines ;\r\n", "😀 😀😀", "aa" * 500, "  two   spaces  "]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(FOLDER, bpe.VOCABULARY_FILE)


def test_unsplit_text_equals_the_library_for_any_cut(vocabulary):
    definition, pick = Path(vocabulary).read_text(), random.Random(1)
    library = Tokenizer.from_str(definition)
    encoders = [bpe.WordEncoder(definition, leaf) for leaf in (3, 7, 64)]
    for letters in ("ab", "aeiounrst", "漢字かなé", "the and in", "'s1.!é́", ["</w>", "w"], ["<|endoftext|>", "x", "'"]):
        for size in (1, 2, 8, 9, 50, 400, 3000):
            text = "".join(pick.choice(letters) for _ in range(size))
            for encoder in encoders:
                assert encoder.encode([text.encode()])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_ids_and_their_text_equal_the_library(spark, vocabulary):
    rows = [(k, t, "a") for k, t in enumerate(TEXTS)] + odd_rows()
    library = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((str(doc_id), ids, library.decode(ids, skip_special_tokens=False)))
    found = bpe.with_decoded_text(bpe.with_ids(documents(spark, rows), vocabulary, leaf_chars=50), vocabulary).collect()
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in found) == sorted(expected)
    assert bpe.with_decoded_text(bpe.with_ids(documents(spark, []), vocabulary), vocabulary).count() == 0


def aligned_by_hand(text, a, b):
    """Ids of both, and groups as ([ids of A], [ids of B]), walking over the text byte by byte."""
    letters = alignment.byte_alphabet()
    in_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
    in_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text or "")]
    if not text or not b"".join(x for _, x in in_a) == b"".join(x for _, x in in_b) == (" " + text).encode():
        return [], [], []
    groups, own, at_a, at_b = [], ([], []), 0, 0
    todo_a, todo_b = list(in_a), list(in_b)
    while todo_a or todo_b:
        side, todo = (0, todo_a) if at_a <= at_b else (1, todo_b)
        token, data = todo.pop(0)
        own[side].append(token)
        at_a, at_b = (at_a + len(data), at_b) if side == 0 else (at_a, at_b + len(data))
        if at_a == at_b:
            groups.append(own)
            own = ([], [])
    return [i for i, _ in in_a], [i for i, _ in in_b], groups


def test_alignment_equals_a_walk_over_the_bytes(spark):
    a = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_MODEL))
    rows = [(k, t, "a") for k, t in enumerate(TEXTS)] + odd_rows() + [(100 + k, prose(k, 40) + " the end", "a") for k in range(60)]
    by_hand = [aligned_by_hand(text, a, b) for _, text, _ in rows]
    count = Counter((g[1][-1], g[0][-1]) for _, _, groups in by_hand for g in groups)
    highest = defaultdict(int)
    for (token, _), n in count.items():
        highest[token] = max(highest[token], n)
    expected = []
    for (doc_id, _, _), (ids_a, ids_b, groups) in zip(rows, by_hand):
        links = [(g[1][-1], g[0][-1]) for g in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups) if groups else None
        expected.append((str(doc_id), len(ids_a), len(ids_b), len(groups), str(text), sum(count[x] == highest[x[0]] for x in links),
                         sum(count[x] for x in links)))
    assert sum(e[3] > 0 for e in expected) > 60 and sum(e[3] == 0 for e in expected) >= 5
    files = [os.path.join(FOLDER, f) for f in (alignment.BYTE_VOCABULARY, alignment.PIECE_MODEL)]
    found = alignment.with_link_counts(alignment.aligned(documents(spark, rows).repartition(5), *files)).collect()
    assert sorted((str(r.doc_id), r.n_a, r.n_b, r.n_links, str(r.groups), r.n_best, r.count_sum) for r in found) == sorted(expected)
    assert alignment.with_link_counts(alignment.aligned(documents(spark, []), *files)).count() == 0


def test_counted_documents_equal_the_library(spark):
    path = os.path.join(FOLDER, token_counts.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(k, t, "a") for k, t in enumerate(TEXTS)] + odd_rows()
    expected = [(str(i), len((t or "").encode()), n := len(model.encode(t or "")), n > 300) for i, t, _ in rows]
    found = token_counts.with_token_counts(documents(spark, rows), path, 300).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in found) == sorted(expected)
    assert token_counts.with_token_counts(documents(spark, []), path).count() == 0
