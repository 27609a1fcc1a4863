"""Byte-pair encoding against plain merging and the tokenizer library."""

import os

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer as Library

from clickvane.llm.bpe import Merges, decode_texts, decoder, encode_texts, encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Library.from_file(PATH)
# Made-up texts: contractions, capitals with odd lower cases, odd spaces, marks to compose, special tokens.
PARTS = ["the", "ing", "aaa", "'LL", "'s", " ", "\n", "\x1c", "\x85", "İ", "ß", "Σς", "é", "́", "한", "😀", "٣½",
         "<|endoftext|>", "<|", "</w>", "\x00", "ﬁ", "?!", "1"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_same_ids_and_text_as_the_library(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    packed = encoder(PATH).encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert decoder(PATH).decode(packed).decode() == LIBRARY.decode(ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=25), st.text("ab", max_size=40))
def test_same_tokens_as_merging_one_by_one(picks, text):
    """On made-up vocabularies over two letters, where tokens overlap in every way."""
    tokens, merges = ["a", "b"], []
    for i, j in picks:
        left, right = tokens[i % len(tokens)], tokens[j % len(tokens)]
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    row = list(text)
    while found := [(merges.index(pair), at) for at, pair in enumerate(zip(row, row[1:])) if pair in merges]:
        at = min(found)[1]
        row[at:at + 2] = [row[at] + row[at + 1]]
    vocab = {token: i for i, token in enumerate(tokens)}
    assert np.frombuffer(Merges(vocab, merges).encode(text), "<u4").tolist() == [vocab[token] for token in row]


def test_tables(spark):
    schema = "doc_id bigint, text string, ids int"
    rows = [(1, "The cat’s HAT\n", 0), (None, None, 1), (2, "", None), (1, "word " * 50_000, 3), (1, "The cat’s HAT\n", 0)]
    encoded = encode_texts(spark.createDataFrame(rows, schema).repartition(2), PATH)
    found = decode_texts(encoded, PATH).collect()
    expected = [(i, len(ids := LIBRARY.encode(text or "", add_special_tokens=False).ids), LIBRARY.decode(ids)) for i, text, _ in rows]
    assert sorted((str(r.doc_id), r.n_tokens, r.text) for r in found) == sorted((str(i), n, t) for i, n, t in expected)
    assert encode_texts(spark.createDataFrame([], schema), PATH).count() == 0
