"""Token-id files: an exact round trip against encoding every text whole."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from clickvane.llm.token_files import WordEncoder, read_documents, write_token_files

# Made-up texts: joined words, digits, odd spaces, other scripts, contractions and a very long one.
TEXTS = [None, "", " ", "the thin  thing", "then the,the\nthen", "it's 42nd the-end ", "Ünder großen 中文 ١٢ x́y",
         " the the", "the " * 40_000, "the thin", "the thin"]


@pytest.fixture(scope="module")
def tokenizer_path(tmp_path_factory):
    """A byte-level tokenizer with a few merges stated here."""
    merges = [("t", "h"), ("Ġ", "th"), ("Ġth", "e"), ("i", "n")]
    tokens = sorted(pre_tokenizers.ByteLevel.alphabet()) + [a + b for a, b in merges]
    tokenizer = Tokenizer(models.BPE({t: i for i, t in enumerate(tokens)}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    path = str(tmp_path_factory.mktemp("tokenizer") / "small.json")
    tokenizer.save(path)
    return path


def _whole(path):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_word_encoder_equals_whole_texts(tokenizer_path):
    encoder = WordEncoder(tokenizer_path)
    for _ in range(2):  # the second time, all words are known
        found = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(TEXTS)]
        assert found == _whole(tokenizer_path)


class _Asked:
    """A tokenizer that notes what it is asked to encode."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, []

    def __getattr__(self, name):
        def call(texts, **options):
            self.texts += [texts] if isinstance(texts, str) else texts
            return getattr(self.tokenizer, name)(texts, **options)
        return call


def test_known_words_need_no_tokenizer(tokenizer_path):
    encoder = WordEncoder(tokenizer_path)
    list(encoder.encode(["in the thin"]))
    asked = encoder.tokenizer = _Asked(encoder.tokenizer)
    found = np.frombuffer(*encoder.encode(["in thin, the! thin."]), encoder.dtype).tolist()
    assert asked.texts == ["in"]
    assert found == Tokenizer.from_file(tokenizer_path).encode("in thin, the! thin.", add_special_tokens=False).ids


def test_round_trip(spark, tokenizer_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, start string")
    files = write_token_files(docs.repartition(3), tokenizer_path, end_id=2, length=64)
    found = {r["doc_id"]: r for r in read_documents(files).collect()}
    start = 0
    for i, ids in enumerate(_whole(tokenizer_path)):
        ids = np.array([*ids, 2], "<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(TEXTS)
    assert read_documents(write_token_files(docs.where("false"), tokenizer_path, end_id=2)).count() == 0
