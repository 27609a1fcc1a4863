"""Byte-pair encoding in linear time, and decoding from an offset table.

The usual encoder applies merges one by one, lowest rank first. This one finds the same tokens
without merging:

* An Aho-Corasick automaton lists, for each position of a piece, the tokens that start there,
  longest first.
* Two neighbouring tokens are compatible when merging would never join anything across their
  border. A row of tokens of which all neighbours are compatible is the result of merging, and
  there is only one such row for any text.
* So the encoder takes the longest compatible token at each position, and steps back where none is
  left. As the row that leads to a position is unique, a position given up once stays given up.

Decoding copies each token's text from one buffer, found by a table of offsets.
"""

from __future__ import annotations

import json
import re
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from clickvane.llm.common import map_arrow

CACHED_PIECES = 200_000
CACHED_PAIRS = 1_000_000
DECODED_AT_ONCE = 1 << 15
ROWS = 256  # documents whose ids and texts are held at once
# Characters whose case and class are the same in every Unicode version, and which nothing composes with.
_FAMILIAR = re.compile("[\t\n\r -~¡-ɏ]*")
# Byte-level vocabularies write each byte as a character: visible ones as themselves, the others from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTES = {b: 0x100 + i for i, b in enumerate(sorted({*range(0x100)} - _VISIBLE))}
_NEVER = 1 << 60
PAIR = 1 << 24
# A piece's last character is a symbol of its own in vocabularies with word ends. It is
# written as that character moved up by this much, so that every symbol is one character.
_LAST = 0x10000


class Pairs(dict):
    """Which tokens may follow each other, filled as pairs turn up; any may come first. A pair's key is
    ``left * PAIR + right``, by their places among the tokens, from 1 on."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def __missing__(self, pair: int) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        left, right = divmod(pair, PAIR)
        tokens = self.merges.tokens
        known = self[pair] = not left or not self.merges.joined(tokens[left], tokens[right])
        return known


class Merges:
    """The merge rules of a BPE vocabulary, and the encoder that follows from them."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        self.ids: dict[str, int] = {}
        self.word_end = word_end
        made_at: dict[str, int] = {}
        for token, i in vocab.items():
            if len(token.removesuffix(word_end)) == 1:
                self.ids[self._symbols(token)] = i
        for rank, (left, right) in enumerate(merges):
            i = vocab[left + right]
            left, right = self._symbols(left), self._symbols(right)
            if max(made_at.get(left, -1), made_at.get(right, -1)) >= rank or left + right in self.ids:
                raise ValueError("each merge must make a new token from earlier ones")
            made_at[left + right] = self.rank[left, right] = rank
            self.parts[left + right] = left, right
            self.ids[left + right] = i
        self.made_at = made_at
        self.borders: tuple[dict, dict] = {}, {}
        self.found = ahocorasick.Automaton()
        self.tokens = [""]  # those whose own text is merged into them
        place: dict[str, int] = {}
        for token in self.ids:  # parts come before what is made of them
            parts = self.parts.get(token)
            if parts is None or place.keys() >= {*parts} and not self.joined(*parts, made_at[token]):
                place[token] = len(self.tokens)
                self.tokens.append(token)
                self.found.add_word(token[::-1], place[token])
        self.found.make_automaton()
        self.lengths = [len(token) for token in self.tokens]
        self.packed = [self.ids[token].to_bytes(4, "little") if token else b"" for token in self.tokens]
        # The longest other token that each token starts with, or 0.
        self.shorter = [next((place[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in place), 0) for t in self.tokens]
        self.pairs = Pairs(self)

    def _symbols(self, token: str) -> str:
        """A token with its word end as part of its last symbol."""
        if self.word_end and token.endswith(self.word_end) and len(token) > len(self.word_end):
            token = token[:-len(self.word_end)]
            return token[:-1] + chr(ord(token[-1]) + _LAST)
        return token

    def _border(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one end of ``token`` while it is merged, each with the rank of the merge
        that takes it up."""
        known = self.borders[side].get(token)
        if known is None:
            known, part = [], token
            while part in self.parts:
                until, part = self.made_at[part], self.parts[part][side]
                known.append((part, until))
            self.borders[side][token] = known
        return known

    def joined(self, left: str, right: str, until: int = _NEVER) -> bool:
        """Whether merging joins something across the border before ``until``. Of equal merges the
        leftmost goes first, so one on the left border wins a tie and one on the right loses it."""
        after, rank = [(right, until), *self._border(right, 0)], self.rank
        return any((at := rank.get((x, y), _NEVER)) < gone and at <= taken and at < until
                   for x, gone in [(left, until), *self._border(left, 1)] for y, taken in after)

    def encode(self, piece: str) -> bytes:
        """The token ids of one piece, in which merging takes place as a whole, packed as little-endian
        unsigned 32-bit integers."""
        if self.word_end and piece:
            piece = piece[:-1] + chr(ord(piece[-1]) + _LAST)
        # The longest token that starts at each position, by its distance from the end. The automaton
        # names the longest of a position first, so in reverse it is the last to be set.
        longest = dict(reversed([*self.found.iter(piece[::-1])]))
        pairs, shorter, lengths = self.pairs, self.shorter, self.lengths
        row: list[int] = []
        given_up: set[int] = set()
        left, last = len(piece) - 1, 0
        token = longest.get(left, 0)
        while left >= 0:
            if not token:
                if not last:
                    raise ValueError("the vocabulary lacks a symbol of the text")
                given_up.add(left)
                left += lengths[last]
                token = shorter[row.pop()]
                last = row[-1] if row else 0
            elif pairs[last * PAIR + token] and (rest := left - lengths[token]) not in given_up:
                row.append(token)
                left, last, token = rest, token, longest.get(rest, 0)
            else:
                token = shorter[token]
        return b"".join(map(self.packed.__getitem__, row))


class Encoder:
    """Encodes texts by a tokenizer file as the ``tokenizers`` library does, truncation and padding aside.

    Supported are files that fold case, drop white space and split the rest by a pattern. Pieces, in
    which merging takes place, are encoded once each. Texts with characters that Unicode versions may
    class differently are split by the library.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer as Library

        told = _read(path)
        model = told["model"]
        steps = told["pre_tokenizer"]["pretokenizers"]
        folds = [step["type"] for step in told["normalizer"]["normalizers"]]
        odd = [k for k in ("continuing_subword_prefix", "byte_fallback", "ignore_merges", "dropout", "unk_token") if model.get(k)]
        if (model["type"] != "BPE" or odd or told["post_processor"] or folds != ["NFC", "Replace", "Lowercase"]
                or [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[0]["behavior"] != "Removed"
                or not steps[0]["invert"] or steps[1]["add_prefix_space"] or steps[1]["use_regex"]):
            raise ValueError("this kind of tokenizer file is not supported")
        self.library = Library.from_file(path)
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.merges = Merges(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in told["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.pieces: dict[str, bytes] = {}
        self.odd_pieces: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        familiar = _FAMILIAR.fullmatch(text) is not None
        if familiar:
            pieces, known = self.pattern.findall(text.lower()), self.pieces
        else:
            plain = self.library.normalizer.normalize_str(text)
            pieces, known = [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)], self.odd_pieces
        if len(known) >= CACHED_PIECES:
            known.clear()
        for piece in pieces:
            if piece not in known:
                # The library writes each byte as a character.
                written = piece.encode().decode("latin-1").translate(_BYTES) if familiar and not piece.isascii() else piece
                known[piece] = self.merges.encode(written)
        return b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, packed as little-endian unsigned 32-bit integers; none for null."""
        text, out, at = text or "", [], 0
        if any(special in text for special in self.special):
            for match in self.specials.finditer(text):
                out += [self._plain(text[at:match.start()]), self.special[match[0]]]
                at = match.end()
        return b"".join([*out, self._plain(text[at:])])


class Decoder:
    """The texts of ids by a tokenizer file without decoding steps: the tokens with a space between them."""

    def __init__(self, path: str):
        told = _read(path)
        if told["decoder"]:
            raise ValueError("this kind of tokenizer file is not supported")
        names = {i: t for t, i in told["model"]["vocab"].items()} | {t["id"]: t["content"] for t in told["added_tokens"]}
        texts = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.cumsum([0, *map(len, texts)])

    def decode(self, packed: bytes | None) -> bytes:
        """The text of packed ids in UTF-8."""
        ids, texts = np.frombuffer(packed or b"", "<u4"), []
        for start in range(0, len(ids), DECODED_AT_ONCE):
            some = ids[start:start + DECODED_AT_ONCE]
            sizes = self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(sizes)
            texts.append(self.text[np.arange(ends[-1]) + np.repeat(self.offsets[some] - ends + sizes, sizes)].tobytes())
        return b"".join(texts)[:-1]


def _read(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a file, kept for the life of the worker."""
    return Encoder(path)


@cache
def decoder(path: str) -> Decoder:
    """The decoder of a file, kept for the life of the worker."""
    return Decoder(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs`` (``doc_id``, ``text``); ``ids`` are packed
    as little-endian unsigned 32-bit integers.

    ``path`` names a tokenizer file that every worker can read. Special tokens in a text become
    their ids, and none are added. Null and empty texts have no ids. Repeated rows each get a
    row back. Other columns are ignored.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        code = encoder(path)
        ids = [code.encode(text) for text in batch["text"].to_pylist()]
        return pa.record_batch([batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                               ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", F.col("text").cast("string")), run, f"doc_id {kind}, n_tokens bigint, ids binary", ROWS)


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """The rows of ``encode_texts`` with the ``text`` that their ids stand for; null ids give ''."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [decoder(path).decode(ids) for ids in batch["ids"].to_pylist()]
        return pa.record_batch([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*batch.schema.names, "text"])

    columns = encoded.select("doc_id", "n_tokens", "ids")
    kind = columns.schema["doc_id"].dataType.simpleString()
    return map_arrow(columns, run, f"doc_id {kind}, n_tokens bigint, ids binary, text string", ROWS)
