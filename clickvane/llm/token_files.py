"""Token ids in Arrow files of equal-length sequences.

Texts are tokenized in order of doc_id and their ids, each document followed by an end id, run on
through sequences of a fixed length. A file holds record batches of two fixed-size-list columns,
``ids`` and ``mask`` (false on the padding after a file's last id). As every sequence has the same
size, a reader finds any of them by arithmetic and maps it without copying. An index file beside
each data file says where its documents start.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from clickvane.session import run_dir, ship_package, stored

BATCH_ROWS = 256
CACHED_WORDS = 1_000_000
TEXTS_AT_ONCE = 5000

# A space that does not start a word, so that splitting there could change the tokens.
_ODD_SPACE = re.compile(r" (?:\s|$)")
# Marks that are pieces of their own after a word's letters.
_ENDS = frozenset(".,;:!?")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer always starts a new piece at a space before a word, so a text's ids are those
    of its words in a row. Texts with other spaces or special tokens go to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.spaced = np.zeros(size, bool)  # ids whose token begins with a space
        for token, i in self.tokenizer.get_vocab().items():
            self.spaced[i] = token.startswith("Ġ")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.words: dict[str, bytes] = {}
        self.ends = {end: self.whole(end) for end in _ENDS}

    def whole(self, text: str) -> bytes:
        # Unlike encode(), this does not work out where in the text each token stands.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian bytes; none for null."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self._encode([text or "" for text in texts[i:i + TEXTS_AT_ONCE]])

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        # What comes before a text's first space has no space of its own; the rest is looked up by word.
        starts = [(t, "", "") if self.special.search(t) or _ODD_SPACE.search(t) else t.partition(" ") for t in texts]
        split = pc.split_pattern(pa.array([rest if space else None for _, space, rest in starts], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        known = [self.words.get(w) for w in distinct]
        new = [i for i, code in enumerate(known) if code is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            known[i] = self.words[distinct[i]]
        ids = pa.array(known, pa.large_binary()).take(words.indices)
        _, offsets, data = ids.buffers()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False))
        cuts = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])].tolist() if len(ids) else [0] * (len(texts) + 1)
        data = memoryview(data or b"")
        for (first, _, _), a, b in zip(starts, cuts, cuts[1:]):
            yield self.whole(first) + data[a:b]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words, each with a space before it."""
        ended = [w for w in words if w[-1] in _ENDS and w[:-1].isalpha()]
        stems = {w[:-1] for w in ended}
        stems.update(words)
        stems.difference_update(ended)
        self._learn_joined([w for w in stems if w not in self.words])
        for w in ended:
            self.words[w] = self.words[w[:-1]] + self.ends[w[-1]]

    def _learn_joined(self, words: list[str], at_once: int = 250) -> None:
        """Many words in one call; their ids part where a token begins with a space."""
        for i in range(0, len(words), at_once):
            some = words[i:i + at_once]
            ids = np.frombuffer(self.whole(" " + " ".join(some)), self.dtype)
            cuts = [*(np.flatnonzero(self.spaced[ids]) * ids.itemsize).tolist(), ids.nbytes]
            if len(cuts) == len(some) + 1:
                raw = ids.tobytes()
                self.words.update(zip(some, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))
            else:
                self.words.update((w, self.whole(" " + w)) for w in some)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the life of the worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048,
                      folder: str | None = None) -> DataFrame:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) and return the list of files:
    ``path, index_path, start, n_tokens``, ``start`` being the ids in all files before.

    Null and empty texts give the end id alone. Repeated doc_ids are written one after the other,
    null ones first. An empty table gives no files. A task that runs again writes new files, and
    the list names only those of the attempt that counted. ``folder`` must be shared by the
    cluster; it defaults to one under ``spark.checkpoint.dir``. Every worker must find
    ``tokenizer_path``. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    folder = folder or run_dir(docs.sparkSession, "token-files")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer_path)
        end = np.array([end_id], code.dtype).tobytes()
        files, root = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        part = TaskContext.get().partitionId()
        name = f"{root}/part-{part:06d}-{uuid.uuid4().hex}"
        rows = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(code.dtype), length)),
                          ("mask", pa.list_(pa.bool_(), length))])
        per_batch, at, waiting, sink = BATCH_ROWS * length * code.dtype.itemsize, 0, bytearray(), None
        for batch in batches:
            if sink is None:
                sink, index_sink = files.open_output_stream(f"{name}.arrow"), files.open_output_stream(f"{name}.index.arrow")
                out = pa.ipc.new_file(sink, rows)
                index = pa.ipc.new_file(index_sink, pa.schema([("doc_id", batch.schema.field("doc_id").type),
                                                               ("start", pa.int64()), ("n_tokens", pa.int64())]))
            sizes = []
            for ids in code.encode(batch["text"].to_pylist()):
                waiting += ids
                waiting += end
                sizes.append(len(ids) // code.dtype.itemsize + 1)
                while len(waiting) >= per_batch:
                    out.write_batch(_sequences(waiting[:per_batch], code.dtype, length, rows))
                    del waiting[:per_batch]
            starts = at + np.cumsum([0, *sizes])
            index.write_batch(pa.record_batch([batch["doc_id"], pa.array(starts[:-1]), pa.array(sizes, pa.int64())],
                                              ["doc_id", "start", "n_tokens"]))
            at = int(starts[-1])
        if sink is not None:
            if waiting:
                out.write_batch(_sequences(waiting, code.dtype, length, rows))
            for x in (out, index, sink, index_sink):
                x.close()
            yield pa.record_batch([[part], [f"{name}.arrow"], [f"{name}.index.arrow"], [at]],
                                  ["part", "path", "index_path", "n_tokens"])

    ordered = (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"))
               .sortWithinPartitions("doc_id", "text"))
    files = stored(ordered.mapInArrow(write, "part bigint, path string, index_path string, n_tokens bigint"),
                   "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.select("path", "index_path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"),
                        "n_tokens", F.lit(folder).alias("folder"))


def _sequences(ids: bytearray, dtype: np.dtype, length: int, rows: pa.Schema) -> pa.RecordBatch:
    """Ids as full sequences; the last one is filled up with zeros, which the mask marks."""
    ids = np.frombuffer(bytes(ids), dtype)
    flat = np.zeros(-(-len(ids) // length) * length, dtype)
    flat[:len(ids)] = ids
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), length)
               for x in (flat, np.arange(len(flat)) < len(ids))]
    return pa.record_batch(columns, schema=rows)


def read_span(reader: pa.ipc.RecordBatchFileReader, start: int, count: int) -> Iterator[np.ndarray]:
    """The ids ``start ... start + count - 1`` of a file, as views of its batches."""
    length = reader.schema.field("ids").type.list_size
    while count:
        batch, at = divmod(start, BATCH_ROWS * length)
        ids = reader.get_batch(batch)["ids"].flatten().to_numpy()[at:at + count]
        yield ids
        start, count = start + len(ids), count - len(ids)


def read_documents(files: DataFrame, doc_id_type: str = "bigint") -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the listed files;
    the check sum is that of the ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for row in listed.to_pylist():
                system, _ = pa.fs.FileSystem.from_uri(row["folder"])
                with system.open_input_file(row["path"]) as data, system.open_input_file(row["index_path"]) as index:
                    reader, documents = pa.ipc.open_file(data), pa.ipc.open_file(index)
                    for i in range(documents.num_record_batches):
                        yield _check_sums(reader, documents.get_batch(i), row["start"])

    count = max(1, files.count())
    return (files.repartitionByRange(count, "path")
            .mapInArrow(read, f"doc_id {doc_id_type}, start bigint, n_tokens bigint, ids_crc32 bigint"))


def _check_sums(reader, documents: pa.RecordBatch, before: int) -> pa.RecordBatch:
    starts, sizes = documents["start"].to_numpy(), documents["n_tokens"].to_numpy()
    sums = []
    if len(sizes):
        ids = np.concatenate(list(read_span(reader, int(starts[0]), int(sizes.sum())))).astype("<u4")
        cuts = (starts - starts[0]).tolist()
        sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(cuts, sizes.tolist())]
    return pa.record_batch([documents["doc_id"], pa.array(starts + before), documents["n_tokens"],
                            pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
