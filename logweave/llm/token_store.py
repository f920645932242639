"""Token ids of a corpus in compressed shard files with access to single documents.

A shard file holds, in this order:

* 8 bytes ``TOKSHRD1`` and the 32-byte SHA-256 of the dictionary;
* one Zstandard frame per document: its ids as little-endian unsigned 32-bit
  integers, compressed with the dictionary that all shards share;
* the index: an Arrow stream with ``doc_id``, ``offset``, ``size`` and
  ``n_tokens`` of every document, then the index length as 8 bytes.

Short documents compress poorly alone; the dictionary, trained on ids of the
same corpus, makes up for that, so one document can be read without its
neighbours.  Shards are ranges of ``doc_id``; shard 0 has the smallest ids.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from logweave.llm.shared import kept_by_worker, new_file, open_input, open_output, saved
from logweave.session import scratch_folder

MAGIC = b"TOKSHRD1"
HEAD = len(MAGIC) + 32
# Bytes read at once from a shard.
READ_BYTES = 8 << 20
# Pieces whose ids a worker remembers in each of two generations, and the longest of them in bytes.
REMEMBERED_PIECES = 500_000
LONG_PIECE = 64


def _packed(ids: list[int]) -> bytes:
    return struct.pack("<%dI" % len(ids), *ids)


class TextIds(dict):
    """Ids, as bytes, of texts; it remembers those of the pieces between white space.

    Pieces recur, and encoding is far slower than a look-up.  This needs a
    tokenizer that never joins characters across white space and leaves none in
    its tokens, so that the ids of a text are those of its pieces in order.
    Others, and texts with special tokens, are encoded whole.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        normal = normal.normalize_str if normal else str
        split = split.pre_tokenize_str if split else lambda text: [(text, (0, len(text)))]
        sample = "ab  Cd\té1 \n x"
        self.by_piece = (normal(" a b ").strip() == "a b" and not any(
            c.isspace() for _, (a, b) in split(sample) for c in sample[a:b]))
        self.lower = normal(ascii_uppercase) == ascii_lowercase
        self.older: dict[bytes, bytes] = {}
        self.normal, self.split = normal, split
        self.symbols: dict[str, str] = {}
        # Whether a word of small letters reaches the model as it is, and which marks after a word are
        # split off, as one run.
        self.direct = (normal(ascii_lowercase) == ascii_lowercase
                       and split(ascii_lowercase) == [(ascii_lowercase, (0, len(ascii_lowercase)))])
        # Whether letters outside ASCII reach the model one by one, however they are written there.
        self.letters_apart = all([x for x, _ in split(word)] == ["".join(map(self._symbol, word))]
                                 for word in ("aéß", "żółw", "мир"))
        self.marks = "".join(m for m in punctuation if all(
            [x for x, _ in split(word + run)] == [*(x for x, _ in split(word)), run]
            for word in ("ab", "a1") for run in (m, m + m, m + ".", "." + m))).encode()

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self._found(piece)
        if len(piece) <= LONG_PIECE:
            self[piece] = ids
        return ids

    def _found(self, piece: bytes) -> bytes:
        if piece.isalpha() and self.direct and piece.islower():  # most words: small letters in ASCII
            return _packed([token.id for token in self.model.tokenize(piece.decode())])
        word = piece.rstrip(self.marks)
        if word and len(word) < len(piece) and (word[-1:].isalnum() or word.decode("utf-8", "replace")[-1].isalpha()):
            return self[word] + self[piece[len(word):]]
        if not self.direct or not piece.islower() and piece.isascii():
            return self._encoded(piece)
        text = piece.decode("utf-8", "replace")
        if not text.isalpha() or not text.islower():
            return self._encoded(piece)
        if not piece.isascii():
            if not self.letters_apart or self.normal(text) != text:
                return self._encoded(piece)
            text = "".join(map(self._symbol, text))
        return _packed([token.id for token in self.model.tokenize(text)])

    def _symbol(self, letter: str) -> str:
        """A letter as the model gets it."""
        if letter not in self.symbols:
            self.symbols[letter] = "".join(x for x, _ in self.split(letter))
        return self.symbols[letter]

    def _encoded(self, text: bytes) -> bytes:
        return _packed(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)

    def of(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED_PIECES:  # pieces in use come back from the older generation
            self.older = dict(self)
            self.clear()
        if not self.by_piece or any(token in text for token in self.special):
            return self._encoded(text)
        return b"".join(map(self.__getitem__, (text.lower() if self.lower else text).split()))


@dataclass(frozen=True)
class TokenStore:
    """Shards written by ``write_tokens``: one row per file in ``shards``, and the dictionary."""

    shards: DataFrame
    dictionary: bytes


def _ids_column(docs: DataFrame, text: str, tokenizer, end_id: int):
    end = struct.pack("<I", end_id)

    @F.arrow_udf(T.BinaryType())
    def ids(texts: pa.Array) -> pa.Array:
        known = kept_by_worker(TextIds, tokenizer.value)
        return pa.array([known.of(t or b"") + end for t in texts.to_pylist()], pa.binary())

    return ids(F.col(text).cast("binary"))


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary for ``samples``; their plain bytes where they are too few to train."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:].ljust(8, b"\0")


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int = 1, folder: str | None = None,
                 doc_id: str = "doc_id", text: str = "text", sample_docs: int = 2_000,
                 sample_bytes: int = 8_000, dictionary_bytes: int = 64 << 10) -> TokenStore:
    """Encode every whole text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    The dictionary is trained on about ``sample_docs`` documents of up to
    ``sample_bytes`` bytes, picked by a hash of their id, and never on more than
    twice as many.  A null text counts
    as empty.  Rows with equal ids are ordered by a hash of their text, null
    ids come first, and repeated rows are written as often as they occur.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "token-shards")
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    short = rows.where(F.octet_length("text") <= sample_bytes)
    every = short.select("doc_id").count() // sample_docs + 1
    sample = (short.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(every)) == 0)
              .limit(2 * sample_docs))
    samples = [r[0] for r in sample.select(_ids_column(sample, "text", tokenizer, end_id)).collect()]
    dictionary = train_dictionary([bytes(s) for s in samples], dictionary_bytes)
    shared = spark.sparkContext.broadcast(dictionary)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_by_worker(TextIds, tokenizer.value)
        pack = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(shared.value)).compress
        path, out, at = "", None, HEAD
        ids, places = [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                path = new_file(folder, "tokens.bin")
                out = open_output(path)
                out.write(MAGIC + hashlib.sha256(shared.value).digest())
            ids.append(batch.column("doc_id"))
            for value in batch.column("text").to_pylist():
                tokens = known.of(value or b"") + end
                frame = pack(tokens)
                out.write(frame)
                places.append((at, len(frame), len(tokens) // 4))
                at += len(frame)
        if out is None:
            return
        offset, size, n_tokens = np.array(places, "i8").T
        index = pa.table({"doc_id": pa.chunked_array(ids), "offset": offset, "size": size,
                          "n_tokens": n_tokens})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_table(index)
        footer = sink.getvalue().to_pybytes()
        out.write(footer + struct.pack("<Q", len(footer)))
        out.close()
        yield pa.RecordBatch.from_pydict({
            "shard": [TaskContext.get().partitionId()], "path": [path], "n_docs": [len(places)],
            "n_tokens": [int(n_tokens.sum())]})

    shards = (rows.withColumn("tie", F.xxhash64("text"))
              .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
              .select("doc_id", F.col("text").cast("binary").alias("text"))
              .mapInArrow(write, "shard bigint, path string, n_docs bigint, n_tokens bigint"))
    return TokenStore(saved(shards, "token-manifest"), dictionary)


def _frames(file, index: pa.Table) -> Iterator[tuple[int, bytes]]:
    """(row of the index, frame) of every document, read in large blocks."""
    offsets, sizes = index["offset"].to_numpy(), index["size"].to_numpy()
    first = 0
    while first < len(offsets):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_BYTES)))
        start = int(offsets[first])
        block = file.read_at(int(offsets[last - 1] + sizes[last - 1]) - start, start)
        for i in range(first, last):
            at = int(offsets[i]) - start
            yield i, block[at:at + int(sizes[i])]
        first = last


def read_index(file, dictionary: bytes) -> pa.Table:
    """The index of an open shard; fails if the shard was written with another dictionary."""
    if file.read_at(HEAD, 0) != MAGIC + hashlib.sha256(dictionary).digest():
        raise ValueError("the shard was written with another dictionary")
    end = file.size() - 8
    length = struct.unpack("<Q", file.read_at(8, end))[0]
    return pa.ipc.open_stream(file.read_at(length, end - length)).read_all()


def read_document(path: str, dictionary: bytes, row: int) -> np.ndarray:
    """Ids of one document of a shard, by its row in the index; reads only its frame."""
    with open_input(path) as file:
        place = read_index(file, dictionary).slice(row, 1).to_pylist()[0]
        unpack = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)).decompress
        return np.frombuffer(unpack(file.read_at(place["size"], place["offset"])), "<u4")


def read_token_digests(spark: SparkSession, store: TokenStore, id_type: str = "bigint") -> DataFrame:
    """Read every shard back: one row per document with its place and a checksum of its ids.

    ``start`` is the number of ids of all documents before it, ``n_tokens``
    counts the end id, ``ids_crc32`` is over the ids as stored.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = store.shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    shared = spark.sparkContext.broadcast(store.dictionary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(shared.value)).decompress
        for batch in batches:
            for shard in batch.to_pylist():
                with open_input(shard["path"]) as file:
                    index = read_index(file, shared.value)
                    sums = np.fromiter((zlib.crc32(unpack(f)) for _, f in _frames(file, index)),
                                       "i8", index.num_rows)
                counts = index["n_tokens"].to_numpy()
                found = pa.table({
                    "doc_id": index["doc_id"], "start": shard["base"] + np.cumsum(counts) - counts,
                    "n_tokens": counts, "ids_crc32": sums,
                    "shard": np.full(len(counts), shard["shard"]), "offset": index["offset"]})
                yield from found.to_batches(max_chunksize=50_000)

    files = max(1, store.shards.count())
    return shards.repartitionByRange(files, "shard").mapInArrow(
        read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint, shard bigint, "
              "offset bigint")
