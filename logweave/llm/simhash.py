"""Near-duplicate documents by SimHash, joined as binary tries.

A document's fingerprint has 64 bits; bit i is set if it is set in more than
half of the hashes of the document's word shingles.  Two documents are linked
if their fingerprints differ in at most ``max_bits`` bits.

Fingerprints that close agree completely in at least one of ``max_bits + 1``
bands of bits.  Each band deals the distinct fingerprints into buckets, and a
bucket is joined with itself as a binary trie: pairs of nodes are followed down
together, every step into different halves costs one bit, and a pair that has
spent its bits is dropped with everything below it.  A bucket yields one link
per fingerprint at most, to the smallest one of its component there, instead of
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.components import connected_components
from logweave.llm.shared import saved
from logweave.llm.words import shingle_hashes

SEED = 42
BITS = 64
# Buckets above this many fingerprints are cut into slices that are joined pair by pair.
BUCKET_ROWS = 40_000
# Fingerprints and node pairs that a task follows at once.
CHUNK_ROWS = 100_000
CHUNK_PAIRS = 50_000
# Node pairs with at most this many pairs of rows are compared row by row.
LEAF_PAIRS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text; 0 if it has no words."""
    hashes = shingle_hashes(text, shingle_words, SEED)
    n = len(hashes)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 20):  # keeps the unpacked bits of a very long text small
        ones += np.unpackbits(hashes[i:i + (1 << 20)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id, fp``: the fingerprint of every whole text as a signed 64-bit integer."""
    @F.arrow_udf(T.LongType())
    def fp(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", shingle_words) for t in texts.to_pylist()]
        return pa.array(np.array(found, "u8").view("i8"))

    return docs.select(F.col(doc_id).alias("doc_id"), fp(F.col(text).cast("binary")).alias("fp"))


def _bands(count: int) -> list[int]:
    """Masks, as signed integers, that share out the bits among ``count`` bands."""
    edges = [BITS * i // count for i in range(count + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _settle(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of ``a[i]`` and ``b[i]``; every entry of ``root`` is a component's least row."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def _row_pairs(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray,
               b1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row of ``a0[i]..a1[i]`` with every row of ``b0[i]..b1[i]``."""
    width = b1 - b0
    count = (a1 - a0) * width
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    step, rest = np.divmod(at, np.repeat(width, count))
    return np.repeat(a0, count) + step, np.repeat(b0, count) + rest


def trie_components(bucket: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Least row of each row's component; rows are sorted by bucket and unsigned fingerprint.

    A trie node is a range of rows; ``ones[bit][i]`` counts set bits before row
    i, which tells where a node divides.
    """
    n = len(fps)
    root = np.arange(n)
    near = np.flatnonzero((bucket[1:] == bucket[:-1])
                          & (np.bitwise_count(fps[1:] ^ fps[:-1]) <= max_bits))
    root = _settle(root, near, near + 1)
    ones = np.zeros((BITS, n + 1), np.int32)
    for bit in range(BITS):
        np.cumsum((fps >> np.uint64(bit)) & np.uint64(1), out=ones[bit, 1:])
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    last = np.concatenate((first[1:], [n]))
    several = last - first > 1
    top = np.stack((first, last, first, last, np.zeros_like(first)))[:, several]
    stack = [(BITS - 1, top)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > CHUNK_PAIRS:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        a0, a1, b0, b1, spent = pairs
        leaf = (a1 - a0) * (b1 - b0) <= LEAF_PAIRS
        if leaf.any():
            x, y = _row_pairs(*pairs[:4, leaf])
            near = np.bitwise_count(fps[x] ^ fps[y]) <= max_bits
            root = _settle(root, x[near], y[near])
            a0, a1, b0, b1, spent = pairs = pairs[:, ~leaf]
        # Nodes that lie wholly in one component have nothing left to link.
        change = np.concatenate(([0], np.cumsum(root[1:] != root[:-1])))
        done = ((root[a0] == root[b0]) & (change[a1 - 1] == change[a0])
                & (change[b1 - 1] == change[b0]))
        a0, a1, b0, b1, spent = pairs[:, ~done]
        if not len(a0):
            continue
        am = a1 - (ones[bit, a1] - ones[bit, a0])
        bm = b1 - (ones[bit, b1] - ones[bit, b0])
        same = a0 == b0
        below = np.concatenate((
            np.stack((a0, am, b0, bm, spent)), np.stack((am, a1, bm, b1, spent)),
            np.stack((a0, am, bm, b1, spent + 1)),
            np.stack((am, a1, b0, bm, spent + 1))[:, ~same]), axis=1)
        a0, a1, b0, b1, spent = below
        keep = (a1 > a0) & (b1 > b0) & (spent <= max_bits)
        if keep.any():
            stack.append((bit - 1, below[:, keep]))
    return root


def _bucket_links(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(bucket: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((fp.view("u8"), bucket))
            bucket, fp = bucket[order], fp[order]
            root = trie_components(bucket, fp.view("u8"), max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_pydict({"a": fp[linked], "b": fp[root[linked]]})

        buckets, fps = np.empty(0, "i8"), np.empty(0, "i8")
        for batch in batches:
            buckets = np.concatenate((buckets, batch.column("bucket").to_numpy()))
            fps = np.concatenate((fps, batch.column("fp").to_numpy()))
            if len(fps) > CHUNK_ROWS:  # the last bucket may go on in the next batch
                whole = int(np.searchsorted(buckets, buckets[-1]))
                if whole:
                    yield found(buckets[:whole], fps[:whole])
                    buckets, fps = buckets[whole:], fps[whole:]
        if len(fps):
            yield found(buckets, fps)

    return links


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` within ``max_bits`` of each other."""
    masks = F.array([F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m)).alias("part"))
                     for i, m in enumerate(_bands(max_bits + 1))])
    keys = saved(fps.select("fp").distinct(), "fingerprints").select("fp", F.inline(masks))
    large = saved(keys.groupBy("band", "part").count().where(F.col("count") > BUCKET_ROWS)
                  .select("band", "part", F.ceil(F.col("count") / (BUCKET_ROWS // 2)).cast("int")
                          .alias("slices")), "large-buckets")
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: other != own),
        lambda other: F.xxhash64("band", "part", F.least(own, other), F.greatest(own, other)))
    dealt = (keys.join(large, ["band", "part"], "left")
             .select("fp", F.explode(F.when(F.col("slices").isNull(),
                                            F.array(F.xxhash64("band", "part"))).otherwise(pairs))
                     .alias("bucket")))
    return (dealt.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_bucket_links(max_bits), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id reachable over links, the document's own included, and null only where
    no document of the component has an id.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Repeated rows are returned as
    often as they occur.  Other columns are ignored.
    """
    fps = saved(with_fingerprints(docs, shingle_words, doc_id, text), "document-fingerprints")
    roots = saved(connected_components(near_links(fps, max_bits)), "fingerprint-roots")
    classes = (fps.groupBy("fp").agg(F.min("doc_id").alias("least"))
               .join(roots, F.col("fp") == F.col("node"), "left")
               .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    lowest = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    # Written first, so that a fingerprint that very many documents have can be split when they are joined.
    classes = saved(classes.join(lowest, "root").select("fp", "component_id"), "fingerprint-classes")
    return fps.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest id of each component stays.

    All columns are kept.  Rows with the same id are one document.  Documents
    without an id stay only where none of their component has one.
    """
    found = near_duplicates(docs, shingle_words, max_bits, doc_id, text)
    stays = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("_stays")).distinct())
    return docs.join(stays, docs[doc_id].eqNullSafe(stays["_stays"]), "left_semi")
