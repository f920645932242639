"""Documents linked by the Jaccard similarity of their word shingles.

Sets are compared in tiles: rows of one size band against rows that are close
enough in size.  Every set has a hashed bitmap signature, in which a bit tells
whether an odd number of its shingles fell there.  Each differing bit takes at
least one shingle that only one of two sets has, so counting bits bounds their
overlap from above; only pairs that pass are intersected, as sorted arrays.

Before that, sets are put into blocks that cannot have links between them.  Two
similar sets share one of their rarest shingles at least (as many of them as the
similarity allows to differ, and one more), so blocks are the connected sets of
documents that share such shingles and lie in neighbouring size bands.  Most
documents are alone and are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.shared import saved
from logweave.llm.words import shingle_hashes

SEED = 42
SIGNATURE_BITS = 1024
# Pairs of rows that a task compares at once.
TILE_PAIRS = 100_000
# Shingles that a task compares with each other; blocks with more are cut into tiles for several tasks.
UNIT_SHINGLES = 4_000_000


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Distinct shingle hashes of a text in ascending order."""
    return np.unique(shingle_hashes(text, size, SEED))


def set_key(shingles: np.ndarray) -> bytes:
    """Equal for equal sets only."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _rare_length(size: int, percent: int) -> int:
    """How many of a set's shingles, in an order that all sets share, hold one of every similar set."""
    return size - -(-percent * size // 100) + 1


def with_shingle_sets(docs: DataFrame, size: int, percent: int, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id, text_hash, key, n_shingles, spare, some`` for every row of ``docs``.

    ``some`` has the shingles below a fixed hash, and more in order of their
    hashes if these are fewer than the rare ones that a set is looked up by;
    ``spare`` says how many there are beyond those.  ``key`` is null for texts without words.
    """
    low = np.uint64(int(min(1.0, 1.25 * (100 - percent) / 100) * (2 ** 64 - 1)))

    @F.arrow_udf("key binary, n_shingles bigint, spare int, some array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        keys, sizes, spare, some, ends = [], [], [], [np.empty(0, "u8")], [0]
        for value in texts:
            found = shingle_set(value.as_py() or b"", size)
            need = _rare_length(len(found), percent) if len(found) else 0
            taken = max(need, int(np.searchsorted(found, low)))
            keys.append(set_key(found) if len(found) else None)
            sizes.append(len(found))
            spare.append(taken - need)
            some.append(found[:taken])
            ends.append(ends[-1] + taken)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(some).view("i8"))
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spare, pa.int32()), lists],
            ["key", "n_shingles", "spare", "some"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"),
                       sets(docs[text].cast("binary")).alias("found")).select("doc_id", "text_hash", "found.*")


def _band(size: Column, percent: int) -> Column:
    """Size bands: similar sets lie in the same band or in neighbouring ones."""
    return F.floor(F.log(size) / math.log(1.01 * 100 / percent)).cast("int")


def comparison_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``id, block`` for every set that may have similar ones; ``id`` is a hash of its key."""
    rows = sets.where("key is not null").select(
        F.shiftrightunsigned(F.xxhash64("key"), 1).alias("id"), "spare",
        _band(F.col("n_shingles"), percent).alias("band"), F.explode("some").alias("shingle"))
    # Shingles of one set alone, copies of it included, lead to no other.
    shared = saved(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("a"),
                                               F.max("id").alias("b"))
                   .where("a < b").select("shingle", "n"), "shared-shingles")
    common_first = Window.partitionBy("id").orderBy(F.desc("n"), F.desc("shingle"))
    rare = (rows.join(shared, "shingle").distinct()
            .withColumn("rank", F.row_number().over(common_first)).where("rank > spare"))
    # Sets are non-negative nodes; a shingle in two neighbouring bands is a negative one.
    meeting = F.explode(F.array(F.col("band"), F.col("band") + 1))
    links = (rare.select("id", "shingle", meeting.alias("band"))
             .select(F.col("id").alias("a"), (-1 - F.shiftrightunsigned(F.xxhash64("shingle", "band"), 1)).alias("b")))
    roots = saved(connected_components(links), "block-roots").where("node >= 0")
    return roots.select(F.col("node").alias("id"), F.col("root").alias("block"))


def comparison_units(members: DataFrame, percent: int) -> DataFrame:
    """``members(block, key, n_shingles)`` with ``unit, tile, own`` for each comparison they take part in.

    A block is one unit.  One with too many shingles is cut into tiles by size
    band and a hash of the key; each tile is compared with itself (``own``) and
    with every tile of its own and the neighbouring bands.
    """
    rows = members.withColumn("band", _band(F.col("n_shingles"), percent))
    bands = (rows.groupBy("block", "band").agg(F.sum("n_shingles").alias("n"), F.count(F.lit(1)).alias("sets"))
             .groupBy("block").agg(  # there are as many bands as the logarithm of the longest text
                 F.sum("n").alias("n"), F.sum("sets").alias("sets"),
                 F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("n") / (UNIT_SHINGLES // 2)).cast("int"))))
                 .alias("slices")).where("sets > 1"))
    bands = saved(bands, "block-sizes")

    def tile(band: Column, part: Column) -> Column:
        return band.cast("bigint") * (1 << 32) + part

    here = F.when(F.col("n") > UNIT_SHINGLES,
                  tile(F.col("band"), F.pmod(F.xxhash64("key"), F.element_at("slices", F.col("band"))))).otherwise(0)
    near = F.flatten(F.transform(
        F.filter(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1),
                 lambda b: F.map_contains_key("slices", b)),
        lambda b: F.transform(F.sequence(F.lit(0), F.element_at("slices", b) - 1), lambda part: tile(b, part))))
    others = F.when(F.col("n") > UNIT_SHINGLES, near).otherwise(F.array(F.lit(0).cast("bigint")))
    return (rows.join(bands, "block").withColumn("tile", here.cast("bigint"))
            .withColumn("other", F.explode(others))
            .select("key", "tile", F.xxhash64("block", F.least("tile", "other"), F.greatest("tile", "other")).alias("unit"),
                    (F.col("tile") == F.col("other")).alias("own")))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words; a bit is set if an odd number of shingles fell on it."""
    made = []
    for start in range(0, len(sets), 2000):
        some = sets[start:start + 2000]
        row = np.repeat(np.arange(len(some)), [len(s) for s in some])
        fell = row * SIGNATURE_BITS + (np.concatenate(some) % np.uint64(SIGNATURE_BITS)).astype(np.int64)
        odd = np.bincount(fell, minlength=len(some) * SIGNATURE_BITS) & 1
        made.append(np.packbits(odd.astype(bool)).view("u8").reshape(len(some), -1))
    return np.concatenate(made)


def overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of a sorted set with each of several."""
    values = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, values), len(one) - 1)
    starts = np.cumsum([0, *(len(o) for o in others[:-1])])
    return np.add.reduceat(one[at] == values, starts, dtype=np.int64)


def similar_rows(unit: np.ndarray, tile: np.ndarray, own: np.ndarray, sets: list[np.ndarray],
                 percent: int) -> np.ndarray:
    """For each row the first one of its component within its unit.

    Rows are sorted by unit and size, and no set is empty.  Pairs that are
    connected already are not compared again.
    """
    size = np.array([len(s) for s in sets])
    bits = signatures(sets)
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    # The last row of the same unit that is small enough to be similar.
    step = int(size.max()) * 200 + 1
    rank = np.cumsum(np.concatenate(([0], unit[1:] != unit[:-1]))) * step
    stop = np.searchsorted(rank + size, rank + size * 100 // percent, "right")
    pairs_before = np.concatenate(([0], np.cumsum(stop - np.arange(len(sets)) - 1)))
    start = 0
    while start < len(sets):
        end = max(start + 1, int(np.searchsorted(pairs_before, pairs_before[start] + TILE_PAIRS, "right")) - 1)
        counts = np.diff(pairs_before[start:end + 1])
        a = np.repeat(np.arange(start, end), counts)
        b = a + 1 + np.arange(len(a)) - np.repeat(pairs_before[start:end] - pairs_before[start], counts)
        known = np.array([root(i) for i in range(start, int(stop[start:end].max(initial=end)))])
        open_ = (known[a - start] != known[b - start]) & (own[a] | (tile[a] != tile[b]))
        a, b = a[open_], b[open_]
        both = size[a] + size[b]
        differing = np.zeros(len(a), np.int64)
        for word in range(bits.shape[1]):
            differing += np.bitwise_count(bits[a, word] ^ bits[b, word])
        maybe = (both - differing) // 2 * (100 + percent) >= percent * both
        a, b = a[maybe], b[maybe]
        for i, first, last in zip(*_runs(a), strict=True):
            near = [j for j in b[first:last].tolist() if root(j) != root(i)]
            if near:
                shared = overlaps(sets[i], [sets[j] for j in near])
                for j in np.array(near)[shared * (100 + percent) >= percent * (size[i] + size[near])].tolist():
                    low, high = sorted((root(i), root(j)))
                    parent[high] = low
        start = end
    return np.array([root(i) for i in range(len(sets))])


def _runs(values: np.ndarray) -> tuple[list, list, list]:
    """Each run of equal values with its start and end."""
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, int)
    return values[first].tolist(), first.tolist(), [*first[1:].tolist(), len(values)][:len(first)]


def _unit_links(size: int, percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple]) -> pa.RecordBatch:
            rows.sort(key=lambda r: (r[0], len(r[3])))
            unit, tile, own, sets = zip(*rows, strict=True)
            roots = similar_rows(np.array(unit), np.array(tile), np.array(own), list(sets), percent)
            linked = np.flatnonzero(roots != np.arange(len(roots))).tolist()
            return pa.RecordBatch.from_pydict({"a": pa.array([set_key(sets[i]) for i in linked], pa.binary()),
                                               "b": pa.array([set_key(sets[roots[i]]) for i in linked], pa.binary())})

        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for unit, tile, own, text in zip(*(batch.column(c) for c in ("unit", "tile", "own", "text")), strict=True):
                unit = unit.as_py()
                if held > UNIT_SHINGLES and unit != rows[-1][0]:
                    yield found(rows)
                    rows, held = [], 0
                rows.append((unit, tile.as_py(), own.as_py(), shingle_set(text.as_py(), size)))
                held += len(rows[-1][3])
        if rows:
            yield found(rows)

    return links


def jaccard_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked if their shingle sets share at least ``percent`` % of
    their union; ``component_id`` is the smallest id that links lead to, the
    document's own included, and null only where no document of the component
    has an id.  A text of fewer words than a shingle is one shingle.  Null texts
    and texts without words have none and are linked with nothing.  Repeated
    rows are returned as often as they occur, and other columns are ignored.
    """
    sets = saved(with_shingle_sets(docs, shingle_words, percent, doc_id, text), "shingle-sets")
    blocks = comparison_blocks(sets, percent)
    members = saved(
        sets.where("key is not null").withColumn("id", F.shiftrightunsigned(F.xxhash64("key"), 1)).join(blocks, "id")
        .groupBy("key").agg(F.min("block").alias("block"), F.min("n_shingles").alias("n_shingles"),
                            F.min(F.struct("doc_id", "text_hash")).alias("first")), "block-members")
    units = comparison_units(members, percent)
    texts = docs.select(F.col(doc_id).alias("of"), F.xxhash64(docs[text]).alias("hash"), docs[text].cast("binary").alias("text"))
    # One text for every distinct set, whichever row it comes from.
    texts = (texts.join(members.select("key", "first"), F.col("of").eqNullSafe(F.col("first.doc_id"))
                        & (F.col("hash") == F.col("first.text_hash"))).select("key", "text").dropDuplicates(["key"]))
    links = (texts.join(units, "key").select("unit", "tile", "own", "text")
             .repartition("unit").sortWithinPartitions("unit")
             .mapInArrow(_unit_links(shingle_words, percent), "a binary, b binary"))
    roots = saved(connected_components(links), "set-roots")
    classes = (sets.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("least"))
               .join(roots, F.col("key") == F.col("node"), "left")
               .select("key", "least", F.coalesce("root", "key").alias("root")))
    lowest = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    # Written first, so that a set that very many documents have can be split when they are joined.
    found = saved(classes.join(lowest, "root").select(F.col("key").alias("of"), "component_id"), "set-components")
    return sets.join(found, F.col("key") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))
