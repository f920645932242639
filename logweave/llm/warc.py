"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent frames of several records each,
followed by a seek table (a skippable frame with the compressed and plain size
of every frame), so usual tools read the whole file.  A table maps the identifier
of every record to its bundle, frame and offset in the plain frame: ``find_pages``
decompresses only the frames that hold what it looks for.  Of long payloads that
occur more than once, one record holds the payload and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import new_file, open_input, open_output, saved
from logweave.session import scratch_folder

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: str, url: str, payload: bytes, date: str, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload))
    block = http + payload if refers_to is None else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return (struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries
            + struct.pack("<IBI", len(frames), 0, SEEKABLE))


def read_seek_table(file) -> list[tuple[int, int]]:
    """(offset, compressed size) of every frame of an open bundle."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    entries = struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count))
    places, at = [], 0
    for packed, _ in entries:
        places.append((at, packed))
        at += packed
    return places


def read_frame(file, place: tuple[int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompress(file.read_at(place[1], place[0]))


def parse_record(frame: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``at``."""
    end = frame.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
    start, length = end + 4, int(head["Content-Length"])
    return head, frame[start:start + length], start + length + 4


def write_bundles(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 1000,
                  date: str = "1970-01-01T00:00:00Z", page_id: str = "page_id", url: str = "url",
                  page: str = "html") -> DataFrame:
    """Write one record per row of ``pages``; returns where each one is.

    The result has ``page_id, part, path, frame, offset`` and is stored as Parquet.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the page with the
    largest id keeps the payload and the others refer to it; rows that repeat
    that id keep it too.  A null page counts as empty, a null URL as
    ``about:blank``.  Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = folder or scratch_folder(spark, "warc")
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.coalesce(url, F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(page).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = saved(rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                   .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1 and holder is not null").select("digest", "holder"), "page-copies")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        part = TaskContext.get().partitionId()
        frame, frames, out, path = [], [], None, ""
        ids, starts = [], []

        def close_frame() -> pa.RecordBatch:
            data = b"".join(frame)
            packed = pack(data)
            out.write(packed)
            places = pa.RecordBatch.from_pydict({
                "page_id": pa.array(ids, pa.string()), "part": [part] * len(ids), "path": [path] * len(ids),
                "frame": [len(frames)] * len(ids), "offset": starts})
            frames.append((len(packed), len(data)))
            for gathered in (frame, ids, starts):
                gathered.clear()
            return places

        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "holder"))):
                if out is None:
                    path = new_file(folder, "pages.warc.zst")
                    out = open_output(path)
                record = record_bytes(row[0].as_py() or "", row[1].as_py(), row[2].as_py(), date,
                                      row[3].as_py())
                frame.append(record)
                ids.append(row[0].as_py())
                starts.append(size)
                size += len(record)
                if size >= FRAME_BYTES:
                    yield close_frame()
                    size = 0
        if out is not None:
            if frame:
                yield close_frame()
            out.write(seek_table(frames))
            out.close()

    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    places = (rows.join(copies, "digest", "left")
              .select(F.col("page_id").cast("string").alias("page_id"), "url", "payload",
                      refers.cast("string").alias("holder"))
              .mapInArrow(write, "page_id string, part bigint, path string, frame bigint, offset bigint"))
    return saved(places.withColumn("page_id", F.col("page_id").cast(pages.schema[page_id].dataType)), "warc-records")


def _payload(block: bytes) -> bytes:
    return block.partition(b"\r\n\r\n")[2]


def _read_places(places: DataFrame) -> DataFrame:
    """The records at ``places``; each frame is read once."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, in_bundle in groupby(rows, itemgetter("path")):
            with open_input(path) as file:
                table = read_seek_table(file)
                for number, in_frame in groupby(in_bundle, itemgetter("frame")):
                    frame, found = read_frame(file, table[number]), []
                    for row in in_frame:
                        head, block, _ = parse_record(frame, row["offset"])
                        held = head["WARC-Type"] == "response"
                        found.append((row["page_id"], head["WARC-Target-URI"], head["WARC-Payload-Digest"],
                                      _id(head.get("WARC-Refers-To")), _payload(block) if held else None))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)],
                        ["page_id", "url", "digest", "refers_to", "payload"])

    kinds = [pa.string()] * 4 + [pa.binary()]
    return (places.select(F.col("page_id").cast("string").alias("page_id"), "path", "frame", "offset")
            .repartition("path", "frame").sortWithinPartitions("path", "frame", "offset")
            .mapInArrow(read, "page_id string, url string, digest string, refers_to string, payload binary"))


def find_pages(records: DataFrame, wanted: DataFrame) -> DataFrame:
    """``page_id, url, payload`` of the records whose ``page_id`` is in ``wanted``.

    ``records`` is what ``write_bundles`` returned.  A record that refers to
    another gets the payload from there.  Ids without a record, and null, find nothing;
    an id that several records have finds them all.
    """
    def at(ids: DataFrame) -> DataFrame:
        return _read_places(records.join(ids.select(F.col("page_id").cast(id_type).alias("page_id")).distinct(),
                                         "page_id", "left_semi"))

    id_type = records.schema["page_id"].dataType
    found = saved(at(wanted), "pages-found")
    held = (at(found.where("refers_to is not null").select(F.col("refers_to").alias("page_id")))
            .where("payload is not null").select(F.col("page_id").alias("refers_to"), "digest", F.col("payload").alias("held"))
            .dropDuplicates(["refers_to", "digest"]))
    return found.join(held, ["refers_to", "digest"], "left").select(
        F.col("page_id").cast(id_type).alias("page_id"), "url", F.coalesce("payload", "held").alias("payload"))


def read_records(written: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Read every bundle of ``write_bundles`` back: one row per record with its place and what it holds.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the full
    payload, also for a revisit; ``frame`` and ``offset`` lead to the record.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_input(path) as file:
                for number, place in enumerate(read_seek_table(file)):
                    frame, at, found = read_frame(file, place), 0, []
                    while at < len(frame):
                        head, block, after = parse_record(frame, at)
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        if head["WARC-Type"] == "response" and (
                                len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
                            raise ValueError(f"damaged record in {path}, frame {number}")
                        found.append({"page_id": _id(head["WARC-Record-ID"]), "payload_bytes": length,
                                      "payload_digest": digest, "record_type": head["WARC-Type"],
                                      "refers_to": _id(head.get("WARC-Refers-To")), "path": path,
                                      "frame": number, "offset": at})
                        at = after
                    yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("page_id", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("path", pa.string()), ("frame", pa.int64()),
                        ("offset", pa.int64())])
    bundles = written.select("part", "path").distinct()
    files = max(1, bundles.count())
    records = bundles.repartitionByRange(files, "part").mapInArrow(
        read, "page_id string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to string, path string, frame bigint, offset bigint")
    return records.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def _id(urn: str | None) -> str | None:
    return urn.removeprefix("<urn:page:").removesuffix(">") or None if urn else None
