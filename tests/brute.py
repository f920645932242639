"""Plain-Python versions of the log queries, for checking the Spark jobs.

Everything here reads Parquet with pyarrow and works row by row on small
tables: slow, obvious and independent of Spark.
"""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def split_lines(text):
    if text == "":
        return []
    out, cur, i = [], [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\r":
            out.append("".join(cur)); cur = []
            if i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        elif ch == "\n":
            out.append("".join(cur)); cur = []
        else:
            cur.append(ch)
        i += 1
    if text[-1] not in "\r\n":
        out.append("".join(cur))
    return out


def split_words(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_of(text):
    return [w for ln in split_lines(text) for w in split_words(ln)]


def distinct_records(rows):
    """First-arrived copy per (topic, partition, offset)."""
    best = {}
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in best or r["batch_id"] < best[k]["batch_id"]:
            best[k] = r
    return list(best.values())


def pair_line(k, v):
    return f"key={'null' if k is None else k} value={'null' if v is None else v}"


def record_text(k, v, p, o):
    return (f"Record Key {'null' if k is None else k}\nRecord value {'null' if v is None else v}"
            f"\nRecord partition {p}\nRecord offset {o}")


def word_counts(values):
    c = Counter()
    for v in values:
        if v is not None:
            c.update(tokens_of(v))
    return c


def is_valid_utf8(b):
    try:
        bytes(b).decode("utf-8", "strict")
        return True
    except UnicodeDecodeError:
        return False


def compacted(rows, compact_topics):
    best = {}
    for r in distinct_records(rows):
        if r["topic"] not in compact_topics or r["key"] is None:
            continue
        k = (r["topic"], r["partition"], bytes(r["key"]))
        if k not in best or r["offset"] > best[k]["offset"]:
            best[k] = r
    return Counter((r["topic"], r["partition"], dec(r["key"]), dec(r["value"]), r["offset"])
                   for r in best.values() if r["value"] is not None)


def start_offsets(rows, commits, group, topics=None):
    latest = {}
    for c in commits:
        if c["group_id"] != group:
            continue
        k = (c["topic"], c["partition"])
        v = (c["committed_at"], c["next_offset"])
        if k not in latest or v > latest[k]:
            latest[k] = v
    earliest = defaultdict(lambda: None)
    for r in rows:
        k = (r["topic"], r["partition"])
        if earliest[k] is None or r["offset"] < earliest[k]:
            earliest[k] = r["offset"]
    return {k: (latest[k][1] if k in latest else e) for k, e in earliest.items()}
