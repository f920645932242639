"""Corpus operators against plain-Python versions, on small rows with odd ones among them."""

import hashlib
import json
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from logweave.llm import corpus_jobs, language, warc
from logweave.llm.decontaminate import ItemMatcher, benchmark_matches, remove_benchmark_passages
from logweave.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from logweave.llm.html_text import extract_main_text, own_container, text_blocks, text_of
from logweave.llm.language import learn_languages, predict_languages
from logweave.llm.licenses import NOTICES, Template, WordAutomaton, license_places
from logweave.llm.line_dedup import without_frequent_lines
from logweave.llm.mixing import mixed, planned_copies
from logweave.llm.simhash import keep_one_of_each, near_duplicates, trie_components
from logweave.llm.token_store import TextIds, read_document, read_token_digests, write_tokens
from logweave.llm.warc import find_pages, read_records, write_bundles
from logweave.llm.words import alnum_words

# Made-up texts: shared lines, copies, near copies, empty and null ones, one of many words.
LINE = "This very line stands in several documents.\n"
BODY = " ".join(f"word{i}" for i in range(400))
TEXTS = [LINE + "one", LINE.upper() + "two", "  " + LINE + "three", "", None, "same text", "same text",
         BODY, BODY.replace("word7 ", "other "), BODY + " end", "École\tfin.\n\n x", "a b\nA  B", "." * 70,
         "." * 71, BODY * 20, BODY * 20]
# `kept`, `rank`, `row` and `found` are names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, lang string, kept int, rank int, row int, found int"


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, ("b", "a", None)[i % 3], "en", 1, 2, 3, 4) for i, t in enumerate(TEXTS)]
    return [*made, made[5], (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, none, rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    expected = []
    for r in rows:
        ids = [i for i in groups[r[1] or ""] if i is not None]
        keep = max(ids, default=None)
        expected.append((r[0], keep, len(groups[r[1] or ""]), r[0] == keep,
                         hashlib.sha256((r[1] or "").encode()).hexdigest()))
    assert Counter(map(tuple, exact_duplicates(docs).collect())) == Counter(expected)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(e[3] for e in expected)
    assert exact_duplicates(none).count() == 0


def test_repeated_ids_do_not_keep_other_texts(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (1, "b"), (None, "b"), (None, None), (3, "")], "doc_id int, text string")
    kept = {(r.doc_id, r.text) for r in drop_exact_duplicates(docs).collect()}
    assert kept == {(2, "a"), (1, "b"), (3, "")}


def test_trie_components_match_all_pairs():
    rng = np.random.default_rng(3)
    for _ in range(20):
        seeds = [int(x) for x in rng.integers(0, 2**63, 5)]
        made = {(int(rng.integers(0, 3)), x ^ sum(1 << int(b) for b in set(rng.integers(0, 64, 5))))
                for x in seeds for _ in range(30)}
        bucket, fps = (np.array(c, t) for c, t in zip(zip(*sorted(made)), ("i8", "u8")))
        root = list(range(len(fps)))
        for i in range(len(fps)):
            for j in range(i):
                if bucket[i] == bucket[j] and (int(fps[i]) ^ int(fps[j])).bit_count() <= 4:
                    a, b = sorted((root[i], root[j]))
                    root = [a if r == b else r for r in root]
        assert trie_components(bucket, fps, 4).tolist() == root


def test_near_duplicates(docs, none, rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    fps = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(fps):
        for j, b in enumerate(fps[:i]):
            if (a ^ b).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
             for g in group}
    found = near_duplicates(docs, 4, 4)
    assert (Counter(map(tuple, found.collect()))
            == Counter((r[0], f"{f:016x}", least[g]) for r, f, g in zip(rows, fps, group)))
    kept = keep_one_of_each(docs, 4, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(least.values())
    assert near_duplicates(none, 4, 4).count() == 0


def test_token_store_round_trip(spark, docs, none, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start, expected = Tokenizer.from_file(file), 0, []
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array(plain.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((r[0], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    store = write_tokens(docs, file)
    found = read_token_digests(spark, store).collect()
    assert sorted((tuple(r[:4]) for r in found), key=lambda r: r[1]) == expected
    first = store.shards.orderBy("shard").first()
    assert zlib.crc32(read_document(first.path, store.dictionary, 0).tobytes()) == expected[0][3]
    assert read_token_digests(spark, write_tokens(none, file)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        plain = Tokenizer.from_str(made := f.read())
    cased = json.loads(made)
    cased["normalizer"] = None
    cased["pre_tokenizer"] = {"type": "WhitespaceSplit"}
    texts = ["Paris, in the 19th century.  It's late", "x\ty\r\n z ", "<|endoftext|> a", "É é\u00a0½ 1.5, a1,", "." * 99,
             "a" * 300 + " b", "", " lead", "AB.ab. Ab,", "日本 語"]
    for tokenizer in (plain, Tokenizer.from_str(json.dumps(cased))):
        ids = TextIds(tokenizer.to_str())
        for text in texts * 2:
            assert np.frombuffer(ids.of(text.encode()), "<u4").tolist() == tokenizer.encode(
                text, add_special_tokens=False).ids, text


def test_lines_that_documents_share(docs, none, rows):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for r in rows:
        for k in {key(line) for line in (r[1] or "").split("\n")}:
            holders.setdefault(k, set()).add(-1 if r[0] is None else r[0])
    expected = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3
                or max(holders[key(line)]) == r[0]]
        expected.append((r[0], "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert any(e[3] for e in expected)
    assert Counter(map(tuple, without_frequent_lines(docs).collect())) == Counter(expected)
    assert without_frequent_lines(none).count() == 0


def test_mix_meets_its_targets(spark, docs, none):
    many = spark.range(3000).selectExpr(
        "id doc_id", "repeat('w ', 5) text", "case when id % 10 < 8 then 'a' when id % 10 = 8 then 'b' end source")
    plan = planned_copies(many, (5, 2, 1), 1.5, 2.0)
    taken = {r[0]: r[1:] for r in plan.groupBy("row.source").agg(
        {"source_size": "max", "target": "max", "copies": "sum"}).collect()}
    targets = {s: plan.where(plan.row.source.eqNullSafe(s)).first().target for s in ("a", "b", None)}
    # 22,500 words: b and the null source are full at twice their 1,500 words.
    assert targets == pytest.approx({"a": 16_500, "b": 3_000, None: 3_000})
    assert set(taken) == set(targets)
    words = {r[0]: 5 * r[1] for r in mixed(many, (5, 2, 1), 1.5).groupBy("source").count().collect()}
    assert words == pytest.approx(targets, rel=0.05)
    assert mixed(docs, (5, 2, 1), 1.5).columns == docs.columns
    assert planned_copies(none, (1,)).count() == 0


def test_mix_of_unequal_documents(spark):
    # 40 documents of 1 to 2,600 words: single draws would leave a source far from its target.
    uneven = spark.createDataFrame(
        [(i, "w " * int(1.22 ** i), "ab"[i % 2], 0) for i in range(40)],
        "doc_id bigint, text string, source string, size int")
    plan = planned_copies(uneven, (2, 1), 1.2, 2.0)
    for source, target, taken in (plan.selectExpr("row.source", "target", "size * copies AS taken")
                                  .groupBy("source", "target").sum("taken").collect()):
        assert taken == pytest.approx(target, rel=0.03), source
    assert sorted(plan.collect()) == sorted(planned_copies(uneven, (2, 1), 1.2, 2.0).collect())


def test_item_matcher_finds_every_window():
    random.seed(4)
    for _ in range(500):
        letters = [b"a", b"b", b"c"][:random.randint(1, 3)]
        items = [(str(i), random.choices(letters, k=random.randint(0, 8))) for i in range(4)]
        words, window = random.choices([*letters, b"z"], k=25), random.randint(1, 5)
        hit, names = [0] * 25, set()
        for name, item in items:
            n = min(window, len(item))
            windows = [item[i:i + n] for i in range(len(item) - n + 1)] if n else []
            for i in range(25 - n + 1):
                if words[i:i + n] in windows:
                    hit[i:i + n] = [1] * n
                    names.add(name)
        spans, found = ItemMatcher(items, window).find(words)
        assert (sorted(i for a, b in spans for i in range(a, b)), found) == (
            [i for i, h in enumerate(hit) if h], names)


def test_benchmark_passages_are_cut(spark, docs, none):
    items = spark.createDataFrame([("q1", " ".join(f"Word{i}" for i in range(50, 70))), ("q2", None),
                                   (None, "same, text")], "item_id string, text string")
    for block_words in (500_000, 1):
        found = {r.row.doc_id: r.found for r in benchmark_matches(docs, items, block_words=block_words).collect()}
        assert [tuple(s) for s in found[7].spans] == [(50, 70)] and found[7].items == ["q1"]
        assert found[5].items == [""] and found[4].n_words == 0
    clean = {r.doc_id: r.text for r in remove_benchmark_passages(docs, items).collect()}
    assert "word49  word70" in clean[7] and 5 not in clean and clean[10] == TEXTS[10]
    assert benchmark_matches(docs, none, item_id="doc_id").count() == len(TEXTS) + 2
    assert benchmark_matches(none, items).count() == 0


def test_complete_short_items_are_cut(spark):
    items = spark.createDataFrame([("q1", "Who wrote it?"), ("q2", " ".join(f"w{i}" for i in range(12)))],
                                  "item_id string, text string")
    text = "Some words before. Who wrote it? And w3 w4 w5 w6 w7 w8 w9 w10 w11 and w0 w1 stay here after it."
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert remove_benchmark_passages(docs, items).first().text == text.replace("Who wrote it", "")
    for block_words in (500_000, 1):
        found = benchmark_matches(docs, items, 5, min_span=20, block_words=block_words).first().found
        assert found.rest == text.replace("Who wrote it", "") and len(found.spans) == 2
    whole = spark.createDataFrame([(1, "a b c d e f g h i j k l m n " + items.collect()[1].text)], docs.schema)
    assert remove_benchmark_passages(whole, items, 5, 20).first().text == "a b c d e f g h i j k l m n "


def test_long_documents_teach_a_language(spark):
    rows = [(1, "the short words of a text", "en"), (2, "les autres mots du livre " * 2000, "fr")]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    learned = learn_languages(labelled)
    assert b" les autres mots du livre les autres" in dict(learned)["fr"] and len(dict(learned)["fr"]) > 900
    assert [r.lang_pred for r in predict_languages(labelled, learned).orderBy("row.doc_id").collect()] == ["en", "fr"]
    unlabelled = spark.createDataFrame([(1, "words", None), (2, "12.", None), (3, None, None)], labelled.schema)
    assert [r.doc_id for r in corpus_jobs.keep_known_languages(spark, unlabelled, "").collect()] == [1]


def test_languages(spark, docs, none, data_root):
    held_out = corpus_jobs.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = held_out.join(labels, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.95
    found = {r.row.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, learn_languages(docs)).collect()}
    assert found[3] == found[4] == found[12] == ("und", 0.0) and found[7] == ("en", 1.0)
    assert {r.lang_pred for r in predict_languages(docs, learn_languages(none)).collect()} == {"und"}


def test_repeated_rows_teach_a_language_once(spark):
    rows = [(None, "the same words", "en")] * 50 + [(1, "autres mots", "fr"), (2, "no language", None)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert learn_languages(labelled) == (("en", b" the same words "), ("fr", b" autres mots "))


def test_languages_parse_running_text(monkeypatch):
    monkeypatch.setattr(language, "STRETCH_BYTES", 7)
    draw = random.Random(1)
    for _ in range(60):
        known = [bytes(draw.choices(b"abc d", k=draw.randint(2, 40))) for _ in range(3)]
        texts = [bytes(draw.choices(b"abc dz", k=draw.randint(1, 30))) for _ in range(6)]
        found = language.make_parser(tuple((str(i), k) for i, k in enumerate(known))).phrases(texts)
        for text, row in zip(texts, found.tolist(), strict=True):
            for language_text, count in zip(known, row, strict=True):
                n = 0
                for part in (text[i:i + 7] for i in range(0, len(text), 7)):
                    while part:  # cut off the longest phrase that occurs, or one unknown byte
                        part = part[max([1, *(j for j in range(1, len(part) + 1) if part[:j] in language_text)]):]
                        n += 1
                assert count == n


def test_ties_and_texts_without_letters(spark):
    rows = [(i, t) for i, t in enumerate(["½ ² 3", "…", "١٢", "same words", "é", "x"])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    learned = (("aa", b" same words "), ("bb", b" same words "))
    found = [tuple(r) for r in predict_languages(docs, learned).orderBy("row.doc_id").select("lang_pred", "score").collect()]
    assert found == [("und", 0.0)] * 3 + [("aa", 0.5)] * 3


def test_license_templates(spark, none):
    automaton = WordAutomaton((Template("t", "x", "free of [any {0-2}] charge"),))
    for text, match in (("free of charge", True), ("free of any charge", True), ("free charge", False),
                        ("free of any kind of charge", True), ("free of any a b c charge", False)):
        assert bool(automaton.find(text.encode().split())) == match
    with pytest.raises(ValueError):
        WordAutomaton((Template("t", "x", "[all optional]"),))
    texts = spark.createDataFrame(
        [(1, "Under the MIT\nLicense, under the mit license."), (2, None), (3, "GNU General Public License, version 3.")],
        "doc_id int, text string")
    found = {r.doc_id: [(p.label, p.start) for p in r.places] for r in license_places(texts).collect()}
    assert found == {1: [("mit", 0), ("mit", 4)], 2: [], 3: [("gpl-3", 0)]}
    assert license_places(none).count() == 0


def test_licenses_need_their_whole_wording():
    automaton = WordAutomaton(NOTICES)

    def labels(text):
        return {NOTICES[n].label for n, _, _ in automaton.find(alnum_words(text.encode()))}

    texts = {t.label: re.sub(r"\{.*?\}", "Some Name", re.sub(r"[\[\]]", "", t.wording))
             for t in NOTICES if t.name in ("mit text", "isc text")}
    for label, text in texts.items():
        assert labels(text) == {label} and labels(text[:len(text) // 2]) == set()
    assert labels(texts["mit"].replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. "
                                       "THE SOFTWARE IS")) == set()
    assert labels("Redistribution and use in source and binary forms, with or without modification, are "
                  "permitted provided that the following conditions are met:") == set()
    for kind, label in (("", "gpl"), ("Lesser", "lgpl"), ("Library", "lgpl"), ("Affero", "agpl")):
        assert labels(f"under the terms of the GNU {kind} General Public License") == {label}


# Pages made up for the tests.
PAGE = ("<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='content-{n}'>"
        "<h1>Head {n}</h1><p>Some  text &amp;\n more<br>of <b>it</b> {n}.<p>Second &lt;one&gt;"
        "<form>Search</form></div><div class=sidebar><p>Aside</div><div id='comments'><p>I disagree</div>"
        "<script>if (a<b) '</p>'</script><footer>Imprint</footer></body></html>")


def test_main_text(spark):
    pages = spark.createDataFrame(
        [(n, f"http://host.example/{n}", PAGE.format(n=n)) for n in range(4)]
        + [(8, None, None), (9, "http://host.example/x", "")], "page_id bigint, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    for n in range(4):
        text = f"Head {n}\nSome text & more of it {n}.\nSecond <one>"
        assert found[n] == (text, len(text))
    assert found[8] == found[9] == ("", 0)
    assert extract_main_text(pages.limit(0)).count() == 0


def main_text(page):
    """Text of a page that is the only one of its host."""
    blocks = text_blocks(page)
    return text_of(blocks, (own_container(blocks) or (None,))[0])


def test_main_text_is_whole():
    long, short = "Some words of the story. " * 20, "The end of the story. " * 5
    assert main_text(f"<body><div class=post><h1>Head</h1><div class=entry-content><p>{long}</div></div>"
                     "<div class=made>Made by us</div>") == f"Head\n{long.strip()}"
    assert main_text(f"<body><div class=all><div class=one><p>{long}</div><div class=two><p>{short}</div></div>"
                     "<div class=made>Made by us</div>") == f"{long.strip()}\n{short.strip()}"
    assert main_text("<body><div><ul><li><a href=/a>First page</a><li><a href=/b>Second page</a></ul></div>"
                     ) == "First page\nSecond page"
    # A page that has little text in its host's usual container.
    blocks = text_blocks(f"<body><div class=usual>{short}</div><div class=other>{long}</div>")
    assert text_of(blocks, "/html/body/div.usual") == f"{short.strip()}\n{long.strip()}"


def test_text_outside_the_container_stays():
    long = "Some words of the story. " * 30
    assert main_text(f"<body><p>A short lead.</p><div class=content><p>{long}</div><div class=made>Made by us</div>"
                     ) == f"A short lead.\n{long.strip()}"


def test_broken_pages_are_cheap():
    for page in ("<div>" * 30_000 + "text", "<b><p><div class='a b'>" * 10_000 + "text"):
        start = time.process_time()
        assert main_text(page) == "text"
        assert time.process_time() - start < 20


def test_names_do_not_hide_the_main_text():
    text = "Some words of the story. " * 5
    whole = text.strip()
    assert main_text(f"<body><div class='content-sidebar-wrap'><article><p>{text}</article></div>") == whole
    assert main_text(f"<body><div class=sidebar><main><p>{text}</main></div><div class=sidebar>No</div>") == whole
    assert main_text("<body>" + f"<div class='elementor-widget elementor-widget-text-editor'><p>{text}</div>" * 3
                     ) == "\n".join([whole] * 3)
    assert main_text(f"<body><form id=page><div class=widget><p>{text}</div><div class=ad>Buy</div></form>") == whole
    assert main_text(f"<body><span class=notice>{text}</span><p>End") == f"{whole}\nEnd"
    assert main_text(f"<body><div title='The hidden cost of tea'><p>{text}<a title='a hidden x' href=/>Tea</a></div>"
                     "<div hidden>No</div><div style='color:red;display: none'>No</div>") == f"{text}Tea"
    # Long comments and a long footer do not replace a short article.
    assert main_text(f"<body><article>Short.</article><div id=comments>{text}</div><footer>{text}</footer>") == "Short."


def test_archive_round_trip(spark):
    long = "é" * 700
    pages = spark.createDataFrame(
        [(1, "http://a.example/ü\r\nx", long), (2, None, long), (3, "http://a.example", "short"),
         (4, "http://b.example", "short"), (5, "http://c.example", None)], "page_id bigint, url string, html string")
    places = write_bundles(pages)
    found = {r.page_id: r for r in read_records(places).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in found.items()} == {
        1: (1400, "revisit", 2), 2: (1400, "response", None), 3: (5, "response", None),
        4: (5, "response", None), 5: (0, "response", None)}
    assert found[1].payload_digest == found[2].payload_digest == hashlib.sha1(long.encode()).hexdigest()
    assert {r.page_id: (r.path, r.frame, r.offset) for r in places.collect()} == {
        i: (r.path, r.frame, r.offset) for i, r in found.items()}
    assert read_records(write_bundles(pages.limit(0))).count() == 0


def test_pages_are_found_by_their_ids(spark, monkeypatch):
    # Made-up pages: two with the same id, copies of one of them, a null id, and frames of about three records.
    rows = [(i, "http://a.example", f"page {i} " * 100) for i in range(40)]
    rows += [(50, None, "x" * 2000), (50, "http://b.example", "y" * 2000), (41, "http://c.example", "x" * 2000),
             (42, "http://d.example", "y" * 2000), (None, "http://e.example", "no id"), (43, "http://f.example", None)]
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    schema = "page_id bigint, url string, html string"
    places = write_bundles(spark.createDataFrame(rows, schema).repartition(3))
    wanted = [7, 7, 41, 42, 43, 50, 99, None]
    found = find_pages(places, spark.createDataFrame([(i, "other") for i in wanted], "page_id bigint, url string"))
    assert Counter((r.page_id, bytes(r.payload).decode()) for r in found.collect()) == Counter(
        (i, page or "") for i, _, page in rows if i in wanted and i is not None)
    assert find_pages(places, found.limit(0)).isEmpty()
