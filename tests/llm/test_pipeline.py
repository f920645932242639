"""All stages of the corpus pipeline on a small folder."""

import corpus_pipeline

# Texts made up for the test.
STORY = "The old harbour was quiet in the morning and the boats came back with their nets full of fish number {}."
ITEM = "Which of the four named rivers flows through the capital city before it reaches the northern sea"


def test_pipeline_stages(spark, tmp_path):
    folder = str(tmp_path)
    french = "Le vieux port restait calme le matin et les bateaux rentraient avec leurs filets pleins de poissons."
    texts = [(" ".join(STORY.format(n * i) for n in range(2, 6 + i % 5)), "en") for i in range(1, 30)]
    texts += [(f"{french} Lettre {i * 7} du capitaine {i}, {'très ' * i}tard.", None if i == 3 else "fr") for i in range(1, 12)]
    long = " ".join(f"word{i} stays" for i in range(80))
    texts += [(long, "en"), (long, "en"), (f"{long[:300]} {ITEM} {long[300:]} end", "en"), (ITEM, "en"), ("12 ½ 34", "en"),
              (None, None), ("", "en")]
    rows = [(i, text, lang, ("web", "books", None)[i % 3], len(text or "")) for i, (text, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).persist()
        assert kept.columns == docs.columns
        seen[name] = {r.doc_id: r for r in kept.collect()}
    letters = {r[0] for r in rows if r[1] and any(c.isalpha() for c in r[1])}
    assert set(seen["language"]) == letters
    assert seen["language"][31].lang == "fr" and rows[31][2] is None
    assert 40 in seen["near duplicates"] and 41 not in seen["near duplicates"]
    clean = seen["benchmark passages"]
    assert 43 not in clean and all("named rivers" not in r.text for r in clean.values())
    assert all(r.n_chars == len(r.text) for r in clean.values())

    stored = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert {r.doc_id for r in stored} == set(seen["source mix"])
    assert [r.start for r in stored][1:] == [r.start + r.n_tokens for r in stored][:-1]
