"""Corpus jobs over the tables of a folder: ``documents``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontaminate import benchmark_matches, remove_benchmark_passages
from logweave.llm.exact_dedup import exact_duplicates
from logweave.llm.html_text import extract_main_text
from logweave.llm.jaccard_join import jaccard_groups
from logweave.llm.language import UNKNOWN, learn_languages, predict_languages
from logweave.llm.licenses import MENTIONS, license_places
from logweave.llm.line_dedup import without_frequent_lines
from logweave.llm.mixing import mixed, planned_copies
from logweave.llm.resampling import importance_ranks
from logweave.llm.simhash import keep_one_of_each, near_duplicates
from logweave.llm.token_store import read_token_digests, write_tokens
from logweave.llm.vector_codes import encode_vectors, with_label_errors
from logweave.llm.warc import read_records, write_bundles
from logweave.sources.tables import read_table

END_ID = 1
SHINGLE_WORDS, MAX_BITS = 4, 4
WEIGHTS, SHARE, MAX_RATE = (5, 2, 1), 1.5, 2.0
WINDOW = 10


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token store of ``docs`` and read it back: place and checksum of every document."""
    store = write_tokens(docs, tokenizer_file or default_tokenizer(), END_ID)
    return read_token_digests(docs.sparkSession, store, docs.schema["doc_id"].dataType.simpleString())


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to shard files and read back."""
    return token_digests(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stands for its text."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to WARC bundles and read back."""
    pages = read_table(spark, folder, "pages")
    return read_records(write_bundles(pages), pages.schema["page_id"].dataType.simpleString())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return planned_copies(docs, WEIGHTS, SHARE, MAX_RATE).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark items, and which items those are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, folder, "benchmark"), WINDOW)
    hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "row.doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    The others, picked by a checksum of their id, are held out to measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = (read_table(spark, folder, "documents").select("doc_id", "text", "lang")
            .withColumn("held_out", F.coalesce(held_out, F.lit(False))))
    learned = learn_languages(docs.where("not held_out"))
    return predict_languages(docs.drop("lang"), learned).select(
        "row.doc_id", "row.held_out", "lang_pred", "score")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document mentions or contains.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about short
    mentions; ``labels`` adds notices and license texts; ``score`` is the share
    of the document's words that are license wording.
    """
    found = license_places(read_table(spark, folder, "documents"))
    mentions = F.filter("places", lambda p: p["name"].isin([t.name for t in MENTIONS]))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform("mentions", lambda p: p["start"])
    return found.withColumn("mentions", mentions).select(
        "doc_id", "n_words", F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("mentions").alias("base_labels"), labels("places").alias("labels"),
        (F.col("n_license_words") / F.greatest("n_words", F.lit(1))).alias("score"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines after those that three or more documents share are dropped."""
    return (without_frequent_lines(read_table(spark, folder, "documents"), min_chars=20, min_docs=3)
            .select("doc_id", "n_lines", "n_dropped",
                    F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each and of its label."""
    found = encode_vectors(read_table(spark, folder, "embeddings"))
    return with_label_errors(found.codes).select(
        "vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of five words."""
    return jaccard_groups(read_table(spark, folder, "documents"), shingle_words=5, percent=80)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and rank of every document in a draw of a tenth that resembles the benchmark's wording."""
    ranks = importance_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                             share=0.1, keep=["doc_id"])
    return ranks.select("row.doc_id", "n_features", "weight", "score", "rank")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that have no text in any language; ``lang`` is filled in where it is null.

    If no document is labelled with a language, all that have letters stay and
    ``lang`` stays null.  Repeated rows stay or go together, and ties go to the
    first language by name.
    """
    learned = learn_languages(docs)
    if not learned:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = predict_languages(docs, learned).where(F.col("lang_pred") != UNKNOWN)
    return known.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Texts that are null or have no words are one group.  Rows with equal ids are one document.
    """
    return keep_one_of_each(docs, SHINGLE_WORDS, MAX_BITS)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without passages of the benchmark; ``n_chars`` follows the text.

    Null and empty texts stay as they are, and repeated rows are treated alike.
    """
    clean = remove_benchmark_passages(docs, read_table(spark, folder, "benchmark"), WINDOW)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` repeated so that the sources reach their weights.

    Null is a source of its own.  Documents without words stay or go like others,
    but do not count; repeated rows are taken equally often.
    """
    return mixed(docs, WEIGHTS, SHARE, MAX_RATE)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token store of ``docs``; returns each document's place in it.

    A null text is stored as empty.  Repeated rows are stored as often as they
    occur, and rows with equal ids in order of a hash of their text.
    """
    return token_digests(docs)
