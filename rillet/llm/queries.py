"""The operators of this package applied to whole tables of a folder.

Each function takes a session and the tables' folder and returns one row per
document (or piece of one) with the columns that downstream jobs compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (
    decontamination,
    language,
    lexical_search,
    license_scan,
    line_dedup,
    lm_scoring,
    near_duplicates,
    packing,
    passage_dedup,
    quality,
    token_counts,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier line, exactly or but for one word."""
    found = line_dedup.remove_repeated_lines(_texts(spark, folder))
    return found.select("row.doc_id", "n_lines", "n_removed", "kept_text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2048 tokens."""
    pieces = packing.tokenized_pieces(_texts(spark, folder))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document: places, first and last of them, and all licences found."""
    found = license_scan.find_licenses(_texts(spark, folder))
    stated = F.filter("places", lambda p: p["stated"])
    starts = F.transform(stated, lambda p: p["start"].cast("long"))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "row.doc_id",
        "n_words",
        F.size(stated).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(stated).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; the rest measure accuracy."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), profiles).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document after removing passages of 20 words and more that occur earlier."""
    found = passage_dedup.remove_repeated_passages(_texts(spark, folder))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stems from benchmark items, and from which."""
    found = decontamination.find_benchmark(_texts(spark, folder), _table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(_texts(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether base rules and outlier test keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    stats = quality.text_statistics(docs).select("row.doc_id", "row.lang", "row.source", *quality.COUNTS)
    failed = quality.fails_base_rules()
    judged = quality.reject_outliers(stats, ["lang", "source"])
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("outlier")).alias("kept"),
        "distance",
    )


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer every document is to labelled good texts than to the corpus."""
    good = _table(spark, folder, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return lm_scoring.score_documents(_texts(spark, folder), good)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's window of 2048 tokens."""
    counted = token_counts.count_tokens(_texts(spark, folder))
    return counted.select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"),
    )


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.search(_texts(spark, folder), _table(spark, folder, "benchmark"))
