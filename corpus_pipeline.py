"""Prepare a document corpus for language-model training in five stages.

``run`` applies the stages to the table ``documents`` of a folder. Every stage takes
the documents that the stage before it kept and returns documents, except the
last, which returns packed token sequences' pieces. Results between stages are
written as Parquet below ``spark.checkpoint.dir`` and read again, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.llm.decontamination import drop_contaminated
from rillet.llm.language import UNKNOWN, identify_language, learn_profiles, score_bounds
from rillet.llm.line_dedup import drop_repeated_lines
from rillet.llm.near_duplicates import drop_near_duplicates
from rillet.llm.packing import pack, tokenized_pieces
from rillet.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter or in a language that no labelled document has.

    Without labelled documents no language is known, and all documents with letters stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.filter(docs.text.rlike(r"\p{L}"))
    found = identify_language(docs, profiles, bounds=score_bounds(docs, profiles))
    return found.filter(found.lang_pred != UNKNOWN).select("row.*")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents of which nothing is left."""
    return drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and place them in sequences of 2048 tokens."""
    return pack(tokenized_pieces(docs))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", dedup_lines),
    ("near duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-stage-{k}", unique=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
