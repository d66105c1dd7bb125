"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. All but the last return documents
with the columns they came with; the last returns their packed pieces. ``run`` saves every
stage's result and reads it back, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import jobs, languages, near_duplicates, repetition
from creditmart.sources.workspace import run_folder

#: A document stays if its language is known with at least this probability.
LEAST_LANGUAGE_SCORE = 0.5


def _wrapped(docs: DataFrame) -> DataFrame:
    """Documents with all their columns held in one, safe from the names of results."""
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("document"), "doc_id", "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, full of symbols, or mostly repetition.

    Null and blank texts go. Each row is judged by its text alone.
    """
    return repetition.measure_repetition(_wrapped(docs), keep=["document"]).where("kept").select("document.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told.

    The model learns from the documents that come with a language; if none does, there is
    nothing to judge by and all stay.
    """
    model = languages.learn_languages(docs)
    if not model.languages:
        return docs
    found = languages.identify_languages(_wrapped(docs), model, keep=["document"])
    return found.where(
        (F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    ).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2,048 tokens; a row for each piece."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_language),
    ("near-duplicate removal", keep_one_of_each_group),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
