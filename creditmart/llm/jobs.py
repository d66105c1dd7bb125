"""Jobs over whole tables: each reads a folder of Parquet tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import (
    byte_pairs,
    edit_fingerprints,
    languages,
    licenses,
    main_text,
    near_duplicates,
    packing,
    ranked_search,
    repetition,
    token_counts,
    token_store,
    web_archives,
    word_pieces,
)
from creditmart.sources.workspace import run_folder

#: One document in so many is kept out of the training of the language model.
FOLDS, HELD_OUT_FOLD = 3, 1


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file, in the folder that TOKENIZER_DIR names unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to a token store, look all of them up again and read them back."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    folder = run_folder(spark, "token-store")
    token_store.write_store(
        docs, folder, lambda texts: word_pieces.encoder(path).encode_bytes(texts), end_id=2,
        vocabulary=word_pieces.encoder(path).vocabulary,
    )
    read = token_store.read_documents(token_store.find_documents(docs, folder), folder)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens; a row for each piece."""
    placed = pack_documents(read_table(spark, tables, "documents"), tokenizer_dir)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, each closed by id 0; pieces come with their ids."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    folder = run_folder(docs.sparkSession, "pieces")
    encode = lambda texts: word_pieces.encoder(path).encode_bytes(texts)
    vocabulary = word_pieces.encoder(path).vocabulary
    pieces = packing.write_pieces(docs, folder, encode, end_id=0, vocabulary=vocabulary)
    return packing.pack(pieces, f"{folder}-bases")


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, model, keep=["doc_id"])


def byte_pair_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    decoded = byte_pairs.encode_and_decode(docs, ranks, keep=["doc_id"])
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_pairs.joined_ids("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document, on pairs of words at a similarity of 0.8."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    grouped = near_duplicates.group_near_duplicates(docs, size=2, percent=80, keep=["doc_id"])
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its splice with the next, and groups that are alike."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    compared = edit_fingerprints.compare_with_next(docs)
    groups = edit_fingerprints.group_by_fingerprint(compared)
    return compared.join(groups, "fingerprint").select(*compared.columns, "alike")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages, keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out third of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = docs.withColumn("held_out", F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)))
    model = languages.learn_languages(docs.where(~F.col("held_out")))
    return languages.identify_languages(docs, model, keep=["doc_id", "held_out"])


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document: places, labels and scores."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs, keep=["doc_id"])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition measures and the keep-or-drop verdict of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return repetition.measure_repetition(docs, keep=["doc_id"])


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every web page to WARC archives and read all of them back."""
    folder = run_folder(spark, "archives")
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    web_archives.write_archives(pages, folder)
    read = web_archives.read_archives(spark, folder)
    kind = pages.schema["page_id"].dataType
    return read.select(
        F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url",
    )


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables, "benchmark"), read_table(spark, tables, "documents"))
