"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (decontamination, interpolated_lm, language_spans, line_templates, nearest, ngram_join,
                          packing, page_text, separator_scan, token_alignment, token_files, toxicity)
from feedlens.llm.tables import read, stored
from feedlens.session import new_run_dir


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    texts = page_text.main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every token piece in training sequences of 4096 ids."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end=1)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = interpolated_lm.score(read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back: position, size and
    checksum of the ids of each."""
    path = new_run_dir(spark, "token-files")
    token_files.write(read(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end=2)
    return token_files.read(spark, path, with_ids=False)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the best overlap of each."""
    return decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, counted in flat token files: ``doc_id, n_tokens``."""
    end = 50256
    blocks = stored(separator_scan.flat_files(
        read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end), "flat-token-files")
    counts = separator_scan.count_tokens(blocks, end)
    names = blocks.select("file", "block", F.posexplode("doc_ids").alias("place", "doc_id"))
    return counts.join(names, ["file", "block", "place"]).select("doc_id", "n_tokens")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return ngram_join.near_duplicates(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches by inner product for every hundredth embedding."""
    vectors = stored(nearest.whole_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    found = nearest.top_k(vectors.filter("id % 100 = 0"), vectors, 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the ids are held out."""
    documents = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(documents, read(spark, data_dir, "labels"), ~held_out)
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentence", "sentence_score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary cover every document."""
    return token_alignment.align_tokenizers(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                                            tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and language spans of every document; labels of a fifth of the ids are held out."""
    documents = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_spans.identify(documents, language_spans.train(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
