"""Jobs that apply the operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridlake.llm import (
    cover_tree,
    credentials,
    language,
    line_dedup,
    page_text,
    pieces,
    projection_search,
    recompression,
    simhash,
    source_mix,
    suffix_dedup,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def piece_model(folder: str | None = None) -> str:
    """The BPE model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return pieces.token_digests(_table(spark, data_dir, "documents"), piece_model())


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = source_mix.draw(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model of the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = language.held_out("doc_id")
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def scan_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of credentials in every document."""
    return credentials.span_digests(credentials.find_credentials(_table(spark, data_dir, "documents")))


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without runs of lines that occur earlier."""
    return line_dedup.line_report(_table(spark, data_dir, "documents"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return projection_search.nearest(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and survivor among embeddings of equal label."""
    return cover_tree.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def dedup_document_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without sequences of 13 words that a document with a smaller id has."""
    return recompression.drop_repeated_words(_table(spark, data_dir, "documents"), size=13, digest=True)


def dedup_document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings that occur more than once."""
    return suffix_dedup.drop_repeated_bytes(_table(spark, data_dir, "documents"), size=400, digest=True)


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(_table(spark, data_dir, "pages"))
