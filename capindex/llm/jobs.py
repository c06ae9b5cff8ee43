"""Runnable corpus jobs: each reads its tables from a folder and returns its whole
result. Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names, unless
another is given."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capindex.llm.decontamination import benchmark_overlaps as find_overlaps
from capindex.llm.jaccard import near_duplicates as join_near_duplicates
from capindex.llm.language import fit_languages, predict_languages
from capindex.llm.language_model import score_texts
from capindex.llm.lexical_search import ranked_search
from capindex.llm.mixing import mix_sources
from capindex.llm.neighbours import nearest_neighbours
from capindex.llm.secrets import labelled_samples, likelihood_ratios, secret_report
from capindex.llm.spellings import spelling_variants as group_spellings
from capindex.llm.texts import fold_of, read_table
from capindex.llm.token_counts import token_counts
from capindex.llm.token_files import read_token_files, write_token_files
from capindex.llm.toxicity import fit_toxicity, score_toxicity
from capindex.llm.warc import read_archives, write_archives
from capindex.session import work_dir

HELD_OUT_FOLD = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read the archives back."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the folds that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold_of(F.col("doc_id")) == HELD_OUT_FOLD
    return predict_languages(docs, fit_languages(docs.filter(~held_out)), held_out)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of each vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), limit=512)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return secret_report(docs, likelihood_ratios(*labelled_samples(docs)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents of the
    folds that aren't held out."""
    held_out = fold_of(F.col("doc_id")) == HELD_OUT_FOLD
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)), held_out)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return join_near_duplicates(read_table(spark, tables_dir, "documents"))


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to indexed shards and read them back."""
    path = work_dir(spark, "token_ids")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return read_token_files(spark, path)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter a mix of all sources by weight."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed, quotas = mix_sources(docs, F.array("source"))
    named = mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_sources")[0].alias("of"), "copies", "taken")
    # One row per source.
    joined = named.join(F.broadcast(quotas), F.col("of").eqNullSafe(F.col("source")))
    return joined.select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, replaced words included."""
    return find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated longer word of the documents with the word it is a variant of."""
    return group_spellings(read_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from the folds that aren't held out."""
    held_out = fold_of(F.col("doc_id"), 7) == HELD_OUT_FOLD
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
