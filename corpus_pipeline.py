"""Prepares a corpus for training: removes toxic documents, near duplicates and
documents that hold benchmark passages, mixes the sources by weight, and writes the
chosen documents' token ids.

Each stage takes the documents its predecessor kept, written and read again, and, but
for the last, returns documents with the same columns, whatever they are called. From
the first stage to the mix they also carry the column ``ROW_KEY``: ids may be missing or
repeated, so rows are removed by this key.

Empty texts are clean and like no other text; the mix leaves them out. Of equal documents
the one with the smallest id stays, and among those the first stored. Empty tables give an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capindex.llm.decontamination import benchmark_overlaps
from capindex.llm.jaccard import near_duplicates
from capindex.llm.jobs import tokenizer_file
from capindex.llm.mixing import mix_sources
from capindex.llm.texts import read_table, stored
from capindex.llm.token_files import read_token_files, write_token_files
from capindex.llm.toxicity import fit_toxicity, without_toxic
from capindex.session import work_dir


ROW_KEY = "row key of the corpus pipeline"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with row keys; new ones are stored, so that they stay the same."""
    if ROW_KEY in docs.columns:
        return docs
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, fitted to all labels, accepts."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return without_toxic(docs, model).withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    docs = keyed(docs)
    groups = near_duplicates(docs.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(ROW_KEY), "component_id").join(docs.select(ROW_KEY, "doc_id"), ROW_KEY)
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(ROW_KEY).alias("row")))
    kept = members.groupBy("component_id").agg(smallest.alias("kept")).select(F.col("kept.row").alias(ROW_KEY))
    return docs.join(kept, ROW_KEY, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents without a benchmark passage."""
    docs = keyed(docs)
    texts = docs.select(F.col(ROW_KEY).alias("doc_id"), "text")
    found = benchmark_overlaps(texts, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(found, ROW_KEY, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it. Empty documents drop out."""
    docs = docs.drop(ROW_KEY)
    # The other columns travel in a struct, where their names can't clash with the mix's.
    others = [c for c in docs.columns if c not in ("doc_id", "text", "source")]
    fields = [docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(others)]
    packed = docs.select("doc_id", "text", "source", F.struct(F.lit(True).alias("there"), *fields).alias("others"))
    mixed, _ = mix_sources(packed, F.array("source"))
    repeated = mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    column = lambda c: F.col(f"others.c{others.index(c)}").alias(c) if c in others else F.col(c)
    return repeated.select(*map(column, docs.columns))


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids to indexed shards; returns each document's place there."""
    path = work_dir(spark, "token_ids")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents, each one's result written before the
    next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
