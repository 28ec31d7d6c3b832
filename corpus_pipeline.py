"""Cleans a document corpus for training: drops poor, repeated and leaked documents, then turns texts into tokens.

Each stage reads what the stage before it kept.  ``run`` writes every stage's
result as Parquet to the cluster's shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import byte_bpe, decontamination, exact_dedup, near_dedup, quality
from payrisk.llm.common import table, tokenizer_file, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text and site make a good one likelier than a poor one."""
    labelled = quality.labelled_sample(docs, table(spark, sf_dir, "labels"), "quality")
    return quality.score_quality(docs, labelled, F.col("source"), F.col("lang")).where("quality >= 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of largest id, of each group of equal texts."""
    return exact_dedup.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHash: three-word shingles, three bits."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text and their number, in place of columns of these names, with the document's other columns."""
    coded = byte_bpe.round_trip(spark, docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    others = [F.col(f"row.`{c}`") for c in coded.schema["row"].dataType.names if c.lower() not in ("ids", "n_tokens")]
    return coded.select(*others, "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
