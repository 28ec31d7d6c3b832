"""Ready-made jobs over the text tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    lattice_lm,
    licenses,
    near_dedup,
    quality,
    secrets,
    substring_dedup,
    token_alignment,
    token_counts,
    toxicity,
)
from payrisk.llm.common import body, labelled_texts, table, tokenizer_file, written


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the newest document of equal text, the size of that group and the text's SHA-256."""
    marked = exact_dedup.mark_copies(table(spark, data_dir, "documents").select("doc_id", "text"), keep="largest")
    return marked.select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW g AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and the smallest doc_id within reach over links of three bits."""
    groups = near_dedup.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of every document and back: token count, SHA-256 of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    coded = byte_bpe.round_trip(spark, table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return coded.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    count = token_counts.token_count(spark, F.col("text"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(body("text")).cast("long").alias("n_bytes"), count.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def text_likelihood(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every document under the subword lattice, learned from nine tenths of the documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    scored = lattice_lm.score_texts(spark, table(spark, data_dir, "documents"),
                                    tokenizer_file("piece_bpe_32k.model", tokenizer_dir), is_training=~held_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is a good one, from its text and its source, and whether it stays."""
    docs = table(spark, data_dir, "documents")
    labelled = quality.labelled_sample(docs, table(spark, data_dir, "labels"), "quality")
    scored = quality.score_quality(docs, labelled, F.col("source"), F.col("lang"))
    return scored.select("row.doc_id", "text_score", "quality", (F.col("quality") >= 0.5).alias("kept"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents name or quote, one row for each."""
    return licenses.licenses(table(spark, data_dir, "documents"), "doc_id", body("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, learned from four fifths of the labelled documents, and the decision."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")

    def held_out(id_col: str) -> Column:
        return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0

    model = toxicity.fit_toxicity(labelled_texts(docs, labels.where(~held_out("doc_id")), "toxic", most=50_000))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity(body("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.n_matches")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the share of its words found."""
    leaks = decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document and how many lie in passages of 13 words that an earlier one holds; SHA-256 of the rest."""
    cut = substring_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document by two tokenizers, their groups and links, and how common these links are in the corpus."""
    ranks, model = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = token_alignment.align_texts(spark, table(spark, data_dir, "documents"), ranks, model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = written(aligned.select("id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "aligned-tokens")
    return token_alignment.count_support(kept, token_alignment.vocabulary_size(model)).withColumnRenamed("id", "doc_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Secrets in documents, by a filter that is trained on labelled findings; the source stands for the path."""
    chosen = secrets.fit_filter(findings, secrets.dictionary(docs))
    return secrets.find_secrets(docs, chosen, path_col="source").withColumnRenamed("id", "doc_id")
