"""The document operators applied to whole tables, each as a function of (spark, root).

``root`` is a folder of Parquet tables. Tokenizer files come from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.llm import (
    bpe,
    language_id,
    licences,
    mixing,
    neighbours,
    ngram_join,
    quality_classifier,
    quality_rules,
    relative_lz,
    suffix_dedup,
    token_counts,
)
from trackstats.llm.text import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_definition(name: str = TOKENIZER) -> str:
    """The text of a tokenizer file, read where the query starts and sent to its tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    taken = mixing.with_copies(docs).withColumn("taken", F.col("copies") * F.col("size"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality_rules.assess(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, tokenizer_definition()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.search(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def later_copies_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return suffix_dedup.remove_copies(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licences_found(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or quotes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return licences.scan(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds 2,048 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_definition())
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens"
    ).withColumn("over_limit", F.col("n_tokens") > 2048)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents linked by 75 % of their five-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, root, "documents"), n=5, percent=75)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A classifier's quality score for each document; a third of the ids is held out of fitting."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality_classifier.train(docs, read_table(spark, root, "labels").where(~held_out))
    scored = quality_classifier.classify(docs, model).select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without stretches of 35 words that occur anywhere else."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return relative_lz.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents by id."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    prototypes = language_id.train(docs.where(~held_out))
    named = language_id.classify(docs.select("doc_id", "text"), prototypes)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
