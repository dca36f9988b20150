"""A training corpus from raw documents, in stages that each write their result.

Quality rules drop poor documents; of near duplicates the first stays;
passages that occur more than once are cut out; sources are mixed to target
weights; and the texts are encoded. ``run(spark, root)`` applies all stages to
``<root>/documents.parquet``. Each stage's result is written to the shared
folder and read back, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.llm import bpe, mixing, ngram_join, quality_rules, relative_lz
from trackstats.llm.queries import tokenizer_definition
from trackstats.llm.text import read_table
from trackstats.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that meet the base limits and pass every quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return ngram_join.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that the corpus has more than once; emptied ones go."""
    # Packed, so that added columns replace none of theirs.
    others = F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")])
    packed = docs.select("doc_id", "text", others.alias("own"))
    cut = relative_lz.remove_repeats(packed).where((F.col("n_removed") == 0) | (F.col("kept") != ""))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[(new[c] if c in new else F.col("own")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their shares."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, packed, with their number and the digest of the text they decode to."""
    encoded = bpe.encode_and_decode(docs, tokenizer_definition())
    return encoded.select(
        "doc_id", "lang", "source", "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The encoded corpus made of all documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, root), name.replace(" ", "_"))
    return docs
