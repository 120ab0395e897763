"""From raw documents to packed training sequences, stage by stage.

``STAGES`` are applied in order.  Each takes all documents that the one before
kept, is written as Parquet, and all but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.llm.language import UNKNOWN, identify, learn_profiles
from tilewatch.llm.mixing import mix_sources, take_copies
from tilewatch.llm.packing import pack
from tilewatch.llm.queries import TOKENIZER
from tilewatch.llm.repeats import remove_repeats
from tilewatch.llm.similar import similar_groups
from tilewatch.llm.tables import save
from tilewatch.llm.tokens import read_tokenizer

#: Text below this score is no more like its nearest language than noise is.
LEAST_LANGUAGE_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language of the corpus."""
    # Columns are renamed meanwhile, as documents may have some named like the results.
    names = {c: "text" if c == "text" else f"_{c}" for c in docs.columns}
    found = identify(docs.withColumnsRenamed(names), learn_profiles(docs))
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.select(*(F.col(own).alias(c) for c, own in names.items()))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are 80 % alike.

    Of several rows with the same ``doc_id`` one stays.  Rows without one go, as
    nothing tells them apart from here on.
    """
    groups = similar_groups(docs, n=5, percent=80)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n"))
    rows = docs.join(kept, "doc_id", "left_semi")
    if not kept.where("n > 1").isEmpty():
        rows = rows.dropDuplicates(["doc_id"])
    return rows.select(docs.columns)


def repeats_cut(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id holds."""
    return remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources meet their target weights."""
    return take_copies(docs, mix_sources(docs)).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into token sequences."""
    return pack(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", repeats_cut),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
