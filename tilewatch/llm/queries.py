"""The corpus operations applied to whole tables of a folder: ``query(spark, root)``.

``root`` holds ``documents``, ``labels``, ``pages`` and ``embeddings``, each ``<name>.parquet``.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.llm.language import identify, is_held_out, learn_profiles
from tilewatch.llm.mixing import mix_sources
from tilewatch.llm.negatives import hard_negatives
from tilewatch.llm.neighbours import nearest
from tilewatch.llm.packing import pack
from tilewatch.llm.pages import extract_text
from tilewatch.llm.quality import score_quality
from tilewatch.llm.repeats import digest_kept
from tilewatch.llm.shards import assign_shards
from tilewatch.llm.similar import similar_groups
from tilewatch.llm.tables import drop_saved, save
from tilewatch.llm.token_files import read_tokens, summarize_tokens, write_tokens
from tilewatch.llm.tokens import read_tokenizer
from tilewatch.llm.toxicity import learn_toxicity, score_toxicity
from tilewatch.llm.vectors import is_finite, longest
from tilewatch.llm.whitening import covariance, fit_whitening, whiten
from tilewatch.session import run_dir

#: A word-level BPE vocabulary in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into token sequences of 4096: one row per piece."""
    return pack(_table(spark, root, "documents"), _tokenizer())


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    return mix_sources(_table(spark, root, "documents")).drop("rate", "copies")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written as ORC files and summed up from them."""
    path = run_dir(spark, "token-files")
    write_tokens(_table(spark, root, "documents"), path, _tokenizer())
    return summarize_tokens(read_tokens(spark, path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 40 shards of near-equal bytes, equal texts together."""
    shards = assign_shards(_table(spark, root, "documents"), 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest others of each vector whose ``vec_id`` is divisible by 50."""
    return nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of all documents and whether rules and perplexity keep them."""
    return score_quality(_table(spark, root, "documents"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without passages of 50 words that an earlier one holds."""
    return digest_kept(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(_table(spark, root, "pages"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents with similar sets of 4-word shingles."""
    return similar_groups(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents, by profiles learnt from three quarters of them."""
    docs = _table(spark, root, "documents")
    found = identify(docs.select("doc_id", "text"), learn_profiles(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of each vector whose ``vec_id`` is divisible by 100: up to 10 for each of
    its 5 best positives, scoring 30 to 90 % as high.

    Vectors are scored by their components in 256ths, rounded down; every seventh
    label is moved on by one, as a share of wrong labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    rows = _table(spark, root, "embeddings").where(is_finite("embedding")).select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of two thirds of them."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    machine = learn_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors on their 8 leading components: one row for each vector and component.

    Components count in 1024ths, rounded down, plus 100,000.  ``deviation`` tells
    how far a vector lies from the mean: the sum of the squares of its components
    times ``n`` minus their totals, or null where that exceeds a long.
    ``identity_error`` is the largest error of the result's covariance matrix.
    """
    table = _table(spark, root, "embeddings").where(is_finite("embedding"))
    lacking = F.array_repeat(F.lit(0.0), F.lit(longest(table, "embedding")) - F.size("embedding"))
    entries = F.concat(F.col("embedding").cast("array<double>"), lacking)
    rows = save(table.select("vec_id", F.transform(entries, lambda c: F.floor(c * 1024) + 100_000).alias("vector")), "whitening-rows")
    fitted = fit_whitening(rows, "vector", 8)
    totals = F.array(*(F.lit(int(x)).cast("decimal(19,0)") for x in fitted.total)).cast("array<decimal(19,0)>")
    apart = F.zip_with("vector", totals, lambda x, total: (x * F.lit(fitted.n) - total).cast("decimal(19,0)"))
    square = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda s, d: (s + d * d).cast("decimal(38,0)"))
    white = save(whiten(rows, fitted).select("vec_id", square.try_cast("long").alias("deviation"), "whitened"), "whitened-vectors")
    error = abs(covariance(white, "whitened")[2] - np.eye(len(fitted.values))).max(initial=0.0)
    drop_saved(rows)
    explained = F.array(*map(F.lit, (fitted.values / max(fitted.trace, 1e-300)).tolist())).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
