"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlag.llm.decontamination import contaminated_passages
from eventlag.llm.inner_products import largest_products
from eventlag.llm.near_duplicates import near_duplicates
from eventlag.llm.neighbours import nearest_neighbours
from eventlag.llm.packing import pack_documents
from eventlag.llm.quality import quality_scores
from eventlag.llm.repeated_bytes import drop_repeated_bytes
from eventlag.llm.repeated_words import drop_repeated_words
from eventlag.llm.secret_scan import scan_secrets
from eventlag.llm.whitening import whitened_vectors
from eventlag.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def word_tokenizer() -> str:
    """Path of the lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, exactly or with a few words changed."""
    return contaminated_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    embeddings = table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), 10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere too."""
    return drop_repeated_bytes(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word runs that an earlier document has."""
    return drop_repeated_words(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a training sequence."""
    return pack_documents(table(spark, folder, "documents"), word_tokenizer())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(table(spark, folder, "documents"))


def whole_vectors(embeddings: DataFrame, added: int = 0) -> DataFrame:
    """``vec_id, vector``: components in whole 64ths plus ``added``, so that sums over them are exact.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = embeddings.where("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return finite.selectExpr("vec_id", f"transform(embedding, x -> floor(64 * double(x)) + {added}) as vector")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 leading principal components of all, scaled to unit variance."""
    return whitened_vectors(whole_vectors(table(spark, folder, "embeddings"), 1_000_000), 32)


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty other embeddings with the largest inner product for every twentieth one."""
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    return largest_products(vectors, vectors.where("vec_id % 20 = 0"), 20)
