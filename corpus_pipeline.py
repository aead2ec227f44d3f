"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what its predecessor wrote and works on all of it: toxic documents go,
one document of each group of near copies stays, documents that hold benchmark passages
go, secrets are masked, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import decontamination, jaccard_join, packing, secret_scan, toxicity
from vitrina.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return model.score(docs, name="__toxicity").where("__toxicity < 0.7").drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    groups = jaccard_join.similarity_groups(docs, words=5, percent=80)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__other")).distinct()
    return docs.join(others, docs["doc_id"] == others["__other"], "left_anti").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item; shorter items, such as a one-word answer, prove nothing."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    read = decontamination.benchmark_hits(docs, items, window=10, shortest=10, keep=True)
    return read.where(F.size("hits") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by a mark and ``n_chars`` counted again."""
    clean = secret_scan.redact(docs, secret_scan.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids and their places in sequences of at most 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, capacity=2048), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
