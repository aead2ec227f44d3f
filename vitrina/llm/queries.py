"""Named jobs over a folder of corpus tables, each taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import decontamination, embedding_dedup, html_extraction, jaccard_join, language, licence_scan, packing, source_mixing, toxicity, warc


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shingle_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or over others."""
    return jaccard_join.similarity_groups(_table(spark, base, "documents"), words=4, percent=85)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of test items, and which items those are."""
    found = decontamination.benchmark_hits(_table(spark, base, "documents"), _table(spark, base, "benchmark"), window=10)
    names = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token sequences of at most 2048 tokens: each piece's place and a checksum of its ids."""
    pieces = packing.token_pieces(_table(spark, base, "documents"), capacity=2048)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, capacity=2048)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's probability of being toxic, learned from two thirds of the labelled documents."""
    docs = _table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    taught = _table(spark, base, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(taught, "doc_id"))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def embedding_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98, and the vector to keep of each."""
    return embedding_dedup.embedding_groups(_table(spark, base, "embeddings"), threshold=0.98)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every web page as its archive record says after a round trip: size, digest, and the page that it repeats."""
    records = warc.archive_and_read(spark, _table(spark, base, "pages"), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document's whole text, learned from three quarters of the documents."""
    docs = _table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return model.predict(docs.select("doc_id", "text")).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = html_extraction.main_texts(_table(spark, base, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every line and paragraph of the documents that is a licence notice, with its licence and how close it comes to the template."""
    return licence_scan.find_licences(_table(spark, base, "documents"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes that gives each source its target share."""
    mixed = source_mixing.mix_sources(_table(spark, base, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
