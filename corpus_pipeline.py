"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before kept, as ``(spark, docs,
folder)``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokewise.llm import byte_bpe, quality_rules, simhash_dedup, source_mixing, substring_dedup
from spokewise.llm.queries import WORD
from spokewise.llm.tables import limit_batches, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    limit_batches(spark)
    model = quality_rules.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return (docs.select(F.struct("*").alias("row"), quality_rules.judge("text", model).alias("verdict"))
            .where("verdict.kept").select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    limit_batches(spark)
    return simhash_dedup.one_per_class(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document has; texts left without a word go."""
    limit_batches(spark)
    cut = substring_dedup.remove_repeats(docs.select(F.struct("*").alias("row"), "doc_id", "text"), 100, as_text=True)
    text = F.col("repeats.kept")
    row = F.col("row").withField("text", text).withField("n_chars", F.char_length(text).cast("long"))
    # As an array of one or no row, so that each text is cut once for both the test and the result.
    kept = F.filter(F.array(row), lambda r: r["text"].rlike(WORD))
    return cut.select(F.explode(kept).alias("row")).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for."""
    limit_batches(spark)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    sized = docs.select(F.struct("*").alias("row"), "source", words.alias("size"))
    mixed = source_mixing.mix_sources(sized, "size", "source", (1, 2, 3)).where("times > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    limit_batches(spark, 500)  # ids and decoded bytes come back with each batch
    text = F.coalesce("text", F.lit("")).cast("binary")
    return (docs.withColumn("coded", byte_bpe.encode_and_decode("text", byte_bpe.read_ranks()))
            .select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").cast("long").alias("n_tokens"),
                    (F.col("coded.decoded") == text).alias("round_trip")))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written down before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
