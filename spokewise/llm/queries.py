"""Each operator applied to the whole of its table.

Every function takes the session and a folder that holds the tables as Parquet
(``documents``, ``labels``, ``embeddings``, ``pages``, ``benchmark``) and returns one row per
document, page, or found neighbour or document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spokewise.llm import (byte_bpe, language_id, quality_classifier, quality_rules, ranked_search,
                           secret_scan, sharding, simhash_dedup, source_mixing, substring_dedup,
                           url_filter, vector_search)
from spokewise.llm.tables import limit_batches

WORD = r"[^\x20\x09-\x0D]+"

# What is known of some hosts and their sections.
LISTED_URLS = (url_filter.UrlRule("net/", "||net/", "block"),
               url_filter.UrlRule("example.net/en/", "||example.net/en/", "allow"),
               url_filter.UrlRule("example.com/de/", "||example.com/de/", "block"),
               url_filter.UrlRule("org/fr/", "||org/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """One fifth of the documents, by the checksum of the id: never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule results and keep-or-drop verdict of every document."""
    docs = _table(spark, folder, "documents")
    model = quality_rules.train(docs, _table(spark, folder, "labels"))
    return (docs.select("doc_id", quality_rules.judge("text", model).alias("found"))
            .select("doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
                    "found.n_repeat_words", "found.base_failed", "found.kept", "found.probability"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    models = language_id.train(docs.where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), language_id.identify("text", models).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.confidence").alias("score"), "found.accepted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's token ids, and of their decoded bytes."""
    ranks = byte_bpe.read_ranks()
    coded = _table(spark, folder, "documents").select(
        "doc_id", byte_bpe.encode_and_decode("text", byte_bpe.read_ranks()).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of good quality of every document, learned from four fifths."""
    docs = _table(spark, folder, "documents")
    model = quality_classifier.train(docs, _table(spark, folder, "labels").where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), quality_classifier.score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of all documents with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed: by the listed rules, else by unwanted words."""
    host, path = url_filter.host_and_path("url")
    pages = _table(spark, folder, "pages").select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("address", F.concat("host", "path"))
    counts = url_filter.word_counts(pages, "address", LISTED_URLS + url_filter.UNWANTED)
    return (pages.withColumn("listed", url_filter.judge("address", LISTED_URLS, counts))
            .withColumn("unwanted", url_filter.judge("address", url_filter.UNWANTED, counts))
            .select("page_id", "host", "path", "listed.rule",
                    F.coalesce("listed.verdict", "unwanted.verdict", F.lit("allow")).alias("verdict")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = _table(spark, folder, "documents").select("doc_id", "source", words.alias("size"))
    return source_mixing.mix_sources(sized, "size", "source", (1, 2, 3)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the first document of its near-duplicate class."""
    found = simhash_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that started earlier."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return substring_dedup.remove_repeats(docs, 100).select(
        "doc_id", size.alias("n_bytes"), "repeats.n_removed", "repeats.n_spans",
        F.sha2("repeats.kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number, places and checksum of the secrets in every document."""
    limit_batches(spark)
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.scan("text", secret_scan.common_words(docs)).alias("found"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s["kind"] != "value")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    limit_batches(spark)
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)
