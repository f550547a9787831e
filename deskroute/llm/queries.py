"""The corpus operators applied to the tables of a folder, each over all rows and whole texts.

Results keep integer ids and digests, so they can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.llm import (
    bpe,
    decontaminate,
    language,
    licenses,
    line_dedup,
    near_dedup,
    neighbours,
    secret_scan,
    token_counts,
    warc,
)
from deskroute.sources.tables import fresh_dir, table_path

# One document in so many is held out from training.
HELD_OUT_ONE_IN = 5
# One vector in so many is searched for.
SEARCHED_ONE_IN = 50


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder as it is stored."""
    return spark.read.parquet(table_path(root, name))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_ONE_IN == 0, F.lit(True))


def language_trees(docs: DataFrame) -> language.ContextTrees | None:
    """Context trees learnt from the documents that are not held out."""
    return language.train(docs.where(~held_out(F.col("doc_id"))))


def detected_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, with the ones held out from training marked."""
    docs = read(spark, root, "documents")
    found = language.identify(docs, language_trees(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontaminate.find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    ids = F.col("token_ids")
    return bpe.encode(read(spark, root, "documents"), with_decoded=True).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"), 
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by kind in the plain text, and the places of all of them."""
    found = secret_scan.scan_secrets(read(spark, root, "documents"))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(places(plain), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices per document, with the labels that they stand for."""
    found = licenses.scan_licenses(read(spark, root, "documents"))
    phrases = F.filter("spans", lambda s: s["base"])
    starts = phrases["start"].cast("array<long>")

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max("spans.cover"), F.lit(0.0)).alias("score"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back: how each was stored, with its payload's digest."""
    archives = fresh_dir(spark, "archives")
    warc.write_archives(read(spark, root, "pages"), archives)
    records = warc.read_archives(spark, archives, payloads=False).where("problem is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokens_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, counted in the document's own encoding."""
    return token_counts.attribute_tokens(read(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat earlier text: the runs of lines to delete, and where they first stood."""
    return line_dedup.merged_runs(read(spark, root, "documents")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end_line"] - r["first_line"]).alias("n_lines"),
        "runs", "sources")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_dedup.duplicate_groups(read(spark, root, "documents")).select("doc_id", "group_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return neighbours.search(read(spark, root, "embeddings"), F.col("vec_id") % SEARCHED_ONE_IN == 0)
