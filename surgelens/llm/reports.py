"""Reports ``report(spark, tables_dir) -> DataFrame`` over a folder's tables.

They apply the operators to whole tables and reduce texts, spans and ids to
short digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgelens.llm import (
    byte_bpe,
    disclosure,
    filter_audit,
    license_scan,
    likelihood,
    maxscore,
    merkle,
    packing,
    quality,
    repeats,
    secret_scan,
    similar_sets,
    token_lengths,
)
from surgelens.llm.storage import ship_package, stored
from surgelens.llm.token_ids import ranks_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is worth keeping."""
    judged = quality.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = ranks_path()
    coded = byte_bpe.decode(byte_bpe.encode(table(spark, tables_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices that each document carries."""
    return license_scan.license_notices(table(spark, tables_dir, "documents"))


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents by encoded length, with totals for every context limit."""
    return token_lengths.length_histogram(token_lengths.token_lengths(table(spark, tables_dir, "documents"), ranks_path()))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector."""
    vectors = stored(maxscore.integer_vectors(table(spark, tables_dir, "embeddings")), "vectors")
    return maxscore.best_matches(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1,024 tokens."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), ranks_path())
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(pieces)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return likelihood.score_documents(table(spark, tables_dir, "documents"), held_out)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word n-grams."""
    return similar_sets.similar_groups(table(spark, tables_dir, "documents"), words=4, percent=85).drop("text_key", "component")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text that occurs elsewhere too."""
    cut = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or terms that reveal it."""
    found = disclosure.sanitise(table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *map(count, ["email", "ip", "card", "phone"]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove in every order, by language."""
    return filter_audit.filter_interactions(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys or random strings."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, secret_scan.KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest, its proof against the table's Merkle root, and
    whether the proof holds for a copy in which a seventh has another n_chars."""
    docs = table(spark, tables_dir, "documents")
    fields = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(F.col("lang").alias("grp"), F.col("doc_id").cast("long").alias("id"), fields(F.col("n_chars")).alias("node"), F.when(changed, fields(F.col("n_chars") + 1)).alias("claimed"))
    proven = merkle.prove_rows(leaves.withColumn("claimed", F.coalesce("claimed", "node")))
    return proven.select(
        F.col("id").alias("doc_id"),
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
