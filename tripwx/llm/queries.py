"""Jobs over whole corpora: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwx.llm import bpe, compression, decontamination, language, line_dedup, main_text, neighbours, packing, runs, secret_scan, sharding, simhash, toxicity
from tripwx.llm.common import read_table


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def _part(key: str, parts: int) -> Column:
    """A document's part, which keeps held-out documents apart from training ones."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _part("doc_id", 3) == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out & F.col("toxic").isNotNull())
    rows = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.TRAINING_ROWS).select("doc_id", "toxic")
    model = toxicity.train(documents.join(F.broadcast(rows), "doc_id"))
    return documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely passwords, access keys and hexadecimal keys in every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found, _ = secret_scan.findings(documents, ["doc_id"], "text")
    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(rule.kind) for rule in secret_scan.RULES]
    return found.select("doc_id", *counts, digest(joined).alias("base_sha256"), joined.alias("spans"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of every document's byte-pair encoding and of the text decoded from it."""
    vocabulary = bpe.vocabulary()
    documents = read_table(spark, data_dir, "documents")
    return encoded(documents, vocabulary)


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    both = documents.select("doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("both"))
    ids = F.col("both.ids")
    return both.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        digest(F.concat_ws(",", ids.cast("array<string>"))).alias("ids_sha256"),
        digest(F.col("both.text")).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _part("doc_id", 4) == 2
    dictionaries = language.learn(documents.filter(~held_out))
    guess = documents.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), dictionaries).alias("guess"))
    certainty = 1 - F.exp(-F.col("guess.margin") * 50)
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), certainty.alias("score"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after dropping those that other documents repeat."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(documents, line_dedup.LineIndex.of(documents))
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of the benchmark."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.match(documents, read_table(spark, data_dir, "benchmark")).select("doc_id", "match.*")
    n_hit = decontamination.marked_words(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        digest(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


SHARDS = 40


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; equal texts stay together and shards are even in rows."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.length(content) + 16).cast("long").alias("size"), F.crc32(content).alias("text_crc32"), F.sha2(content, 256).alias("hub")
    )
    placed = sharding.balanced_shards(documents, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    texts = main_text.main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and checksums of all runs and of the text without repeats."""
    found = documents.select("doc_id", runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Of the longest runs the first one, of those the one with the smallest period.
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    length = -F.col("first.less")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("first", F.array_min(order)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "first.start",
        length.alias("length"),
        "first.period",
        F.floor(1000 * length / F.col("first.period")).alias("exponent_milli"),
        digest(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")).alias("runs_sha256"),
        digest(F.col("text")).alias("collapsed_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces of at most 2048 tokens and their places in few training sequences."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.packed_documents(documents, bpe.vocabulary()).withColumn("length", F.col("length").cast("long"))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every embedding and what it loses, alone and summed over its label."""
    vectors = compression.usable(read_table(spark, data_dir, "embeddings"))
    codebooks = compression.learn(vectors)
    coded = vectors.select("vec_id", "label", compression.encode("embedding", codebooks).alias("coded"))
    coded = coded.select("vec_id", "label", F.lower(F.hex("coded.code")).alias("code"), "coded.error")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    summed = compression.with_group_sum(coded, "label", "error", "label_error")
    return summed.select("vec_id", "code", "error", "label_error", digest(F.lit(numbers)).alias("codebooks_sha256"))
