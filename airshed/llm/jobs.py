"""Ready-made ``(spark, data_dir)`` jobs over a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import bpe, chat_format, chat_repair, decontamination, exact_dedup, importance, quality, sharding, simhash
from airshed.llm import substring_dedup, token_counts, toxicity
from airshed.llm import personal_data as pii
from airshed.llm.sizing import broadcast_if_small
from airshed.sources.tables import Catalog

SHARDS = 40
#: A text at least this likely to carry a label is predicted to.
LIKELY = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokenizer whose tokens are only counted, and the most tokens that a text may have.
COUNTED_FILE = "word_bpe_49k.json"
MOST_TOKENS = 2048


def load_tokenizer(folder: str | None = None) -> bpe.BytePairTokenizer:
    """The tokenizer in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return bpe.BytePairTokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _remainder(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, text, <label>)`` of documents with a label; of several labels the largest counts."""
    known = labels.filter(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    return docs.select("doc_id", "text").join(broadcast_if_small(known), "doc_id")


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LIKELY).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, by models that have not seen the held-out quarter."""
    tables = Catalog(spark, data_dir)
    docs, held_out = tables.table("documents"), _remainder(4) == 2
    model = toxicity.fit(labelled(docs.filter(~held_out), tables.table("labels"), "toxic"))
    return _scored(docs, held_out, model.probability("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, by a model that has not seen the held-out fifth."""
    tables = Catalog(spark, data_dir)
    docs, held_out = tables.table("documents"), _remainder(5) == 0
    model = quality.fit(labelled(docs.filter(~held_out), tables.table("labels"), "quality"))
    return _scored(docs, held_out, model.probability("text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near-duplicates."""
    tables = Catalog(spark, data_dir)
    found = simhash.near_duplicates(tables.table("documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers, and secrets."""
    tables = Catalog(spark, data_dir)
    found = pii.find_personal_data(tables.table("documents").select("doc_id", "text"))
    base = F.filter("spans", lambda span: span.kind.isin(*pii.BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(counted, pii.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its word shingles they hold."""
    tables = Catalog(spark, data_dir)
    found = decontamination.leaks(tables.table("documents"), tables.table("benchmark"))
    return found.select("doc_id", "item_id", "containment")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard for each document, so that shards span few languages, sources and sizes and hold equally many rows."""
    tables = Catalog(spark, data_dir)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    docs = tables.table("documents").select(
        "doc_id", "lang", "source", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    levels = [sharding.category_level(F.col("lang")), sharding.category_level(F.col("source")), sharding.magnitude_level(F.col("size"))]
    return sharding.assign_shards(docs, levels, SHARDS, alike=F.col("text_crc32")).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def chat_digests(conversations: DataFrame, tokenizer: bpe.BytePairTokenizer) -> DataFrame:
    """Digests of formatted conversations, read back from their token ids and loss masks."""
    read = chat_format.read_chats(chat_format.format_chats(conversations, tokenizer), tokenizer)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    tables = Catalog(spark, data_dir)
    marked = exact_dedup.mark_copies(tables.table("documents").select("doc_id", "text"))
    return marked.select("row.doc_id", "copies.keep_id", "copies.group_size", "copies.kept", "copies.text_sha256")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    tables = Catalog(spark, data_dir)
    tokenizer = load_tokenizer(tokenizer_dir)
    docs = tables.table("documents").select("doc_id", bpe.encoded("text", tokenizer).alias("ids"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoded("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages that an earlier document has, and a digest of the rest."""
    tables = Catalog(spark, data_dir)
    found = substring_dedup.remove_repeats(tables.table("documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id", "deduplicated.n_words", "deduplicated.n_removed", F.sha2("deduplicated.text", 256).alias("kept_sha256")
    )


def token_counts_by_document(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it has too many tokens for a model's context."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], COUNTED_FILE), encoding="utf-8") as file:
        counted = token_counts.count_tokens("text", file.read())
    docs = Catalog(spark, data_dir).table("documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), counted.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > MOST_TOKENS
    )


def chat_repairs(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``conv_ids``; those without turns need none."""
    report = chat_repair.repair_report(conversations)
    found = conv_ids.select("conv_id").distinct().join(report, "conv_id", "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return found.select("conv_id", *[
        F.coalesce(name, empty.get(name, F.lit(0))).alias(name) for name in report.columns if name != "conv_id"
    ])


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of the documents by how much their words resemble those of the benchmark."""
    tables = Catalog(spark, data_dir)
    return importance.resample(tables.table("documents"), tables.table("benchmark"))
