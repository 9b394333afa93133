"""From raw documents to token ids: the stages that a training corpus passes through.

``run(spark, data_dir)`` applies them to the ``documents`` table of a folder that also holds ``labels`` and
``benchmark``. Each stage's result is written to the session's shared checkpoint folder and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import bpe, decontamination, exact_dedup, jobs, simhash, toxicity
from airshed.session import checkpoint_dir
from airshed.sources.tables import Catalog


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted on the labelled ones, do not reject."""
    model = toxicity.fit(jobs.labelled(docs, Catalog(spark, data_dir).table("labels"), "toxic"))
    return docs.filter(model.probability("text") < jobs.LIKELY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    return decontamination.drop_contaminated(docs, Catalog(spark, data_dir).table("benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, packed as in ``airshed.llm.bpe``, and their number."""
    encoded = docs.select("doc_id", bpe.encoded("text", jobs.load_tokenizer()).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = Catalog(spark, data_dir).table("documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
