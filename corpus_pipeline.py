"""Turns raw documents into token ids for training, stage by stage.

Each stage takes (spark, docs, tables folder) and works on everything that the
stage before has kept. Its result is written as Parquet and read again. A run
that is given the folder of a stopped one goes on after its last finished stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.llm.byte_pair import BytePairCodec, byte_pair_digests, read_ranks
from matrika.llm.language_id import keep_identified, train_language_model
from matrika.llm.mixture import draw_mixture
from matrika.llm.near_duplicates import drop_near_duplicates
from matrika.llm.storage import read_table
from matrika.llm.surrogates import replace_personal_data
from matrika.session import fresh_folder
from matrika.sources.tables import stored_table

#: Session setting with the secret key that surrogates are derived from.
KEY_SETTING = "matrika.surrogates.key"


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that can be told, learned from the labelled ones."""
    return keep_identified(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def protect(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data and secrets."""
    replaced = replace_personal_data(docs, spark.conf.get(KEY_SETTING, "matrika"))
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn to target shares of sources, languages and topics."""
    return draw_mixture(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, with digests of the ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pair_digests(docs, BytePairCodec(read_ranks(ranks)), keep_ids=True)


STAGES = [
    ("language_id", identify),
    ("near_duplicates", deduplicate),
    ("surrogates", protect),
    ("mixture", mix),
    ("byte_pair", encode),
]


def run(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """All stages over the documents of a tables folder.

    ``work`` keeps each stage's result and, in ``<work>/finished``, which stages
    are complete; these are not run again. By default it is a new folder.
    """
    work = work or fresh_folder(spark, "corpus_pipeline")
    finished = {row.stage: row.path for row in stored_table(spark, f"{work}/finished", "stage string, path string").collect()}
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        if name not in finished:
            # A new folder each time: a stopped attempt may have left files.
            finished[name] = f"{work}/{name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, tables_dir).write.parquet(finished[name])
            entry = spark.createDataFrame([(name, finished[name])], "stage string, path string")
            entry.coalesce(1).write.mode("append").parquet(f"{work}/finished")
        docs = spark.read.parquet(finished[name])
    return docs
