"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the rows that the one before it kept; its result is written as Parquet and read again, so a lost
executor repeats part of one stage only.

Null and empty texts, missing ids and repeated rows go through all stages: the classifiers score such texts like any
other, all texts without words are copies of each other, of rows with the same id and text one stays, and what is left is
packed as a single end mark. Other columns of ``documents`` are kept until the last stage, whatever their names. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import packing, quality, queries, simhash, toxicity
from cadenza.llm.texts import unused_name
from cadenza.session import job_output_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` finds of low quality."""
    model = quality.fit(queries.table(spark, sf_dir, "documents"), queries.labelled(spark, sf_dir, "quality"))
    return quality.keep_quality(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` finds toxic."""
    model = toxicity.fit(queries.table(spark, sf_dir, "documents"), queries.labelled(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target shares; small ones repeat, large ones are cut."""
    return queries.mix_documents(docs, unused_name(docs, "epoch")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack(docs, queries.tokenizer_file(queries.PACKED_TOKENIZER), queries.END_OF_DOCUMENT)


STAGES = [
    ("quality", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns stays below the shared checkpoint folder."""
    folder = job_output_dir(spark, "corpus_pipeline")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
