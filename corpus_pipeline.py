"""From raw documents to token ids: the stages of a training-corpus build.

Each stage is a function of ``(spark, docs, data_dir)``.  ``run`` writes what a
stage returns as Parquet and hands the stored table to the next one, so a stop or
a lost executor costs one stage at most.  Every stage takes empty tables, nulls in
any column and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import byte_bpe, mixing, quality_rules, secret_scan, simhash
from wattline.llm.texts import materialize, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the word rules and the compression bands, learned from labelled ones.

    Null and empty texts have no words and go; repeated rows are judged alike.
    """
    bands = quality_rules.learn_bands(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.keep_good_documents(docs, bands)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Texts without a word form one group.  A group in which no row has an id keeps one row.
    """
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind and ``n_chars`` counted anew.

    Null texts stay null.
    """
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that tokens of each domain meet their target weight.

    Texts without a word are kept once.  Without labels every document is kept.
    """
    domains = mixing.domain_of(read_table(spark, data_dir, "labels"))
    return mixing.draw_documents(docs, domains)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of ids and decoded bytes; null texts have none."""
    return byte_bpe.token_digests(docs, byte_bpe.default_ranks(), keep_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
