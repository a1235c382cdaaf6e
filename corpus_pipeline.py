"""Prepare a text corpus for training: five stages over a ``documents`` table.

Each stage takes the documents that the one before it kept. All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from routewise.llm import byte_bpe, exact_dup, language, mixing, near_dup
from routewise.session import stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus itself names; those without a letter, in other languages or in none go."""
    found = stage(language.predict_languages(docs, language.learn_languages(docs)), "languages")
    known = found.where((found["lang_pred"] != language.UNKNOWN) & (found["fit"] >= language.LEAST_FIT)).select(found["doc_id"].alias("known_id")).distinct()
    return docs.join(known, docs["doc_id"].eqNullSafe(known["known_id"]), "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, on five-word shingles."""
    found = near_dup.near_duplicates(docs, shingle_words=5)
    kept = found.where("kept").select(found["doc_id"].alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources in proportion to their weights."""
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids: doc_id and token_ids."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", identify_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
