"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
Every stage except the last returns rows of ``docs`` with all input columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.llm.decontamination import drop_leaks
from tidemark.llm.language import filter_by_language, train_language_model
from tidemark.llm.packing import pack_documents
from tidemark.llm.pii import redact_pii
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.scratch import stage
from tidemark.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language occurs in the labelled corpus in ``sf_dir``. Texts without letters are dropped."""
    return filter_by_language(
        docs, train_language_model(read_corpus(spark, sf_dir, "documents"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for changed rows. All rows and nulls are preserved."""
    return redact_pii(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. Return the pieces with their token IDs and a CRC32 of those IDs."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences"
    )
    parser.add_argument("data_dir", help="the folder of corpus tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
