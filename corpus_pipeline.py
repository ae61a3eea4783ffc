"""Pipeline that cleans raw documents and packs them into training sequences.

    python corpus_pipeline.py <directory containing documents.parquet> <output directory>

Cheap filters run first to reduce the input to the similarity join. PII is redacted after deduplication, because
redaction could make distinct texts match. Every stage except the last preserves all of its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.jaccard.near_copies import drop_near_duplicates
from starloom.llm.pii import redact
from starloom.llm.quality import drop_low_quality
from starloom.llm.queries import packing_plan
from starloom.llm.support.tables import store
from starloom.session import build_session
from starloom.storage.scratch import drop_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster. Rows with no words or no id are retained."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. Preserves all rows and null texts."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into training sequences. Null or empty text yields only the end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("pii", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = source_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        previous_df = docs
        docs = store(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            drop_materialized(previous_df)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
