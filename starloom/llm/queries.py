"""Full-table queries that run each operator with production settings, returning one row per document, piece or page.

Each query takes a SparkSession and the folder containing `documents.parquet` and `pages.parquet`. Vocabulary files
are loaded from the folder set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import round_trip
from starloom.llm.exact_dedup import find_duplicates
from starloom.llm.jaccard.near_copies import find_near_duplicates
from starloom.llm.ngram_model.model import train_and_score
from starloom.llm.packing.pieces import split_into_pieces
from starloom.llm.packing.sequences import pack
from starloom.llm.pii import CORE_RECOGNIZERS, detect_pii
from starloom.llm.quality import BASE_RULES, assess_quality
from starloom.llm.substring_dedup import remove_duplicate_spans
from starloom.llm.support.columns import null_to_empty
from starloom.llm.support.files import tokenizer_file
from starloom.llm.token_counts import count_tokens
from starloom.llm.warc.normaliser import normalise_archives, read_index
from starloom.llm.warc.reader import read_records
from starloom.llm.warc.writer import write_archives
from starloom.storage.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
FOLDS, HELD_OUT_FOLD = 7, 2


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core PII kinds."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return detect_pii(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    return count_tokens(
        _read_documents(spark, folder), tokenizer_file(PIECE_MODEL)
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under unigram and trigram models trained on six of seven folds."""
    is_train = F.crc32(F.col("doc_id").cast("string")) % FOLDS != HELD_OUT_FOLD
    return train_and_score(
        _read_documents(spark, folder), is_train, create_scratch_folder(spark)
    ).selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, returning the cleaned text and the removed spans.

    The `short_removed` columns report short lines and short texts; the other statistics report long duplicates.
    """

    def span_summary_exprs(spans_col: str, label: str) -> list[str]:
        return [
            f"bigint(size({spans_col})) AS n_{label}",
            f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start) AS {label}_chars",
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.start, span.end)), ',') AS {label}_spans",
        ]

    return remove_duplicate_spans(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        "shared_units",
        *span_summary_exprs("long_removed", "removed"),
        *span_summary_exprs("short_removed", "short_removed"),
        "clean_text",
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    return round_trip(
        _read_documents(spark, folder), tokenizer_file(BYTE_RANKS)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    base_signals = F.lit([rule.signal for rule in BASE_RULES])
    return assess_quality(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_signals).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return find_duplicates(_read_documents(spark, folder), keep="largest")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts that share 75% of their five-word shingles."""
    return find_near_duplicates(_read_documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document, or piece of a long document, in the packed training sequences."""
    return packing_plan(_read_documents(spark, folder))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(
        docs, tokenizer_file(WORD_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and summarise the record read back for each page."""
    archives = write_archives(
        spark.read.parquet(f"{folder}/pages.parquet"), create_scratch_folder(spark)
    )
    normalise_archives(archives, seekable_folder := create_scratch_folder(spark))
    # A revisit record has no payload, but its headers describe the original payload.
    is_response = "fields['warc-type'] = 'response'"
    declared_digest = "substring_index(fields['warc-payload-digest'], ':', -1)"
    return read_records(read_index(spark, seekable_folder)).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        f"if({is_response}, octet_length(payload), bigint(http_fields['content-length'])) AS payload_bytes",
        f"if({is_response}, sha2(payload, 256), {declared_digest}) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
