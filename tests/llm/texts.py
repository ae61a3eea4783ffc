"""Synthetic test texts and pure-Python reference implementations of text logic shared by several operators."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import make_df

_SYLLABLES = ["ka", "lo", "mi", "ne", "ré", "su", "tü", "vo", "wi", "ñe", "an", "or"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "  Two   WORDS  ",
    "Élan ÉLAN élan İstanbul ΟΔΟΣ Straße ﬁn e\u0301 J\u030c \u0301x",
    "no\u00a0break\u2003em\u3000wide\u0085next\u2028line\x1cfile\u200bzero",
    "emoji 👩\u200d👧 𝔘𝔫𝔦 汉字没有空格 nul\x00byte \ufeffmark \ufffd",
    "it's they're 'LL ''s 1234567 3.14 <|endoftext|> a<|startoftext|>b <s> </s> <unk> <0x41> ▁ ▁▁a a▁ b",
    "line one\r\nline two\n\n\nline one\r\n\ttabbed \n",
]

# Column names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row content range run kept position group is_split spans removed clean_text rank version edit n_tokens token_ids
    decoded node root region regions shingles length piece lane number block words digest payload original n_words
    shared_units long short long_removed short_removed
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of synthetic words, a quarter of which are stop words."""
    rng = Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if position % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for position in range(num_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, with at most three partitions."""
    return make_df(spark, "doc_id bigint, text string", rows).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMN_NAMES` columns and one whose name needs quoting, each set to its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"])
    )


def write_corpus(corpus_dir: Path, texts: list[str | None]) -> str:
    """Write the texts to the documents and pages Parquet files, with IDs from 0 and all other columns null."""
    ids = pa.array(range(len(texts)), pa.int64())
    texts = pa.array(texts, pa.string())
    nulls = pa.nulls(len(ids), pa.string())
    docs = {
        "doc_id": ids,
        "text": texts,
        "lang": nulls,
        "source": nulls,
        "n_chars": pa.nulls(len(ids), pa.int64()),
    }
    pq.write_table(pa.table(docs), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"page_id": ids, "url": nulls, "html": texts}),
        corpus_dir / "pages.parquet",
    )
    return str(corpus_dir)


def read_document_texts(corpus_dir: str) -> list[str | None]:
    """Read the document texts in ID order, asserting that the IDs are sequential from 0."""
    table = pq.read_table(Path(corpus_dir, "documents.parquet")).sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()
