"""Train the trigram model and score texts with it.

A model is saved as a folder containing a vocabulary table, one trie file per shard, and a small metadata file that
is written last.
"""

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.ngram_model.corpus import END_TOKEN, UNKNOWN_ID, Blocks
from starloom.llm.ngram_model.scoring import score_blocks
from starloom.llm.ngram_model.shards import Model, write_shards
from starloom.llm.ngram_model.smoothing import Priors, Smoothing
from starloom.storage.location import Location
from starloom.storage.scratch import drop_materialized

TOKENS_PER_SHARD = 750_000


def train(docs: DataFrame, folder: str, priors: Priors = Priors()) -> None:
    """Train a model on all texts and write it to `folder`, which must be empty and shared by the executors."""
    drop_materialized(*_train(docs, F.lit(True), folder, priors, scoring=False))


def score(docs: DataFrame, folder: str) -> DataFrame:
    """Score each row's full text with the model in `folder`.

    Tokens are the words, with A-Z lower-cased, plus one end token. Returns `doc_id`, `n_tokens`, `n_known`
    (in-vocabulary tokens), `unigram_score` and `score` (the text's base-10 log probability under add-one smoothed
    unigrams and under the model, respectively), and `train_tokens`.

    A null or empty text consists of just the end token. Duplicate rows are kept in both scoring and training.
    Empty input gives empty output, and a model trained on no data scores everything 0.
    """
    spark = docs.sparkSession
    encoded = Blocks(docs, learn=F.lit(False)).into_ids(_read_vocabulary(spark, folder))
    return score_blocks(encoded, load(spark, folder)).drop("learned")


def train_and_score(
    docs: DataFrame, learn: Column, folder: str, priors: Priors = Priors()
) -> DataFrame:
    """`train` on the rows where `learn` is true and `score` all rows, reading them once. Adds a `learned` column."""
    encoded, precomputed_results = _train(docs, learn, folder, priors, scoring=True)
    return score_blocks(encoded, load(docs.sparkSession, folder), precomputed_results)


def load(spark: SparkSession, folder: str) -> Model:
    """Load the model metadata from `folder`."""
    location = Location(spark, folder)
    metadata = json.loads((location / "model.json").read_text())
    n_shards = metadata.pop("shards")
    priors = Priors(**metadata.pop("priors"))
    return Model(location.uri(), n_shards, Smoothing(**metadata, priors=priors))


def _read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word binary, count long, id long").parquet(
        f"{folder}/vocabulary"
    )


def _train(
    docs: DataFrame, learn: Column, folder: str, priors: Priors, scoring: bool
) -> tuple[DataFrame, ...]:
    """Train and write the model. Return the materialized blocks of ids and the lookup results from `write_shards`."""
    spark = docs.sparkSession
    location = Location(docs.sparkSession, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    blocks = Blocks(docs, learn)
    blocks.count_words().write.parquet(f"{folder}/vocabulary")
    vocabulary = _read_vocabulary(spark, folder)
    encoded = blocks.into_ids(vocabulary)

    end_id = F.max(
        F.when(F.col("word") == F.lit(END_TOKEN), F.col("id")).otherwise(UNKNOWN_ID)
    )
    histogram = sorted(
        vocabulary.groupBy("count").agg(F.count("*"), end_id).collect(), reverse=True
    )
    counts, words_per_count, end_ids = (
        [row[column] for row in histogram] for column in range(3)
    )
    smoothing = Smoothing(
        counts, words_per_count, max(end_ids, default=UNKNOWN_ID), priors
    )
    model = Model(location.uri(), smoothing.tokens // TOKENS_PER_SHARD + 1, smoothing)
    precomputed_results = write_shards(encoded, model, scoring=scoring)
    location.create_file(
        "model.json", json.dumps({"shards": model.shards, **asdict(smoothing)})
    )
    return encoded, precomputed_results
