"""From raw documents to token files: the stages of a training corpus, one after another.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. Its result
is written as Parquet and read again as the next stage's documents, so a lost
executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.llm.decontamination import remove_contaminated
from cellflow.llm.mixing import repeat_to_targets
from cellflow.llm.near_duplicates import keep_one_of_each
from cellflow.llm.quality import keep_good
from cellflow.llm.queries import token_file_documents
from cellflow.session import materialize
from cellflow.sources.tables import load_table

# Python processes go on to other stages with the words they remember, so they keep only frequent ones.
KNOWN_WORDS = 100_000


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_good(docs, load_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_contaminated(docs, load_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source gets its weight."""
    return repeat_to_targets(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the corpus; one row per document as read back from them."""
    return token_file_documents(docs, KNOWN_WORDS)


STAGES = [
    ("drop low quality", drop_low_quality),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix to weights", mix_to_weights),
    ("write tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = load_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
