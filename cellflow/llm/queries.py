"""The operators applied to whole tables in a folder: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import load_table
from .decontamination import find_benchmark_items
from .fingerprints import compare_with_next
from .html_text import extract_main_text
from .language_model import score_fluency
from .line_dedup import drop_repeated_lines
from .mixing import mix_sources, words
from .near_duplicates import near_duplicates
from .personal_data import BASE_KINDS, find_personal_data, spans_text
from .phrases import mine_phrases
from .quality import score_quality
from .simhash import simhash_components
from .token_files import KNOWN_WORDS, read_token_files, write_token_files

END_OF_DOCUMENT = 1


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(load_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, compared with each other and the next document."""
    return compare_with_next(load_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines of earlier documents are gone."""
    kept = drop_repeated_lines(load_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(load_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score_fluency(load_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without the labels of the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(load_table(spark, folder, "documents"),
                           load_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    return find_benchmark_items(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names, as JSON text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_file_documents(docs: DataFrame, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Write the token files of ``docs`` below the checkpoint folder and describe each document as read back."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, default_tokenizer(), END_OF_DOCUMENT, known_words=known_words)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return token_file_documents(load_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = load_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed, sizes, targets = mix_sources(docs, F.array("source"), words(F.col("text")))
    rows = [(source, size, targets[source]) for source, size in sizes.items()]
    table = spark.createDataFrame(rows, "_source string, source_size long, target double")
    return (mixed.join(F.broadcast(table), F.col("row.source").eqNullSafe(F.col("_source")))
            .select("row.doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size")).alias("taken")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(load_table(spark, folder, "pages"))


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among those linked to it."""
    found = simhash_components(load_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language that hold together most."""
    return mine_phrases(load_table(spark, folder, "documents"))
