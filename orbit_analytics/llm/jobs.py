"""Corpus jobs over a folder of landed tables: ``documents``, ``labels`` and ``pages``.

Each job takes the session and the folder and returns a lazy table.  The
tokenizer is the file ``byte_bpe_50k.json`` in the folder that the environment
variable ``TOKENIZER_DIR`` names; ``piece_bpe_32k.model`` there is the one it is
aligned with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbit_analytics.llm.exact_dedup import exact_groups
from orbit_analytics.llm.folders import new_folder
from orbit_analytics.llm.html_text import extract_text
from orbit_analytics.llm.language_id import held_out, identify_language, learn_profiles
from orbit_analytics.llm.line_dedup import drop_site_lines
from orbit_analytics.llm.mixing import mix_sources
from orbit_analytics.llm.ngram_join import similar_documents
from orbit_analytics.llm.packing import pack_documents
from orbit_analytics.llm.phrases import mine_collocations
from orbit_analytics.llm.quality_rules import apply_policy, rule_ledger
from orbit_analytics.llm.token_alignment import token_links
from orbit_analytics.llm.token_files import read_token_files, write_token_files
from orbit_analytics.llm.toxicity import score_toxicity
from orbit_analytics.llm.warc import read_archives, write_archives
from orbit_analytics.sources.tables import table_path


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file that jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 token ids."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one in five documents is held out from learning."""
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    found = identify_language(docs, learn_profiles(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's text without the lines that its site repeats."""
    return drop_site_lines(_table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict of every document."""
    ledger = apply_policy(apply_policy(rule_ledger(_table(spark, folder, "documents")), "base"), "v1", "passes")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("kept")).alias("base_failed"), (F.col("kept") & F.col("passes")).alias("kept"), "failures")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def token_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the corpus's token files, read back from them."""
    files = new_folder(spark, "tokens")
    return read_token_files(write_token_files(_table(spark, folder, "documents"), files, tokenizer_path()), files)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays of every document's exact copies."""
    return exact_groups(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from the archives written of all pages."""
    archives = new_folder(spark, "warc")
    records = read_archives(write_archives(_table(spark, folder, "pages"), archives), archives, payloads=False)
    return records.where("gap is null").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; one in four labelled documents is held out from learning."""
    out = held_out(F.col("doc_id"), 4, 2)
    scores = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~out))
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return mine_collocations(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_links(_table(spark, folder, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
