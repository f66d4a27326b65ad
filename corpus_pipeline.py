"""A corpus from raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbit_analytics.llm.exact_dedup import exact_groups, text_digest
from orbit_analytics.llm.folders import new_folder
from orbit_analytics.llm.jobs import tokenizer_path
from orbit_analytics.llm.joins import counted_broadcast
from orbit_analytics.llm.language_id import UNKNOWN, identify_language, learn_profiles
from orbit_analytics.llm.mixing import mix_sources
from orbit_analytics.llm.ngram_join import similar_documents
from orbit_analytics.llm.packing import pack_documents


def keyed(docs: DataFrame, **keys: Column) -> DataFrame:
    """The rows of ``docs`` in one column, ``doc``, beside ``keys``, so that no name of a column of ``docs`` can clash."""
    return docs.select(F.struct("*").alias("doc"), *[column.alias(name) for name, column in keys.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and set ``lang`` where it was missing and a known language is found.

    Null and empty texts go; repeated rows are judged one by one; an empty
    table gives an empty one.
    """
    rows = keyed(docs.where(F.col("text").rlike(r"\p{L}")), text=F.col("text"))
    found = identify_language(rows, learn_profiles(docs))
    lang = F.coalesce("doc.lang", F.nullif("lang_pred", F.lit(UNKNOWN)))
    return found.select([lang.alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal texts: the one of largest id.

    Null texts count as empty and null ids as smallest; of repeated rows one
    stays; an empty table gives an empty one.
    """
    groups = exact_groups(docs).groupBy(F.col("doc_id").alias("own_id"), F.col("text_sha256").alias("own_text"))
    copies = counted_broadcast(groups.agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("n > 1 or not kept"))
    rows = keyed(docs, doc_id=F.col("doc_id"), digest=text_digest(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_text"))
    repeated = rows.join(copies.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "digest"])
    return rows.join(copies, same, "left_anti").unionByName(repeated).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies.

    Documents without words or text stay, and so do unrelated ones of equal or
    null id; an empty table gives an empty one.
    """
    groups = similar_documents(docs).where("n_shingles > 0").select("component", F.struct("doc_id", "text_hash").alias("row")).checkpoint()
    kept = groups.groupBy("component").agg(F.min("row").alias("row")).select("row")
    copies = counted_broadcast(groups.select("row").subtract(kept).select(
        F.col("row.doc_id").alias("own_id"), F.col("row.text_hash").alias("own_text")))
    rows = keyed(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_text"))
    return rows.join(copies, same, "left_anti").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words of every language.

    Languages are mixed apart, so that none gives way to another because of its
    sources.  A null source is a source of its own, and a null language a
    language of its own; documents without words or text are drawn like others;
    repeated rows are taken equally often; an empty table gives an empty one.
    """
    copies = mix_sources(docs, within=("lang",)).where("copies > 0").groupBy("doc_id", "row_hash").agg(F.max("copies").alias("copies"))
    copies = counted_broadcast(copies.withColumnRenamed("doc_id", "mixed_id"))
    rows = keyed(docs, doc_id=F.col("doc_id"), own_hash=F.xxhash64("doc_id", "text"))
    same = F.col("doc_id").eqNullSafe(F.col("mixed_id")) & (F.col("own_hash") == F.col("row_hash"))
    taken = rows.join(copies, same).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return taken.select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences for training."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``, each written as Parquet to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
