"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables ``labels`` and
``benchmark``, and returns the documents that it keeps, with their columns; the last returns
the pieces of the training sequences.  ``run`` saves each stage's result before the next one
reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_benchmark
from marketlens.llm.lexicon import tokenizer_file
from marketlens.llm.neardup import keep_one_of_each
from marketlens.llm.packing import pack_documents
from marketlens.llm.pii import redact
from marketlens.llm.quality import score_quality
from marketlens.llm.storage import saved


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is one, set to the length of the present text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good form and tone; NULL and empty texts go."""
    scored = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), into="_quality")
    return scored.where("_quality.kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def decontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _measured(find_benchmark(docs, benchmark, into="_contamination", remove=True).select(docs.columns))


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _measured(redact(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", decontaminated_documents),
    ("personal data", redacted_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
