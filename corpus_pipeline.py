"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and is written before
the next one starts, so a stopped run loses one stage at most.  All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.llm import decontaminate, line_spread, ngram_join, quality_rules, queries
from planlake.plans.lake import shared_root


#: Documents that a Python worker is handed at a time. Texts can be long, and an
#: executor holds a batch per task on both sides.
BATCH_DOCS = "1000"


def _prepare(spark: SparkSession) -> None:
    shared_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCS)


def reject_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far off what is usual for their language and source."""
    _prepare(spark)
    return quality_rules.keep_good(docs)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that stand on many sites out of the texts; n_chars follows."""
    cleaned = line_spread.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents that near-copy links join, keep the one with the smallest id."""
    _prepare(spark)
    return ngram_join.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token pieces and give each its place in a training sequence."""
    _prepare(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", reject_poor_quality),
    ("line dedup", remove_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of <folder>/documents.parquet.

    Between stages the documents are written below the session's checkpoint
    folder, and removed once the next stage is written.
    """
    shared = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs, last = spark.read.parquet(f"{folder}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES[:-1]):
        written = f"{shared}/{number}"
        stage(spark, docs, folder).write.parquet(written)
        if last:
            path = spark._jvm.org.apache.hadoop.fs.Path(last)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        docs, last = spark.read.parquet(written), written
    return STAGES[-1][1](spark, docs, folder)
