"""The corpus operators applied to whole tables, each with its production parameters.

Every function takes the session and the folder that holds the tables as
<name>.parquet, and returns the operator's full result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlake.llm import (
    chat_format,
    collocations,
    decontaminate,
    importance,
    line_spread,
    ngram_join,
    ordinal_quality,
    packing,
    paragraph_dedup,
    quality_rules,
    suffix_dedup,
    surrogates,
    tokens,
    url_templates,
)
from planlake.plans.lake import shared_root

SEQUENCE_TOKENS = 2048
#: Set the variable to a secret of your own to get the same surrogates in later runs; else each run has its own.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    shared_root(spark)  # the operators write checkpoints
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text measures, whether the base rules reject it, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(docs).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")],
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without the lines that stand on many sites, and how many went."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return line_spread.remove_boilerplate(docs).select("doc_id", "text", "lines_removed")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest document that near-copy links reach."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = ngram_join.similar_documents(docs)
    return found.select(
        F.col("id").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"), F.col("component").alias("component_id")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and a digest of the items they are from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, _table(spark, folder, "benchmark"))
    leak = F.col("leak")
    return found.select(
        "doc_id",
        leak["n_words"].cast("long").alias("n_words"),
        leak["n_hit"].cast("long").alias("n_hit"),
        F.size(leak["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(leak["items"], ","), 256).alias("items_sha256"),
        (leak["n_hit"] > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, each with its place in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Token pieces of docs (doc_id, text) with a checksum of their ids and their place in a sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.token_pieces(docs, tokenizer, SEQUENCE_TOKENS)
    summed = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(summed, SEQUENCE_TOKENS)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host and path of its URL, the rule that fits, and whether the URL is allowed or blocked."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = url_templates.judge_urls(pages, URL_RULES, html="html")
    return found.select("page_id", *[f"url_check.{c}" for c in ("host", "path", "rule", "verdict", "template", "blocked_share")])


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: expected grade, probability of the top grade, and whether it is selected.

    Grades: 0 poor text, 1 good but toxic text, 2 good text.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    quality = F.when(F.col("quality") == 0, 0).otherwise(F.when(F.col("toxic") == 1, 1).otherwise(2))
    ratings = _table(spark, folder, "labels").dropna().select("doc_id", quality.alias("grade"))
    model = ordinal_quality.fit_sample(docs, ratings)
    return ordinal_quality.grade(docs, model, wanted=2).select("doc_id", "grade.*")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text with personal data replaced, and how many places that changed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def paragraph_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that has exact or near copies: its class, and whether it is the one to keep."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return paragraph_dedup.repeated_paragraphs(docs).withColumnRenamed("id", "doc_id")


def passage_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that occurs more than once, by its words in the document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.repeated_passages(docs).withColumnRenamed("id", "doc_id")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much its words resemble the benchmark's, and its rank if it is among the tenth drawn."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = importance.resample(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", *[f"drawn.{c}" for c in ("n_features", "weight", "score", "rank")])


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations.collocations(_table(spark, folder, "documents").select("lang", "text"))


def conversations_read_back(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text to learn, as read from its training text."""
    found = chat_format.format_conversations(turns)
    text, learned = chat_format.joined("segments"), chat_format.learned_text("segments")
    read = found.select("conv_id", text.alias("text"), learned.alias("learned"), "misplaced", "complete")
    read = read.withColumn("turns", chat_format.read_turns("text"))
    line = F.lit("\n")
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "misplaced",
        "complete",
    )
