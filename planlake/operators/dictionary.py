"""Benefits-dictionary lookups: field metadata and code meanings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.functions.values import canon, clean_col_name

META_TEXTS = ("title", "field_title", "json_question")


def dict_meta(d: DataFrame) -> DataFrame:
    """One row per (lower(file), name): dict_file, name, title, field_title, json_question.

    ``name`` stays case-sensitive.  When a key has several rows, the three texts
    come together from one of them (the least as a struct, so the choice is
    deterministic); a partial aggregate runs before the shuffle.
    """
    pick = F.min(F.struct(*[F.col(c) for c in META_TEXTS])).alias("m")
    return (
        d.select(F.lower("file").alias("dict_file"), "name", *META_TEXTS)
        .groupBy("dict_file", "name")
        .agg(pick)
        .select("dict_file", "name", *[F.col(f"m.{c}").alias(c) for c in META_TEXTS])
    )


def dict_enum(d: DataFrame) -> DataFrame:
    """Every dictionary row (repeats kept): dict_file, name, code, code_values, code_canon."""
    return d.select(
        F.lower("file").alias("dict_file"),
        "name",
        F.col("codes").cast("string").alias("code"),
        "code_values",
        canon(F.col("codes")).alias("code_canon"),
    )


def dict_conflicts(d: DataFrame) -> DataFrame:
    """Dictionary keys whose entries disagree.

    kind 'title': (lower(file), name) with more than one distinct non-NULL title;
    kind 'code': (name, canon(codes)) across files with more than one distinct
    code_values.  ``variants`` is the number of distinct values.
    """
    titles = (
        d.groupBy(F.lower("file").alias("dict_file"), "name")
        .agg(F.count_distinct("title").alias("variants"))
        .filter("variants > 1")
        .select(F.lit("title").alias("kind"), "dict_file", "name",
                F.lit(None).cast("string").alias("code_canon"), "variants")
    )
    codes = (
        d.groupBy("name", canon(F.col("codes")).alias("code_canon"))
        .agg(F.count_distinct("code_values").alias("variants"))
        .filter("variants > 1")
        .select(F.lit("code").alias("kind"), F.lit(None).cast("string").alias("dict_file"),
                "name", "code_canon", "variants")
    )
    return titles.unionByName(codes)


def field_search(d: DataFrame, term: str) -> DataFrame:
    """dict_meta rows whose title, field_title or question contains ``term``, any case."""
    t = F.lower(F.lit(term))
    meta = dict_meta(d)
    hit = None
    for c in META_TEXTS:
        h = F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False))
        hit = h if hit is None else (hit | h)
    return meta.filter(hit)


def field_titles(fields: DataFrame, d: DataFrame) -> DataFrame:
    """``fields`` (file, name) with a title for each, and title_source: where it comes from.

    The entry of the field's own file counts first ('file'), then one of the
    same name in another file ('other file'), then the field's name made
    readable ('name').  Of several titles the first in byte order is taken.
    """
    titled = d.filter(F.col("title").isNotNull())
    own = titled.groupBy(F.lower("file").alias("file"), "name").agg(F.min("title").alias("own"))
    other = titled.groupBy("name").agg(F.min("title").alias("other"))
    source = F.when(F.col("own").isNotNull(), "file").when(F.col("other").isNotNull(), "other file").otherwise("name")
    return fields.join(own, ["file", "name"], "left").join(other, "name", "left").select(
        "file", "name", F.coalesce("own", "other", clean_col_name("name")).alias("title"), source.alias("title_source")
    )


def unexplained_codes(cells: DataFrame, d: DataFrame) -> DataFrame:
    """(file, name, missing_codes): codes used in ``cells`` that no entry of that field name gives a meaning.

    ``cells`` are long rows (filename, col_name, raw_value) of coded fields.
    Each task reduces them to distinct codes first, so a common code is sent
    once.  Fields whose codes all have a meaning are left out.
    """
    used = cells.select(F.col("filename").alias("file"), F.col("col_name").alias("name"), canon("raw_value").alias("code"))
    known = d.filter(F.col("code_values").isNotNull()).select("name", canon("codes").alias("code")).distinct()
    missing = used.filter(F.col("code").isNotNull()).distinct().join(known, ["name", "code"], "left_anti")
    return missing.groupBy("file", "name").agg(F.sort_array(F.collect_list("code")).alias("missing_codes"))
