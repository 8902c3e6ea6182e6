"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it
kept. ``run`` writes each stage's result to the shared checkpoint folder and reads it again as the
next one's input, so a lost executor never sets back more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlift.llm import ngram_join, packing, secret_scan, substring_dedup, toxicity
from offerlift.llm.jobs import TOXIC_SCORE, read_table
from offerlift.session import stored


def _like(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted again."""
    counted = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return result.select(*docs.columns).withColumns(counted)


def _free_name(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def _apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *names: str) -> DataFrame:
    """Result of ``stage`` with the input's columns ``names`` as they came, though the stage adds some of that name."""
    aside = {name: _free_name(name, docs) for name in names if name in docs.columns}
    found = stage(docs.withColumnsRenamed(aside)).drop(*aside)
    return found.withColumnsRenamed({other: name for name, other in aside.items()})


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones scores as toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    score = _free_name("toxicity", docs)
    return toxicity.score_toxicity(docs, model, into=score).where(F.col(score) < TOXIC_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-identical ones.

    Of rows that share an id, one stays. Documents without an id stay, as no id tells them apart.
    """
    groups = stored(ngram_join.near_duplicate_groups(docs), "document-groups")
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("held"))
    single = docs.join(first.where("held = 1"), "doc_id", "left_semi")
    repeated = docs.join(first.where("held > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.union(repeated).union(docs.where("doc_id IS NULL")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds as well."""
    return _like(_apart(docs, substring_dedup.remove_repeated_passages, "n_words", "n_removed"), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a note in place of every credential."""
    formats = secret_scan.learn_formats(docs)
    return _like(_apart(docs, lambda rows: secret_scan.scan_secrets(rows, formats, hide=True), "secrets"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
