"""From raw documents to packed training sequences.

Toxic documents go, repeated passages and near-duplicates are removed, the
sources are mixed to their target weights, and the result is packed into
sequences of fixed size. Every stage's result is a table of its own, so a
stage that fails is run again without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.llm.line_chunks import without_repeated_lines
from airledger.llm.mixing import mixed_stream
from airledger.llm.near_duplicates import without_near_duplicates
from airledger.llm.packing import packed_documents
from airledger.llm.tables import stored
from airledger.llm.toxicity import fit_severity, without_toxic
from airledger.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a severity model fitted on the labelled ones does not call toxic."""
    return without_toxic(docs, fit_severity(docs, read_table(spark, tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without multi-line passages that an earlier document or place has."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often, and in such order, as the sources' target weights ask for."""
    return mixed_stream(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document piece in the packed training sequences."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
