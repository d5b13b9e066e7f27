"""How well toxicity is told on labelled documents that the model was not fitted on."""

from __future__ import annotations

from pyspark.sql import functions as F

from airledger.llm.toxicity import fit_severity, score_severity
from airledger.session import read_table
from tests.conftest import data_dir


def test_toxic_documents_left_out_of_the_sample_are_found(spark):
    docs, labels = (read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    with_text = docs.filter(F.col("text").rlike(r"\S"))
    judged = None
    for k in range(4):
        scores = score_severity(with_text, fit_severity(docs, labels.filter(fold != k)))
        part = scores.select("doc_id", F.col("toxic").alias("said")).join(labels.filter(fold == k), "doc_id")
        judged = part if judged is None else judged.union(part)
    share = {r.toxic: r.said for r in judged.groupBy("toxic").agg(F.avg(F.col("said").cast("int")).alias("said")).collect()}
    assert share[1] >= 0.9
    assert share[0] <= 0.01
