"""Reviewed pieces of code as labelled examples, and the replay that times micro-batches."""

import uuid

from helpers import data_dir, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from tagwise.operators import experts
from tagwise.operators.findings import LABELLED_FINDINGS_SQL, labelled_findings
from tagwise.plans import from_tables


def test_findings_equal_sql(spark):
    found = from_tables.labelled_secret_findings(spark, data_dir("odd"))
    assert spark_rows(found.drop("held_out")) == duckdb_rows(LABELLED_FINDINGS_SQL, data_dir("odd"))[1]
    values = found.groupBy("candidate").agg(F.count_distinct("held_out").alias("kinds"), F.max("held_out").alias("held_out"))
    assert values.where("kinds > 1").isEmpty()
    assert 0.1 < values.agg(F.avg(F.col("held_out").cast("int"))).first()[0] < 0.3


def test_latest_verdict_counts(spark):
    # Made-up reviews of a made-up key; positions count code points.
    snippets = spark.createDataFrame([(1, "\U0001f600 key = s3cret\nend")], "snippet_id long, text string")
    reviews = [(1, 1, 8, 6, True, 5), (2, 1, 8, 6, False, 9), (3, 1, 8, 6, True, 9), (4, 1, 8, 6, None, 12), (5, 1, 14, 4, False, 1),
               (6, 1, 14, 5, False, 1), (7, 1, -1, 3, True, 1), (8, 1, 2, 0, True, 1), (9, 7, 0, 1, True, 1), (10, 1, 0, 1, None, 1)]
    frame = spark.createDataFrame(reviews, "review_id long, snippet_id long, start_pos long, n_chars long, is_secret boolean, s long")
    found = labelled_findings(snippets, frame.withColumn("reviewed_at", F.timestamp_seconds("s")))
    assert {(r.start_pos, r.candidate, r.is_secret) for r in found.collect()} == {(8, "s3cret", True), (14, "\nend", False)}
