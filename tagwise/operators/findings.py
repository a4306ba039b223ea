"""Pieces of pasted code that reviewers judged, as labelled examples for secret scanning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = ["snippet_id", "start_pos", "n_chars"]
HELD_OUT_OF = 5


def labelled_findings(snippets: DataFrame, reviews: DataFrame) -> DataFrame:
    """(snippet_id, start_pos, n_chars, candidate, text, is_secret, held_out) for each judged piece of a snippet.

    A review names a piece by its start and length in code points. The latest
    verdict counts, of several at one time that of the greatest review id; reviews
    without one never do. Pieces that are empty or not wholly inside the text are
    left out, as are those of unknown snippets.

    ``held_out`` marks about a fifth of all candidates, for measuring. It depends on
    the candidate's text alone, so no value is both learned and measured.
    """
    verdicts = reviews.where(F.col("is_secret").isNotNull() & (F.col("start_pos") >= 0) & (F.col("n_chars") > 0))
    latest = verdicts.groupBy(*PIECE).agg(F.max_by("is_secret", F.struct("reviewed_at", "review_id")).alias("is_secret"))
    found = latest.join(snippets.select("snippet_id", "text"), "snippet_id").where(F.col("start_pos") + F.col("n_chars") <= F.char_length("text"))
    piece = F.substring("text", (F.col("start_pos") + 1).cast("int"), F.col("n_chars").cast("int"))
    return found.withColumn("candidate", piece).select(
        *PIECE, "candidate", "text", "is_secret", (F.pmod(F.xxhash64("candidate"), F.lit(HELD_OUT_OF)) == 0).alias("held_out"))


# Reference SQL (DuckDB). Which candidates are held out is not part of it.
LABELLED_FINDINGS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY snippet_id, start_pos, n_chars ORDER BY reviewed_at DESC, review_id DESC) AS n
           FROM secret_reviews WHERE is_secret IS NOT NULL)
SELECT snippet_id, start_pos, n_chars, array_to_string(list_slice(regexp_extract_all(text, '(?s).'), start_pos + 1, start_pos + n_chars), '') AS candidate,
       text, is_secret
FROM r JOIN snippets USING (snippet_id)
WHERE n = 1 AND start_pos >= 0 AND n_chars > 0 AND start_pos + n_chars <= len(regexp_extract_all(text, '(?s).'))
"""
