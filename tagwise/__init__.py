"""Question-and-answer site analytics on Spark.

Loads site dumps into Parquet lake tables, ranks tags overall and by month,
finds each tag's most viewed answered and unanswered questions, identifies
experts from accepted answers, and on a live feed of posts keeps an archive,
trending tags over a sliding window and the routing of new questions to experts.

Every operator is a function from DataFrames to a DataFrame, shared by batch
and streaming code; writing results is left to ``tagwise.plans``.
"""

__version__ = "0.1.0"
