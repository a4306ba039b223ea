"""Each new question to one expert of its tag, with a limit on what an expert gets in an hour.

Questions take their turn by time, each choosing the best expert with room left. The
hours do so side by side. An hour with very many questions is cut into stretches
that follow one another, and only what each expert has been given so far passes
from one stretch to the next. So no task holds more than a stretch.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.columns import hour_key
from tagwise.session import new_run_dir

MAX_PER_HOUR = 100
STRETCH = 500_000
TURN = ["creation_date", "id"]
ANSWERS = "group_hour string, creation_date timestamp, id string, tags string, expert_id string, expert_name string"


def _in_stretches(questions: DataFrame, size: int) -> DataFrame:
    """Questions with ``asked``, the number in their hour, and ``stretch``, from 0 in each hour.

    A stretch has about ``size`` questions and ends with a second. Seconds are
    counted, so that a busy hour is no single sort.
    """
    second = F.date_trunc("second", "creation_date")
    each = questions.groupBy("group_hour", second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("group_hour")
    so_far = F.sum("n").over(hour.orderBy("second").rowsBetween(Window.unboundedPreceding, 0))
    cut = each.select("group_hour", "second", F.sum("n").over(hour).alias("asked"), F.floor((so_far - 1) / size).cast("int").alias("stretch"))
    return questions.withColumn("second", second).join(cut, ["group_hour", "second"]).drop("second")


def _take_turns(limit: int):
    """A function that gives the questions of one hour's stretch, in turn, to the experts (tags, place, expert_id, expert_name, given)."""
    def deal(questions: pa.Table, experts: pa.Table) -> pa.Table:
        suited, given = defaultdict(list), {}
        for row in experts.sort_by([("tags", "ascending"), ("place", "ascending")]).to_pylist():
            suited[row["tags"]].append((row["expert_id"], row["expert_name"]))
            given[row["expert_id"]] = row["given"]
        questions = questions.sort_by([(c, "ascending") for c in TURN])
        first, chosen = dict.fromkeys(suited, 0), []
        for tag in questions["tags"].to_pylist():
            names, place = suited[tag], first[tag]
            while place < len(names) and given[names[place][0]] >= limit:
                place += 1
            first[tag] = place  # Who is full stays full.
            chosen.append(names[place] if place < len(names) else (None, None))
            if place < len(names):
                given[names[place][0]] += 1
        for k, name in enumerate(("expert_id", "expert_name")):
            questions = questions.append_column(name, pa.array([c[k] for c in chosen], pa.string()))
        return questions

    return deal


def assign_questions(archive: DataFrame, experts: DataFrame, max_per_hour: int = MAX_PER_HOUR, stretch: int = STRETCH) -> DataFrame:
    """(group_hour, creation_date, id, tags, expert_id, expert_name) for each archived question whose tag has experts.

    ``experts (tag, expert_id, expert_name, ans_count)`` suit a question if their
    tag equals its tags. It goes to the one with most answers, then the least id,
    among those given fewer than ``max_per_hour`` questions of that hour before,
    over all tags. The expert is null where all were full. ``archive`` has a
    question once for each (creation_date, id). About ``stretch`` questions of an
    hour are dealt in one task.
    """
    if not isinstance(max_per_hour, int) or max_per_hour < 1:
        raise ValueError("max_per_hour must be a positive integer")
    spark, scratch = archive.sparkSession, new_run_dir(archive.sparkSession, "assignment")
    best = Window.partitionBy("tag").orderBy(F.desc("ans_count"), "expert_id")
    choices = experts.select(F.col("tag").alias("tags"), (F.row_number().over(best) - 1).alias("place"), "expert_id", "expert_name")
    choices.write.parquet(f"{scratch}/choices")
    choices = spark.read.parquet(f"{scratch}/choices")
    questions = archive.where(F.col("post_type_id") == "1").select(hour_key("creation_date").alias("group_hour"), *TURN, "tags")
    questions.join(choices.select("tags"), "tags", "left_semi").write.parquet(f"{scratch}/questions")
    _in_stretches(spark.read.parquet(f"{scratch}/questions"), stretch).write.partitionBy("stretch").parquet(f"{scratch}/asking")
    asking = spark.read.schema("group_hour string, creation_date timestamp, id string, tags string, asked long, stretch int").parquet(f"{scratch}/asking")
    # Of n questions in an hour, none gets past the first n / limit experts of its tag: no more can be full.
    within = F.col("place") <= F.floor(F.col("asked") / max_per_hour)
    suited = asking.select("stretch", "group_hour", "tags", "asked").distinct().join(choices, "tags").where(within)
    suited.drop("asked").write.parquet(f"{scratch}/suited")
    suited = spark.read.parquet(f"{scratch}/suited")
    last = asking.agg(F.max("stretch")).first()[0]
    dealt = [f"{scratch}/dealt/{number}" for number in range((last or 0) + 1)]
    for number, path in enumerate(dealt):
        room = suited.where(F.col("stretch") == number).drop("stretch")
        if number:
            given = spark.read.schema(ANSWERS).parquet(*dealt[:number]).groupBy("group_hour", "expert_id").agg(F.count(F.lit(1)).alias("given"))
            room = room.join(given, ["group_hour", "expert_id"], "left").fillna(0, "given")
        else:
            room = room.withColumn("given", F.lit(0).cast("long"))
        hours = asking.where(F.col("stretch") == number).select("group_hour", *TURN, "tags").groupBy("group_hour")
        hours.cogroup(room.groupBy("group_hour")).applyInArrow(_take_turns(max_per_hour), ANSWERS).write.parquet(path)
    return spark.read.schema(ANSWERS).parquet(*dealt)
