"""Questions dealt to experts with room, against taking turns one by one."""

import datetime as dt
import random
from collections import Counter

import pytest

from tagwise.operators.assignment import assign_questions

ARCHIVE = "id string, creation_date timestamp, post_type_id string, tags string"
EXPERTS = "tag string, expert_id string, expert_name string, ans_count long"


def by_turns(questions, experts, limit):
    given, found = Counter(), {}
    for asked, post_id, tag in sorted(questions):
        suited = sorted((-n, expert) for t, expert, _, n in experts if t == tag)
        hour = asked.strftime("%Y.%m.%d %H")
        free = [expert for _, expert in suited if given[hour, expert] < limit]
        if free:
            given[hour, free[0]] += 1
        if suited:
            found[hour, asked.replace(tzinfo=None), post_id] = free[0] if free else None
    return found


@pytest.mark.parametrize("seed, limit, spread_s", [(1, 3, 7000), (2, 7, 60), (3, 1, 3000)])
def test_equals_taking_turns(spark, seed, limit, spread_s):
    rng, start = random.Random(seed), dt.datetime(2026, 3, 14, 22, 59, tzinfo=dt.timezone.utc)
    tags = ["busy"] * 6 + ["a", "b", "c", "a;b", "nobody", ""]
    experts = [(t, f"{e}", f"name {e}", rng.randint(11, 14)) for t in ("busy", "a", "b", "c", "") for e in rng.sample(range(12), 5)]
    questions = [(start + dt.timedelta(seconds=rng.randint(0, spread_s)), f"p{i}", rng.choice(tags)) for i in range(150)]
    rows = [(i, t, "1", tag) for t, i, tag in questions] + [("answer", start, "2", "busy")]
    found = assign_questions(spark.createDataFrame(rows, ARCHIVE), spark.createDataFrame(experts, EXPERTS), limit).collect()
    assert {(r.group_hour, r.creation_date, r.id): r.expert_id for r in found} == by_turns(questions, experts, limit)
    assert all(r.expert_name == (r.expert_id and f"name {r.expert_id}") for r in found)


def test_busy_hour_is_dealt_in_stretches(spark):
    rng, start = random.Random(4), dt.datetime(2026, 3, 14, 22, 30, tzinfo=dt.timezone.utc)
    experts = [(t, f"{e}", f"name {e}", rng.randint(11, 14)) for t in ("busy", "a", "b") for e in rng.sample(range(20), 12)]
    questions = [(start + dt.timedelta(seconds=rng.randint(0, 2400)), f"p{i}", rng.choice(["busy", "busy", "a", "b"])) for i in range(300)]
    archive = spark.createDataFrame([(i, t, "1", tag) for t, i, tag in questions], ARCHIVE)
    found = assign_questions(archive, spark.createDataFrame(experts, EXPERTS), 9, stretch=60).collect()
    assert {(r.group_hour, r.creation_date, r.id): r.expert_id for r in found} == by_turns(questions, experts, 9)


def test_limit_must_be_positive(spark):
    with pytest.raises(ValueError):
        assign_questions(spark.createDataFrame([], ARCHIVE), spark.createDataFrame([], EXPERTS), 0)
