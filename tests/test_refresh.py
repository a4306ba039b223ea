"""Taking in newer dumps: figures by differences equal a full recount, and tables switch together."""

import uuid

import pytest
from helpers import data_dir

from tagwise.operators import experts, trends
from tagwise.plans import jobs, tables
from tagwise.session import shared_root

NAMES = ("posts", "users", "tags")


def figures(posts, users):
    """All monthly counts and experts, counted in full."""
    found = {("tag_counts_by_month", r.name, f"{r.year}_{r.month:02d}"): r["count"] for r in trends.tag_counts_by_month(posts).collect()}
    return found | {("tag_experts", r.tag, r.expert_name): r.ans_count for r in experts.tag_experts(posts, users).collect()}


def stored_figures(now):
    found = {("tag_counts_by_month", r.name, f"{r.year}_{r.month:02d}"): r["count"] for r in now.read("tag_counts_by_month").collect()}
    return found | {("tag_experts", r.tag, r.expert_name): r.ans_count for r in now.read("tag_experts").collect()}


def post_line(post_id, **attributes):
    fields = {"Id": post_id, "CreationDate": "2016-05-04T10:00:00.000"} | attributes
    return ("<row " + " ".join(f'{k}="{v}"' for k, v in fields.items()) + " />",)


def test_changed_figures_equal_a_full_recount(spark):
    lake = {n: spark.read.parquet(f"{data_dir('sf0.01')}/{n}.parquet") for n in NAMES}
    lines = {n: spark.read.parquet(f"{data_dir('sf0.01')}/{n}_xml.parquet").select("line") for n in NAMES}
    root = f"{shared_root(spark)}/test-refresh-{uuid.uuid4().hex}"
    old = figures(lake["posts"], lake["users"])
    changes = jobs.refresh_after_new_dump(spark, lake, lines, root).collect()
    now = tables.snapshot(spark, root)
    new = figures(now.read("posts"), now.read("users"))
    assert {(r.table_name, r.name, r.item): (r.old_count, r.new_count) for r in changes} == {
        key: (old.get(key, 0), new.get(key, 0)) for key in old.keys() | new.keys() if old.get(key, 0) != new.get(key, 0)}
    assert len(changes) == len({(r.table_name, r.name, r.item) for r in changes})
    assert stored_figures(now) == new
    merged = {n: now.read(n) for n in NAMES}
    assert jobs.refresh_after_new_dump(spark, merged, lines, root).isEmpty()

    # Made-up dump lines: an expert's answers lose their author, another gains one, a question gets another tag and a user another name.
    user = experts.tag_experts_by_id(merged["posts"], merged["users"]).orderBy("ans_count", ascending=False).first().expert_id
    answer = merged["posts"].where((merged["posts"].owner_user_id == user) & (merged["posts"].post_type_id == "2")).first().id
    question = merged["posts"].where("accepted_answer_id is not null and post_type_id = '1'").first()
    few = {
        "posts": [post_line(answer, PostTypeId="2"), post_line(question.id, PostTypeId="1", Tags="&lt;fresh&gt;&lt;fresh&gt;", AcceptedAnswerId=question.accepted_answer_id), post_line("brand-new", PostTypeId="1", CreationDate="2031-01-02T00:00:00")],
        "users": [(f'<row Id="{user}" DisplayName="Renamed" />',)], "tags": [],
    }
    changes = jobs.refresh_after_new_dump(spark, merged, {n: spark.createDataFrame(rows, "line string") for n, rows in few.items()}, root)
    assert {"fresh", ""} <= {r.name for r in changes.collect()} and "Renamed" in {r.item for r in changes.collect()}
    last = tables.snapshot(spark, root)
    assert stored_figures(last) == figures(last.read("posts"), last.read("users"))
    assert "2031_01" in {r.group_val for r in jobs.read_period_index(spark, root).collect()}
    # A reader that took its snapshot before still has the earlier tables.
    assert stored_figures(now) == new


def test_tables_switch_together(spark, monkeypatch):
    root = f"{shared_root(spark)}/test-together-{uuid.uuid4().hex}"
    frame = lambda i: spark.createDataFrame([(i,)], "v long")
    seen = lambda: [tables.snapshot(spark, root).read(n).first().v for n in ("a", "b")]
    tables.replace_together(spark, root, {"a": frame(1), "b": frame(1)})
    real, states = tables.replace_table, []

    def watched(df, path, version=None):
        states.append(seen())
        done = real(df, path, version)
        states.append(seen())
        return done

    monkeypatch.setattr(tables, "replace_table", watched)
    tables.replace_together(spark, root, {"a": frame(2), "b": frame(2)})
    assert states == [[1, 1]] * 5 + [[2, 2]]
    tables.replace_together(spark, root, {"b": frame(3)})
    assert seen() == [2, 3]
    with pytest.raises(FileNotFoundError):
        tables.snapshot(spark, root).read("c")


@pytest.mark.parametrize("table_format", ["csv", "json", "parquet"])
def test_export_keeps_values(spark, table_format):
    root = f"{shared_root(spark)}/test-export-{uuid.uuid4().hex}"
    text = [("a,b", 2014, 2, 3), ('say "x"\nand y', 2014, 11, 1), ("", 2015, 1, 1), (None, 2015, 1, 2), (" padded é ", 2015, 1, 4)]
    results = {"tag_counts_by_month": spark.createDataFrame(text, "name string, year int, month int, count long")}
    options = lambda name: {"path": f"{root}/{name}", "header": "true"}
    read = options("tag_counts_by_month") | (jobs.EXACT_CSV_READ if table_format == "csv" else {})
    for _ in range(2):
        sizes = jobs.export_serving_tables(spark, results, table_format, options)
        assert {r.table_name: r.n_rows for r in sizes.collect()} == {"tag_counts_by_month": 5, "period_index": 3}
        stored = spark.read.schema(results["tag_counts_by_month"].schema).format(table_format).options(**read).load()
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(text, key=str)
