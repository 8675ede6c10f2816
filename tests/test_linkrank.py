import pytest
from helpers import lines_df

from linemill.operators import linkrank
from linemill.plans import jobs
from linemill.sources import adjacency

SAMPLE = ["A\tB\tD", "B\tC", "C\tA\tB", "D\tB\tC"]


def links(spark, lines):
    return adjacency.ingest_link_lists(lines_df(spark, lines))


def ranks(df):
    return {r["node"]: r["rank"] for r in df.collect()}


def test_first_step(spark):
    got = ranks(linkrank.pagerank_step(spark, links(spark, SAMPLE)))
    assert got == pytest.approx({"A": 0.4625, "B": 1.3125, "C": 1.3125, "D": 0.4625}, abs=1e-12)


def test_sample_stops_at_iteration_29(spark):
    run = linkrank.pagerank(spark, links(spark, SAMPLE))
    assert run.converged and run.iterations == 29
    assert [t[1] for t in run.trace[:2]] == [1698, 721]
    assert run.trace[27][1] == 4 and run.trace[28][1] == 2
    expected = {"A": 0.197344109, "B": 0.333538768, "C": 0.374293225, "D": 0.121755991}
    assert ranks(run.ranks) == pytest.approx(expected, abs=1e-8)


def test_iteration_limit(spark):
    run = linkrank.pagerank(spark, links(spark, SAMPLE), max_iter=3)
    assert not run.converged and run.iterations == 3


def test_pages_with_many_links_are_split(spark):
    run = linkrank.pagerank(spark, links(spark, SAMPLE), links_per_part=1)
    expected = {"A": 0.197344109, "B": 0.333538768, "C": 0.374293225, "D": 0.121755991}
    assert run.iterations == 29 and ranks(run.ranks) == pytest.approx(expected, abs=1e-8)


def test_open_graph(spark):
    one = links(spark, ["A\tB"])
    assert ranks(linkrank.pagerank_step(spark, one)) == pytest.approx({"A": 0.075, "B": 0.925})
    assert ranks(linkrank.pagerank(spark, one).ranks) == pytest.approx({"A": 0.075, "B": 0.13875})


def test_fixed_point(spark):
    got = ranks(linkrank.pagerank_fixed_point(spark, links(spark, SAMPLE)))
    expected = {"A": 0.192214187, "B": 0.324561404, "C": 0.364033380, "D": 0.119191029}
    assert got == pytest.approx(expected, rel=1e-6)


def test_link_table_declares_pages_without_links(spark):
    rows = sorted(tuple(r) for r in links(spark, ["p\tq\t\tq", "r", "\tx", "s\t"]).collect())
    assert rows == [(0, 1, "p", "q"), (0, 2, "p", "q"), (1, 0, "r", None), (3, 0, "s", None)]
    dangling = {r["node"]: r["declared"] for r in linkrank.dangling_pages(links(spark, ["p\tq", "r"])).collect()}
    assert dangling == {"q": False, "r": True}


def test_rank_by_host(spark):
    df = spark.createDataFrame([("http://A.example/x", 1.0), ("http://a.example", 2.0), ("plain", 0.5)], "node string, rank double")
    got = {r["host"]: (r["pages"], r["rank_sum"]) for r in linkrank.rank_by_host(df).collect()}
    assert got == {"a.example": (2, 3.0), None: (1, 0.5)}


def test_job_resumes_after_stop_and_partial_save(spark, tmp_path):
    src = str(tmp_path / "links")
    lines_df(spark, SAMPLE).write.parquet(src)
    state, out = str(tmp_path / "state"), str(tmp_path / "ranks")
    jobs.pagerank_job(spark, src, state, out, stop_after=2)
    assert jobs.last_complete_iteration(spark, state) == 2
    # A folder left half written, as a crash during saving leaves it.
    spark.range(1).selectExpr("'x' AS value").write.text(f"{state}/iteration=00003/crashed/_temporary/0")
    jobs.pagerank_job(spark, src, state, out, stop_after=5)
    assert jobs.last_complete_iteration(spark, state) == 7
    final = jobs.pagerank_job(spark, src, state, out).collect()
    expected = {"A": 0.197344109, "B": 0.333538768, "C": 0.374293225, "D": 0.121755991}
    assert {r["node"]: r["rank"] for r in final} == pytest.approx(expected, abs=1e-8)
    assert {(r["iterations"], r["converged"]) for r in final} == {(29, True)}
    saved = spark.read.option("recursiveFileLookup", "true").text(f"{state}/iteration=00029").collect()
    assert sorted(r["value"].split("\t")[0] for r in saved) == ["A", "B", "C", "D"]


def test_edges_stay_in_place(spark):
    graph = linkrank.build_graph(spark, links(spark, SAMPLE))
    state = linkrank.materialize(linkrank.rank_step(graph, linkrank.initial_state(graph))).select("node", "d", "rank")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = linkrank.rank_step(graph, state)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2, plan


def test_rank_by_section(spark):
    ranks = [("http://h.example/news/a.html", 1.0), ("http://g.example/news", 2.0), ("ftp://h/News/", 4.0), ("http://portal.example/", 8.0),
             ("http://h.example", 16.0), ("plain/news", 32.0), ("http://h.example//news", 64.0), ("", 128.0)]
    got = {r["section"]: (r["pages"], r["rank_sum"]) for r in linkrank.rank_by_section(spark.createDataFrame(ranks, "node string, rank double")).collect()}
    assert got == {"news": (2, 3.0), "News": (1, 4.0), None: (5, 248.0)}


def test_fixed_point_of_slow_and_finished_pages(spark):
    # A closed ring loses nothing but the damping; the chain behind it is done after a few steps.
    pages = {"r1": ["r2"], "r2": ["r3", "r3"], "r3": ["r1", "c1"], "c1": ["c2"], "c2": ["leaf"], "alone": []}
    nodes = [*pages, "leaf"]
    want = dict.fromkeys(nodes, 0.0)
    for _ in range(400):
        new = dict.fromkeys(nodes, 0.15 / len(nodes))
        for page, targets in pages.items():
            for target in targets:
                new[target] += 0.85 * want[page] / len(targets)
        want = new
    lines = links(spark, ["\t".join([page, *targets]) for page, targets in pages.items()])
    assert ranks(linkrank.pagerank_fixed_point(spark, lines)) == pytest.approx(want, rel=1e-7)


def test_ranks_are_kept_by_number(spark, monkeypatch):
    kinds = []
    step = linkrank.rank_step
    monkeypatch.setattr(linkrank, "rank_step", lambda graph, state, *a: kinds.append(dict(state.dtypes)["node"]) or step(graph, state, *a))
    linkrank.pagerank(spark, links(spark, SAMPLE), max_iter=2)
    assert set(kinds) == {"bigint"}


def test_job_keeps_ranks_by_number_and_saves_names(spark, monkeypatch, tmp_path):
    kinds = []
    step = linkrank.rank_step
    monkeypatch.setattr(linkrank, "rank_step", lambda graph, state, *a: kinds.append(dict(state.dtypes)["node"]) or step(graph, state, *a))
    src, state = str(tmp_path / "links"), str(tmp_path / "state")
    lines_df(spark, SAMPLE).write.parquet(src)
    for _ in range(2):
        jobs.pagerank_job(spark, src, state, str(tmp_path / "ranks"), stop_after=1)
    assert kinds == ["bigint", "bigint"]
    saved = spark.read.option("recursiveFileLookup", "true").text(f"{state}/iteration=00002").collect()
    assert sorted(r["value"].split("\t")[::2] for r in saved) == [["A", "B"], ["B", "C"], ["C", "A"], ["D", "B"]]
