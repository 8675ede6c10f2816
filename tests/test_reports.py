"""Reports without expected-result SQL, checked against brute force in Python."""

import pyarrow.parquet as pq
from compare import data_dir

from linemill import catalog


def brute_force_issues(lines):
    n = dict.fromkeys(["null_line", "empty_head", "empty_entry", "self_entry", "repeated_entry",
                       "no_entries", "repeated_head", "repeated_line"], 0)
    heads, distinct_lines, non_null = [], set(), 0
    for line in lines:
        if line is None:
            n["null_line"] += 1
            continue
        non_null += 1
        distinct_lines.add(line)
        head, *rest = line.split("\t")
        if head == "":
            n["empty_head"] += 1
        n["empty_entry"] += sum(1 for f in rest if f == "")
        n["self_entry"] += sum(1 for f in rest if f == head)
        filled = [f for f in rest if f != ""]
        n["repeated_entry"] += len(filled) - len(set(filled))
        if head != "":
            heads.append(head)
            if not filled:
                n["no_entries"] += 1
    n["repeated_head"] = len(heads) - len(set(heads))
    n["repeated_line"] = non_null - len(distinct_lines)
    return n


def test_adjacency_quality_report_on_odd_rows(spark):
    folder = data_dir("odd")
    got = {(r["source"], r["issue"]): r["n"] for r in catalog.adjacency_quality_report(spark, folder).collect()}
    for source in ("friend_lines", "link_lines"):
        lines = pq.read_table(f"{folder}/{source}.parquet").column("line").to_pylist()
        for issue, count in brute_force_issues(lines).items():
            assert got[(source, issue)] == count, (source, issue)


def test_validation_reports_cover_every_line(spark):
    folder = data_dir("odd")
    for name, table in (("reading_validation_report", "reading_lines"), ("post_validation_report", "post_lines")):
        total = sum(r["n_lines"] for r in getattr(catalog, name)(spark, folder).collect())
        assert total == pq.read_metadata(f"{folder}/{table}.parquet").num_rows


def test_sketches_on_whole_text(spark):
    import math

    folder = data_dir("sf0.01")
    exact = {r["word"]: r["n"] for r in catalog.word_count(spark, folder).collect()}
    total = sum(exact.values())
    heavy = {r["word"]: r["n_est"] for r in catalog.heavy_hitter_words(spark, folder).collect()}
    assert all(w in heavy for w, n in exact.items() if n >= 0.001 * total)
    assert all(exact[w] >= 0.0005 * total and abs(est - exact[w]) <= 0.0001 * total for w, est in heavy.items())
    est = catalog.approx_distinct_words(spark, folder).first()["n_distinct"]
    assert abs(est - len(exact)) <= 0.02 * len(exact)

    values = {}
    for r in catalog.calendar_keys(spark, folder).collect():
        values.setdefault((r["year"], r["month"]), []).append(r["value"])
    for r in catalog.approx_monthly_percentiles(spark, folder).collect():
        vs = sorted(values[(r["year"], r["month"])])
        assert r["n"] == len(vs)
        slack = max(1, 0.01 * len(vs))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(vs))
            assert any(abs(i + 1 - target) <= slack for i, v in enumerate(vs) if v == got)


def test_adjacency_report_of_empty_tables_is_zero(spark):
    from linemill.sources.adjacency import adjacency_quality_report
    from linemill.sources.lines import LINE_SCHEMA

    empty = spark.createDataFrame([], LINE_SCHEMA)
    rows = adjacency_quality_report(empty, empty).collect()
    assert len(rows) == 16 and {r["n"] for r in rows} == {0}
