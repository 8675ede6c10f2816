"""Click depth against a plain breadth-first search."""

from collections import defaultdict

import pytest
from compare import data_dir
from helpers import lines_df

from linemill import catalog
from linemill.operators.clicks import HOME, click_depth
from linemill.sources.adjacency import ingest_link_lists


def search(links, start):
    follow, nodes = defaultdict(set), set()
    for r in links:
        nodes.add(r["src"])
        if r["dst"] is not None:
            nodes.add(r["dst"])
            follow[r["src"]].add(r["dst"])
    found = {n: (0, None) for n in start if n in nodes}
    level, depth = set(found), 0
    while level:
        depth += 1
        via = {}
        for page in sorted(level):
            for target in follow[page]:
                if target not in found:
                    via.setdefault(target, page)
        found |= {n: (depth, before) for n, before in via.items()}
        level = set(via)
    return {n: found.get(n, (None, None)) for n in nodes}


def depths(df):
    return {r["node"]: (r["depth"], r["via"]) for r in df.collect()}


def test_whole_table(spark):
    folder = data_dir("sf0.001")
    assert depths(catalog.click_depth(spark, folder)) == search(catalog.ingest_link_lists(spark, folder).collect(), HOME)


@pytest.mark.parametrize("start", [["p00"], ["p03", "z", "missing"], []])
def test_long_chain_with_ways_back(spark, start):
    lines = [f"p{i:02d}\tp{i + 1:02d}\tp{i:02d}\tp{i // 2:02d}" for i in range(12)] + ["z\tp07\tp07", "a\tz", "z\ta", "alone", None, "", "\tp01"]
    links = ingest_link_lists(lines_df(spark, lines))
    assert depths(click_depth(spark, links, start, links_per_part=2)) == search(links.collect(), start)
