"""The bow tie of the link graph against plain searches from every page."""

import random
from collections import defaultdict

import pytest
from compare import data_dir
from helpers import lines_df

from linemill import catalog
from linemill.operators.bowtie import link_bow_tie
from linemill.sources.adjacency import ingest_link_lists


def reachable(start, follow):
    seen, todo = {start}, [start]
    while todo:
        for n in follow[todo.pop()] - seen:
            seen.add(n)
            todo.append(n)
    return seen


def by_search(links):
    nodes, onward, back = set(), defaultdict(set), defaultdict(set)
    for r in links:
        nodes.add(r["src"])
        if r["dst"] is not None:
            nodes.add(r["dst"])
            onward[r["src"]].add(r["dst"])
            back[r["dst"]].add(r["src"])
    group = {}
    for n in sorted(nodes):
        if n not in group:
            members = reachable(n, onward) & reachable(n, back)
            group.update(dict.fromkeys(members, (n, len(members))))
    if not nodes:
        return {}
    core = min(group.values(), key=lambda g: (-g[1], g[0]))[0]
    after, before = reachable(core, onward), reachable(core, back)
    region = lambda n: "core" if group[n][0] == core else "upstream" if n in before else "downstream" if n in after else "apart"
    return {n: (*group[n], region(n)) for n in nodes}


def placed(df):
    rows = df.collect()
    found = {r["node"]: (r["component"], r["size"], r["region"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_whole_table(spark):
    folder = data_dir("sf0.001")
    assert placed(catalog.link_bow_tie(spark, folder)) == by_search(catalog.ingest_link_lists(spark, folder).collect())


CHAIN = [f"c{i:02d}\tc{i + 1:02d}" for i in range(15)]
RINGS = ["b\ta\ta", "a\tb\ta", "d\tc", "c\td\tb", "x\ty", "y\tz\tx", "z\tx", "in\tx", "z\tout", "out\tfar", "in\tside", "alone", None, "", "\tx"]


def _random_lines(seed, pages=40, links=55):
    r = random.Random(seed)
    return [f"p{r.randrange(pages):02d}\tp{r.randrange(pages):02d}" for _ in range(links)]


@pytest.mark.parametrize("lines", [CHAIN, RINGS, _random_lines(1), _random_lines(2, 30, 60), ["a", "b"], [None, ""]],
                         ids=["chain", "rings", "random", "dense", "no links", "no pages"])
def test_small_graphs(spark, lines):
    links = ingest_link_lists(lines_df(spark, lines))
    assert placed(link_bow_tie(spark, links, links_per_part=2)) == by_search(links.collect())
