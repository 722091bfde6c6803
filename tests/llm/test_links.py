"""Connected components against a plain search, and the number of rounds that long chains take."""

import random

from skycast.llm.links import components


def test_components_match_a_plain_search(spark, tmp_path):
    chance = random.Random(2)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(170)] + [(7, 7), (1, 2), (2, 1), (1, 2)]
    group = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "c")).collect()
    assert len(found) == len(group) and {r["node"] for r in found} == set(group)
    assert len({(r["root"], group[r["node"]]) for r in found}) == len({r["root"] for r in found}) == len(set(group.values()))


def test_a_long_chain_takes_few_rounds(spark, tmp_path):
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    assert components(chain, str(tmp_path / "c")).select("root").distinct().count() == 1
    assert len([*tmp_path.glob("c/moves-*")]) <= 20


def test_a_node_with_many_neighbours_takes_few_rounds(spark, tmp_path):
    star = spark.range(5000).selectExpr("7777L AS a", "id AS b")
    assert components(star, str(tmp_path / "c")).select("root").distinct().count() == 1
    assert len([*tmp_path.glob("c/moves-*")]) <= 3


def test_no_links_have_no_components(spark, tmp_path):
    assert components(spark.createDataFrame([(3, 3)], "a long, b long"), str(tmp_path / "c")).count() == 0
