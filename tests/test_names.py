import random
from collections import defaultdict
from itertools import combinations

import pytest

from tapstand.operators.components import connected_components
from tapstand.operators.names import merge_name_variants, build_single_edit_edges
from tests.support import rows, table, values


def pairs_to_groups(pairs):
    members = defaultdict(set)
    for member, group in pairs:
        members[group].add(member)
    return sorted(map(sorted, members.values()))


def brute_force_groups(nodes, edges):
    components = {node: node for node in nodes}
    for a, b in edges:
        old, new = components[a], components[b]
        components = {
            node: new if label == old else label for node, label in components.items()
        }
    return pairs_to_groups(components.items())


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


@pytest.mark.parametrize("local_edges", [0, 100, 10_000])
def test_connected_components_finds_chain_star_and_pair(spark, local_edges):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)]
    edges += [(2000, 2001), (2001, 2000), (2000, 2000)]
    actual = connected_components(table(spark, "a long, b long", *edges), local_edges)
    assert pairs_to_groups(actual.collect()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]


def test_name_groups_match_brute_force(spark, any_size):
    rng = random.Random(2)
    # Generate names from a small alphabet so that many pairs have an edit distance of 1.
    names = {"".join(rng.choices("aé🚰", k=rng.randint(5, 8))) for _ in range(500)}
    eligible_names = [name for name in names if len(name) >= 6]
    edges = [
        pair for pair in combinations(eligible_names, 2) if is_one_edit_apart(*pair)
    ]
    merged = merge_name_variants(table(spark, "name string", *zip(names)), "name")
    actual = pairs_to_groups(merged.select("name", "canonical").collect())
    assert actual == brute_force_groups(names, edges)


def test_most_frequent_spelling_is_canonical_and_short_names_skip_fuzzy_matching(spark):
    names = ["Wellco", " WELLCO", " WELLCO", "Wellca", "Aqua", "aqua ", "Aqub", None]
    assert rows(
        merge_name_variants(table(spark, "name string", *zip(names)), "name")
    ) == [
        (" WELLCO", 2, " WELLCO", 3, 4),
        ("Aqua", 1, "Aqua", 2, 2),
        ("Aqub", 1, "Aqub", 1, 1),
        ("Wellca", 1, " WELLCO", 3, 4),
        ("Wellco", 1, " WELLCO", 3, 4),
        ("aqua ", 1, "Aqua", 2, 2),
    ]


def test_edge_count_is_linear_when_all_names_are_one_edit_apart(spark):
    names = [f"pump {chr(0x4E00 + i)}" for i in range(500)]
    assert (
        build_single_edit_edges(
            table(spark, "name string", *zip(names)), "name"
        ).count()
        == 499
    )


def test_detects_single_edit_at_end_of_long_name(spark):
    prefix = "".join(random.Random(1).choices("abcdef", k=3000))
    names = table(spark, "name string", (prefix,), (prefix + "x",), (prefix + "yz",))
    assert values(merge_name_variants(names, "name"), "group_names", "name") == [
        2,
        2,
        1,
    ]
