import random

from logmill.operators import graph, skew
from logmill.operators.graph import find_connected_components, find_nearest_source
from logmill.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import to_multiset

SCHEMA = "member string, link string"


def make_membership_chain(members: list[str]) -> list[tuple[str, str]]:
    """Return (member, link) pairs in which consecutive members share one link."""
    return [
        (member, f"after {a}")
        for a, b in zip(members, members[1:])
        for member in (a, b)
    ]


def test_connected_components_span_long_chains_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 40)
    chain_members = [f"line {n:03d}" for n in range(60)]
    random.Random(1).shuffle(chain_members)
    hub_members = [f"crowd {n:03d}" for n in range(100)]
    memberships = [
        *make_membership_chain(chain_members),
        *[(member, "hub") for member in hub_members],
        ("alone", "own"),
    ]
    memberships += make_membership_chain([hub_members[-1], "", "tail"])
    expected = [(member, "line 000", 60) for member in chain_members]
    expected += [(member, "", 102) for member in (*hub_members, "", "tail")]
    assert to_multiset(
        find_connected_components(make_df(spark, memberships, SCHEMA))
    ) == to_multiset(expected)


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    hub_members = [f"crowd {n}" for n in range(8)]
    memberships = [
        ("a", "z source"),
        *make_membership_chain(list("abcde")),
        ("e", "y source"),
        ("apart", "own"),
    ]
    memberships += [(member, "after a") for member in hub_members]
    sources_df = make_df(
        spark, [("y source",), ("z source",), ("unused",)], "link string"
    )
    reachable_df = find_nearest_source(make_df(spark, memberships, SCHEMA), sources_df)
    assert to_multiset(reachable_df) == to_multiset(
        [
            ("a", 1, "z source"),
            ("e", 1, "y source"),
            ("d", 2, "y source"),
            ("c", 3, "y source"),
        ]
        + [(member, 2, "z source") for member in ("b", *hub_members)]
    )


def test_chain_traversal_materializes_fewer_rows_each_hop(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df, purpose):
        materialized_df = materialize(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_and_count)
    chain_members = [f"line {n:02d}" for n in range(12)]
    memberships_df = make_df(
        spark,
        [(chain_members[0], "source"), *make_membership_chain(chain_members)],
        SCHEMA,
    )
    reachable_df = find_nearest_source(
        memberships_df, make_df(spark, [("source",)], "link string")
    )
    assert to_multiset(reachable_df) == to_multiset(
        (member, n, "source") for n, member in enumerate(chain_members, 1)
    )
    assert row_counts[-12:] == list(range(22, -1, -2))


def test_returns_no_rows_without_shared_links_or_sources(spark):
    memberships_df = make_df(spark, [("a", "x"), ("b", "y")], SCHEMA)
    assert find_connected_components(memberships_df).isEmpty()
    assert find_nearest_source(
        memberships_df, make_df(spark, [], "link string")
    ).isEmpty()
