"""Test graph, similarity, spatial, itemset and linear algebra operators against brute force."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from platelot.operators import similarity
from platelot.operators.components import label_components
from platelot.operators.itemsets import find_frequent_itemsets
from platelot.operators.linear import Moments, invert_covariance, solve_sparse_system
from platelot.operators.nearest import EARTH_RADIUS_M, join_nearest
from platelot.operators.similarity import group_similar_sets
from tests.support import make_df, collect_tuples


def collect_groups(labelled_rows):
    members_by_label = defaultdict(set)
    for member, label in labelled_rows:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return set(components.values())


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(400, 500)]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(150)]
    labelled_df = label_components(
        spark.range(810), "id", make_df(spark, "a long, b long", edges), "c"
    )
    assert collect_groups(collect_tuples(labelled_df)) == reference_components(
        range(810), edges
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_with_high_degree_node(spark):
    edges = [("hub", f"spoke {n}") for n in range(30)] + [
        ("a", "b"),
        ("b", "a"),
        ("", "c"),
    ]
    nodes = {node for edge in edges for node in edge} | {"alone"}
    edges_df = make_df(spark, "a string, b string", edges)
    labelled_df = label_components(
        make_df(spark, "id string", zip(nodes)), "id", edges_df, "c"
    )
    assert collect_groups(collect_tuples(labelled_df)) == reference_components(
        nodes, edges
    )


@pytest.mark.parametrize(
    ("threshold", "crowded_sets"),
    [(Fraction(9, 10), 1000), (Fraction(9, 10), 1), (Fraction(3, 4), 5)],
)
def test_similar_set_groups_match_brute_force_jaccard(spark, threshold, crowded_sets):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(70)]
    sets = [set(vocabulary[:size]) for size in (9, 10, 12)]
    for _ in range(25):
        words = set(rng.sample(vocabulary, rng.randint(1, 45)))
        for _ in range(5):
            words = words ^ set(rng.sample(vocabulary, rng.randint(1, 3)))
            sets.append(words)
    sets += [{*vocabulary[20:60], f"x{n % 8}", f"y{n // 8}"} for n in range(64)]
    # For each size, add an isolated pair that only just meets the similarity threshold.
    for size in range(4, 130):
        words = [f"p{size}-{n}" for n in range(size)]
        num_unshared = size - math.ceil(threshold * size)
        num_left_only = rng.randint(0, num_unshared)
        sets += [
            set(words[: size - num_unshared + num_left_only]),
            set(words[num_left_only:]),
        ]
    distinct_sets = {tuple(sorted(words)) for words in sets if words}
    edges = [
        (a, b)
        for a, b in combinations(distinct_sets, 2)
        if Fraction(len({*a} & {*b}), len({*a} | {*b})) >= threshold
    ]
    df = make_df(
        spark, "words array<string>", [(sorted(words),) for words in [*sets, *sets, ()]]
    )
    actual = group_similar_sets(df, threshold, crowded_sets).collect()
    assert len(actual) == len(distinct_sets)
    assert collect_groups(
        (tuple(words), group) for words, group in actual
    ) == reference_components(distinct_sets, edges)


def test_clusters_just_below_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    # An edge between the clusters needs two sets with the same three digits, which parity rules out.
    shared_words = [f"w{n}" for n in range(30)]
    threshold = Fraction(85, 100)
    sets = [
        frozenset(
            [
                *shared_words,
                f"a{(x + y + z) % 2}",
                f"b{(x + y + z) % 2}",
                f"x{x}",
                f"y{y}",
                f"z{z}",
            ]
        )
        for x, y, z in product(range(10), repeat=3)
    ]
    comparison_counts = []
    original_links = similarity._links

    def links_spy(probes_df, index_df, *args):
        comparison_counts.append(
            probes_df.select("bucket").join(index_df, "bucket").count()
        )
        return original_links(probes_df, index_df, *args)

    monkeypatch.setattr(similarity, "_links", links_spy)
    df = make_df(spark, "words array<string>", [(sorted(words),) for words in sets])
    actual = group_similar_sets(df, threshold, crowded_sets=10).collect()
    edges = [
        (a, b) for a, b in combinations(sets, 2) if 100 * len(a & b) >= 85 * len(a | b)
    ]
    assert collect_groups(
        (frozenset(words), group) for words, group in actual
    ) == reference_components(sets, edges)
    assert len({group for _, group in actual}) == 2
    assert comparison_counts[-1] <= 20 * len(sets)


def metres_between(a, b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


@pytest.mark.parametrize("targets_per_cell", [6, 1000])
def test_nearest_join_handles_sparse_dense_antimeridian_and_polar_points(
    spark, targets_per_cell
):
    rng = random.Random(3)

    def jitter(latitude, longitude, max_degrees):
        unwrapped_lon = longitude + rng.uniform(-max_degrees, max_degrees)
        return (
            latitude + rng.uniform(-max_degrees, max_degrees),
            (unwrapped_lon + 180) % 360 - 180,
        )

    def generate_points():
        regions = [(30, -45, 0.004), (30, -45, 0.00002), (-16, 180, 0.001)]
        coords = [jitter(*region) for region in regions for _ in range(60)]
        return coords + [
            (90 - rng.uniform(0, 0.001), rng.uniform(-180, 180)) for _ in range(30)
        ]

    targets = generate_points() * 2
    points = generate_points() + targets[:3] * 2
    schema = "id int, latitude double, longitude double"
    dfs = [
        make_df(spark, schema, [(n, *coord) for n, coord in enumerate(side)])
        for side in (points, targets)
    ]
    actual = collect_tuples(
        join_nearest(*dfs, "id", 50, targets_per_cell), "id", "distance_m", "nearest"
    )
    assert len(actual) == len(points)
    for (_, *match), point in zip(actual, points):
        nearest = min(
            (metres_between(point, target), n) for n, target in enumerate(targets)
        )
        assert match == (
            pytest.approx(list(nearest), abs=1e-6) if nearest[0] <= 50 else [None, None]
        )
    assert {row[2] is None for row in actual} == {True, False}


def test_finds_frequent_itemsets_of_any_size(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(1, 4))) for _ in range(150)]
    baskets += [list("abcde")] * 6 + [["rare", "z"]]
    support_counts = Counter(
        subset
        for items in baskets
        for k in range(1, 6)
        for subset in combinations(items, k)
    )
    basket_items = [(n, item) for n, items in enumerate(baskets) for item in items]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, "n int, item string", basket_items), ["n"], "item", 6
    )
    assert collect_tuples(itemsets_df) == sorted(
        (list(items), n) for items, n in support_counts.items() if n >= 6
    )


@pytest.mark.usefixtures("any_size")
def test_solves_sparse_linear_system(spark):
    dense = np.array([[4.0, 1, 0], [1, 30, 2], [0, 2, 5]])
    expected = np.array([1.0, -2, 0.5])
    entries = [
        (str(i), str(j), entry) for (i, j), entry in np.ndenumerate(dense) if entry
    ]
    matrix_df = make_df(spark, "row string, column string, entry double", entries)
    targets_df = make_df(
        spark, "row string, target double", zip("012", dense @ expected)
    )
    assert [
        x for _, x in collect_tuples(solve_sparse_system(matrix_df, targets_df))
    ] == pytest.approx(expected)


def test_sparse_solver_handles_thousands_of_unknowns(spark):
    expected = np.random.default_rng(0).normal(size=2_500)
    dense = 3 * np.eye(len(expected))
    dense[0, 1:] = dense[1:, 0] = 1
    dense[0, 0] = len(expected)
    entries = [(i, j, dense[i, j]) for i, j in np.argwhere(dense).tolist()]
    matrix_df = make_df(spark, "row int, column int, entry double", entries)
    targets_df = make_df(spark, "row int, target double", enumerate(dense @ expected))
    assert [
        x for _, x in collect_tuples(solve_sparse_system(matrix_df, targets_df))
    ] == pytest.approx(expected)


def test_covariance_is_singular_for_constant_or_collinear_columns(spark):
    values = [(n, n**2 / 1e9, 0.1, 3 * n + 0.7) for n in range(37)]
    df = make_df(
        spark, "x double, tiny double, constant double, dependent double", values
    )
    moments = Moments.of(df, ["x", "tiny"])
    assert moments.covariance == pytest.approx(
        np.cov(np.array(values)[:, :2].T), rel=1e-12, abs=0
    )
    assert invert_covariance(moments.covariance) == pytest.approx(
        np.linalg.inv(moments.covariance)
    )
    for column in ("constant", "dependent"):
        assert invert_covariance(Moments.of(df, ["x", column]).covariance) is None
