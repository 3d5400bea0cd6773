"""Test generic operators against brute force, with broadcasts and partition coalescing disabled."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lead,
    levenshtein,
    lit,
    nullif,
    spark_partition_id,
)

from staymart.operators.additive import AdditiveModel, MeanTerm, MedianTerm
from staymart.operators.components import connected_components
from staymart.operators.cooccurrence import top_cooccurring_items
from staymart.operators.effects import fit_column_effects
from staymart.operators.joins import join_lookup
from staymart.operators.nearest import nearest_peers
from staymart.operators.numbering import with_row_numbers
from staymart.operators.ordered import as_of_join, with_lag_lead, with_running_aggregate
from staymart.operators.quantiles import exact_medians
from staymart.operators.spelling import edit_distance_within_one, one_edit_pairs
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(1)


@pytest.fixture
def series(spark, chance):
    """Three groups, one with a null key, with zero to ten rows per bucket of width ten."""
    group_sizes = {"hot": 250, "thin": 20, None: 60}
    rows = [
        (key, ts, chance.choice([None, *range(20)]))
        for key, size in group_sizes.items()
        for ts in chance.sample(range(-100, 200), size)
    ]
    return create_df(spark, "key string, at long, value long", rows)


def tens(column: str):
    return floor(col(column) / 10)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, chance, how):
    keys = ["hot"] * 6 + [None, None, "lost", "lost", "twice", "cold"]
    df = create_df(
        spark, "key string, n long", [(chance.choice(keys), n % 9) for n in range(300)]
    )
    lookup_rows = [
        ("hot", 1),
        ("twice", 2),
        ("twice", 3),
        ("cold", 4),
        (None, 5),
        ("unused", 6),
    ]
    lookup_df = create_df(spark, "key string, found long", lookup_rows)
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


def test_salting_distributes_identical_hot_key_rows_across_partitions(spark):
    df = spark.range(0, 32_000, numPartitions=32).select(
        lit(7).cast("long").alias("id")
    )
    joined_df = join_lookup(df, spark.range(100), ["id"])
    sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(sizes) == 32_000 and max(sizes) <= 10_000


def test_salting_distributes_each_of_many_hot_keys_across_partitions(spark):
    df = spark.range(0, 1_500 * 200, numPartitions=16).select(
        (col("id") % 1_500).alias("id")
    )
    joined_df = join_lookup(df, spark.range(2_000), ["id"])
    joined_df = joined_df.withColumn("task", spark_partition_id())
    key_stats = collect_sorted_rows(
        joined_df.groupBy("id").agg(count("*"), count_distinct("task"))
    )
    assert len(key_stats) == 1_500 and all(
        size == 200 and num_tasks > 1 for _, size, num_tasks in key_stats
    )


def test_join_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregate_matches_native_window(series, aggregate):
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = series.select(
        "*",
        aggregate("value").over(preceding_window),
        aggregate("value").over(group_window),
    )
    result_df = with_running_aggregate(
        series, ["key"], ["at"], tens("at"), aggregate, col("value")
    )
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize("offsets", [[-1], [1], [-3, -1, 2]])
def test_lag_lead_matches_native_window(series, offsets):
    window = Window.partitionBy("key").orderBy("at")
    expected_df = series.select(
        "*", *(lead("value", offset).over(window) for offset in offsets)
    )
    offset_columns = {
        f"near_{n}": ("value", offset) for n, offset in enumerate(offsets)
    }
    assert_same_rows(
        with_lag_lead(series, ["key"], "at", tens("at"), offset_columns), expected_df
    )


def test_as_of_join_returns_latest_record_at_or_before_timestamp(spark, series):
    probes = [
        (key, ts) for key in ("hot", "thin", "absent") for ts in range(-110, 220, 7)
    ] * 2
    history = collect_sorted_rows(series)

    def get_latest_record(key: str, as_of: int) -> tuple:
        records = [
            (ts, value)
            for record_key, ts, value in history
            if record_key == key and ts <= as_of
        ]
        return max(records, default=(None, None))

    probes_df = create_df(spark, "key string, moment long", probes)
    joined_df = as_of_join(probes_df, series, ["key"], col("moment"), "at", tens)
    assert_same_rows(
        joined_df, [(*probe, *get_latest_record(*probe)) for probe in probes]
    )


def test_medians_are_exact(spark, chance):
    groups = {
        "one": [5],
        "far apart": [1, 10**12],
        "signs": [-(2**63), -7, -1, 0, 0, 3, 2**63 - 1],
        "dense": [chance.randrange(10**6, 10**6 + 50_000) for _ in range(2000)],
        None: [2] * 100 + [3] * 100,
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = exact_medians(
        create_df(spark, "key string, value long", rows),
        ["key"],
        "value",
        "middle",
        "n",
    )
    expected = [(key, len(v), float(statistics.median(v))) for key, v in groups.items()]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_in_code_point_order(spark, chance, partitions):
    names = ["".join(chance.choices("aZĐVａ\U0001f334", k=4)) for _ in range(500)]
    df = create_df(spark, "name string", [(None,), *zip(names)]).repartition(partitions)
    expected = list(enumerate([None, *sorted(names)], start=2**40))
    assert_same_rows(with_row_numbers(df, ["name"], "number", start=2**40), expected)


def test_nearest_peers_match_brute_force(spark, chance):
    values = [1000.0] * 30 + [float(v) for v in range(990, 1030)] + [1.0, 5e6]
    choice = chance.choice
    items = [
        (choice("aab"), n, chance.randrange(9), choice(values)) for n in range(400)
    ]
    items.append(("alone", 400, 0, 1.0))
    expected = []
    for key, item_id, level, value in items:
        peers = [
            p
            for p in items
            if p[0] == key and p[1] != item_id and abs(p[2] - level) <= 2
        ]
        nearest = sorted((abs(peer[3] - value), peer[1]) for peer in peers)[:4]
        expected += [
            (item_id, rank, peer_id, distance)
            for rank, (distance, peer_id) in enumerate(nearest, 1)
        ]
    df = create_df(spark, "key string, id long, level int, value double", items)
    assert_same_rows(nearest_peers(df, ["key"], tolerance=2, count=4), expected)


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges_df = create_df(
        spark, "a long, b long", [*chain, *star, (-1, -2), (-2, -1), (-5, -5)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(collect_sorted_rows(connected_components(edges_df))):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [
        [-5],
        [-2, -1],
        list(range(61)),
        list(range(1000, 1200)),
    ]


def test_one_edit_pairs_match_brute_force(spark):
    def generate_deletions(text: str) -> list[str]:
        return [text[:n] + text[n + 1 :] for n in range(len(text))]

    def is_one_edit_apart(a: str, b: str) -> bool:
        is_substitution = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return (
            is_substitution or a in generate_deletions(b) or b in generate_deletions(a)
        )

    alphabet = "ab\U0001d400"
    texts = [
        "".join(t)
        for length in range(5)
        for t in itertools.product(alphabet, repeat=length)
    ]
    texts += ["a" * 3000, "a" * 2999 + "b", "a" * 1500 + "b" + "a" * 1500]
    rows = [("here", n, text) for n, text in enumerate(texts)] + [
        ("elsewhere", -1, "ab")
    ]
    pairs_df = one_edit_pairs(
        create_df(spark, "key string, id long, text string", rows), ["key"]
    )
    candidates = itertools.combinations(range(len(texts)), 2)
    assert_same_rows(
        pairs_df,
        [(a, b) for a, b in candidates if is_one_edit_apart(texts[a], texts[b])],
    )


def test_edit_distance_matches_levenshtein(spark):
    texts = [
        "".join(t)
        for length in range(4)
        for t in itertools.product("a\U0001d400", repeat=length)
    ]
    pairs_df = create_df(spark, "a string, b string", itertools.product(texts, texts))
    expected = nullif(levenshtein("a", "b", threshold=1), lit(-1))
    assert_same_rows(
        pairs_df.select("*", edit_distance_within_one("a", "b")),
        pairs_df.select("*", expected),
    )


def test_one_edit_pairs_scale_to_250k_character_strings(spark):
    padding = "hotel" * 25_000
    rows = [
        ("", n, f"{padding}{middle}{padding}")
        for n, middle in enumerate(["x", "y", "zzz"])
    ]
    pairs_df = one_edit_pairs(
        create_df(spark, "key string, id long, text string", rows), ["key"]
    )
    assert collect_sorted_rows(pairs_df) == [(0, 1)]


@pytest.mark.parametrize("small_basket", [1, 6, 1000])
def test_top_cooccurring_items_match_brute_force(spark, chance, small_basket):
    sizes = [1, 2, 3, 4, 6] * 12 + [7, 20, 20, 45, 80]
    baskets = [chance.sample(range(80), size) for size in sizes] + [[99]]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    expected = []
    for item in range(80):
        top_items = sorted(
            (-n, right) for (left, right), n in pair_counts.items() if left == item
        )[:3]
        expected += [
            (item, other, -n, rank) for rank, (n, other) in enumerate(top_items, 1)
        ]
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    result_df = top_cooccurring_items(
        create_df(spark, "basket long, item long", basket_items), 3, small_basket
    )
    assert_same_rows(result_df.select("item", "other", "shared", "place"), expected)


def test_top_cooccurring_items_avoid_pair_explosion_on_large_basket(spark):
    basket_items_df = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    counts_df = top_cooccurring_items(basket_items_df, 2).groupBy("other").count()
    assert_same_rows(counts_df, [(0, 199_999), (1, 199_999), (2, 2)])


def test_column_effects_match_alternating_means(spark, chance):
    cells = [
        (r, c, chance.random())
        for r in range(12)
        for c in range(5)
        if chance.random() < 0.6
    ]
    column_effects = dict.fromkeys(range(5), 0.0)
    for _ in range(2):
        row_effects = {
            row: statistics.mean(v - column_effects[c] for r, c, v in cells if r == row)
            for row, _, _ in cells
        }
        column_effects = {
            column: statistics.mean(
                v - row_effects[r] for r, c, v in cells if c == column
            )
            for column in column_effects
        }
    result_df = fit_column_effects(
        create_df(spark, "r int, c int, v double", cells), ["r"], ["c"], "v", 2
    )
    assert_same_rows(result_df.select("c", "effect"), column_effects.items())


def test_additive_model_recovers_known_effects_despite_outlier(spark):
    schema = "r int, c int, target double, weight int"
    cells = [(r, c, 10.0 * r + 0.1 * c, 1) for r in range(20) for c in range(5)]
    cells[4] = (0, 4, 1000.0, 1)
    terms = [MedianTerm(["r"]), MeanTerm(["c"], clip=0.5)]
    model = AdditiveModel.fit(create_df(spark, schema, cells), terms)
    features_df = create_df(spark, "r int, c int", [(0, 4), (7, 1), (99, None)])
    estimates = [
        estimate
        for _, estimate in collect_sorted_rows(
            model.predict(features_df).select("r", "estimate")
        )
    ]
    for estimate, expected in zip(estimates, [0.4, 70.1, model.mean]):
        assert math.isclose(estimate, expected, abs_tol=0.02)
