"""Test the generic operators against pure Python reference implementations on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.making import make_df, to_utc_datetime
from tillhouse.definitions import build_query
from tillhouse.operators.asof import asof_join
from tillhouse.operators.baskets import BasketStats, generate_pairs
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import (
    orient_pairs_by_degree,
    find_frequent_itemsets,
    join_overlapping_itemsets,
)
from tillhouse.operators.ordered import with_window_columns
from tillhouse.operators.versions import build_scd2_history
from tillhouse.reports.baskets import compute_copurchase_rank
from tillhouse.reports.jobs import product_copurchase_rank


@pytest.fixture
def draw():
    return random.Random(7)


def skewed_key(rng) -> str | None:
    return rng.choice(["hot", "hot", "hot", None, f"key-{rng.randrange(30)}"])


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_lag_and_lead_span_partitions(spark, many_partitions, draw, keys):
    rows = [
        (skewed_key(draw), n, draw.randrange(9) if draw.random() < 0.02 else None)
        for n in range(600)
    ]
    expected = []
    for key, n, value in rows:
        group = [row for row in rows if row[0] == key or not keys]
        preceding = [row[2] for row in group if row[1] < n and row[2] is not None]
        following = [row[2] for row in group if row[1] > n and row[2] is not None]
        running_total = sum(row[1] for row in group if row[1] <= n)
        expected.append(
            (
                key,
                n,
                value,
                running_total,
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
        )

    windowed_df = with_window_columns(
        make_df(spark, rows, "key string, n int, value int"),
        keys,
        ["n"],
        totals={"total": F.col("n")},
        previous={"before": F.col("value")},
        following={"after": F.col("value")},
    )
    assert_same_rows(windowed_df, expected)


@pytest.mark.parametrize(("direction", "sign"), [("backward", 1), ("forward", -1)])
def test_asof_join_matches_nearest_row_within_tolerance(
    spark, many_partitions, draw, direction, sign
):
    left_rows = [
        (skewed_key(draw), draw.choice([None, *range(100)])) for _ in range(400)
    ]
    right_lookup = {
        (skewed_key(draw), draw.choice([None, *range(100)])): n for n in range(30)
    }
    expected = []
    for key, timestamp in left_rows:
        candidates = (
            []
            if None in (key, timestamp)
            else [(key, timestamp - sign * offset) for offset in range(4)]
        )
        expected.append(
            (
                key,
                timestamp,
                next(
                    (
                        right_lookup[key_time]
                        for key_time in candidates
                        if key_time in right_lookup
                    ),
                    None,
                ),
            )
        )

    def make_timestamped_df(rows, schema):
        return make_df(spark, rows, schema).withColumn(
            "time", F.timestamp_seconds("time")
        )

    joined_df = asof_join(
        make_timestamped_df(left_rows, "key string, time int"),
        make_timestamped_df(
            [(*key_time, n) for key_time, n in right_lookup.items()],
            "key string, time int, n int",
        ),
        ["key"],
        "time",
        within_seconds=3,
        direction=direction,
    )
    assert_same_rows(
        joined_df.select("key", F.unix_seconds("time"), "match.n"), expected
    )


def test_scd2_history_adds_version_on_each_state_change(spark, many_partitions, draw):
    states = [
        (skewed_key(draw) or "", timestamp, draw.choice(["a", "a", "a", "b", None]))
        for timestamp in range(400)
    ]
    expected = []
    for key, key_states in groupby(sorted(states), key=lambda state: state[0]):
        changes = [
            next(run) for _, run in groupby(key_states, key=lambda state: state[2])
        ]
        end_times = [change[1] for change in changes[1:]] + [None]
        for version, ((_, start, value), end) in enumerate(
            zip(changes, end_times, strict=True), start=1
        ):
            expected.append((key, version, value, start, end, end is None))

    states_df = make_df(
        spark,
        [(k, to_utc_datetime(s), v) for k, s, v in states],
        "key string, time timestamp, value string",
    )
    history_df = build_scd2_history(states_df, "key", "time", ["value"])
    assert_same_rows(
        history_df.withColumns(
            {c: F.unix_seconds(c) for c in ("valid_from", "valid_to")}
        ),
        expected,
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(1_000)]
    star = [(5_000, n) for n in range(2_000, 2_500)]
    edges = [*chain, *star, (-1, -2), (-2, -3), (-3, -1), (-1, -2), (9_999, 9_999)]
    members = defaultdict(list)
    for node, component in sorted(
        collect_rows(connected_components(make_df(spark, edges, "a int, b int")))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        [-3, -2, -1],
        list(range(1_001)),
        [*range(2_000, 2_500), 5_000],
    ]
    assert all(component in nodes for component, nodes in members.items())


@pytest.fixture(scope="module")
def contents() -> list[set[int]]:
    """Return the items of many small baskets and a few large, overlapping ones."""
    rng = random.Random(3)
    small_baskets = [
        {rng.randrange(rng.choice([6, 60])) for _ in range(rng.randint(1, 6))}
        for _ in range(150)
    ]
    return [
        *small_baskets,
        set(range(20, 45)),
        set(range(30, 70)),
        set(range(36, 50)),
        {*range(5), *range(38, 46)},
    ]


@pytest.fixture(
    scope="module", params=[8, 100], ids=["several blocks", "one block each"]
)
def baskets(request, spark, contents):
    rows = [
        (f"order-{n}", item) for n, basket in enumerate(contents) for item in basket
    ]
    return BasketStats(
        make_df(spark, rows + rows[:50], "basket string, item bigint"),
        block_size=request.param,
    )


def count_itemsets(contents, size: int) -> Counter:
    return Counter(
        itemset for basket in contents for itemset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize("minimum", [1, 3])
def test_frequent_pairs(baskets, contents, minimum):
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(contents, 2).items()
        if count >= minimum
    ]
    assert_same_rows(baskets.frequent_pairs(minimum), expected)


def test_frequent_itemsets(baskets, contents):
    counts = (
        count_itemsets(contents, 2)
        + count_itemsets(contents, 3)
        + count_itemsets(contents, 4)
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 3]
    assert any(len(items) == 4 for items, _ in expected)
    assert_same_rows(
        find_frequent_itemsets(baskets, min_baskets=3, max_size=4), expected
    )


def test_degree_ordering_avoids_candidate_explosion_for_hub_item(spark):
    """Half of the hub's neighbours have lower support and half higher, so ordering by support would yield a million candidates."""
    pairs_df = spark.range(1, 2_001).selectExpr("0L AS a", "id AS b", "3L AS baskets")
    support_df = spark.range(2_001).selectExpr(
        "id AS item", "if(id = 0, 6000, id % 2 * 9000 + 3) AS baskets"
    )
    oriented_df = orient_pairs_by_degree(
        pairs_df.union(make_df(spark, [(1, 2, 3)], "a bigint, b bigint, n bigint")),
        support_df,
    )
    assert_same_rows(
        join_overlapping_itemsets(oriented_df).select("head", "middle", "tail"),
        [(2, [1], 0)],
    )


def reference_pagerank(contents, iterations: int) -> list[tuple]:
    adjacency = defaultdict(dict)
    for (a, b), weight in count_itemsets(contents, 2).items():
        adjacency[a][b] = adjacency[b][a] = weight
    weighted_degrees = {
        node: sum(weights.values()) for node, weights in adjacency.items()
    }
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        inflows = {
            a: sum(
                scores[b] * weight / weighted_degrees[b]
                for b, weight in adjacency[a].items()
            )
            for a in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * inflow
            for node, inflow in inflows.items()
        }
    return [
        (node, len(adjacency[node]), weighted_degrees[node], scores[node])
        for node in adjacency
    ]


def test_copurchase_rank(baskets, contents):
    assert_same_rows(
        compute_copurchase_rank(baskets, iterations=7, damping=0.85),
        reference_pagerank(contents, 7),
    )


def test_copurchase_rank_on_sample_orders(spark, sample):
    paid_products_sql = f"SELECT list(DISTINCT product_id) FROM ({build_query('order_lines')}) WHERE price_original > 0"
    orders = [
        products
        for (products,) in collect_rows(
            run_sql(sample, f"{paid_products_sql} GROUP BY order_id")
        )
    ]
    assert_same_rows(
        product_copurchase_rank(spark, sample), reference_pagerank(orders, 20)
    )


def test_skips_pair_generation_for_two_oversized_baskets(spark):
    """Generating all of their pairs would produce ten billion rows."""
    oversized_df = spark.range(100_000).selectExpr("stack(2, 'a', id, 'b', id + 50000)")
    baskets = BasketStats(
        oversized_df.union(
            make_df(
                spark, [("c", 60_000), ("c", 60_001), ("c", -1)], "b string, i bigint"
            )
        )
    )
    assert_same_rows(baskets.frequent_pairs(3), [(60_000, 60_001, 3)])
    partner_histogram_df = baskets.partner_counts().groupBy("partners").count()
    assert_same_rows(
        partner_histogram_df,
        [(2, 1), (99_999, 100_000), (149_999, 49_998), (150_000, 2)],
    )


def test_skips_pair_generation_for_oversized_basket_with_distinct_item_memberships(
    spark,
):
    """Each item is also in a row basket and a column basket of a 3x3 grid, both of which count as oversized too."""
    basket_ids_expr = "array('huge', concat('row ', id div 3), concat('column ', id div 9, ' ', id % 3))"
    baskets = BasketStats(
        spark.range(90_000).selectExpr(f"explode({basket_ids_expr})", "id"),
        block_size=2,
    )
    assert_same_rows(
        baskets.frequent_pairs(2).groupBy("baskets").count(), [(2, 180_000)]
    )
    assert_same_rows(
        baskets.partner_counts().groupBy("partners").count(), [(89_999, 90_000)]
    )


def test_prunes_candidate_pairs_for_large_overlapping_baskets(spark):
    """Nearly all items are in one to three of 24 baskets, which contain about twelve million pairs in total."""
    rng = random.Random(1)
    rows = [
        (basket, item)
        for item in range(12_000)
        for basket in rng.sample(range(24), rng.choice([1, 2, 2, 2, 3]))
    ]
    _, pruned_df = BasketStats(make_df(spark, rows, "basket int, item int")).set_aside(
        min_baskets=3, count=2
    )
    assert (
        pruned_df.count() < 2_600 and generate_pairs(pruned_df, 320).count() < 300_000
    )


def test_oversized_basket_pairs_are_distributed_across_partitions(spark):
    pairs_df = generate_pairs(
        spark.range(1_000).selectExpr("'huge' AS basket", "id AS item"), block_size=50
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 499_500 and max(partition_sizes) < 499_500 / 4
