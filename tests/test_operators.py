import datetime
import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starloom.operators.calendar import dim_date
from starloom.operators.components import connected_components
from starloom.operators.itemsets import frequent_itemsets
from starloom.operators.matching import changed_members, matched_members, new_members
from starloom.operators.numbering import assign_keys, number_staged_rows, running_total
from starloom.operators.profiling import profile
from starloom.operators.reshape import flatten_structs, project_nested
from starloom.operators.rollups import rollup_with_distinct
from starloom.storage import stage
from tests.brute_force.warehouse import find_frequent_itemsets
from tests.helpers import collect_dicts, physical_plan, collect_sorted_tuples


def test_keys_are_gapless_ordered_by_group_and_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id", "id % 3 - 1 AS batch")
    keyed = assign_keys(df, "key", ["id"], after=40, ascending_in="batch")
    assert [
        key for _, key in collect_sorted_tuples(keyed.rows, "batch", "key")
    ] == list(range(41, 541))
    assert keyed.last_key == 540
    repartitioned = assign_keys(
        df.repartition(5), "key", ["id"], after=40, ascending_in="batch"
    )
    assert collect_sorted_tuples(repartitioned.rows) == collect_sorted_tuples(
        keyed.rows
    )


def test_staged_rows_are_numbered_without_a_shuffle(spark):
    df = stage(
        spark.range(500, numPartitions=4).selectExpr("id", "id % 3 AS batch"),
        by="batch",
    )
    keyed = number_staged_rows(
        df.where("batch != 1"), "key", after=40, ascending_in="batch"
    )
    assert [
        key for _, key in collect_sorted_tuples(keyed.rows, "batch", "key")
    ] == list(range(41, 374))
    assert keyed.last_key == 373 and "hashpartitioning" not in physical_plan(keyed.rows)
    assert number_staged_rows(df.where("batch = 9"), "key", 40, "batch").last_key == 40
    with pytest.raises(ValueError, match="only whole files"):
        number_staged_rows(df.where("id != 3"), "key", 40, "batch")


def test_rollup_with_distinct_matches_builtin_rollup(spark):
    df = spark.range(2000).selectExpr(
        *[
            f"nullif(hash(id, {size}) % {size}, 0) AS c{size}"
            for size in (2, 3, 4, 40, 900)
        ],
        "id",
    )
    levels = ["c2", "c3", "c4"]
    expected_df = df.rollup(*levels).agg(
        3 - F.bit_count(F.grouping_id()),
        F.sum("id"),
        F.count_distinct("c40"),
        F.count_distinct("c900"),
    )
    actual_df = rollup_with_distinct(df, levels, ["id"], {"few": "c40", "many": "c900"})
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_running_total_accumulates_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300).selectExpr(
        "id", "CAST(id * 0.0101 - 1 AS decimal(28,4)) AS amount"
    )
    ranked_df = running_total(df, [F.desc("id")], "amount")
    totals = list(accumulate(n * Decimal("0.0101") - 1 for n in range(299, -1, -1)))
    expected = [(rank, total, totals[-1]) for rank, total in enumerate(totals, start=1)]
    assert collect_sorted_tuples(ranked_df, "rank", "running", "overall") == expected


def test_dim_date_is_inclusive_and_empty_for_reversed_range(spark):
    start = datetime.date(2000, 1, 1)
    end = datetime.date(2050, 12, 31)
    days = collect_sorted_tuples(dim_date(spark, start, end))
    assert len(days) == 18_628
    assert (days[0], days[-1]) == (
        (20000101, start, 1, 1, 2000),
        (20501231, end, 31, 12, 2050),
    )
    assert dim_date(spark, end, start).isEmpty()


def test_member_change_detection_is_null_safe(spark):
    stored_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a"), (4, "a")], ["id", "value"]
    )
    incoming_df = spark.createDataFrame(
        [(1, None), (2, "a"), (3, None), (5, "a")], ["id", "value"]
    )
    assert collect_sorted_tuples(
        matched_members(stored_df, incoming_df, ["id"], ["value"]), "id"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(
        changed_members(stored_df, incoming_df, ["id"], ["value"]), "id"
    ) == [(2,), (3,)]
    assert collect_sorted_tuples(new_members(incoming_df, stored_df, ["id"])) == [
        (5, "a")
    ]


def test_flatten_structs_recurses_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT struct(struct(1 AS `c.d`) AS b, array(struct(2 AS x)) AS list) AS a"
    )
    assert collect_dicts(flatten_structs(nested_df)) == [
        {"a.b.c.d": 1, "a.list": [{"x": 2}]}
    ]


def test_nested_projection_preserves_structure(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, 2 AS other, array(struct(3 AS x, 4 AS y), NULL) AS list"
    )
    assert collect_dicts(project_nested(nested_df, ["id", "list.y"])) == [
        {"id": 1, "list": [{"y": 4}, None]}
    ]


def test_profile_reports_types_and_non_null_counts(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "id int, `a.b` string")
    assert collect_sorted_tuples(profile(df)) == [
        ("a.b", 2, "string", 2, 1),
        ("id", 1, "int", 2, 2),
    ]


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, spoke) for spoke in range(1000, 1500)],
        (5000, 5000),
    ]
    actual = dict(
        collect_sorted_tuples(
            connected_components(session.createDataFrame(edges, ["a", "b"]))
        )
    )
    star_nodes = [*range(1001, 1500), 2000]
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(star_nodes, 1000)


@pytest.mark.parametrize(("long_baskets", "length"), [(2, 3000), (3, 12)])
def test_frequent_itemsets_support_is_exact_for_large_baskets(
    spark, long_baskets, length
):
    rng = random.Random(2)
    baskets = [rng.sample(range(12), 3) for _ in range(40)]
    baskets += [[item] for item in range(length) for _ in range(3)]
    baskets += [range(length - n) for n in range(long_baskets)]
    pairs = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_by_item = {}
    for basket_id, item in pairs:
        baskets_by_item.setdefault(item, set()).add(basket_id)
    df = spark.createDataFrame(pairs, ["order", "product"])
    actual_df = frequent_itemsets(df, "order", "product", min_baskets=5)
    assert collect_sorted_tuples(actual_df) == sorted(
        find_frequent_itemsets(baskets_by_item, 5)
    )


def test_frequent_itemsets_avoids_combinatorial_explosion_on_overlapping_baskets(spark):
    baskets = [range(60), range(60), range(60, 3060), [0, 1, 2], [70, 71], [70, 71]]
    baskets += [[item] for item in range(3060) for _ in range(2)]
    pairs = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = frequent_itemsets(
        spark.createDataFrame(pairs, ["order", "product"]), "order", "product", 3
    )
    assert collect_sorted_tuples(actual_df) == [
        (items, 3) for items in ([0, 1], [0, 1, 2], [0, 2], [1, 2], [70, 71])
    ]
