"""Reports on stored neighbour lists and rating cells, against rows written by hand."""

from datetime import datetime

from itemrec.operators import quality

LISTS = "item_id long, top_items array<struct<item_id:long,similarity:double>>, version long"


def test_each_broken_list_is_named(spark):
    nan = float("nan")
    lists = spark.createDataFrame(
        [
            (1, [(2, 0.9), (3, 0.9), (4, 0.1)], 1),
            (2, [], 1),
            (3, [(i, 0.5) for i in range(100, 151)], 1),
            (4, [(5, 0.5), None, (6, None), (None, 0.2)], 1),
            (5, [(1, 1.0), (2, 0.0)], 1),
            (6, [(1, 1.5), (2, 0.5)], 2),
            (7, [(7, 0.5), (1, 0.4), (1, 0.3)], 1),
            (8, [(1, 0.2), (2, None), (3, 0.3)], 1),
            (8, [(1, 0.2)], 2),
            (9, [(1, nan)], 1),
            (2, [], 1),
        ],
        LISTS,
    )
    found = quality.model_list_problems(quality.flag_model_lists(lists)).collect()
    assert sorted(map(tuple, found)) == [
        (2, 1, "empty"),
        (3, 1, "too_long"),
        (4, 1, "null_entry"),
        (5, 1, "out_of_range"),
        (6, 2, "out_of_range"),
        (7, 1, "repeated_neighbor"),
        (7, 1, "self"),
        (8, 1, "null_entry"),
        (8, 1, "unsorted"),
        (9, 1, "out_of_range"),
    ]


def test_changes_compare_the_last_two_versions(spark):
    lists = spark.createDataFrame(
        [
            (1, [(9, 0.9)], 1),
            (1, [(2, 0.9), (3, 0.8)], 4),
            (1, [(5, 0.9), (3, 0.8), (4, 0.7), (None, 0.1)], 7),
            (2, [(1, 0.5)], 3),
            (2, [(1, 0.5)], 3),
            (3, [(1, 0.5)], 1),
            (3, [(1, 0.5)], 2),
            (4, [(1, 0.5)], 1),
            (4, [(2, 0.5)], 2),
            (4, [(3, 0.5)], 2),
        ],
        LISTS,
    )
    assert sorted(map(tuple, quality.list_changes(lists).collect())) == [(1, [4, 5], [2]), (3, [], []), (4, [3], [1])]


def test_late_cells_arrive_after_a_newer_version(spark):
    def at(hour):
        return datetime(2024, 1, 1, hour)

    cells = spark.createDataFrame(
        [
            (1, 1, 3.0, 10, at(5)),
            (1, 1, 4.0, 20, at(4)),
            (1, 1, 5.0, 30, at(6)),
            (1, 2, 1.0, 10, at(1)),
            (1, 2, 2.0, 10, at(9)),
            (2, 1, 2.0, 10, at(3)),
            (2, 1, 2.0, 10, at(3)),
            (2, 1, 2.5, 11, at(3)),
            (2, 1, 2.5, 12, at(2)),
        ],
        "user_id long, item_id long, rating double, version long, ingested_at timestamp",
    )
    found = {(row["user_id"], row["item_id"], row["version"]) for row in quality.late_cells(cells).collect()}
    assert found == {(1, 1, 10), (2, 1, 10), (2, 1, 11)}
    assert quality.late_cells(cells).count() == 3
