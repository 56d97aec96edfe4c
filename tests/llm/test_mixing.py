"""Source mixes: targets, amounts taken and repetitions, over rows made up for the test."""

from __future__ import annotations

import itertools

import pytest

from marketlens.llm.mixing import fill_targets, mix, route, word_count

SCHEMA = "doc_id long, size long, sources array<string>, bucket string"


def test_targets_stop_at_most_times_the_size_and_share_the_rest():
    assert fill_targets([100, 100, 100], [5, 2, 1], 300, 3) == [187.5, 75.0, 37.5]
    # The first may take 30 at most and the second 3; the third gets what they leave.
    assert fill_targets([10, 1, 100], [5, 2, 1], 111, 3) == [30.0, 3.0, 78.0]
    assert fill_targets([0, 7], [5, 2], 7, 3) == [0.0, 7.0]
    assert fill_targets([], [], 0, 3) == []


@pytest.mark.parametrize("quotas", [(15, 35), (0, 50), (30, 30), (60, 10), (5, 5)])
def test_routes_repeat_as_little_as_possible(quotas):
    """Against every way to take 0 to 30 words, in steps of 5, from each of three combinations."""
    groups, sizes = [["a"], ["a", "b"], ["b"]], [10, 10, 10]
    amounts = range(0, 31, 5)
    cost = lambda x: sum(use * use * min(10, max(0, x - 10 * use)) for use in range(3))
    possible = [
        (only_a, shared, only_b)
        for only_a, shared, only_b in itertools.product(amounts, repeat=3)
        if only_a + shared + only_b == sum(quotas) and only_a <= quotas[0] and only_b <= quotas[1]
    ]
    taken = route(groups, sizes, {"a": quotas[0], "b": quotas[1]}, 3)
    assert tuple(taken) in possible
    assert sum(map(cost, taken)) == min(sum(map(cost, way)) for way in possible)


def test_what_overlapping_sources_cannot_hold_stays_unmet():
    assert route([["a", "b"]], [10], {"a": 30, "b": 30}, 3) == [30]


def test_mix_meets_the_quotas_and_repeats_nothing_early(spark):
    rows = [(i, 1 + i % 50, ["a"] if i % 3 else ["b", "a", "b"], "x") for i in range(400)]
    rows += [(500, None, ["a"], "x"), (501, 7, None, "x"), (502, 7, [], "x"), (503, 900, [None], None), (None, 4, ["a"], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    size = sum(r[1] or 0 for r in rows if r[2] and r[2][0])
    found = mix(table, {"a": size - 100, "b": 2000, None: 901}, seed=4)
    assert found.columns == [*table.columns, "taken"]
    found = found.collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 3 * (r["size"] or 0) for r in found)
    by_id = {r.doc_id: r.taken for r in found}
    assert (by_id[500], by_id[501], by_id[502], by_id[503]) == (0, 0, 0, 901)
    assert sum(r.taken for r in found) == size - 100 + 2000 + 901
    whole = [r.taken / r["size"] for r in found if r["size"] and r.doc_id not in (501, 502, 503)]
    assert min(whole) >= 1 and sum(share != int(share) for share in whole) <= 2
    again = mix(table.repartition(5), {"a": size - 100, "b": 2000, None: 901}, seed=4).collect()
    assert {r.doc_id: r.taken for r in again} == by_id
    assert {r.doc_id: r.taken for r in mix(table, {"a": 300}, seed=5).collect()} != by_id


def test_an_empty_table_stays_empty(spark):
    assert mix(spark.createDataFrame([], SCHEMA), {"a": 0}).count() == 0


def test_words_are_parted_by_ascii_white_space(spark):
    rows = [(None,), ("",), (" \t\r\n",), ("a b c",), ("one\x0btwo\x0cthree ",)]
    found = spark.createDataFrame(rows, "text string").select(word_count("text").alias("n")).collect()
    assert [r.n for r in found] == [0, 0, 0, 2, 3]
