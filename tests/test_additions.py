"""Order history, reputation, waiting times, nearest sellers, buyer summaries and payment alerts.

Each is compared with plain Python over small tables that are made up for the test, with
nulls, ties and repeated rows.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.merge import committed_versions
from marketlens.operators.running import totals_before
from marketlens.plans import approx, baskets, cities, history, levels, offers, payments, reputation, waiting
from marketlens.schema import SCHEMAS, Tables
from marketlens.streaming import alerts

START = dt.datetime(2018, 1, 1)


def table(spark, dataset, rows):
    names = SCHEMAS[dataset].fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS[dataset])


def test_history_gives_back_every_snapshot(spark, scratch):
    pick = random.Random(1)
    days = [dt.date(2018, 1, 1) + dt.timedelta(days=30 * i) for i in range(6)]
    snapshots = []
    for _ in days:
        rows = [(f"o{i}", pick.choice(["open", "sent", None]), pick.choice([None, 1])) for i in range(30) if pick.random() < 0.8]
        snapshots.append(rows + rows[:3])
    snapshots[3] = []
    frames = [spark.createDataFrame(rows, "order_id string, status string, ended int") for rows in snapshots]
    frames = [f.withColumnRenamed("ended", "paid") for f in frames]
    for frame, day in zip(frames, days):
        assert history.merge_snapshot(spark, scratch, frame, day)
    assert not history.merge_snapshot(spark, scratch, frames[-1], days[-1])
    with pytest.raises(ValueError):
        history.merge_snapshot(spark, scratch, frames[0], days[-1] - dt.timedelta(days=1))
    found = history.read_history(spark, scratch, frames[0].schema).cache()
    for rows, day in zip(snapshots, days):
        assert sorted(map(tuple, history.as_of(found, day + dt.timedelta(days=3)).collect()), key=str) == sorted(set(rows), key=str)
    assert history.as_of(found, days[0] - dt.timedelta(days=1)).count() == 0
    periods = defaultdict(list)
    for r in found.collect():
        periods[r[:3]].append((r.valid_from, r.valid_to or dt.date.max))
    for runs in periods.values():
        runs.sort()
        assert all(a < b for a, b in runs)
        assert all(end < start for (_, end), (start, _) in zip(runs, runs[1:]))


def test_reputation_never_sees_the_future(spark):
    pick = random.Random(2)
    moments = [START + dt.timedelta(minutes=pick.choice([0, 1, 30, 90, 5000])) for _ in range(60)]
    orders = [{"order_id": f"o{i}", "order_purchase_timestamp": at} for i, at in enumerate(moments)]
    items = [{"order_id": f"o{pick.randrange(70)}", "seller_id": pick.choice("aaab")} for _ in range(120)]
    reviews = [
        {"review_id": f"r{i // 2}", "order_id": f"o{pick.randrange(70)}", "review_score": pick.choice([None, 1, 4, 5]), "review_answer_timestamp": pick.choice(moments)}
        for i in range(80)
    ]
    reviews = list({(r["review_id"], r["order_id"]): r for r in reviews}.values())
    t = Tables({"store_orders": table(spark, "store_orders", orders), "order_items": table(spark, "order_items", items + items[:9]),
                "order_reviews": table(spark, "order_reviews", reviews + reviews[:20])})
    pairs = {(i["order_id"], i["seller_id"]) for i in items}
    expected = set()
    for o in orders:
        for seller in {s for order, s in pairs if order == o["order_id"]}:
            scores = [r["review_score"] for r in reviews if (r["order_id"], seller) in pairs and r["review_score"]
                      and r["review_answer_timestamp"] < o["order_purchase_timestamp"]]
            mean = sum(scores) / len(scores) if scores else None
            expected.add((o["order_id"], seller, o["order_purchase_timestamp"], len(scores), mean))
    found = reputation.seller_reputation_at_purchase(t).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_totals_before_equal_one_long_window(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["a", "b", None]), i, pick.choice([None, 1, 5])) for i in range(300)]
    found = totals_before(spark.createDataFrame(rows, "g string, at int, x int"), ["g"], [F.col("at")], F.floor(F.col("at") / 7), ["x"])
    assert found.count() == 300
    for r in found.collect():
        assert r.x_before == sum(x or 0 for g, at, x in rows if g == r.g and at < r.at)


def test_median_wait_counts_open_orders(spark):
    pick = random.Random(4)
    last = START + dt.timedelta(days=60)
    orders = [{"order_status": "delivered", "order_purchase_timestamp": START, "order_delivered_customer_date": last}]
    for i in range(200):
        bought = START + dt.timedelta(days=pick.randrange(59))
        status = pick.choice(["delivered", "delivered", "shipped", "created", "canceled", "unavailable"])
        came = bought + dt.timedelta(hours=pick.choice([-5, 1, 30, 30, 31, 200, 500])) if pick.random() < 0.9 else None
        orders.append({"order_status": status, "order_purchase_timestamp": bought, "order_delivered_customer_date": came and min(came, last)})
    orders.append({"order_status": "shipped", "order_purchase_timestamp": last + dt.timedelta(days=40)})
    for i, o in enumerate(orders):
        o["order_id"] = f"o{i}"
    months = defaultdict(list)
    for o in orders:
        done = o["order_status"] == "delivered"
        if o["order_status"] in ("canceled", "unavailable") or (done and not o["order_delivered_customer_date"]):
            continue
        end = o["order_delivered_customer_date"] if done else last
        months[o["order_purchase_timestamp"].replace(day=1)].append((max(0.0, (end - o["order_purchase_timestamp"]) / dt.timedelta(days=1)), done))
    expected = {}
    for month, waits in months.items():
        share, median = 1.0, None
        for d in sorted({d for d, done in waits if done}):
            share *= 1 - sum(w == (d, True) for w in waits) / sum(w[0] >= d for w in waits)
            median = d if median is None and share <= 0.5 + 1e-9 else median
        expected[month] = (sum(done for _, done in waits), sum(not done for _, done in waits), median)
    found = waiting.delivery_time_with_open_orders(Tables({"store_orders": table(spark, "store_orders", orders)})).collect()
    assert {r.month: (r.delivered_orders, r.open_orders) for r in found} == {m: e[:2] for m, e in expected.items()}
    assert {r.month: r.median_days for r in found} == pytest.approx({m: e[2] for m, e in expected.items()})
    assert any(median is None for _, _, median in expected.values())


def test_lines_are_located_once_for_search_and_result(spark, data_root):
    files = jobs.nearest_product_seller(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert files and not [f for f in files if "store_orders" in f or "geolocation" in f]


def test_buyers_of_a_span_count_once(spark, scratch):
    pick = random.Random(6)
    people = [f"p{i}" for i in range(3000)]
    orders, buyers, months = [], [], defaultdict(set)
    for i in range(9000):
        month = dt.datetime(2018, pick.choice([1, 2, 5, 6]), 1 + pick.randrange(27))
        person = pick.choice(people)
        orders.append({"order_id": f"o{i}", "customer_id": f"c{i}", "order_purchase_timestamp": month})
        if i % 10:
            buyers.append({"customer_id": f"c{i}", "customer_unique_id": person})
            months[month.replace(day=1)].add(person)
    t = Tables({"store_orders": table(spark, "store_orders", orders), "customers": table(spark, "customers", buyers)})
    approx.store_buyer_summaries(spark, t, scratch)
    found = approx.approx_buyers_any_period(spark, scratch).collect()
    assert len(found) == 10
    for r in found:
        exact = len(set().union(*[who for m, who in months.items() if r.from_month <= m <= r.to_month]))
        assert abs(r.persons_estimate - exact) <= max(2, 0.03 * exact)


@pytest.mark.parametrize("seed", [1, 2])
def test_late_payments_are_alerted_once_whichever_stream_leads(spark, scratch, seed, monkeypatch):
    pick = random.Random(seed)
    bought = {f"o{i}": START + dt.timedelta(hours=pick.randrange(900)) for i in range(120)}
    wait = {o: pick.choice([None, 0, 5, 48, 49, 200]) for o in bought}
    paid = sorted((bought[o] + dt.timedelta(hours=h), o) for o, h in wait.items() if h is not None)
    arrivals = sorted(bought, key=lambda o: (bought[o] + dt.timedelta(hours=pick.choice([0, 0, 0, 700])), o))
    due = {o: at + dt.timedelta(hours=48) for o, at in bought.items()}
    expected = sorted((o, bought[o], due[o]) for o in bought if (wait[o] is None or wait[o] > 48) and due[o] <= max(bought.values()))
    folders = [os.path.join(scratch, name) for name in ("bought", "paid", "alerts", "progress")]

    def land(part, orders, approvals):
        for folder, rows, name in ((folders[0], orders, "order_purchase_timestamp"), (folders[1], approvals, "order_approved_at")):
            frame = spark.createDataFrame(rows, f"order_id string, {name} timestamp_ntz")
            frame.coalesce(1).write.parquet(os.path.join(folder, f"part-{part}"))

    run = lambda: alerts.stream_late_payment_alerts(spark, f"{folders[0]}/*", f"{folders[1]}/*", *folders[2:])
    ahead = 90 if seed == 1 else 10
    steps = [(0, ahead, 0, 10), (ahead, 100, 10, 60), (100, 120, 60, len(paid))]
    seen = []
    for part, (a, b, c, d) in enumerate(steps):
        land(part, [(o, bought[o]) for o in arrivals[a:b]], [(o, at) for at, o in paid[c:d]])
        if part == 1:
            # The job stops after it wrote the batch, before its progress was noted.
            commit = alerts.commit_version

            def stop(*args):
                commit(*args)
                raise RuntimeError("stopped")

            with monkeypatch.context() as patched:
                patched.setattr(alerts, "commit_version", stop)
                with pytest.raises(Exception):
                    run()
        now = sorted(map(tuple, run().collect()))
        assert set(seen) <= set(now) <= set(expected)
        seen = now
    assert sorted(map(tuple, alerts.end_alerts(spark, folders[2]).collect())) == expected
    assert sorted(map(tuple, alerts.end_alerts(spark, folders[2]).collect())) == expected
    assert len(committed_versions(spark, folders[2])) == 3


def test_product_groups_equal_counting_all_subsets(spark):
    pick = random.Random(7)
    orders = {f"o{i}": [pick.choice("aaabbcdefgh") for _ in range(pick.randrange(7))] for i in range(60)}
    items = [{"order_id": o, "product_id": p, "order_item_id": i} for o, held in orders.items() for i, p in enumerate(held)]
    counts = Counter(
        group for held in orders.values() for k in range(3, 8) for group in itertools.combinations(sorted(set(held)), k)
    )
    t = Tables({"order_items": table(spark, "order_items", items + items[:20])})
    for least in (1, 2, 4):
        found = baskets.product_groups(t, min_orders=least).collect()
        expected = {(group, len(group), n) for group, n in counts.items() if n >= least}
        assert len(found) == len(expected) and {(tuple(r[0]), r[1], r[2]) for r in found} == expected
    assert baskets.product_groups(Tables({"order_items": table(spark, "order_items", [])})).count() == 0


def test_levels_equal_an_exhaustive_search():
    pick = np.random.default_rng(8)
    for n in range(1, 11):
        for penalty, shortest in ((0.5, 1), (5.0, 1), (50.0, 1), (0.5, 3), (0.0, 4)):
            values = pick.choice([0.0, 1.0, 5.0, 9.0], n) + pick.normal(size=n)
            error = lambda cuts: sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + penalty * len(cuts)
            ways = [list(c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
            long = [c for c in ways if not c or min(np.diff([0, *c, n])) >= shortest]
            found = levels.best_segments(values, penalty, shortest)
            assert found in long and error(found) == pytest.approx(min(map(error, long)))


def test_sales_levels_find_the_week_of_a_change(spark):
    orders, items = [], []
    for week in [w for w in range(40) if w != 5]:
        at = dt.datetime(2018, 1, 3) + dt.timedelta(days=7 * week)
        orders.append({"order_id": f"o{week}", "order_purchase_timestamp": at})
        items.append({"order_id": f"o{week}", "product_id": "p", "price": Decimal((500 if week >= 20 else 100) + week % 3)})
    t = Tables({
        "store_orders": table(spark, "store_orders", orders),
        "order_items": table(spark, "order_items", items),
        "products": table(spark, "products", [{"product_id": "p", "product_category_name": "c"}]),
        "product_category_name_translation": table(
            spark, "product_category_name_translation", [{"product_category_name": "c", "product_category_name_english": "toys"}]
        ),
    })
    found = sorted(levels.sales_levels(t).collect(), key=lambda r: r.level)
    assert [(r.category, r.level) for r in found] == [("toys", 1), ("toys", 2)]
    assert found[0].last_week == dt.datetime(2018, 5, 14) and found[1].first_week == dt.datetime(2018, 5, 21)
    assert found[0].first_week == dt.datetime(2018, 1, 1) and found[1].last_week == dt.datetime(2018, 10, 1)


def test_offers_equal_scoring_every_product(spark):
    pick = random.Random(9)
    orders = [{"order_id": f"o{i}", "customer_id": f"c{i}"} for i in range(90)]
    buyers = [{"customer_id": f"c{i}", "customer_unique_id": "p0" if i % 3 else f"p{i % 20}"} for i in range(85)]
    items = [{"order_id": f"o{pick.randrange(95)}", "product_id": pick.choice("aaaaabbcdefghijklmnopqrstuvw")} for _ in range(170)]
    t = Tables({"store_orders": table(spark, "store_orders", orders), "customers": table(spark, "customers", buyers),
                "order_items": table(spark, "order_items", items + items[:30])})
    held = defaultdict(set)
    for i in items:
        held[i["product_id"]].add(i["order_id"])
    owned = defaultdict(set)
    for b in buyers:
        owned[b["customer_unique_id"]] |= {p for p, o in held.items() if "o" + b["customer_id"][1:] in o}
    expected = set()
    for person, mine in owned.items():
        scores = {q: max((len(held[p] & held[q]) / len(held[p]) for p in mine), default=0) for q in held if q not in mine}
        best = sorted((-s, -len(held[q]), q) for q, s in scores.items() if s)[:5]
        expected |= {(person, k + 1, q, -s) for k, (s, _, q) in enumerate(best)}
    found = offers.personal_product_offers(t).collect()
    assert expected and len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_payments_are_held_against_items(spark):
    pay = lambda o, k, v: {"order_id": o, "payment_sequential": k, "payment_value": Decimal(v)}
    item = lambda o, price: {"order_id": o, "price": Decimal(price), "freight_value": Decimal("1.00")}
    t = Tables({
        "order_payments": table(spark, "order_payments", [pay("even", 1, "5"), pay("even", 1, "5"), pay("over", 1, "3"), pay("over", 2, "3"), pay("alone", 1, "2"), pay("zero", 1, "0")]),
        "order_items": table(spark, "order_items", [item("even", "4"), item("over", "4.99"), item("free", "1"), item("free", "1")]),
        "store_orders": table(spark, "store_orders", [{"order_id": o, "order_status": "sent"} for o in ("even", "over", "free")]),
    })
    found = {tuple(map(str, r)) for r in payments.reconcile_order_payments(t).collect()}
    assert found == {
        ("over", "sent", "5.99", "6.00", "0.01", "overpaid"),
        ("free", "sent", "4.00", "0.00", "-4.00", "no_payment"),
        ("alone", "None", "0.00", "2.00", "2.00", "no_items"),
    }


def test_cities_are_the_same_however_spelled(spark):
    assert cities.plain_city("  S\u00c3O \t Jose\u0301 / SP / x") == "sao jose" and cities.plain_city("/") == ""
    people = [("c1", "p1", "S\u00e3o Paulo", "SP"), ("c2", "p1", "sao  paulo/sp", "SP"), ("c3", "p2", "SAO PAULO", "RJ")]
    buyers = [dict(zip(("customer_id", "customer_unique_id", "customer_city", "customer_state"), p)) for p in people]
    orders = [{"order_id": f"o{i}", "customer_id": f"c{i}"} for i in (1, 2, 3, 4)]
    lines = [("o1", "s1", 10), ("o1", "s1", 10), ("o2", "unknown", 5), ("o3", "s1", 7), ("o4", "s2", 3), ("o9", "s2", 1)]
    items = [{"order_id": o, "seller_id": s, "price": Decimal(v)} for o, s, v in lines]
    sellers = spark.createDataFrame([("s1", " Sa\u0303o Paulo ", "SP"), ("s2", "Bel\u00e9m", "PA")], "seller_id string, seller_city string, seller_state string")
    t = Tables({"store_orders": table(spark, "store_orders", orders), "customers": table(spark, "customers", buyers),
                "order_items": table(spark, "order_items", items)})
    found = {tuple(r)[:2]: tuple(map(int, tuple(r)[2:])) for r in cities.city_supply_and_demand(t, sellers).collect()}
    assert found == {("SP", "sao paulo"): (1, 1, 25, 27, 20), ("RJ", "sao paulo"): (1, 0, 7, 0, 0), ("PA", "belem"): (0, 1, 0, 4, 0)}
