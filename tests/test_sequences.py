"""Purchase sequences equal a search through every customer's visits."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from conftest import duck, rows_of, sf_dir
from trolley.plans import sequence_jobs
from trolley.plans.oracle import CURRENT_HEADER_SQL
from trolley.plans.sequence_jobs import customer_visits, frequent_purchase_sequences, purchase_sequences


def plain(customers: dict[int, dict], least: int) -> list[tuple]:
    """``customers``: sets of items by time.  Sequences grow by one item, in the last step or in a new one, while frequent."""
    histories = [[items for _, items in sorted(visits.items())] for visits in customers.values()]

    def holders(sequence, among):
        def has(history):
            at = 0
            for step in sequence:
                while at < len(history) and not step <= history[at]:
                    at += 1
                if at == len(history):
                    return False
                at += 1
            return True

        return [i for i in among if has(histories[i])]

    held_by = Counter(i for h in histories for i in set().union(*h))
    items = sorted(i for i, n in held_by.items() if n >= least)
    found, open_ = [], [((), range(len(histories)))]
    while open_:
        sequence, among = open_.pop()
        longer = [(*sequence, frozenset([i])) for i in items]
        if sequence:
            longer += [(*sequence[:-1], sequence[-1] | {i}) for i in items if i > max(sequence[-1])]
        for new in longer:
            held = holders(new, among)
            if len(held) >= least:
                found.append((">".join(",".join(map(str, sorted(s))) for s in new), len(new), len(held)))
                open_.append((new, held))
    return sorted(found, key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_equals_all_sequences(spark, seed):
    rnd = random.Random(seed)
    customers = {c: {t: set(rnd.sample(range(2, 13, 2), rnd.randint(1, 4))) for t in rnd.sample(range(20), rnd.randint(1, 6))} for c in range(30)}
    customers[99] = {t: {2, 4} for t in range(200)}  # one customer with most of the visits
    rows = [(c, dt.datetime(2026, 1, 1) + dt.timedelta(days=t), c * 1000 + t, i) for c, visits in customers.items() for t, items in visits.items() for i in items]
    visits = spark.createDataFrame(rows, "customer_id long, visited_at timestamp, basket_id long, item_id long")
    assert rows_of(purchase_sequences(visits, "0.2")) == plain(customers, 7)


def test_baskets_of_one_time_are_one_visit(spark):
    at = dt.datetime(2026, 5, 1)
    header = "basket_id long, store_id long, customer_id long, channel string, till_no int, status string, payment string, opened_at timestamp, closed_at timestamp, updated_at timestamp"
    headers = [(b, 1, c, "store", 1, "paid", "card", at, at, at) for b, c in ((1, 5), (2, 5), (3, 6), (4, None))]
    lines = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 7), (4, 7), (9, 7)], "basket_id long, item_id long")
    got = customer_visits(lines, spark.createDataFrame(headers, header)).select("customer_id", "basket_id", "item_id")
    assert rows_of(got) == [(5, 1, 7), (5, 1, 8), (6, 3, 7)]


def test_no_visits(spark):
    none = spark.createDataFrame([], "customer_id long, visited_at timestamp, basket_id long, item_id long")
    assert purchase_sequences(none).collect() == []


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_table(spark, sf):
    rows = duck(sf).execute(f"""
        SELECT DISTINCT customer_id, opened_at, item_id FROM basket_items JOIN ({CURRENT_HEADER_SQL}) h USING (basket_id)
        WHERE customer_id IS NOT NULL AND item_id IS NOT NULL""").fetchall()
    customers = defaultdict(lambda: defaultdict(set))
    for customer, at, item in rows:
        customers[customer][at].add(item)
    least = max(2, -(-3 * len(customers) // 100))
    assert rows_of(frequent_purchase_sequences(spark, sf_dir(sf))) == plain(customers, least)


def test_rounds_shuffle_numbers_for_steps(spark, monkeypatch):
    kinds = []
    monkeypatch.setattr(sequence_jobs, "next_visits", lambda ends, bought, real=sequence_jobs.next_visits: kinds.append(dict(ends.dtypes)["steps"]) or real(ends, bought))
    rows = [(c, dt.datetime(2024, 1, 1 + day), 10 * c + day, item) for c in (1, 2) for day, item in enumerate((7, 8))]
    visits = spark.createDataFrame(rows, "customer_id long, visited_at timestamp, basket_id long, item_id long")
    assert sorted(tuple(r) for r in purchase_sequences(visits).collect()) == [("7", 1, 2), ("7>8", 2, 2), ("8", 1, 2)]
    assert kinds == ["array<int>"]
