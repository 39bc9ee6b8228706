"""Low-stock episodes on made-up stock changes, against a plain loop over each product's changes."""

import datetime as dt
import os
import random
import tempfile
from itertools import groupby

import pytest

from shelfwise.streaming import stock_episodes
from tests.builders import T0, products, updates


def plain_episodes(rows):
    out = set()
    for product, changes in groupby(sorted({(r["id"], r["seq"], r["quantity_in_stock"], r["is_active"]) for r in rows}), lambda c: c[0]):
        run = []
        for _, seq, stock, active in [*changes, (product, None, 99, True)]:
            if active and stock <= 10:
                run.append((seq, stock))
            elif run:
                least = min(s for _, s in run)
                out.add((product, run[0][0], at(run[0][0]), at(seq), least, "warning" if least else "critical"))
                run = []
    return out


def at(seq):
    return None if seq is None else T0 + dt.timedelta(minutes=seq)


def change(product, seq, stock, active=True):
    return dict(id=product, seq=seq, quantity_in_stock=stock, reorder_level=10, is_active=active, updated_at=at(seq))


def some_changes(n):
    rng = random.Random(3)
    stock = {}
    for seq in rng.sample(range(5 * n), n):
        product = rng.choice([1, 1, 1, 2, 3, 4])  # one busy product
        stock[product, seq] = change(product, seq, rng.choice([0, 3, 10, 11, 50]), rng.random() > 0.1)
    return [*stock.values(), *list(stock.values())[::7]]


@pytest.mark.parametrize("stretch_rows", [1, 10, 100_000])
def test_episodes_do_not_depend_on_how_products_are_split(spark, stretch_rows):
    rows = some_changes(400)
    changes = updates(spark, rows).selectExpr("id", "seq", "updated_at", "quantity_in_stock AS stock",
                                              "is_active AND quantity_in_stock <= reorder_level AS low")
    assert sorted(map(str, map(tuple, stock_episodes.episodes(changes, stretch_rows).collect()))) == sorted(map(str, plain_episodes(rows)))
    assert stock_episodes.episodes(changes.limit(0)).count() == 0


def test_late_changes_correct_the_table_and_a_restart_repeats_nothing(spark):
    work = tempfile.mkdtemp(prefix="shelfwise-episodes-")
    catalog, state, seen = products(spark, [dict(id=i) for i in (1, 2, 3, 4)]), os.path.join(work, "state"), []
    assert stock_episodes.saved_episodes(spark, state).count() == 0

    def run(name, rows, checkpoint="checkpoint"):
        updates(spark, rows).write.parquet(os.path.join(work, "in", name))
        seen.extend(r for r in rows if r["id"] != 99)
        stock_episodes.start_episodes(spark, os.path.join(work, "in", "*"), catalog, state, os.path.join(work, checkpoint),
                                      {"availableNow": True}).awaitTermination()
        assert {tuple(r) for r in stock_episodes.saved_episodes(spark, state).collect()} == plain_episodes(seen)

    run("a", [change(1, 10, 5), change(1, 30, 0), change(1, 40, 20), change(2, 5, 3), change(99, 1, 0)])
    run("b", [change(1, 20, 50), change(1, 10, 5), change(3, 7, 1, active=False)])  # splits an episode
    run("c", [change(2, 4, 8), change(1, 35, 2)])  # lengthen one on both sides
    # A batch that ran to its end, but whose end the checkpoint did not record, comes again.
    commits = os.path.join(work, "checkpoint", "commits")
    for name in ("2", ".2.crc"):
        os.replace(os.path.join(commits, name), os.path.join(work, f"lost{name}"))
    run("d", [change(4, 1, 0)])
