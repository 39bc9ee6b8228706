import os
import tempfile

from shelfwise.streaming import low_stock
from tests.builders import products, updates


def _write_batch(spark, folder, name, rows):
    updates(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_equals_batch_after_restart_with_replays_and_late_changes(spark):
    work = tempfile.mkdtemp(prefix="shelfwise-stream-")
    source = os.path.join(work, "in")
    os.makedirs(source)
    cat = products(spark, [dict(id=1, quantity_in_stock=50, reorder_level=10), dict(id=2, quantity_in_stock=5, reorder_level=10),
                           dict(id=3, quantity_in_stock=50, reorder_level=10)])
    state, ck = os.path.join(work, "state"), os.path.join(work, "ck")
    glob = os.path.join(source, "*")

    _write_batch(spark, source, "b1", [dict(id=1, seq=5, quantity_in_stock=3, reorder_level=10),
                                       dict(id=2, seq=2, quantity_in_stock=50, reorder_level=10),
                                       dict(id=99, seq=1, quantity_in_stock=0, reorder_level=10)])
    q = low_stock.start_low_stock_monitor(spark, glob, cat, state, ck, {"availableNow": True})
    q.awaitTermination()
    assert low_stock.current_low_stock(spark, state, cat).collect()[0].low_stock_items == 1

    # Restart: a late, older change for product 1, a replay, and a deactivation.
    _write_batch(spark, source, "b2", [dict(id=1, seq=4, quantity_in_stock=80, reorder_level=10),
                                       dict(id=1, seq=5, quantity_in_stock=3, reorder_level=10),
                                       dict(id=3, seq=9, quantity_in_stock=1, reorder_level=10, is_active=False)])
    q = low_stock.start_low_stock_monitor(spark, glob, cat, state, ck, {"availableNow": True})
    q.awaitTermination()
    streamed = low_stock.current_low_stock(spark, state, cat).collect()[0].low_stock_items
    everything = updates(spark, [dict(id=1, seq=5, quantity_in_stock=3, reorder_level=10),
                                 dict(id=2, seq=2, quantity_in_stock=50, reorder_level=10),
                                 dict(id=3, seq=9, quantity_in_stock=1, reorder_level=10, is_active=False)])
    batch = low_stock.low_stock_items(low_stock.apply_updates(low_stock.initial_snapshot(cat), everything))
    assert streamed == batch.collect()[0].low_stock_items == 1
    history = sorted((r.batch_id, r.low_stock_items) for r in low_stock.count_history(spark, state).collect())
    assert history == [(0, 1), (1, 1)]
