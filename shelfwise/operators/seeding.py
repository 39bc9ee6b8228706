"""Seeding the catalog from uploaded catalog files (upsert).

Rows apply in upload order, each against the table the earlier rows left: a
row matches the product with its id, else the one with its SKU (ignoring
case); a matched row updates only name, prices and stock; an unmatched row
inserts a product with its id and SKU.

Whether a row inserts depends on earlier inserts only through shared ids and
SKUs, so the decisions are made in rounds: a row is decided once every
earlier row sharing its id or SKU is decided, and then it inserts exactly
when none of those inserted; a row sharing a key with an earlier insert is
ruled out at once. Each round is a few joins and per-key minimums over the
undecided rows, and rounds are few (usually one or two). Each round's state
is written as a table in the shared work folder, which cuts the lineage and
the size estimates that would otherwise compound from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbers import leading_decimal, leading_integer, money
from shelfwise.operators.ingest import UPLOAD_ORDER, _numbered
from shelfwise.session import new_work_dir

INTEGER = r"^[+-]?\d+$"


def _key(c):
    return F.collate(c, "UTF8_LCASE")


def seed_rows(uploads: DataFrame) -> DataFrame:
    """Trimmed, typed seed rows with an integer id, numbered ``ord`` in upload order."""
    t = lambda c: F.trim(F.col(c)) if c in uploads.columns else F.lit(None).cast("string")
    nz_int = lambda c, d: F.coalesce(F.when(leading_integer(t(c)) != 0, leading_integer(t(c))), F.lit(d))
    nz_money = lambda c: money(F.coalesce(F.when(leading_decimal(t(c)) != 0, leading_decimal(t(c))), F.lit(0)), 12)
    # An id beyond the range of ids is none; a stock figure or price beyond its range is NULL.
    rows = uploads.filter(t("id").rlike(INTEGER) & t("id").try_cast("bigint").isNotNull()).select(
        *UPLOAD_ORDER, t("id").try_cast("bigint").alias("id"), t("sku").alias("sku"), t("name").alias("name"),
        nz_int("category_id", 1).cast("bigint").alias("category_id"),
        nz_int("supplier_id", 1).cast("bigint").alias("supplier_id"),
        nz_money("unit_price").alias("unit_price"), nz_money("cost_price").alias("cost_price"),
        nz_int("quantity_in_stock", 0).try_cast("int").alias("quantity_in_stock"),
        nz_int("reorder_level", 10).try_cast("int").alias("reorder_level"),
        nz_int("reorder_quantity", 50).try_cast("int").alias("reorder_quantity"))
    return _numbered(rows, "ord")


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back,
    cutting both the lineage and the growing size estimates of a loop."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _decide_inserts(candidates: DataFrame, work: str) -> DataFrame:
    """(ord, id, k) of the candidate rows that insert a product.

    Each round first rules out every undecided row that shares an id or SKU
    with an earlier inserted row, then lets each row that is the earliest
    undecided one of both its id and its SKU insert."""
    # The candidates are a filter over rows already written, so the first
    # round starts from them directly.
    state = candidates.select("ord", "id", "k", F.lit(None).cast("boolean").alias("ins"))
    round_no = 0
    while True:
        undecided = state.filter(F.col("ins").isNull())
        if undecided.isEmpty():
            break
        round_no += 1
        inserted = state.filter(F.col("ins"))
        by_id = inserted.groupBy("id").agg(F.min("ord").alias("_ins_id"))
        by_k = inserted.groupBy("k").agg(F.min("ord").alias("_ins_k"))
        checked = (undecided.join(by_id, "id", "left").join(by_k, "k", "left")
                   .withColumn("_blocked", F.coalesce(F.col("_ins_id") < F.col("ord"), F.lit(False))
                               | F.coalesce(F.col("_ins_k") < F.col("ord"), F.lit(False))))
        open_rows = checked.filter(~F.col("_blocked"))
        first_id = open_rows.groupBy("id").agg(F.min("ord").alias("_fi"))
        first_k = open_rows.groupBy("k").agg(F.min("ord").alias("_fk"))
        ready = (open_rows.join(first_id, "id").join(first_k, "k")
                 .filter((F.col("ord") == F.col("_fi")) & (F.col("ord") == F.col("_fk")))
                 .select("ord", F.lit(True).alias("_ready")))
        decided = (checked.join(ready, "ord", "left")
                   .select("ord", F.when(F.col("_blocked"), F.lit(False))
                           .when(F.col("_ready"), F.lit(True)).alias("_new")))
        state = _materialize(state.join(decided, "ord", "left")
                             .select("ord", "id", "k", F.coalesce("ins", "_new").alias("ins")),
                             f"{work}/round-{round_no}")
    return state.filter(F.col("ins")).select("ord", "id", "k")


def upsert_products(products: DataFrame, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog after seeding from ``uploads`` (every product, one row
    each) and the applied rows with the product id each one touched."""
    work = new_work_dir(uploads.sparkSession, "seed")
    rows = seed_rows(uploads)
    # A row without a SKU matches no product by SKU: give it a key of its own.
    own_key = F.concat(F.lit("\u0001#"), F.col("ord").cast("string"))
    rows = rows.withColumn("k", _key(F.coalesce(F.col("sku"), own_key)))
    cat_ids = products.select("id", F.lit(True).alias("_cat_id"))
    cat_sku = products.groupBy(_key(F.col("sku")).alias("k")).agg(F.min("id").alias("_sku_target"))
    # The typed, numbered rows feed every later step: write them once.
    rows = _materialize(rows.join(cat_ids, "id", "left").join(cat_sku, "k", "left"), f"{work}/rows")
    candidates = rows.filter(F.col("_cat_id").isNull() & F.col("_sku_target").isNull())
    inserted = _decide_inserts(candidates, work)
    by_id = inserted.select("id", F.col("ord").alias("_id_ord"))
    by_k = inserted.select("k", F.col("id").alias("_k_target"), F.col("ord").alias("_k_ord"))
    resolved = rows.join(by_id, "id", "left").join(by_k, "k", "left")
    target = (F.when(F.col("_cat_id"), F.col("id"))
              .when(F.col("_id_ord") <= F.col("ord"), F.col("id"))
              .when(F.col("_sku_target").isNotNull(), F.col("_sku_target"))
              .when(F.col("_k_ord") <= F.col("ord"), F.col("_k_target")))
    applied = _materialize(resolved.withColumn("target", target).drop("_id_ord", "_k_target", "_k_ord"),
                           f"{work}/applied")
    # The last row touching a product sets its name, prices and stock.
    last = applied.groupBy("target").agg(F.max_by(F.struct("name", "unit_price", "cost_price", "quantity_in_stock"),
                                                 F.col("ord")).alias("_last"))
    updates = last.select(F.col("target").alias("id"), F.col("_last.name").alias("_name"),
                          F.col("_last.unit_price").alias("_unit_price"), F.col("_last.cost_price").alias("_cost_price"),
                          F.col("_last.quantity_in_stock").alias("_stock"))
    new_rows = applied.join(inserted.select("ord"), "ord", "left_semi").select(
        "id", "sku", "category_id", "supplier_id", "reorder_level", "reorder_quantity")
    new_cols = []
    for c, t in products.dtypes:
        expr = F.col(c) if c in new_rows.columns else (F.lit(True) if c == "is_active" else F.lit(None))
        new_cols.append(expr.cast(t).alias(c))
    table = products.unionByName(new_rows.select(*new_cols))
    merged = table.join(updates.withColumn("_upd", F.lit(True)), "id", "left")
    fields = {"name": "_name", "unit_price": "_unit_price", "cost_price": "_cost_price", "quantity_in_stock": "_stock"}
    out = [F.when(F.col("_upd"), F.col(fields[c])).otherwise(F.col(c)).cast(t).alias(c) if c in fields else F.col(c)
           for c, t in products.dtypes]
    return merged.select(*out), applied.select(*UPLOAD_ORDER, "ord", "id", "sku", "target")
