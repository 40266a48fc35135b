"""Version history of products: SCD type 2, change events, spells and daily totals.

A product's versions are its per-file rows (one per product and file),
ordered by load time and then file URI. Previous and next versions come from
:func:`with_neighbors`, which windows per (product, load run) and stitches
the run edges, so a product present in every file is spread over as many
tasks as it has load runs instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.neighbors import running_count, with_neighbors
from shelfwise.functions.rules import stock_state
from shelfwise.functions.timeutil import utc_date
from shelfwise.functions.versions import VERSION_COLUMNS, latest_by_key
from shelfwise.operators.clean import clean_versions, dedupe_per_file, drop_null_keys, fill_defaults
from shelfwise.policy import DEFAULT_POLICY, StockPolicy

_ORDER = ("ingestion_time", "source_file")


def product_stock_history(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every stock version with its validity interval; the last one is current."""
    v = with_neighbors(clean_versions(raw, policy), "product_id", _ORDER, ["ingestion_time"])
    return v.select(
        "product_id", "source_file", "stock", "price",
        F.col("ingestion_time").alias("valid_from"),
        F.col("next_ingestion_time").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
    )


def stock_change_events(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """One event per version whose stock differs from the product's previous version."""
    v = with_neighbors(clean_versions(raw, policy), "product_id", _ORDER, ["stock"])
    return v.where(F.col("has_prev") & (F.col("prev_stock") != F.col("stock"))).select(
        "product_id", "source_file",
        F.col("ingestion_time").alias("changed_at"),
        "prev_stock", "stock",
        (F.col("stock") - F.col("prev_stock")).alias("delta"),
    )


def price_change_report(raw: DataFrame) -> DataFrame:
    """Products whose price moved between their last two versions (null prices kept null)."""
    v = dedupe_per_file(raw)
    w = Window.partitionBy("product_id").orderBy(*[F.col(c).desc() for c in _ORDER])
    top2 = v.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pair = top2.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_rn") == 2, F.col("price"))).alias("old_price"),
        F.max(F.when(F.col("_rn") == 1, F.col("price"))).alias("new_price"),
        F.max(F.when(F.col("_rn") == 1, F.col("ingestion_time"))).alias("changed_at"),
    )
    moved = pair.where(
        (F.col("_n") == 2) & F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
        & (F.col("old_price") != F.col("new_price"))
    )
    pct = F.when(F.col("old_price") != 0, (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100)
    return moved.select("product_id", "old_price", "new_price", pct.alias("pct_change"), "changed_at")


def attribute_changes(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """(product, attribute) pairs with two or more distinct values, and the newest value.

    Exact distinct counting in two aggregation steps: first per value (which
    also keeps each value's newest version), then per attribute.
    """
    rows = fill_defaults(drop_null_keys(raw).select("product_id", "title", "category", "brand", *VERSION_COLUMNS), policy)
    long = rows.unpivot(
        ["product_id", *VERSION_COLUMNS], ["title", "category", "brand"], "attribute", "value"
    )
    per_value = long.groupBy("product_id", "attribute", "value").agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("_v")
    )
    per_attr = per_value.groupBy("product_id", "attribute").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.max(F.struct("_v", "value")).alias("_latest"),
    )
    return per_attr.where(F.col("distinct_values") >= 2).select(
        "product_id", "attribute", "distinct_values", F.col("_latest.value").alias("latest_value")
    )


def alert_level_transitions(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Counts of moves between the five stock states over consecutive versions."""
    v = clean_versions(raw, policy).withColumn("state", stock_state("stock", policy))
    pairs = with_neighbors(v, "product_id", _ORDER, ["state"]).where("has_prev")
    return pairs.groupBy(F.col("prev_state").alias("from_state"), F.col("state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("product_id").alias("products"),
    )


def stockout_spells(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Maximal runs of versions with stock <= 0, with when they ended and how long they lasted."""
    v = clean_versions(raw, policy).withColumn("out", F.col("stock") <= 0)
    v = with_neighbors(v, "product_id", _ORDER, ["out", "ingestion_time"])
    v = v.withColumn("start", F.col("out") & ~(F.col("has_prev") & F.coalesce(F.col("prev_out"), F.lit(False))))
    v = running_count(v, "product_id", _ORDER, "start", "spell")
    spells = v.where(F.col("out")).groupBy("product_id", "spell").agg(
        F.min(F.struct(*_ORDER)).alias("_first"),
        F.max(F.struct(*_ORDER, F.col("next_ingestion_time").alias("_next_time"))).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    )
    ended = F.col("_last._next_time")
    started = F.col("_first.ingestion_time")
    hours = (F.unix_micros(ended) - F.unix_micros(started)) / F.lit(3_600_000_000.0)
    return spells.select(
        "product_id", started.alias("started_at"), ended.alias("ended_at"), "versions", hours.alias("hours")
    )


def daily_category_stock(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """End-of-day products, stock and low-stock products per category, every day of the feed.

    Each product's state (latest version by the end of a day) is turned into
    entry and exit deltas on the days it changes; per category the deltas
    are summed and carried forward day by day. The work grows with products
    times change-days, never with products times calendar days.
    """
    all_days = raw.select(utc_date("ingestion_time").alias("day"))
    last_day = all_days.agg(F.max("day")).scalar()
    rows = fill_defaults(
        drop_null_keys(raw).select("product_id", "stock", "category", *VERSION_COLUMNS), policy
    ).withColumn("day", utc_date("ingestion_time"))
    daily = latest_by_key(rows, ["product_id", "day"], list(VERSION_COLUMNS), ["stock", "category"])
    daily = daily.withColumn("_next_day", F.lead("day").over(Window.partitionBy("product_id").orderBy("day")))
    low = (F.col("stock") < policy.low_below).cast("bigint")
    enter = daily.select("category", "day", F.lit(1).cast("bigint").alias("dp"),
                         F.col("stock").cast("bigint").alias("ds"), low.alias("dl"))
    leave = daily.where(F.col("_next_day").isNotNull()).select(
        "category", F.col("_next_day").alias("day"), F.lit(-1).cast("bigint").alias("dp"),
        (-F.col("stock")).cast("bigint").alias("ds"), (-low).alias("dl"),
    )
    deltas = enter.unionByName(leave).groupBy("category", "day").agg(
        F.sum("dp").alias("dp"), F.sum("ds").alias("ds"), F.sum("dl").alias("dl")
    )
    wc = Window.partitionBy("category").orderBy("day")
    run = wc.rowsBetween(Window.unboundedPreceding, 0)
    levels = deltas.select(
        "category", "day",
        F.sum("dp").over(run).alias("products"),
        F.sum("ds").over(run).alias("total_stock"),
        F.sum("dl").over(run).alias("low_products"),
        F.lead("day").over(wc).alias("_until"),
    )
    span_end = F.coalesce(F.date_sub(F.col("_until"), 1), last_day)
    spread = levels.withColumn("day", F.explode(F.sequence(F.col("day"), span_end)))
    return spread.where(F.col("products") > 0).select(
        "day", "category",
        F.col("products").cast("bigint").alias("products"),
        F.col("total_stock").cast("bigint").alias("total_stock"),
        F.col("low_products").cast("bigint").alias("low_products"),
    )


def run_replay(raw: DataFrame) -> DataFrame:
    """Per load run in time order: products inserted, updated and inventory size after it.

    A run's rows always carry a newer load time than anything stored before
    it, so a product present before the run and present in it is updated.
    Counting needs one row per (product, run) and the product's first run;
    the running total over runs is a window over one row per run.
    """
    runs = raw.select("ingestion_time").distinct()
    pr = drop_null_keys(raw).select("product_id", "ingestion_time").distinct()
    first = pr.groupBy("product_id").agg(F.min("ingestion_time").alias("_first"))
    tagged = pr.join(first, "product_id")
    per_run = tagged.groupBy("ingestion_time").agg(
        F.count_if(F.col("ingestion_time") == F.col("_first")).alias("inserted"),
        F.count_if(F.col("ingestion_time") > F.col("_first")).alias("updated"),
    )
    out = runs.join(per_run, "ingestion_time", "left").fillna({"inserted": 0, "updated": 0})
    total = Window.orderBy("ingestion_time").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "ingestion_time", "inserted", "updated",
        F.sum("inserted").over(total).cast("bigint").alias("inventory_size"),
    )


def category_share_shift(daily: DataFrame) -> DataFrame:
    """Per category: its share of products and stock on the first and last day of the feed.

    Works on :func:`daily_category_stock`'s output; the two days are scalar
    subqueries and the day totals a small aggregate, so nothing is collected.
    """
    first_day = daily.agg(F.min("day")).scalar()
    last_day = daily.agg(F.max("day")).scalar()
    ends = daily.where((F.col("day") == first_day) | (F.col("day") == last_day))
    totals = ends.groupBy("day").agg(F.sum("products").alias("_dp"), F.sum("total_stock").alias("_ds"))
    shares = ends.join(totals, "day").select(
        "category", "day", "products",
        (F.col("products") / F.col("_dp")).alias("product_share"),
        F.when(F.col("_ds") != 0, F.col("total_stock") / F.col("_ds")).alias("stock_share"),
        (F.col("day") == first_day).alias("_first"),
    )
    out = shares.groupBy("category").agg(
        F.max(F.when(F.col("_first"), F.col("products"))).alias("products_first"),
        F.max(F.when(F.col("day") == last_day, F.col("products"))).alias("products_last"),
        F.max(F.when(F.col("_first"), F.col("product_share"))).alias("product_share_first"),
        F.max(F.when(F.col("day") == last_day, F.col("product_share"))).alias("product_share_last"),
        F.max(F.when(F.col("_first"), F.col("stock_share"))).alias("stock_share_first"),
        F.max(F.when(F.col("day") == last_day, F.col("stock_share"))).alias("stock_share_last"),
    )
    return out.fillna({"products_first": 0, "products_last": 0, "product_share_first": 0.0,
                       "product_share_last": 0.0}).withColumn(
        "product_share_change", F.col("product_share_last") - F.col("product_share_first")
    )
