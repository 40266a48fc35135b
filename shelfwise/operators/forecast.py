"""Stock-out risk and stock-change anomaly scores from the version history.

Both are closed-form statistics computed with Spark aggregates: no model is
fitted on the driver and nothing leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.neighbors import with_neighbors
from shelfwise.functions.rules import stock_state
from shelfwise.operators.clean import clean_versions, product_dimension
from shelfwise.operators.history import stock_change_events
from shelfwise.policy import DEFAULT_POLICY, StockPolicy

_LOW_STATES = ("Critical", "High", "Medium")


def stockout_forecast(raw: DataFrame, prior_weight: float = 5.0, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Chance that each product's next version is low on stock.

    A first-order Markov chain over the five stock states with two levels of
    empirical-Bayes shrinkage: the catalogue-wide rate of moving from a state
    to a low state is shrunk toward the overall rate, and each product's own
    rate toward its state's rate, each with ``prior_weight``
    pseudo-observations. Products with short histories, and states never
    seen, fall back on the population.
    """
    v = clean_versions(raw, policy).withColumn("state", stock_state("stock", policy))
    v = with_neighbors(v, "product_id", ["ingestion_time", "source_file"], ["state"])
    v = v.withColumn("is_last", ~F.col("has_next"))
    to_low = F.col("next_state").isin(*_LOW_STATES).cast("double")
    pairs = v.where(F.col("has_next"))
    overall = F.coalesce(pairs.agg(F.avg(to_low)).scalar(), F.lit(0.5))
    alpha = F.lit(prior_weight)
    population = pairs.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_state"), F.sum(to_low).alias("k_state")
    )
    own = pairs.groupBy("product_id", "state").agg(
        F.count(F.lit(1)).alias("n_own"), F.sum(to_low).alias("k_own")
    )
    current = v.where("is_last").select("product_id", "state", "stock", F.col("ingestion_time").alias("as_of"))
    versions = v.groupBy("product_id").agg(F.count(F.lit(1)).alias("versions"))
    j = (
        current.join(population, "state", "left")
        .join(own, ["product_id", "state"], "left")
        .join(versions, "product_id")
        .fillna({"n_own": 0, "k_own": 0.0, "n_state": 0, "k_state": 0.0})
    )
    p_state = (F.col("k_state") + alpha * overall) / (F.col("n_state") + alpha)
    p = (F.col("k_own") + alpha * p_state) / (F.col("n_own") + alpha)
    return j.select(
        "product_id",
        F.col("state").alias("current_state"),
        F.col("stock").alias("current_stock"),
        "as_of",
        "versions",
        F.col("n_own").cast("bigint").alias("observed_transitions"),
        p.alias("p_low_next"),
    )


def stock_anomaly_scores(raw: DataFrame, threshold: float = 3.5, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Robust z-scores of each stock change against its product and its category.

    Uses median and median absolute deviation (approximate percentiles,
    merged map-side) of the change size per product and per category; the
    score is the larger of the two, and a change is flagged above
    ``threshold`` (the usual 3.5 cut for modified z-scores).
    """
    events = stock_change_events(raw, policy)
    cats = product_dimension(raw, policy).select("product_id", "category")
    e = events.join(cats, "product_id", "left")

    def robust(df: DataFrame, key: str, prefix: str) -> DataFrame:
        med = df.groupBy(key).agg(F.percentile_approx("delta", 0.5, 1000).alias(f"{prefix}_median"))
        dev = df.join(med, key).withColumn("_ad", F.abs(F.col("delta") - F.col(f"{prefix}_median")))
        mad = dev.groupBy(key).agg(
            F.percentile_approx("_ad", 0.5, 1000).alias(f"{prefix}_mad"), F.avg("_ad").alias(f"{prefix}_aad")
        )
        return med.join(mad, key)

    p = robust(e, "product_id", "product")
    c = robust(e, "category", "category")
    j = e.join(p, "product_id", "left").join(c, "category", "left")

    def z(prefix: str):
        # A steady series has a median deviation of 0; its mean deviation, of one unit at least, stands in.
        mad = F.col(f"{prefix}_mad")
        scale = F.when(mad > 0, mad / 0.6745).otherwise(F.greatest(1.2533 * F.col(f"{prefix}_aad"), F.lit(1.0)))
        return F.abs(F.col("delta") - F.col(f"{prefix}_median")) / scale

    out = j.select(
        "product_id", "source_file", "changed_at", "category", "prev_stock", "stock", "delta",
        z("product").alias("product_score"), z("category").alias("category_score"),
    )
    score = F.greatest(F.coalesce("product_score", F.lit(0.0)), F.coalesce("category_score", F.lit(0.0)))
    return out.withColumn("score", score).withColumn("is_anomaly", F.col("score") > threshold)


def days_of_cover(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per product: current stock, average daily depletion and how many days the stock lasts.

    Depletion is the sum of stock decreases between consecutive versions over
    the days the product's history spans (at least one); restocks do not
    offset it. ``days_of_cover`` is null when the product never depleted and
    0 when it has no stock left.
    """
    from shelfwise.operators.merge import rebuild_inventory

    events = stock_change_events(raw, policy)
    drained = events.groupBy("product_id").agg(
        F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(0)).cast("bigint").alias("units_depleted")
    )
    span = clean_versions(raw, policy).groupBy("product_id").agg(
        ((F.unix_micros(F.max("ingestion_time")) - F.unix_micros(F.min("ingestion_time"))) / F.lit(86_400_000_000.0))
        .alias("observed_days")
    )
    current = rebuild_inventory(raw, policy).select("product_id", "stock")
    j = current.join(span, "product_id").join(drained, "product_id", "left").fillna({"units_depleted": 0})
    daily = F.col("units_depleted") / F.greatest(F.col("observed_days"), F.lit(1.0))
    cover = F.when(F.col("stock") <= 0, F.lit(0.0)).when(daily > 0, F.col("stock") / daily)
    return j.select("product_id", "stock", "observed_days", "units_depleted",
                    daily.alias("daily_depletion"), cover.alias("days_of_cover"))
