"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(item, component) for each end of the links (a, b); component is the smallest item that can be reached.

    Each step replaces links by such to smaller items: first an item's larger
    neighbours are linked with its smallest one, then its smaller neighbours
    are. That ends when all items of a component are linked with its smallest
    alone. There are never more links than at the start, and they soon become
    one for each item. Each step is saved to the shared checkpoint folder. No
    links give no rows.
    """
    least = F.min("b").over(Window.partitionBy("a"))
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        both = links.union(links.select("b", "a"))
        larger = both.select("a", "b", F.least("a", least).alias("low")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = larger.select("a", "b", least.alias("low"))
        pairs = F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        links = saved(smaller.select(pairs.alias("link")).select("link.a", "link.b").where("a <> b").distinct())
    return links.union(links.select("b", "b").distinct()).toDF("item", "component")
