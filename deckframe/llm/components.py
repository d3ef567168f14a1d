"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every identifier in ``links(a, b)``.

    The component is the smallest identifier that links reach.  Each pass
    points every node, then every node's neighbours, at the smallest neighbour
    (alternating large and small stars, Kiveris et al., SoCC 2014); links with
    themselves and repeated links change nothing.  Minima are taken before the
    shuffles, so the centre of a large star stays cheap.  Every pass is
    checkpointed in the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = links.where("a <> b").select(high, low).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        # Checkpointed, so that adaptive execution can split the join at the centre of a star.
        least = least.select("high", F.least("high", "least").alias("least")).checkpoint()
        large = (edges.select(F.col("low").alias("high"), F.col("high").alias("to"))
                 .join(least, "high").select(F.col("to").alias("high"), F.col("least").alias("low")))
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = (large.join(roots, "high").where(F.col("low") != F.col("root"))
                 .select(F.col("low").alias("high"), F.col("root").alias("low")))
        edges = roots.select("high", F.col("root").alias("low")).union(small).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
            .union(edges.select("low", "low").distinct()))
