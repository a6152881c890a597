"""SKUs that an outlet could add to its orders, judged by what comparable outlets buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .quality import spread_join
from .quantiles import exact_quantiles

PEERS = ["Outlet_Type", "Outlet_Size"]


def sku_recommendations(lines: DataFrame, outlets: DataFrame, min_share: float = 0.5) -> DataFrame:
    """SKUs that an outlet has never bought though more than ``min_share`` of its peers have.

    Peers are all outlets in ``lines`` of the same type and size, each counting
    once. ``expected_liters`` is the median of the buyers' mean monthly volumes,
    over the months in which they bought the SKU. ``outlets`` has one row per outlet.
    """
    monthly = lines.groupBy("Outlet_ID", "SKU_ID", "Year", "Month").agg(F.sum("Volume_Liters").alias("liters"))
    means = monthly.groupBy("Outlet_ID", "SKU_ID").agg(F.avg("liters").alias("liters"))
    bought = materialize(means.join(outlets.select("Outlet_ID", *PEERS), "Outlet_ID"), "outlet-skus")

    baskets = bought.groupBy("Outlet_ID", *PEERS).agg(F.collect_set("SKU_ID").alias("_bought"))
    peers = baskets.groupBy(*PEERS).agg(F.count(F.lit(1)).alias("_peers"))
    buyers = bought.groupBy(*PEERS, "SKU_ID").agg(F.count(F.lit(1)).alias("_buyers")).join(peers, PEERS)
    common = buyers.withColumn("peer_share", F.col("_buyers") / F.col("_peers")).where(F.col("peer_share") > min_share)
    liters = exact_quantiles(bought, [*PEERS, "SKU_ID"], "liters", {"expected_liters": 0.5})
    # One short list for each peer group: few SKUs are bought by so many of its outlets.
    offer = F.struct("SKU_ID", "peer_share", "expected_liters")
    offers = common.join(liters, [*PEERS, "SKU_ID"]).groupBy(*PEERS).agg(F.collect_list(offer).alias("_offers"))
    new = F.filter("_offers", lambda x: ~F.array_contains("_bought", x["SKU_ID"]))
    return spread_join(baskets, offers, PEERS, "inner").select("Outlet_ID", F.inline(new))
