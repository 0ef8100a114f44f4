"""Address ranges that send much of the traffic, also where no single client in them stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.functions.addresses import network_text, with_address_digits
from traffic_lake.sources.tables import stored_small

# Lengths of the ranges looked at, longest first, in hexadecimal digits of 4 bits.
IPV4_DIGITS = [8, 6, 4, 2]
IPV6_DIGITS = [32, 16, 12, 8]


def busy_networks(requests: DataFrame, least_percent: int = 1) -> DataFrame:
    """Ranges with at least ``least_percent`` of all requests outside the smaller ranges already reported.

    IPv4 ranges share 32, 24, 16 or 8 bits, IPv6 ranges 128, 64, 48 or 32.  One
    row per range: network, hits, own_hits (those outside reported smaller ranges)
    and clients (different addresses, however spelled).  Clients that are not
    addresses are left out.

    Requests are counted per client before anything is parsed.  Each level then adds up the
    one below it, so that every step has fewer rows; what a reported range
    has explained is not passed on.
    """
    clients = requests.groupBy("client_ip").agg(F.count(F.lit(1)).alias("hits"))
    parsed = with_address_digits(clients, "client_ip").where(F.col("digits").isNotNull())
    level = parsed.groupBy("digits", (F.length("digits") == 32).alias("ipv6")).agg(F.sum("hits").alias("hits"))
    level = stored_small(level.withColumn("own_hits", F.col("hits")).withColumn("clients", F.lit(1).cast("bigint")), "addresses")
    total = level.agg(F.coalesce(F.sum("hits"), F.lit(0))).first()[0]
    busy = F.col("own_hits") * 100 >= least_percent * total
    reported = level.where(busy)
    for short4, short6 in zip(IPV4_DIGITS[1:], IPV6_DIGITS[1:]):
        shared = F.when(F.col("ipv6"), F.substring("digits", 1, short6)).otherwise(F.substring("digits", 1, short4))
        left = F.when(busy, 0).otherwise(F.col("own_hits"))
        wider = level.groupBy(shared.alias("digits"), "ipv6").agg(
            F.sum("hits").alias("hits"), F.sum(left).alias("own_hits"), F.sum("clients").alias("clients")
        )
        level = stored_small(wider, "address-ranges")
        reported = reported.unionByName(level.where(busy))
    return reported.select(network_text(F.col("digits"), F.col("ipv6")).alias("network"), "hits", "own_hits", "clients")
