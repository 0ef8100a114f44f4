"""Folds endpoints that differ only in varying parts, such as ids, into templates like ``/img/{}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.functions.paths import request_path
from traffic_lake.operators.filters import is_server_error
from traffic_lake.sources.tables import stored_small

MANY = 50


def endpoint_templates(requests: DataFrame, many: int = MANY, least_percent: int = 1) -> DataFrame:
    """Per template its different paths, requests (``hits``) and 5xx answers.

    Paths (without query strings) are cut at every ``/``.  A segment of digits
    alone varies.  Where more than ``many`` different segments follow the same template
    segments, those with less than ``least_percent`` of the requests there vary too.

    Requests reduce to one row per path.  The tree of segments grows one level per step: each
    step only counts the segments that follow each beginning and stores, for beginnings
    with many, the few that stay.  Beginnings shared by at most ``many`` paths
    need no further look, so that steps end soon however deep single paths are.
    """
    paths = requests.where(F.col("endpoint").isNotNull()).groupBy(request_path(F.col("endpoint")).alias("path")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(is_server_error()).alias("server_errors")
    )
    digits = r"^[0-9]+\\z"
    open_paths = stored_small(paths.select("hits", "server_errors", F.split("path", "/").alias("rest"), F.array().cast("array<string>").alias("done")), "paths")
    finished = None
    while True:
        segments = open_paths.where(F.size("rest") > 0).groupBy("done", F.col("rest")[0].alias("segment")).agg(
            F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("paths")
        )
        segments = stored_small(segments, "segments")
        places = segments.groupBy("done").agg(
            F.count(F.lit(1)).alias("different"), F.sum("hits").alias("all_hits"), F.sum("paths").alias("all_paths")
        )
        crowded = places.where(F.col("all_paths") > many)
        # At most 100 / least_percent segments of a place can stay.
        frequent = segments.join(crowded, "done").where((F.col("different") > many) & (F.col("hits") * 100 >= least_percent * F.col("all_hits")))
        staying = frequent.groupBy("done").agg(F.collect_list("segment").alias("staying"))
        rules = stored_small(crowded.join(staying, "done", "left").select("done", (F.col("different") > many).alias("folds"), "staying"), "segment-rules")
        ruled = open_paths.join(rules, "done", "left")
        plain = F.expr(f"concat(done, transform(rest, part -> if(part rlike '{digits}', '{{}}', part)))")
        ended = ruled.where(F.col("folds").isNull() | (F.size("rest") == 0)).select("hits", "server_errors", F.array_join(plain, "/").alias("template"))
        finished = ended if finished is None else finished.unionByName(ended)
        if rules.isEmpty():
            break
        stays = F.expr(f"rest[0] not rlike '{digits}' and (not folds or coalesce(array_contains(staying, rest[0]), false))")
        segment = F.when(stays, F.col("rest")[0]).otherwise(F.lit("{}"))
        grown = ruled.where(F.col("folds").isNotNull() & (F.size("rest") > 0)).select(
            "hits", "server_errors", F.expr("slice(rest, 2, size(rest))").alias("rest"), F.concat("done", F.array(segment)).alias("done")
        )
        open_paths = stored_small(grown, "paths")
    return finished.groupBy("template").agg(
        F.count(F.lit(1)).alias("paths"), F.sum("hits").alias("hits"), F.sum("server_errors").alias("server_errors")
    )
