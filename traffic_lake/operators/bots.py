"""Flagging clients whose traffic looks automated.

Signals, all computed as distributed aggregates:

* ``bot_agent_share`` - of the client's Combined-format lines (read from the
  raw log lines), the share whose user agent announces automation; a
  strong majority (``agent_share``) marks the client;
* ``volume_ratio``  - the client's requests over the median client's; a
  crawler sends orders of magnitude more than a person (``heavy``);
* ``peak_minute_hits`` - the most requests in one wall-clock minute; more
  than ``burst`` is beyond human clicking;
* ``static_share``  - browsers fetch stylesheets, scripts and images, so a
  busy client that never does is likely a script;
* ``gap_cv``        - the coefficient of variation of the gaps between a
  client's consecutive requests (same session); near 0 means clockwork
  polling.  Gaps are found with the time-slice method, so no window spans
  a whole client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.functions.calendar import minute_of
from traffic_lake.functions.paths import is_static
from traffic_lake.operators.sessions import with_previous

# The user agent is the last quoted field of a Combined-format line.
AGENT_PATTERN = r'"[^"]*" "([^"]*)"\s*\z'

# Words that automated user agents announce themselves with.
BOT_AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|probe|monitor|fetch|curl|wget|python|java/|go-http|headless)"


def declared_agents(lines: DataFrame) -> DataFrame:
    """Per client: lines naming a user agent, and the share of them that look automated."""
    agent = F.regexp_extract(F.col("value"), AGENT_PATTERN, 1)
    client = F.regexp_extract(F.col("value"), r"^(\S+) ", 1)
    tagged = lines.select(client.alias("client_ip"), agent.alias("agent")).where(
        (F.col("client_ip") != "") & (F.col("agent") != "") & (F.col("agent") != "-")
    )
    per_client = tagged.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("agent_lines"), F.count_if(F.col("agent").rlike(BOT_AGENT_PATTERN)).alias("bot_agent_lines")
    )
    return per_client.select("client_ip", (F.col("bot_agent_lines") / F.col("agent_lines")).alias("bot_agent_share"))


def client_signals(requests: DataFrame, session_gap: int = 1800) -> DataFrame:
    """Per client: hits, peak requests in one minute, static share, and gap regularity."""
    per_minute = (
        requests.where(F.col("local_time").isNotNull())
        .groupBy("client_ip", minute_of(F.col("local_time")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("client_ip")
        .agg(F.max("n").alias("peak_minute_hits"))
    )
    totals = requests.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("hits"), F.avg(is_static(F.col("endpoint")).cast("double")).alias("static_share")
    )
    gaps = with_previous(requests).select("client_ip", (F.col("__t") - F.col("__prev_t")).alias("gap"))
    gaps = gaps.where(F.col("gap").isNotNull() & (F.col("gap") <= session_gap))
    regularity = gaps.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("gaps"), F.try_divide(F.stddev_pop("gap"), F.avg("gap")).alias("gap_cv")
    )
    return totals.join(per_minute, "client_ip", "left").join(regularity, "client_ip", "left")


def bot_client_detection(
    requests: DataFrame,
    lines: DataFrame,
    burst: int = 60,
    min_hits: int = 50,
    regular_cv: float = 0.2,
    min_gaps: int = 20,
    agent_share: float = 0.8,
    heavy: float = 50.0,
) -> DataFrame:
    """One row per client with its signals, ``is_bot`` and the ``reasons`` that fired."""
    signals = client_signals(requests).join(declared_agents(lines), "client_ip", "left")
    # One number, from a partially aggregated sketch over per-client counts.
    per_client = requests.groupBy("client_ip").agg(F.count(F.lit(1)).alias("hits"))
    median = per_client.agg(F.percentile_approx("hits", 0.5)).first()[0] or 1
    signals = signals.withColumn("volume_ratio", F.col("hits") / F.lit(float(median)))
    reasons = F.array_compact(
        F.array(
            F.when(F.coalesce(F.col("bot_agent_share"), F.lit(0.0)) >= agent_share, F.lit("declared_bot")),
            F.when(F.col("volume_ratio") >= heavy, F.lit("heavy")),
            F.when(F.col("peak_minute_hits") > burst, F.lit("burst")),
            F.when((F.col("hits") >= min_hits) & (F.col("static_share") == 0), F.lit("no_assets")),
            F.when((F.col("gaps") >= min_gaps) & (F.col("gap_cv") < regular_cv), F.lit("regular")),
        )
    )
    return signals.select(
        "client_ip",
        "hits",
        F.coalesce("peak_minute_hits", F.lit(0).cast("bigint")).alias("peak_minute_hits"),
        "static_share",
        "gap_cv",
        "bot_agent_share",
        "volume_ratio",
        (F.size(reasons) > 0).alias("is_bot"),
        reasons.alias("reasons"),
    )
