"""Who sends traffic and from where: user agents and referrers of Combined-format lines.

Combined format appends ``"referrer" "user-agent"`` to a line.  Both are
read from accepted lines only, with built-in expressions, and counted with
partial aggregation, so a dominant agent or referrer is combined per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.operators.parse import PARSED_LINES_SQL, classify_lines

# Text between quotes; servers write a quote inside it as \".
QUOTED = r'([^"\\]*+(?:\\.[^"\\]*+)*+)'

# The Combined-format tail after status and size: referrer, then user agent.
COMBINED_TAIL = rf'" [0-9]{{3}} (?:[0-9]+|-) "{QUOTED}" "{QUOTED}"\s*\z'

# The family is the agent's first product name: the text before its first '/' or blank.
FAMILY = r"^([^/ ]+)"

# A referrer's host: after the scheme, up to the next '/', ':' or '?'.
REFERRER_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)"


def combined_tails(lines: DataFrame) -> DataFrame:
    """Accepted Combined-format lines: client_ip, referrer, agent."""
    tagged = classify_lines(lines, keys=[])
    combined = tagged.where(F.col("__reason").isNull() & F.col("__line").rlike(COMBINED_TAIL))
    return combined.select(
        "client_ip",
        F.regexp_extract("__line", COMBINED_TAIL, 1).alias("referrer"),
        F.regexp_extract("__line", COMBINED_TAIL, 2).alias("agent"),
    )


def _count_with_clients(df: DataFrame, key: str) -> DataFrame:
    per_client = df.groupBy(key, "client_ip").agg(F.count(F.lit(1)).alias("requests"))
    return per_client.groupBy(key).agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"))


def user_agent_families(lines: DataFrame) -> DataFrame:
    """Requests and distinct clients per user-agent family ('-' when the agent is absent or '-')."""
    tails = combined_tails(lines)
    family = F.regexp_extract("agent", FAMILY, 1)
    named = tails.select("client_ip", F.when((F.col("agent") == "-") | (family == ""), F.lit("-")).otherwise(family).alias("family"))
    return _count_with_clients(named, "family")


def referrer_domains(lines: DataFrame) -> DataFrame:
    """Requests and distinct clients per referring host ('(direct)' for '-' or an empty referrer)."""
    tails = combined_tails(lines)
    host = F.lower(F.regexp_extract("referrer", REFERRER_HOST, 1))
    named = tails.select(
        "client_ip",
        F.when(F.col("referrer").isin("-", ""), F.lit("(direct)")).when(host == "", F.lit("(other)")).otherwise(host).alias("referrer_domain"),
    )
    return _count_with_clients(named, "referrer_domain")


# Reference SQL (DuckDB, over a view ``log_lines``), whose patterns never go back and need no possessive marks.
_TAIL = COMBINED_TAIL.replace("*+", "*")
_TAILS_SQL = f"""
SELECT c AS client_ip, regexp_extract(value, '{_TAIL}', 1) AS referrer, regexp_extract(value, '{_TAIL}', 2) AS agent
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL AND regexp_matches(value, '{_TAIL}')
"""

USER_AGENT_FAMILIES_SQL = f"""
SELECT CASE WHEN agent = '-' OR regexp_extract(agent, '{FAMILY}', 1) = '' THEN '-'
            ELSE regexp_extract(agent, '{FAMILY}', 1) END AS family,
       count(*) AS requests, count(DISTINCT client_ip) AS clients
FROM ({_TAILS_SQL}) GROUP BY 1
"""

REFERRER_DOMAINS_SQL = f"""
SELECT CASE WHEN referrer IN ('-', '') THEN '(direct)'
            WHEN regexp_extract(referrer, '{REFERRER_HOST}', 1) = '' THEN '(other)'
            ELSE lower(regexp_extract(referrer, '{REFERRER_HOST}', 1)) END AS referrer_domain,
       count(*) AS requests, count(DISTINCT client_ip) AS clients
FROM ({_TAILS_SQL}) GROUP BY 1
"""
