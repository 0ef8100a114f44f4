"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

Every document gets counts of its words, symbols and repetitions, and from
them a few scores that are high for poor text.  A rule rejects documents whose
score exceeds a cutoff.  For every stratum (language) and rule, all cutoffs of a
grid are tested on the labelled good documents: had a cutoff a true rate of
false rejections above ``risk`` / number of rules, as few as were seen would
have a probability of at most ``doubt`` / number of tests (exact binomial tail,
Bonferroni correction).  Of the cutoffs that pass, a rule takes the one that
catches the most poor documents, each good one lost counting ``price`` times;
if none passes or pays, it rejects nothing.  So with probability ``1 - doubt``
the rules together reject at most ``risk`` of the good documents of any stratum.

All of it is DataFrame and SQL expressions.  Null texts have no words.  Strata
without labels, a null language among them, keep all that the base limits keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_lake.llm.common import BLANKS, stored, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
RISK = 0.03
DOUBT = 0.05
#: Poor documents that must be caught for each good one lost.
PRICE = 10
#: Scores that are high for poor text, per rule.
SCORES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Cutoffs tried for every score: 0.00, 0.01 ... 1.00.
STEPS = 100


def with_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines (those with a word), n_dup_lines and n_repeat_words.

    They take the place of columns of those names.

    Repeated words are those inside a window of three words that occurs twice
    or more in the text.  Windows are sorted by their hash and place, so that equal
    ones become neighbours, and neighbours with equal hashes are compared word by word.
    """
    docs, text = docs.drop(*COUNTS), F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    plain = docs.select(
        "*", words_of(F.col("text")).alias("_words"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
    )
    windows = plain.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_windows",
        F.expr("""sort_array(transform(if(n_words < 3, array(), sequence(0, cast(n_words as int) - 3)),
            i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as hash, i as at)))"""),
    )
    same = """x.hash = y.hash and _words[x.at] = _words[y.at] and _words[x.at + 1] = _words[y.at + 1] and _words[x.at + 2] = _words[y.at + 2]"""
    pairs = F.expr(f"""zip_with(slice(_windows, 1, greatest(size(_windows) - 1, 0)), slice(_windows, 2, greatest(size(_windows) - 1, 0)),
        (x, y) -> if({same}, array(x.at, y.at), null))""")
    places = windows.withColumn("_places", F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull())))))
    covered = F.expr("""aggregate(_places, struct(0L as n, -3 as last),
        (state, at) -> struct(state.n + least(3, at - state.last) as n, at as last), state -> state.n)""")
    return places.withColumn("n_repeat_words", covered).drop("_words", "_windows", "_places")


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, exact to double precision from 16 on and by table below."""
    x = n.cast("double") + 1
    small = F.element_at(F.array(*[F.log(F.factorial(F.lit(k))) for k in range(17)]), F.least(n, F.lit(16)).cast("int") + 1)
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 16, small).otherwise(series)


def binomial_tail(seen: Column, n: Column, risk: float) -> Column:
    """P(X <= seen) for X binomial with ``n`` trials of probability ``risk``.

    The largest term comes from logarithms, the smaller ones by recurrence.
    """
    first = _log_factorial(n) - _log_factorial(seen) - _log_factorial(n - seen) + seen * F.log(F.lit(risk)) + (n - seen) * F.log1p(F.lit(-risk))
    odds = (1 - risk) / risk
    steps = F.when(seen > 0, F.sequence(F.lit(0).cast("long"), seen - 1)).otherwise(F.array().cast("array<long>"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def down(state: Column, k: Column) -> Column:
        term = state["term"] * (seen - k) / (n - seen + k + 1) * odds
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    return F.when(seen >= n * risk, F.lit(1.0)).otherwise(F.exp(first) * F.aggregate(steps, start, down, lambda state: state["total"]))


def cutoffs(
    scored: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, doubt: float = DOUBT, price: float = PRICE
) -> DataFrame:
    """(stratum, rule, cutoff) of the rules that are proven safe and worth having.

    ``labels`` has doc_id and quality, 1 for good and 0 for poor; documents
    with contradictory labels count as good.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("good")).where("good in (0, 1)")
    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), F.ceil(F.expr(score) * STEPS).alias("step")) for rule, score in SCORES.items()])
    held = scored.join(known, "doc_id").where(F.col(stratum).isNotNull()).select(F.col(stratum).alias("stratum"), "good", F.explode(steps).alias("s"))
    counts = held.groupBy("stratum", "s.rule", F.least("s.step", F.lit(STEPS + 1)).alias("step")).agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("poor"),
    )
    totals = counts.groupBy("stratum", "rule").agg(F.sum("good").alias("n"), F.collect_list(F.struct("step", "good", "poor")).alias("held"))
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy("rule")))
    tried = totals.withColumn("tests", strata * len(SCORES) * (STEPS + 1)).withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(STEPS))))

    def above(kind: str) -> Column:
        return F.aggregate("held", F.lit(0).cast("long"), lambda total, h: total + F.when(h["step"] > F.col("at"), h[kind]).otherwise(0))

    tried = tried.withColumn("lost", above("good")).withColumn("gain", above("poor") - price * F.col("lost"))
    proven = tried.where(binomial_tail(F.col("lost"), F.col("n"), risk / len(SCORES)) <= doubt / F.col("tests"))
    return proven.where("gain > 0").groupBy("stratum", "rule").agg((F.max_by("at", F.struct("gain", "at")) / STEPS).alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """doc_id and stratum of every document with its counts, base_failed and kept.

    ``base_failed`` marks texts under 50 words and those where over half of
    the words are repeated.  ``kept`` is false for them and for documents
    above a proven cutoff.
    """
    narrow = stored(with_counts(docs.select("doc_id", stratum, "text")).drop("text"), "document-counts")
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    rules = cutoffs(narrow.where(~failed), labels, stratum, risk, doubt).groupBy("stratum").pivot("rule", list(SCORES)).agg(F.first("cutoff"))
    # A stratum has a rule only if hundreds of its labels prove it, so the table of rules is small.
    judged = narrow.join(F.broadcast(rules), F.col(stratum) == F.col("stratum"), "left")
    beyond = F.lit(False)
    for rule, score in SCORES.items():
        beyond = beyond | F.coalesce(F.ceil(F.expr(score) * STEPS) > F.round(F.col(rule) * STEPS), F.lit(False))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~beyond).drop("stratum", *SCORES)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    Rows that share an id, or have none, stay together if one of them is good.
    """
    kept = judge(docs, labels).where("kept").select(F.col("doc_id").alias("_good"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_good")), "left_semi")


def quality_table(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its counts, base_failed and kept."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(docs, labels).select("doc_id", *counts, "base_failed", "kept")
