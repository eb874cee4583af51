"""URL verdicts: host and path rules first, then a ratio of two character models.

URLs that a rule accepts and URLs that a rule rejects each train a Markov model
of characters.  Its order varies: a character's chance after four characters is
blended with that after three, and so on, by how much each context has been
seen (Witten-Bell).  A URL's score is the difference of its log-likelihoods per
character; the limit is calibrated on all URLs with a rule.
"""
from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.staging import staged

ORDER = 4
ALPHABET = 256  # share of a character never seen: one in this many
BINS = 200  # score steps per unit when the limit is calibrated
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _matching_rule(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, path = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _grams(text: Column) -> Column:
    """Every character with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\n" * ORDER), text)
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(padded, i, F.lit(ORDER + 1))))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """For each gram (gram, accepted, rejected): log of its last character's chance when accepted over that when rejected."""
    lower = None
    for order in range(ORDER + 1):
        own = grams.groupBy(F.substring("gram", ORDER + 1 - order, order + 1).alias("gram")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        context = Window.partitionBy(F.substring("gram", 1, order))  # at most one row per character that follows
        if lower is None:
            own = own.withColumns({"p_accepted": F.lit(1 / ALPHABET), "p_rejected": F.lit(1 / ALPHABET)})
        else:
            own = own.withColumn("shorter", F.substring("gram", 2, order)).join(lower, "shorter")
        for kind in ("accepted", "rejected"):
            seen, kinds = F.sum(kind).over(context), F.sum((F.col(kind) > 0).cast("int")).over(context)
            own = own.withColumn(f"own_{kind}", F.when(seen > 0, (F.col(kind) + kinds * F.col(f"p_{kind}")) / (seen + kinds)).otherwise(F.col(f"p_{kind}")))
        own = staged(own.select("gram", "accepted", "rejected", F.col("own_accepted").alias("p_accepted"), F.col("own_rejected").alias("p_rejected")), f"url-order-{order}")
        lower = own.select(F.col("gram").alias("shorter"), "p_accepted", "p_rejected")
    return own.select("gram", (F.log("p_accepted") - F.log("p_rejected")).alias("ratio"))


def _limit(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs, both counted alike."""
    bins = scored.where("verdict is not null").groupBy(
        F.greatest(F.lit(-10 * BINS), F.least(F.lit(10 * BINS), F.floor(F.col("score") * BINS))).alias("bin")).agg(
        F.sum((F.col("verdict") == "allow").cast("long")).alias("allow"), F.sum((F.col("verdict") == "block").cast("long")).alias("block")).orderBy("bin").collect()
    total = [max(1, sum(r[k] for r in bins)) for k in (1, 2)]
    best, limits, below = -1.0, [0.0], [0, 0]
    if not all(sum(r[k] for r in bins) for k in (1, 2)):
        return 0.0  # only one kind of example: nothing to calibrate with
    for row in bins:
        right = below[1] / total[1] + 1 - below[0] / total[0]
        if right > best + 1e-12:
            best, limits = right, []
        if right > best - 1e-12:
            limits.append(row["bin"] / BINS)
        below = [below[0] + row["allow"], below[1] + row["block"]]
    return limits[len(limits) // 2]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (page_id, url).

    ``rules`` are pairs like ``("example.com/en/", "block")``: the host and its
    subdomains, then the start of the path; the longest that fits decides.  URLs
    without a rule are allowed when their score reaches the calibrated limit.
    A null URL, or one without ``://``, has an empty host and path and scores 0.
    Repeated rows are each returned.
    """
    host, path = _parts("url")
    rule, verdict = _matching_rule(rules)
    own = staged(pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "verdict": verdict}), "url-rules")
    text = F.concat("host", "path")
    urls = own.groupBy("host", "path", "verdict").agg(F.count(F.lit(1)).alias("pages"))
    exploded = urls.select("host", "path", "pages", "verdict", F.explode(_grams(text)).alias("gram"))
    seen = staged(exploded.groupBy("gram").agg(*[F.sum(F.when(F.col("verdict") == v, F.col("pages")).otherwise(0)).alias(name)
                                                 for v, name in (("allow", "accepted"), ("block", "rejected"))]), "url-grams")
    ratios = staged(_log_ratios(seen), "url-ratios")
    scores = staged(exploded.join(ratios, "gram").groupBy("host", "path").agg((F.sum("ratio") / F.count("ratio")).alias("score")), "url-scores")
    scored = own.join(scores, ["host", "path"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    judged = F.when(F.col("score") >= _limit(scored), F.lit("allow")).otherwise(F.lit("block"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")
