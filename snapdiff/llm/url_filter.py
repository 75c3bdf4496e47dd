"""Filter URLs by rules, and by a character language-model ratio where no rule fits.

Two smoothed variable-order Markov models over characters are fitted, one on the URLs that rules
allow and one on those that they block.  A URL is judged by the difference of its log-likelihoods
under the two, divided by its length, against a threshold calibrated on the same labelled URLs.
Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.tables import pages, written

#: (verdict, host, path): a rule fits its host and all subdomains if the path starts with its path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Characters of context, and the weight of the shorter context in the next longer one.
ORDER, BACKOFF = 4, 2.0
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, A_TO_Z, A_TO_Z.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as (verdict, rule), or null."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
        out = F.when(fits, found).otherwise(out)
    return out


def grams(urls: DataFrame, order: int) -> DataFrame:
    """One row for each character of `shown`, as a gram: the character after its context."""
    at = F.explode(F.sequence(F.lit(order + 1), F.length("shown"))).alias("at")
    return urls.select("*", at).withColumn("gram", F.expr(f"substring(shown, at - {order}, {order + 1})"))


def fit_models(counts: DataFrame, order: int = ORDER) -> list[DataFrame]:
    """How likely the last character of a gram is, in allowed and in blocked URLs.

    `counts` has (gram, good, bad) for the grams of order + 1 characters.  Returns a table
    (gram, p_good, p_bad) for each length from 1 to order + 1.  A gram's estimate is its own
    counts, smoothed by `BACKOFF` times the estimate of the gram without its first character.
    """
    total = counts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    models: list[DataFrame] = []
    for size in range(1, order + 2):
        mine = counts.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad")
        )
        if size == 1:  # a character that was never seen counts as one of 256
            mine = mine.select("*", *(F.lit(total[k] or 0).alias(f"all_{k}") for k in ("good", "bad")))
            mine = mine.select("*", F.lit(1 / 256).alias("q_good"), F.lit(1 / 256).alias("q_bad"))
        else:
            context = Window.partitionBy(F.expr(f"left(gram, {size - 1})"))  # a row for each next character
            shorter = models[-1].select(
                F.col("gram").alias("shorter"), F.col("p_good").alias("q_good"), F.col("p_bad").alias("q_bad")
            )
            mine = mine.select(
                "*", *(F.sum(k).over(context).alias(f"all_{k}") for k in ("good", "bad"))
            ).join(shorter, F.expr(f"right(gram, {size - 1})") == F.col("shorter"))
        estimate = "({0} + {1} * q_{0}) / (all_{0} + {1}) as p_{0}"
        models.append(
            mine.selectExpr("gram", *(estimate.format(k, f"{BACKOFF}D") for k in ("good", "bad")))
        )
    return models


def judge_urls(df: DataFrame, url: str = "url", rules=RULES, order: int = ORDER) -> DataFrame:
    """`df` with `host`, `path`, `rule`, `score` and `verdict` (`allow` or `block`).

    A fitting rule decides; `rule` is null where none fits, and `score` then does: at or above 0
    the URL is allowed.  The score is the log-likelihood ratio for each character, less the
    threshold that lies between the two classes' means, nearer to the class that varies less.
    A null or empty URL has score 0, as has every URL where the rules allow or block none at all.
    Existing columns of the added names are replaced.
    """
    df = df.drop("host", "path", "rule", "score", "verdict")
    address = F.col(f"`{url}`")
    host, path = host_of(address), path_of(address)
    urls = df.select(address.alias("_url")).groupBy("_url").agg(F.count("*").alias("n"))
    urls = urls.filter("_url <> ''").withColumn("verdict", longest_rule(host_of(F.col("_url")), path_of(F.col("_url")), rules)["verdict"])
    shown = F.concat(F.lit("\x02" * order), F.translate("_url", A_TO_Z, A_TO_Z.lower()), F.lit("\x03"))
    urls = urls.withColumn("shown", shown)
    spots = grams(urls, order)
    counts = spots.groupBy("gram").agg(
        *(
            F.sum(F.when(F.col("verdict") == kind, F.col("n")).otherwise(0)).alias(name)
            for name, kind in (("good", "allow"), ("bad", "block"))
        )
    )
    counts = written(counts, "url-grams")

    # The last model knows every gram of any URL, as `counts` holds those without a label too.
    known = fit_models(counts, order)[-1].select("gram", (F.log("p_good") - F.log("p_bad")).alias("ratio"))
    scored = written(
        spots.select("_url", "n", "verdict", "gram").join(known, "gram")
        .groupBy("_url", "n", "verdict").agg(F.avg("ratio").alias("ratio")),
        "url-scores",
    )
    class_ = {
        r.verdict: r
        for r in scored.groupBy("verdict")
        .agg((F.sum(F.col("ratio") * F.col("n")) / F.sum("n")).alias("mean"), F.stddev_pop("ratio").alias("sd"))
        .collect()  # one row for each verdict
    }
    good, bad = class_.get("allow"), class_.get("block")
    if good and bad:
        near = (good.sd + 1e-9) / (good.sd + bad.sd + 2e-9)
        score = F.col("ratio") - F.lit(good.mean + (bad.mean - good.mean) * near)
    else:
        score = F.lit(0.0)
    scored = scored.select("_url", score.alias("score"))

    by_rule = longest_rule(host, path, rules)
    return (
        df.join(scored, address == F.col("_url"), "left")
        .drop("_url")
        .withColumns({"host": host, "path": path, "rule": by_rule["rule"], "score": F.coalesce("score", F.lit(0.0))})
        .withColumn("verdict", F.coalesce(by_rule["verdict"], F.when(F.col("score") >= 0, "allow").otherwise("block")))
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, and by which rule."""
    return judge_urls(pages(spark, folder).select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )
