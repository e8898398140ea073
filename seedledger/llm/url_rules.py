"""Filtering URLs by listed rules and by rules mined from labelled URLs.

A list of (host, path) rules decides first.  For the other URLs, combinations of URL
tokens that are frequent among blocked URLs are mined with FP-growth; those that
predict a block with enough confidence over all labelled URLs become rules.  Each rule is
indexed under its rarest token, so a URL is only compared with the few rules that
one of its tokens leads to.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedledger.llm.storage import stored

MIN_CONFIDENCE = 0.9
# Fewest blocked URLs that a rule rests on, whatever the size of the labelled set.
MIN_URLS = 20


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    ``rules`` holds (verdict, host, path).  A rule fits its host and all hosts
    below it where the path starts with the rule's.  Among rules of equal length
    the first one listed wins.
    """
    fits = []
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        same = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(same & path.startswith(rule_path), F.struct(
            F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct tokens: the top-level domain, the words of the other host labels, and
    the path segments that are not numbers."""
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    last = F.size(labels)
    top = F.slice(labels, F.greatest(last, F.lit(1)), 1)
    words = F.split(F.array_join(F.slice(labels, 1, F.greatest(last - 1, F.lit(0))), "-"), "-")
    parts = F.filter(F.split(path, "/"), lambda x: ~x.rlike(r"^[0-9]+(\.[a-z]+)?$"))

    def marked(mark: str, items: Column) -> Column:
        return F.transform(F.filter(items, lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))

    return F.array_sort(F.array_distinct(F.concat(marked("top:", top), marked("word:", words), marked("path:", parts))))


def holders(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``sets`` with each ``rule`` whose tokens are all among their ``tokens``.

    Every rule is found through one token only, its
    rarest among the sets.
    """
    counts = sets.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    index = (rules.select(F.col("tokens").alias("rule"), F.explode("tokens").alias("token")).join(counts, "token")
             .groupBy("rule").agg(F.min_by("token", F.struct("n", "token")).alias("token")))
    return (sets.withColumn("token", F.explode("tokens")).join(index, "token")
            .where(F.size(F.array_except("rule", "tokens")) == 0).drop("token"))


def named_sets(sets: DataFrame, names: DataFrame) -> DataFrame:
    """``items`` for each of the distinct ``tokens`` of ``sets``: the names of its tokens."""
    return (sets.select("tokens", F.explode("tokens").alias("token")).join(names, "token")
            .groupBy("tokens").agg(F.collect_set("name").alias("items")))


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS,
               min_confidence: float = MIN_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """The smallest token combinations that predict a block, and the ``name`` of each ``token``.

    ``labelled`` has ``tokens`` and ``blocked``.  A rule rests on ``min_urls`` blocked
    URLs at least.  Tokens that occur in the same labelled URLs share a name, and a rule's
    ``tokens`` are such names: any token of a name will do.  So many segments that a site's
    URLs have in common are one item, not all their combinations.  Tokens that predict a
    block alone are taken first and left out of the combinations, since a rule that contains
    a smaller one blocks no further URL.
    """
    sets = stored(labelled.groupBy("tokens").agg(F.count("*").alias("n_urls"), F.count_if("blocked").alias("n_blocked")))
    sure = F.col("n_blocked") >= min_confidence * F.col("n_urls")
    totals = [F.sum(n).alias(n) for n in ("n_urls", "n_blocked")]
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "tokens")).alias(f"mark_{seed}") for seed in (1, 2)]
    alike = Window.partitionBy("mark_1", "mark_2")
    single = stored(sets.select("*", F.explode("tokens").alias("token")).groupBy("token").agg(*totals, *marks)
                    .where(F.col("n_blocked") >= min_urls)
                    .select("token", F.min("token").over(alike).alias("name"), sure.alias("sure")))
    names = single.select("token", "name")
    alone = single.where("sure and token = name").select(F.array("name").alias("tokens"))

    open_sets = stored(named_sets(sets, single.where("not sure")))
    baskets = stored(labelled.where("blocked").join(open_sets, "tokens").select("items"))
    n_baskets = baskets.count()
    if n_baskets < min_urls:
        return alone, names
    # Half a URL less, so that rounding never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=(min_urls - 0.5) / n_baskets).fit(baskets)
    frequent = stored(model.freqItemsets.where(F.size("items") > 1).select(F.array_sort("items").alias("tokens")))
    counted = sets.join(open_sets, "tokens").select(F.col("items").alias("tokens"), "n_urls", "n_blocked")
    joint = stored(holders(counted, frequent).groupBy("rule").agg(*totals).where(sure).select(F.col("rule").alias("tokens")))
    implied = holders(joint, joint).where(F.size("rule") < F.size("tokens")).select("tokens")
    return stored(alone.unionByName(joint.join(implied, "tokens", "left_anti"))), names


def match_rules(token_sets: DataFrame, rules: DataFrame, names: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of ``token_sets`` that fit a rule."""
    sets = named_sets(token_sets.select("tokens").distinct(), names)
    return (holders(sets.select(F.col("tokens").alias("of"), F.col("items").alias("tokens")), rules)
            .select(F.col("of").alias("tokens")).distinct())


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame,
               min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row per page: ``row`` (all its columns), ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` needs ``url``; ``labelled`` has ``url`` and ``blocked``.  A listed rule
    decides first.  Other URLs are allowed unless a mined rule blocks them.  A null URL,
    or one without ``://``, has no host, path or tokens and is allowed.  Repeated rows
    are judged alike, and empty tables give an empty result or no mined rules.
    """
    parts = pages.select(F.struct(*pages.columns).alias("row"), host_of(F.col("url")).alias("host"),
                         path_of(F.col("url")).alias("path"))
    listed = parts.select("*", listed_rule(F.col("host"), F.col("path"), rules).alias("listed"),
                          tokens_of(F.col("host"), F.col("path")).alias("tokens"))
    taught = labelled.where("blocked is not null").select(
        tokens_of(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"), "blocked")
    blocked = match_rules(listed.where("listed is null"), *mine_rules(taught, min_urls, min_confidence)).select(F.col("tokens").alias("blocked"))
    return listed.join(blocked, F.col("tokens") == F.col("blocked"), "left").select(
        "row", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", F.when(F.col("blocked").isNotNull(), "block").otherwise("allow")).alias("verdict"))
