"""URL filters: explicit rules, and boosted trees for what no rule covers.

The trees see lexical features of a URL only: lengths, depth, digit ratio,
character entropy, parameter counts, and how often labelled URLs with the same
host suffix are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.llm.quality_outliers import with_statistics
from firmlens.llm.storage import staged
from firmlens.operators.joins import broadcast_if_small

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ["length", "host_length", "labels", "depth", "digits", "hyphens", "entropy", "parameters", "fragment", "secure", "suffix_rate", "suffix_count"]


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first "://", A-Z in lower case) and ``path`` (up
    to "?" or "#"); both are empty for a null URL or one without "://"."""
    start = F.instr(F.col(f"`{url}`"), "://")
    rest = F.when(start > 0, F.substring(F.col(f"`{url}`"), start + 3, F.length(F.col(f"`{url}`")))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    return df.withColumns({"host": host, "path": F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)})


def with_rule(df: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, or null.

    ``rules`` are (host, path, verdict).  One fits its host and all subdomains
    if the URL's path starts with the rule's.  Meant for lists short enough to
    be part of the query; of equally long rules the first in alphabetical
    order wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, said in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r), reverse=True):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return df.withColumns({"rule": rule, "rule_verdict": verdict})


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    bits = F.transform(F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")), lambda c: -share(c) * F.log2(share(c)))
    return F.aggregate(bits, F.lit(0.0), lambda total, b: total + b)


def with_features(df: DataFrame, suffixes: DataFrame, url: str = "url") -> DataFrame:
    """Add a vector column ``features`` to rows with host and path."""
    whole = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    made = {
        "length": F.length(whole),
        "host_length": F.length("host"),
        "labels": _count(F.col("host"), "."),
        "depth": _count(F.col("path"), "/"),
        "digits": _count(whole, "0123456789") / F.greatest(F.length(whole), F.lit(1)),
        "hyphens": _count(F.col("host"), "-"),
        "entropy": _entropy(whole),
        "parameters": _count(whole, "=&"),
        "fragment": _count(whole, "#"),
        "secure": F.startswith(whole, F.lit("https")).cast("int"),
        "suffix_rate": F.coalesce("s_rate", F.lit(0.5)),
        "suffix_count": F.coalesce("s_count", F.lit(0.0)),
    }
    joined = df.withColumn("s_name", suffix(F.col("host"))).join(suffixes, "s_name", "left")
    values = F.struct(*[c.cast("double").alias(f"f_{n}") for n, c in made.items()])
    flat = joined.withColumn("f_all", values).select(*[F.col(f"`{c}`") for c in df.columns], "f_all.*")
    names = [f"f_{n}" for n in FEATURES]
    return VectorAssembler(inputCols=names, outputCol="features").transform(flat).drop(*names)


def suffix(host: Column) -> Column:
    """What follows the host's last dot."""
    return F.substring_index(host, ".", -1)


def page_verdicts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Label each URL by the text of its page: url and verdict.

    Blocked are pages with fewer than 10 words, with over a fifth of their
    words in repeated five-word windows, or with more than one symbol to ten
    words.  Markup, scripts, styles, comments and navigation don't count.
    Pages without html have no label.
    """
    hidden = r"(?is)<(?:!--.*?-->|(script|style|nav|footer|head)\b.*?</\1\s*>|[^>]*>)"
    text = F.regexp_replace(F.regexp_replace(F.col(f"`{html}`"), hidden, " "), "&(amp|lt|gt);", "&")
    rows = pages.where(F.col(f"`{html}`").isNotNull()).select(F.col(f"`{url}`").alias("url"), text.alias("text"))
    poor = (F.col("n_words") < 10) | (5 * F.col("n_repeat_words") > F.col("n_words")) | (10 * F.col("n_symbols") > F.col("n_words"))
    return with_statistics(rows).select("url", F.when(poor, "block").otherwise("allow").alias("verdict"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None, page_id: str = "page_id", url: str = "url", max_labelled: int = 20_000, trees: int = 15) -> DataFrame:
    """Judge every URL by the longest rule that fits, else by boosted trees.

    ``labelled`` has columns url and verdict (allow or block); without it, the
    trees learn from the URLs that the rules decide, and so repeat the rules
    where these judge whole suffixes.  They are fitted on at
    most ``max_labelled`` of them, those with the smallest hash; how often a
    suffix is blocked is counted over all.  With labels
    of one kind only, that verdict holds for all; with none, URLs are allowed.

    Returns page_id, host, path, rule, verdict, and ``block_score``, the
    trees' probability of "block" where they decide.
    """
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"))
    rows = with_rule(with_host_and_path(rows), rules)
    known = rows.select("url", F.col("rule_verdict").alias("verdict")) if labelled is None else labelled.select("url", "verdict")
    known = known.where("url IS NOT NULL AND verdict IN ('allow', 'block')").distinct()
    known = staged(with_host_and_path(known).withColumn("label", (F.col("verdict") == "block").cast("double")), "labelled-urls")
    suffixes = known.groupBy(suffix(F.col("host")).alias("s_name")).agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("s_rate"), F.log1p(F.count("*")).alias("s_count"))
    suffixes = broadcast_if_small(staged(suffixes, "suffixes"))  # most pages share a few suffixes
    kinds = [r["verdict"] for r in known.select("verdict").distinct().collect()]
    if len(kinds) == 2:
        sample = staged(known.orderBy(F.xxhash64("url"), "url", "verdict").limit(max_labelled), "sampled-urls")
        sample = staged_features(sample, suffixes)
        model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=1, featuresCol="features", labelCol="label").fit(sample)
        judged = model.transform(with_features(rows, suffixes))
        judged = judged.withColumn("block_score", F.when(F.col("rule").isNull(), vector_to_array("probability")[1]))
    else:
        judged = rows.withColumn("block_score", F.when(F.col("rule").isNull(), F.lit(1.0 if kinds == ["block"] else 0.0)))
    verdict = F.coalesce("rule_verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")


def staged_features(known: DataFrame, suffixes: DataFrame) -> DataFrame:
    return with_features(known, suffixes).select("label", "features")
