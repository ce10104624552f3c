"""Quality rules: text statistics and robust multivariate outliers.

Documents are described by a few statistics of their whole text.  After two
base rules, each language and source gets a minimum-covariance-determinant
estimate of where its documents lie: from two starts, the three quarters of
the documents nearest to the current centre are taken again and again, which
never raises the determinant of their covariance, and the start that ends in
the smaller one counts.  A document far from the centre, by its Mahalanobis
distance, is rejected.  Everything is a DataFrame expression or aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.llm.expressions import let, without
from firmlens.llm.storage import staged
from firmlens.operators.joins import broadcast_if_small

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Transformed statistics, and the standard deviation that each has at least:
# differences within a few of these are never a reason to reject.
FEATURES = {"x0": 0.05, "x1": 0.08, "x2": 0.04, "x3": 0.06}
PSEUDO_WORDS = 50


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(at, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        """Sum of the windows' lengths without what the next one covers."""
        steps = F.transform(places, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(places, j + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, s: total + s)

    def repeats(keys: Column) -> Column:
        entries = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def places(e: Column) -> Column:
            same = F.filter(e, lambda x, j: (F.get(e, j - 1)["k"] == x["k"]) | (F.get(e, j + 1)["k"] == x["k"]))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        found = let(entries, lambda e: let(places(e), covered))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), found).otherwise(F.lit(0).cast("bigint"))

    counted = let(hashed, lambda h: let(windows(h), repeats))
    return F.when(F.size(words) >= WINDOW, counted).otherwise(F.lit(0).cast("bigint"))


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of each whole text: n_words, word_chars (code points
    in words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line) and n_repeat_words (words in five-word windows that occur twice or
    more in the text).  Words are runs without ASCII white space; a null text
    has none."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    body = F.btrim(whole, F.lit(SPACES))
    words = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "[ \t-\r]+"))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counts = let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    made = {
        "n_words": F.col("counts.n_words"),
        "word_chars": F.length(without(whole, SPACES)).cast("bigint"),
        "n_symbols": F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": F.col("counts.n_repeat_words"),
    }
    others = [F.col(f"`{c}`") for c in df.columns if c not in made and c != "counts"]
    return df.withColumn("counts", counts).select(*others, *[c.alias(n) for n, c in made.items()])


def _features() -> dict[str, Column]:
    """Rates per word, drawn towards those of clean prose by ``PSEUDO_WORDS``
    words so that short texts don't stand out by chance."""
    words = F.col("n_words") + PSEUDO_WORDS
    return {
        "x0": F.log((F.col("word_chars") + 5.5 * PSEUDO_WORDS) / words),
        "x1": F.sqrt(F.col("n_symbols") / words),
        "x2": F.sqrt(F.col("n_dup_lines") / words),
        "x3": F.col("n_repeat_words") / words,
    }


def _chi2(x: float, half: int) -> float:
    """Distribution function of chi-square with 2 * half degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half))


def _chi2_quantile(p: float, half: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        low, high = ((low + high) / 2, high) if _chi2((low + high) / 2, half) < p else (low, (low + high) / 2)
    return low


def _squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance, squared, by forward substitution in the Cholesky
    factor (columns l_i_j) of the covariance."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    total = solved[0] * solved[0]
    for y in solved[1:]:
        total = total + y * y
    return total


def _factored(found: DataFrame, names: list[str]) -> DataFrame:
    """Replace covariances c_i_j by their Cholesky factor l_i_j."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    for i, j in pairs:
        value = F.col(f"c_{i}_{j}")
        for k in range(j):
            value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        found = found.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    return found.drop(*[f"c_{i}_{j}" for i, j in pairs])


def _estimates(rows: DataFrame, keys: list[str], names: list[str], scale: float) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's rows."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = [F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)]
    sums += [(F.covar_pop(names[i], names[j]) * scale + (FEATURES[names[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in pairs]
    return _factored(rows.groupBy(*keys).agg(*sums), names)


def robust_estimates(rows: DataFrame, names: list[str], steps: int = 4, share: float = 0.75) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``grp``.

    ``share`` of a group's rows make up the subset.  One start measures
    distances from the medians in units of the spread of the middle half, the
    other from the mean by the full covariance.
    """
    half = len(names) // 2
    bound = _chi2_quantile(share, half)
    scale = share / _chi2(bound, half + 1)  # makes the subset's covariance that of all rows, were they normal
    quartiles = [F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, n in enumerate(names)]
    middle = rows.groupBy("grp").agg(*quartiles)
    spread = {f"l_{i}_{i}": F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(FEATURES[n])) for i, n in enumerate(names)}
    zeros = {f"l_{i}_{j}": F.lit(0.0) for i in range(len(names)) for j in range(i)}
    centres = {f"m_{i}": F.col(f"q_{i}")[1] for i in range(len(names))}
    robust = middle.withColumns(centres | spread | zeros).withColumn("start", F.lit(0))
    plain = _estimates(rows, ["grp"], names, 1.0).withColumn("start", F.lit(1))
    columns = ["grp", "start", *centres, *[f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)]]
    found = staged(robust.select(columns).union(plain.select(columns)), "estimates")
    for _ in range(steps):
        measured = rows.join(broadcast_if_small(found), "grp").select("grp", "start", *names, _squared_distance(names).alias("d"))
        near = staged(measured.groupBy("grp", "start").agg(F.percentile_approx("d", share, 1000).alias("limit")), "estimates")
        subset = measured.join(broadcast_if_small(near), ["grp", "start"]).where("d <= limit")
        found = staged(_estimates(subset, ["grp", "start"], names, scale).select(columns), "estimates")
    size = F.lit(1.0)
    for i in range(len(names)):
        size = size * F.col(f"l_{i}_{i}")
    best = found.groupBy("grp").agg(F.min_by("start", F.struct(size, "start")).alias("start"))
    return found.join(best, ["grp", "start"]).drop("start")


def _blended(own: DataFrame, wider: DataFrame, key: str, n: str, names: list[str], equal_size: int) -> DataFrame:
    """Estimates of groups, each drawn towards that of the wider group named
    by ``key`` as if this had ``equal_size`` documents, the group's own ``n``."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    figures = [f"m_{i}" for i in range(len(names))] + [f"l_{i}_{j}" for i, j in pairs]
    wide = wider.select(F.col("grp").alias(key), F.struct(*figures).alias("wide"))
    weight = F.col(n) / (F.col(n) + equal_size)
    mix = lambda a, b: weight * a + (1 - weight) * b

    def covariance(i: int, j: int, of: str) -> Column:
        total = F.lit(0.0)
        for k in range(j + 1):
            total = total + F.col(f"{of}l_{i}_{k}") * F.col(f"{of}l_{j}_{k}")
        return total

    apart = lambda i: F.col(f"m_{i}") - F.col(f"wide.m_{i}")
    joined = own.join(wide, key).select(
        *[c for c in own.columns if c not in figures],
        *[mix(F.col(f"m_{i}"), F.col(f"wide.m_{i}")).alias(f"m_{i}") for i in range(len(names))],
        *[(mix(covariance(i, j, ""), covariance(i, j, "wide.")) + weight * (1 - weight) * apart(i) * apart(j)).alias(f"c_{i}_{j}") for i, j in pairs])
    return _factored(joined, names)


def judge(stats: DataFrame, lang: str = "lang", source: str = "source", probability: float = 0.99999, equal_size: int = 200) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with the columns
    of ``with_statistics``, which are read several times.

    A text fails the base rules with fewer than 10 words or with over a fifth
    of its words in repeated windows.  Of the others, one is rejected if its
    squared distance exceeds the chi-square quantile of ``probability``.  A
    null language or source is a value like any other.  The estimate of each
    language and source is drawn towards that of the language, and this one
    towards that of all documents, with the weight of ``equal_size``
    documents: the fewer a group has, the more it is judged by the others.
    """
    others = [c for c in stats.columns if c not in ("base_failed", "distance", "kept", "own", *FEATURES)]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = stats.select(*[F.col(f"`{c}`") for c in others], failed.alias("base_failed")).withColumns(_features())
    by_source, by_lang = F.to_json(F.struct(F.col(f"`{lang}`").alias("l"), F.col(f"`{source}`").alias("s"))), F.to_json(F.struct(F.col(f"`{lang}`").alias("l"), F.lit(True).alias("all")))
    rows = rows.withColumn("own", by_source)

    names = list(FEATURES)
    groups = F.array(F.col("own"), by_lang, F.lit("all"))
    judged = staged(rows.where("NOT base_failed").select(groups.alias("groups"), *names), "quality-features")
    found = staged(robust_estimates(judged.select(F.explode("groups").alias("grp"), *names), names), "estimates")
    sizes = judged.groupBy("groups").agg(F.count("*").alias("n")).select(F.get("groups", 0).alias("own"), F.get("groups", 1).alias("lang"), "n")
    langs = sizes.groupBy("lang").agg(F.sum("n").alias("n")).withColumn("every", F.lit("all"))
    by_lang = _blended(langs.join(found, langs["lang"] == found["grp"]).drop("lang"), found, "every", "n", names, equal_size)
    blended = _blended(sizes.join(found, sizes["own"] == found["grp"]).drop("grp"), by_lang, "lang", "n", names, equal_size).drop("lang", "n")
    limit = _chi2_quantile(probability, len(names) // 2)
    rows = rows.join(broadcast_if_small(staged(blended, "estimates")), "own", "left").withColumn("distance", F.when(~F.col("base_failed"), _squared_distance(names)))
    kept = ~F.col("base_failed") & ~F.coalesce(F.col("distance") > limit, F.lit(False))
    return rows.select(*[F.col(f"`{c}`") for c in others], "base_failed", "distance", kept.alias("kept"))
