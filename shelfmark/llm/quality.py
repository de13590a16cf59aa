"""Quality rules: a decision list learned from labelled documents.

Each document gets a few interpretable statistics. A fixed base rule rejects
texts that are too short or mostly repetition. Sequential covering then learns
an ordered list of rules, each a conjunction of thresholds, from labelled
documents, and the list is applied as one Spark ``CASE`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.text import NOT_WHITE, let, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LABELLED = 20_000   # labelled documents a fit reads at most
BINS = 32               # thresholds tried per statistic
MAX_RULES = 12
MIN_PRECISION = 0.98    # of a rule, on the rows held back for pruning
MIN_COVERED = 5

# The statistics that rules may test, as shares that do not depend on length.
STATISTICS = {
    "symbols_per_word": "n_symbols / n_words",
    "chars_per_word": "word_chars / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "distinct_words": "n_distinct_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "capitals": "n_capitals / word_chars",
    "marks": "n_marks / word_chars",
}


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool          # value > threshold, else value <= threshold
    threshold: float

    def column(self) -> Column:
        c = F.col(self.statistic)
        return c > self.threshold if self.above else c <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Rejects a document when all its conditions hold."""
    conditions: tuple[Condition, ...] = field(default_factory=tuple)

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, (c.column() for c in self.conditions))


def repeated_windows(tokens: Column) -> Column:
    """The three-word windows that occur at least twice (hash ``h``, start
    ``i``). Sorting brings equal windows together; texts without any skip it."""
    hashes = let(tokens, lambda w: F.when(F.size(w) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))))
    same = lambda rows, x, i: F.coalesce(F.get(rows, i)["h"] == x["h"], F.lit(False))
    ordered = lambda hs: F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) < F.size(hs), let(
        ordered(hs), lambda rows: F.filter(rows, lambda x, i: same(rows, x, i - 1) | same(rows, x, i + 1)))))


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: ``row`` (a struct of all input columns, so names
    never clash), the counts and the statistics of its whole ``text``.

    A null text counts as empty: all counts are 0 and all shares null.
    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text, the first occurrence included.
    """
    d = (
        docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("body"))
        .withColumn("words", words(F.col("body")))
        .withColumn("lines", F.filter(F.split("body", "\n"), lambda x: x.rlike(NOT_WHITE)))
        .withColumn("repeats", repeated_windows(F.col("words")))
    )
    covered = F.flatten(F.transform("repeats", lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    kept_only = lambda pattern: F.length(F.regexp_replace("body", pattern, "")).cast("long")
    counts = d.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        kept_only(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.size("lines").cast("long").alias("n_lines"),
        kept_only(r"\P{Lu}+").alias("n_capitals"),
        kept_only(r"[\p{L}\p{M}\p{N}\s]+").alias("n_marks"),
    )
    share = lambda spec: F.expr("try_divide({}, {})".format(*spec.split(" / ")))
    return counts.select("*", *(share(v).alias(k) for k, v in STATISTICS.items()))


def base_failed() -> Column:
    """Too short, or more than half of the words repeat earlier passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn the rejecting rules from ``labels`` (doc_id, quality 0 or 1).

    At most ``max_labelled`` labelled documents are read, chosen by a hash of
    their id. Their statistics are cut at quantiles, so the driver receives one
    small row of bin numbers per document. Without labels of both kinds the
    list is empty and only the base rule applies.
    """
    chosen = (
        labels.filter("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    # The chosen ids are few by their bound. The text is tied to the label, so that only labelled texts are measured.
    known = docs.select("doc_id", "text").join(
        F.broadcast(chosen.withColumnRenamed("doc_id", "labelled_id")), F.col("doc_id") == F.col("labelled_id")
    ).withColumn("text", F.when(F.col("quality") >= 0, F.col("text")))
    stats = measure(known).filter(~base_failed()).select("row.doc_id", "row.quality", *STATISTICS).persist()
    try:
        cuts = [i / BINS for i in range(1, BINS)]
        quantiles = stats.agg(*(F.percentile_approx(s, cuts, 10_000).alias(s) for s in STATISTICS)).first()
        # Cuts lie midway between neighbouring quantiles, away from either side's rows.
        seen = {s: sorted(set(quantiles[s] or [])) for s in STATISTICS}
        edges = {s: [(a + b) / 2 for a, b in zip(v, v[1:])] for s, v in seen.items()}
        place = lambda s: F.size(F.filter(F.lit(edges[s]).cast("array<double>"), lambda t: F.col(s) > t))
        rows = stats.select(
            F.col("quality"), (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("prune"),
            *(place(s).alias(s) for s in STATISTICS),
        ).groupBy("quality", "prune", *STATISTICS).count().collect()
    finally:
        stats.unpersist()
    data = [(r["quality"] == 0, r["prune"], tuple(r[s] for s in STATISTICS), r["count"]) for r in rows]
    return cover(data, edges)


def cover(data: list[tuple[bool, bool, tuple[int, ...], int]], edges: dict[str, list[float]]) -> list[Rule]:
    """Sequential covering over binned rows (bad, for pruning, bins, count).

    A rule grows on two thirds of the rows by the condition with the largest
    information gain, is pruned from its end on the other third, and removes
    the rows that it covers before the next rule is learned.
    """
    names, rules, left = list(edges), [], list(data)
    holds = lambda bins, c: bins[c[0]] > c[1] if c[2] else bins[c[0]] <= c[1]
    covers = lambda rule, bins: all(holds(bins, c) for c in rule)
    while len(rules) < MAX_RULES:
        grow = [r for r in left if not r[1]]
        rule: list[tuple[int, int, bool]] = []
        while (found := best_condition(grow, [len(edges[n]) for n in names])) is not None:
            rule.append(found)
            grow = [r for r in grow if holds(r[2], found)]
        if not rule:
            break
        held = [r for r in left if r[1]]

        def precision(k: int) -> tuple[float, int]:
            hit = [(r[0], r[3]) for r in held if covers(rule[:k], r[2])]
            bad = sum(n for is_bad, n in hit if is_bad)
            return (bad + 0.5) / (sum(n for _, n in hit) + 1), bad

        best = max(range(1, len(rule) + 1), key=lambda k: (*precision(k), -k))
        rule = rule[:best]
        hit = [(r[0], r[3]) for r in left if covers(rule, r[2])]
        bad = sum(n for is_bad, n in hit if is_bad)
        if bad < MIN_COVERED or bad < MIN_PRECISION * sum(n for _, n in hit):
            break
        left = [r for r in left if not covers(rule, r[2])]
        rules.append(Rule(tuple(Condition(names[f], above, edges[names[f]][cut]) for f, cut, above in rule)))
    return rules


def best_condition(rows: list, n_edges: list[int]) -> tuple[int, int, bool] | None:
    """The (statistic, edge, above) with the largest gain in the logarithm of
    precision, weighted by the bad rows it keeps; None when nothing improves."""
    from math import log2

    bad = sum(r[3] for r in rows if r[0])
    total = sum(r[3] for r in rows)
    if not bad or bad == total:
        return None
    best, choice = 1e-9, None
    for f, n in enumerate(n_edges):
        hist = [[0, 0] for _ in range(n + 1)]
        for is_bad, _, bins, count in rows:
            hist[bins[f]][0] += count * is_bad
            hist[bins[f]][1] += count
        p = q = 0
        for cut in range(n):
            p, q = p + hist[cut][0], q + hist[cut][1]
            for above, kept_bad, kept in ((False, p, q), (True, bad - p, total - q)):
                if kept_bad and (gain := kept_bad * (log2(kept_bad / kept) - log2(bad / total))) > best:
                    best, choice = gain, (f, cut, above)
    return choice


def decision(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects the document: 0 for the base
    rule, null when the document is kept."""
    first = F.when(base_failed(), F.lit(0))
    for i, rule in enumerate(rules, 1):
        first = first.when(rule.column(), F.lit(i))
    return first


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """:func:`measure` plus ``base_failed``, ``rejected_by`` and ``kept``."""
    return measure(docs).select(
        "*", base_failed().alias("base_failed"), decision(rules).alias("rejected_by"),
    ).withColumn("kept", F.col("rejected_by").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge(docs, fit_rules(docs, labels)).filter("kept").select("row.*")


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict and counts of every document, with rules fitted to the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rules = fit_rules(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judge(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rejected_by",
    )
