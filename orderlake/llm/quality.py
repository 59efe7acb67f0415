"""Quality rules: fixed limits first, then a decision list learned from labelled documents.

The list is ordered: the first rule whose conditions all hold decides. Rules are
found by sequential covering: grow a conjunction of thresholds on some labelled
rows, prune it on the others, drop the rows that it covers and go on.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.llm.words import SPACE, words

#: (statistic, "<=" or ">=", threshold)
Condition = tuple[str, str, float]

_WINDOW = 8


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _repeated_words(w: Column) -> Column:
    """Number of words in windows of eight words that occur twice or more."""
    empty = F.array().cast("array<bigint>")
    starts = F.when(F.size(w) >= _WINDOW, F.sequence(F.lit(1), F.size(w) - _WINDOW + 1)).otherwise(F.array().cast("array<int>"))

    def covered(at: Column) -> Column:
        following = F.concat(F.slice(at, 2, F.size(at)), F.array(F.get(at, F.size(at) - 1) + _WINDOW))
        return F.aggregate(F.zip_with(at, following, lambda a, b: F.least(b - a, F.lit(_WINDOW))), F.lit(0), lambda a, b: a + b)

    def repeated(pairs: Column) -> Column:
        """Start positions whose hash has an equal neighbour among the sorted (hash, position) pairs."""
        n = F.size(pairs)
        nothing = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
        around = F.arrays_zip(
            pairs.alias("own"), F.concat(nothing, F.slice(pairs, 1, n - 1)).alias("last"), F.concat(F.slice(pairs, 2, n), nothing).alias("next")
        )
        same = lambda x: (x["own"]["h"] == x["last"]["h"]) | (x["own"]["h"] == x["next"]["h"])
        return F.array_sort(F.transform(F.filter(around, lambda x: F.coalesce(same(x), F.lit(False))), lambda x: x["own"]["i"]))

    def count(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        some = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some, _let(pairs, lambda p: _let(repeated(p), covered))).otherwise(0)

    return _let(F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, _WINDOW))), empty), count).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over every whole text (null: none).

    ``n_words``, ``word_chars`` (their code points), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    runs of eight that occur twice or more), ``n_capitals`` and ``n_shouts``
    (exclamation marks). Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counts = _let(
        words(whole),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return (
        docs.withColumn("_counts", counts)
        .withColumns({c: F.col(f"_counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")})
        .withColumn("n_symbols", F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_capitals", F.regexp_count(whole, F.lit("[A-Z]")).cast("long"))
        .withColumn("n_shouts", F.regexp_count(whole, F.lit("!")).cast("long"))
        .drop("_counts")
    )


def shares(df: DataFrame) -> DataFrame:
    """Statistics that do not depend on a text's length, for the learned rules."""
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0)).alias(f"{c}_a_word")
    return df.select("*", *(per_word(c) for c in ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts")))


def _holds(row: Row, rule: list[Condition]) -> bool:
    return all(row[c] <= t if way == "<=" else row[c] >= t for c, way, t in rule)


def _counts(rows: list[tuple[Row, bool]], rule: list[Condition]) -> tuple[int, int]:
    hit = [bad for row, bad in rows if _holds(row, rule)]
    return sum(hit), len(hit) - sum(hit)


def learn_rules(rows: list[tuple[Row, bool]], statistics: list[str], least: int = 5, precision: float = 0.8, cuts: int = 16) -> list[list[Condition]]:
    """Ordered rules that single out the rows marked true, by sequential covering.

    Each rule covers at least ``least`` marked rows, and on rows that it was not
    grown on at least a share of ``precision`` of what it covers is marked.
    """
    rules: list[list[Condition]] = []
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    options: list[Condition] = []
    for c in statistics:
        values = sorted(row[c] for row, _ in grow)
        for t in sorted({values[i * (len(values) - 1) // cuts] for i in range(cuts + 1)}) if values else []:
            options += [(c, "<=", t), (c, ">=", t)]
    while True:
        rule: list[Condition] = []
        covered = grow
        good, bad = _counts(covered, rule)
        while good and bad and len(rule) < 4:
            def gain(option: Condition) -> float:
                p, n = _counts(covered, [option])
                return p * (log2(p / (p + n)) - log2(good / (good + bad))) if p else 0.0

            best = max(options, key=gain)
            if gain(best) <= 0:
                break
            rule.append(best)
            covered = [r for r in covered if _holds(r[0], [best])]
            good, bad = _counts(covered, [])
        worth = lambda r: (lambda p, n: (p - n) / (p + n) if p + n else -1.0)(*_counts(prune, r))
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        p, n = _counts(prune, rule)
        if not rule or _counts(grow, rule)[0] < least or p < precision * (p + n) or not p:
            return rules
        rules.append(rule)
        grow, prune = ([r for r in part if not _holds(r[0], rule)] for part in (grow, prune))


def as_column(rules: list[list[Condition]]) -> Column:
    """True where a rule holds: one conditional expression, rules in order."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        fits = F.lit(True)
        for c, way, t in rule:
            fits = fits & (F.col(c) <= t if way == "<=" else F.col(c) >= t)
        verdict = F.when(fits, True).otherwise(verdict)
    return verdict


def judge_quality(stats: DataFrame, labels: DataFrame, rows: int = 5_000) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``doc_id`` and ``text_statistics``.

    The base fails texts of fewer than 20 words and those with over 30% of their
    words in repeated runs. The others are kept unless a learned rule fits. Rules
    are learned from ``labels`` (``doc_id``, ``quality`` 0 or 1): of more than
    ``rows`` labelled rows, those with the lowest hash of their id. Without
    labels only the base decides.
    """
    own = stats.columns
    wide = shares(stats)
    measured = [c for c in wide.columns if c.endswith("_a_word")] + ["n_words"]
    marked = wide.join(labels.select("doc_id", "quality").dropna().distinct(), "doc_id")
    sample = marked.select("quality", F.xxhash64("doc_id").alias("_order"), *measured).orderBy("_order").limit(rows).collect()
    rules = learn_rules([(r, r["quality"] == 0) for r in sample], measured)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return wide.select(*own, failed.alias("base_failed"), (~failed & ~as_column(rules)).alias("kept"))
