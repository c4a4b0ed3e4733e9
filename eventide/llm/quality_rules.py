"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Every path from a root is a rule, a
conjunction of bounds on statistics. A lasso logistic regression then weighs the rules
and drops most of them. What is left is a short sum of conditions, compiled into one
Spark column: scoring needs no model object and no Python.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import free_name, stored, text_or_empty

#: Labelled documents that a model learns from at most, picked by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
SPLIT = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)")


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text that separate prose from menus, shouting, noise and repeats."""
    words, lines = F.split(text, r"[ \t-\r]+"), F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "log_chars": F.log2(chars),
        "word_length": chars / F.size(words),
        "line_length": F.log2(chars / F.size(lines)),
        "symbols": share(r"[#$%&*|<>{}=_~^\\\[\]@+]"),
        "marks": share(r"[!?]"),
        "stops": share(r"[.,;:]"),
        "digits": share(r"[0-9]"),
        "capitals": share(r"\p{Lu}"),
        "new_words": F.size(F.array_distinct(words)) / F.size(words),
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class Rule:
    """All ``bounds`` (statistic, ``<=`` or ``>``, value) hold; ``weight`` adds to the score."""

    bounds: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self, names: Mapping[str, str] | None = None) -> Column:
        """The condition over the statistics' columns; ``names`` gives their names in the table."""
        at = lambda name: F.col((names or {}).get(name, name))
        tests = [at(name) <= value if sign == "<=" else at(name) > value for name, sign, value in self.bounds]
        return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and the intercept of their logistic sum."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self, names: Mapping[str, str] | None = None) -> Column:
        """Probability of label 1 as a column over the statistics' columns."""
        parts = [F.when(r.holds(names), F.lit(r.weight)).otherwise(0.0) for r in self.rules]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(lambda a, b: a + b, parts, F.lit(self.intercept))))


def tree_rules(description: str, names: Sequence[str]) -> list[tuple[tuple[str, str, float], ...]]:
    """The path to every node of the trees that ``toDebugString`` describes, without repeats.

    Of several bounds on one statistic in the same direction, the tightest is kept.
    """
    path: list[tuple[int, tuple[str, str, float]]] = []
    found: dict[tuple[tuple[str, str, float], ...], None] = {}
    for line in description.splitlines():
        if not (m := SPLIT.search(line)):
            continue
        depth = len(line) - len(line.lstrip())
        path = [p for p in path if p[0] < depth] + [(depth, (names[int(m[2])], m[3], float(m[4])))]
        tight: dict[tuple[str, str], float] = {}
        for _, (name, sign, value) in path:
            pick = min if sign == "<=" else max
            tight[name, sign] = pick(value, tight.get((name, sign), value))
        found[tuple(sorted((n, s, v) for (n, s), v in tight.items()))] = None
    return list(found)


def fit_rules(labelled: DataFrame, text: str = "text", label: str = "label", doc_id: str = "doc_id",
              sample: int = TRAINING_DOCUMENTS, trees: int = 24, depth: int = 3, lasso: float = 0.002) -> RuleEnsemble:
    """Learn an ensemble from at most ``sample`` rows of ``labelled``, picked by a hash of their id.

    Rows without a label are left out. Without rows, or with one label only, the
    ensemble has no rules and gives every text the labels' smoothed mean.
    """
    known = labelled.where(F.col(label).isNotNull())
    picked = known.select(F.xxhash64(doc_id).alias("h"), F.col(doc_id).alias("id")).distinct().orderBy("h").limit(sample)
    rows = known.join(F.broadcast(picked.select("id")), F.col(doc_id) == F.col("id"), "left_semi")  # `sample` ids at most
    stats = text_statistics(text_or_empty(text))
    names = list(stats)
    table = stored(rows.select(F.col(label).cast("double").alias("label"), *[c.cast("double").alias(n) for n, c in stats.items()]),
                   "quality-sample")
    n, ones = table.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        share = (ones + 1) / (n + 2)
        return RuleEnsemble((), float(_logit(share)))
    vectors = VectorAssembler(inputCols=names, outputCol="x").transform(table).select("label", "x", *names)
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth, seed=7,
                                    featureSubsetStrategy="onethird").fit(vectors)
    paths = tree_rules(forest.toDebugString, names)
    if not paths:
        return RuleEnsemble((), float(_logit((ones + 1) / (n + 2))))
    flags = table.select("label", *[Rule(p).holds().cast("double").alias(f"r{i}") for i, p in enumerate(paths)])
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(paths))], outputCol="x").transform(flags)
    lasso_fit = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=lasso,
                                   maxIter=60).fit(fired.select("label", "x"))
    weights = lasso_fit.coefficients.toArray()
    rules = tuple(Rule(p, float(w)) for p, w in zip(paths, weights, strict=True) if w)
    return RuleEnsemble(rules, float(lasso_fit.intercept))


def _logit(p: float) -> float:
    return log(p / (1 - p))


def quality_scores(docs: DataFrame, model: RuleEnsemble, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``score`` (0 to 1, higher: better) for every row; null texts count as empty."""
    stats = docs.select(*[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(keep)],
                        *[c.cast("double").alias(n) for n, c in text_statistics(text_or_empty(text)).items()])
    return stats.select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(keep)], model.score().alias("score"))


def keep_quality(docs: DataFrame, model: RuleEnsemble, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score of ``least`` or more, all columns as they were.

    The statistics pass through a one-row generator: else Spark would copy each one into
    every rule that the filter tests.
    """
    stats, held = text_statistics(text_or_empty(text)), free_name(docs, "statistics")
    once = F.explode(F.array(F.struct(*[c.cast("double").alias(n) for n, c in stats.items()])))
    return docs.select("*", once.alias(held)).where(model.score({n: f"{held}.{n}" for n in stats}) >= least).drop(held)
