"""A quality classifier made of rules: short conjunctions over text statistics, each with a weight.

Small trees are grown on labelled documents. Every path from a root is a candidate rule, and
a logistic model with an absolute-value penalty weighs the rules and drops most of them. The
rest compiles to one Spark expression, so scoring needs no model file and no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm import text_stats as stats
from clickpath.llm.storage import stored

# Training uses at most this many labelled documents, those with the smallest hash of doc_id.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY, SEED = 20, 3, 0.002, 7

Condition = tuple[int, bool, float]  # statistic, whether it lies above, threshold
BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def text_statistics(text: Column) -> Column:
    """Array of numbers that describe how a text is written; all 0 for an empty text.

    In order: word length; symbols, exclamation and question marks, and words equal to the
    one before, each for a word; shares of distinct words, capital letters and repeated
    lines; number of words.
    """
    share = lambda part, total: F.coalesce(F.try_divide(part.cast("double"), total), F.lit(0.0))
    marks = F.char_length(stats.whole(text)) - F.char_length(F.translate(stats.whole(text), "!?", ""))
    repeated_lines = stats.let(stats.lines(text), lambda x: share(stats.repeated_lines(x), F.size(x)))
    return stats.let(
        stats.words(text),
        lambda words: F.array(
            share(stats.word_chars(text), F.size(words)),
            share(stats.symbols(text), F.size(words)),
            share(marks, F.size(words)),
            share(stats.word_pairs_repeated(words), F.size(words)),
            share(F.size(F.array_distinct(words)), F.size(words)),
            share(stats.capitals(text), stats.word_chars(text)),
            repeated_lines,
            F.size(words).cast("double"),
        ),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A log-odds intercept and weighted rules, each a conjunction of conditions."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self, text: Column) -> Column:
        """Probability of the label 1 for a text."""

        def probability(x: Column) -> Column:
            odds = F.lit(self.intercept)
            for weight, rule in self.rules:
                odds += F.when(holds(x, rule), F.lit(weight)).otherwise(0.0)
            return 1 / (1 + F.exp(-odds))

        return stats.let(text_statistics(text), probability)


def holds(x: Column, rule: tuple[Condition, ...]) -> Column:
    result = F.lit(True)
    for at, above, threshold in rule:
        result &= F.get(x, F.lit(at)) > threshold if above else F.get(x, F.lit(at)) <= threshold
    return result


def tree_paths(description: str) -> set[tuple[Condition, ...]]:
    """The conditions from the root to every node of the trees in a model's description."""
    paths, path = set(), []
    for line in description.splitlines():
        if match := BRANCH.match(line):
            indent, at, comparison, threshold = match.groups()
            path = [x for x in path if x[0] < len(indent)] + [(len(indent), (int(at), comparison == ">", float(threshold)))]
            paths.add(tuple(sorted({condition for _, condition in path})))
    return paths


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """Statistics and label of at most `limit` labelled documents.

    `labels` has doc_id and label; rows with a null in either are left out.
    """
    chosen = labels.select("doc_id", F.col("label").cast("double")).dropna().orderBy(F.xxhash64("doc_id"), "label").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stored(rows.select(text_statistics(F.col("text")).alias("x"), "label"), "quality-training")


def fit(rows: DataFrame) -> RuleEnsemble:
    """Fit the ensemble on columns x (array of statistics) and label (0 or 1).

    With no rows, or only one label among them, the score is the smoothed share of label 1.
    """
    total, good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        return RuleEnsemble(math.log((good + 1) / (total - good + 1)), ())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, subsamplingRate=0.7, featureSubsetStrategy="0.5", featuresCol="features", labelCol="label")
    trees = forest.fit(rows.select(array_to_vector("x").alias("features"), "label"))
    rules = sorted(tree_paths(trees.toDebugString))
    met = F.array(*[holds(F.col("x"), rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60, featuresCol="features", labelCol="label")
    model = lasso.fit(rows.select(array_to_vector(met).alias("features"), "label"))
    weights = zip(model.coefficients.toArray().tolist(), rules)
    return RuleEnsemble(model.intercept, tuple((weight, rule) for weight, rule in weights if weight))


def fit_on_labels(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> RuleEnsemble:
    return fit(training_rows(docs, labels, limit))


def keep_good(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs` whose `text` scores at least `threshold`, with all their columns.

    A null text is scored as an empty one. Repeated rows are judged alike, and an empty table
    stays empty.
    """
    return docs.where(model.score(F.col("text")) >= threshold)
