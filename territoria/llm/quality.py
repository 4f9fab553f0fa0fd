"""Score document quality with a sparse ensemble of rules.

Small decision trees are grown on statistics of a labelled sample. Every path in
them, such as "few distinct words and many capitals", is a rule that holds or not. A lasso
logistic regression gives most rules no weight; the few that stay are compiled
into one Spark column expression, so scoring runs without Python.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.common import count_matches, fold, free_name, labelled_sample, read, whole_text, words_between

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, above, threshold), all of which must hold

PER_WORD = {
    "capitals": r"\p{Lu}{2}",
    "exclamations": "!!",
    "symbols": r"[#$%&*@^~=+<>{}\\\[\]_]{2}",
    "bars": r"\|",
    "digits": "[0-9]{3}",
    "stops": r"[.!?](\s|$)",
    "links": "https?://|www\\.",
}


def statistics(text: Column, words: Column) -> dict[str, Column]:
    """Statistics of a text and its words by name, each a number."""
    n = F.greatest(F.size(words), F.lit(1))
    return {
        "log_words": F.log1p(F.size(words)),
        "distinct": F.size(F.array_distinct(words)) / F.sqrt(n * F.least(n, F.lit(200))),
        "word_length": F.length(text) / n,
        "lines": count_matches(text, "\n") / n,
        **{name: count_matches(text, pattern) / n for name, pattern in PER_WORD.items()},
    }


def measure(text: Column, names: list[str] | None = None) -> Column:
    """Array of one struct with the statistics called ``names`` (all if not given).

    The text is cut into words once, and all statistics that need words share them.
    """

    def one(words: Column) -> Column:
        found = {n: c for n, c in statistics(text, words).items() if names is None or n in names}
        return F.struct(F.lit(0).alias("_"), *[c.cast("double").alias(n) for n, c in found.items()])

    return F.transform(F.array(words_between(text, r"\s+")), one)


def grow_paths(x: np.ndarray, y: np.ndarray, names: list[str], depth: int, rng: np.random.Generator, path: Rule = ()) -> list[Rule]:
    """All paths of one tree: each node's conditions from the root down."""
    if depth == 0 or len(y) < 10 or y.min() == y.max():
        return [path] if path else []
    best = None
    for j in rng.choice(len(names), max(2, len(names) // 2), replace=False):
        for cut in np.unique(np.quantile(x[:, j], np.linspace(0.04, 0.96, 24))):
            above = x[:, j] > cut
            k = int(above.sum())
            if 4 <= k <= len(y) - 4:
                purity = y[above].sum() ** 2 / k + y[~above].sum() ** 2 / (len(y) - k)
                if best is None or purity > best[0]:
                    best = (purity, j, float(cut), above)
    if best is None:
        return [path] if path else []
    _, j, cut, above = best
    out = [path] if path else []
    for side, rows in ((True, above), (False, ~above)):
        out += grow_paths(x[rows], y[rows], names, depth - 1, rng, (*path, (names[j], side, cut)))
    return out


def holds(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    """Whether each row meets every condition of a rule."""
    return np.all([(x[:, names.index(name)] > cut) == above for name, above, cut in rule], axis=0)


def lasso_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with an L1 penalty (accelerated proximal steps)."""
    n, k = x.shape
    step = 4 / max(np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 / n + weight.mean(), 1e-9)
    w, b = np.zeros(k), 0.0
    ahead_w, ahead_b, t = w, b, 1.0
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-(x @ ahead_w + ahead_b))) - y) / n
        new = ahead_w - step * (x.T @ error)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        new_b = ahead_b - step * error.sum()
        new_t = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead_w, ahead_b = new + (t - 1) / new_t * (new - w), new_b + (t - 1) / new_t * (new_b - b)
        w, b, t = new, new_b, new_t
    return w, b


def best_cut(logit: np.ndarray, y: np.ndarray, positive: float = 0.5, count: np.ndarray | None = None) -> float:
    """Cut between two scores with the best mean recall; ``positive`` is the weight of class 1 in it.

    ``count`` says how many texts each entry stands for, one if not given.
    """
    order = np.argsort(logit, kind="stable")
    count = np.ones(len(y)) if count is None else count[order]
    s, below, others = logit[order], y[order] * count, (1 - y[order]) * count
    ends = np.flatnonzero(np.append(s[1:] > s[:-1], False))
    if not len(ends):
        return float(s[0]) - 1
    recall = positive * (1 - np.cumsum(below)[ends] / max(below.sum(), 1)) + (1 - positive) * np.cumsum(others)[ends] / max(others.sum(), 1)
    at = ends[recall.argmax()]
    return float(s[at] + s[at + 1]) / 2


def learn_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 40, depth: int = 3, penalty: float = 0.004, seed: int = 3) -> tuple[list[tuple[Rule, float]], float]:
    """Weighted rules and an intercept; the classes count alike, however many rows each has."""
    if not len(y) or y.min() == y.max():
        return [], 2.0 if len(y) == 0 or y[0] else -2.0
    rng = np.random.default_rng(seed)
    sides = [np.flatnonzero(y == c) for c in (0, 1)]
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        rows = np.concatenate([rng.choice(s, min(map(len, sides)) + 20) for s in sides])
        rules.update(dict.fromkeys(grow_paths(x[rows], y[rows], names, depth, rng)))
    columns = {holds(r, x, names).tobytes(): r for r in reversed(rules)}  # of rules that hold for the same rows, one is enough
    found = list(columns.values())
    matrix = np.array([holds(r, x, names) for r in found], float).T
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    w, b = lasso_logistic(matrix, y, weight, penalty)
    return [(r, float(v)) for r, v in zip(found, w, strict=True) if abs(v) > 1e-3], b - best_cut(matrix @ w + b, y)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = 3000, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 poor). Rules are learnt from about ``sample`` documents
    of each class among those that ``learn`` picks by ``doc_id``. The score is
    shifted so that ``threshold`` parts the classes best on that sample. Returns
    the columns of ``docs`` with ``score`` in place of any of that name. Null and
    empty texts are scored alike, as texts without words; without labels of both
    classes every document gets the same score.
    """
    rows = labelled_sample(docs, labels, "quality", learn, sample)
    names = list(statistics(F.lit(""), F.array()))
    known = rows.select("doc_id", F.col("quality").cast("double").alias("quality"), F.explode(measure(whole_text())).alias("stats"))
    known = known.select("doc_id", "quality", *[F.col("stats")[n].alias(n) for n in names]).toPandas().sort_values("doc_id")
    rules, start = learn_rules(known[names].to_numpy(float), known["quality"].to_numpy(float), names)

    measured = free_name(docs, "_stats")
    used = sorted({name for rule, _ in rules for name, _, _ in rule})
    logit = F.lit(start + float(np.log(threshold / (1 - threshold))))
    for rule, weight in rules:
        held = F.lit(True)
        for name, above, cut in rule:
            value = F.col(measured)[name]
            held = held & (value > cut if above else value <= cut)
        logit = logit + F.when(held, F.lit(weight)).otherwise(F.lit(0.0))
    columns = [c for c in docs.columns if c.lower() != "score"]
    # A filter on the score stays behind the explode, so statistics are not computed anew for every rule.
    rows = docs.select(*columns, F.explode(measure(whole_text(), used)).alias(measured))
    return rows.select(*columns, (1 / (1 + F.exp(-logit))).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    scored = score_quality(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
