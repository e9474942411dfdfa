"""Document rates that mix soft domains to target weights.

A classifier fitted on a small labelled table gives every document a probability
for each domain, so a document counts towards several domains at once.  The
expected tokens of a domain are the sum of rate x tokens x probability over all
documents.  Projected-gradient least squares moves the rates, all one at first
and never negative, until those sums match the targets.  Documents that surely belong to the
most wanted domain never fall below one, so none of them is lost; the other rates make up for it.

A gradient step needs only the residual of each domain, a handful of numbers, and so does
the sum of all steps so far.  Each iteration is one pass over the stored probabilities that
works out the rates from that sum and returns one total per domain and task; the rates
themselves never leave the tasks.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import materialize, read_table

LABELLED_ROWS = 8_000
FEATURES = 1 << 14
SURE = 0.75  # probability from which a document counts as surely of a domain
MAX_STEPS = 40
STALLED_STEPS = 6  # steps without progress after which the targets are taken to be out of reach
TOLERANCE = 1e-3
#: Share of tokens wanted from each domain.
TARGETS = {"good": 0.92, "poor": 0.05, "toxic": 0.03}


def words(text: Column) -> Column:
    """Lower-case words of a text; null and empty texts have none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D.,!?]+")
    return F.filter(parts, lambda w: w != "")


def domain_of(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)``: toxic before poor before good; one row per id."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(
        F.col("quality") == 1, "good"
    )
    return (
        labels.select("doc_id", domain.alias("domain"))
        .where("doc_id is not null and domain is not null")
        .groupBy("doc_id")
        .agg(F.max("domain").alias("domain"))
    )


def domain_posteriors(
    docs: DataFrame, domains: DataFrame, text_col: str = "text", rows: int = LABELLED_ROWS
) -> tuple[DataFrame, list[str]]:
    """``docs`` as ``(doc, tokens, p)`` and the names of the entries of ``p``.

    ``domains`` holds ``(doc_id, domain)``.  The classifier is fitted on at most
    ``rows`` of them, chosen by a hash of the id.  With fewer than two labelled
    domains every document belongs to all domains alike.
    """
    chosen = materialize(domains.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "domains")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    read = docs.select(whole, words(F.col(text_col)).alias("words"))
    training = materialize(
        read.join(F.broadcast(chosen), F.col("doc.doc_id") == chosen["doc_id"]).select("words", "domain"),
        "training",
    )
    names = [r["domain"] for r in training.select("domain").distinct().orderBy("domain").collect()]
    tokens = F.size("words").cast("double").alias("tokens")
    if len(names) < 2:
        return read.select("doc", tokens, F.array(F.lit(1.0)).alias("p")), names
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features"),
            LogisticRegression(regParam=0.02, maxIter=25, family="multinomial"),
        ]
    ).fit(training)
    scored = read
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    return scored.select("doc", tokens, vector_to_array("probability").alias("p")), names


def target_shares(names: list[str], targets: Mapping[str, float]) -> np.ndarray | None:
    """The wanted token share of each domain; none if no domain has a target."""
    share = np.array([targets.get(name, 0.0) for name in names])
    return share / share.sum() if share.any() else None


def least_rates(p: np.ndarray, share: np.ndarray | None) -> np.ndarray:
    """One for documents that surely belong to the most wanted domain, zero for others."""
    return np.zeros(len(p)) if share is None else (p[:, np.argmax(share)] >= SURE).astype(float)


def projected_rates(p: np.ndarray, shift: np.ndarray, share: np.ndarray | None = None) -> np.ndarray:
    """Rates for rows of domain probabilities: one, moved along the gradient of each domain's
    tokens by its ``shift``, and projected onto the least rates."""
    return np.maximum(1 - p @ shift, least_rates(p, share))


def totals(table: DataFrame, shift: np.ndarray, share: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens per domain, and how they respond to the shifts: the curvature over free rates."""
    size = len(shift)

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((1 + size, size))
        for batch in batches:
            if len(batch):
                p, tokens = np.vstack(batch["p"].to_numpy()), batch["tokens"].to_numpy()
                total[0] += (projected_rates(p, shift, share) * tokens) @ p
                free = 1 - p @ shift >= least_rates(p, share)
                total[1:] += (p.T * (tokens * free)) @ p
        yield pd.DataFrame({"cell": range(total.size), "value": total.ravel()})

    sums = (
        table.select("tokens", "p")
        .mapInPandas(per_task, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .orderBy("cell")
        .collect()
    )
    cells = np.array([r[1] for r in sums] or np.zeros((1 + size) * size)).reshape(1 + size, size)
    return cells[0], cells[1:]


def inverse(curvature: np.ndarray) -> np.ndarray:
    """The inverse of a curvature matrix, over the directions in which its domains differ."""
    return np.linalg.pinv(curvature, rcond=1e-9, hermitian=True)


def fit_shifts(table: DataFrame, names: list[str], targets: Mapping[str, float]) -> np.ndarray:
    """The shifts of :func:`projected_rates` that bring the token totals to their targets.

    The targets share out the volume of the best-supplied mix: as many tokens as
    there are if no domain had to be repeated, so documents of a domain that is
    wanted in full keep a rate near one.  Changes are weighed by tokens, so the
    length of a document has no say in its rate.  Each step goes down the gradient of the
    squared residuals, scaled by the inverse curvature of the free rates; where that makes the
    residuals grow, because other rates meet their bound, the step is halved.  Targets
    that are not met are reported by a warning.
    """
    share = target_shares(names, targets)
    reached = shift = np.zeros(max(1, len(names)))
    step, least, stalled = shift, np.inf, 0
    for _ in range(MAX_STEPS):
        have, curvature = totals(table, shift, share)
        if least == np.inf:
            if not have.any():
                return shift
            scale = inverse(curvature)
            wanted = have / have.sum() if share is None else share
            main = int(np.argmax(wanted))
            want = wanted * have[main] / wanted[main]
        residual = have - want
        if np.abs(residual).max() <= TOLERANCE * want.sum():
            return shift
        error = float(residual @ scale @ residual)
        stalled = 0 if error < 0.9 * least else stalled + 1
        if stalled == STALLED_STEPS:
            break
        if error < least:
            reached, least, step, best = shift, error, inverse(curvature) @ residual, have
        else:
            step = step / 2
        shift = reached + step
    parts = {name: round(float(part), 4) for name, part in zip(names, best / best.sum())}
    warnings.warn(f"The mix misses its targets; shares reached: {parts}", stacklevel=2)
    return reached


def mixing_rates(
    docs: DataFrame, domains: DataFrame, targets: Mapping[str, float] = TARGETS, text_col: str = "text"
) -> DataFrame:
    """``(doc, tokens, p, domains, rate)`` for every row of ``docs``.

    ``doc`` holds the row with all its columns and ``rate`` how often it should be
    used.  Texts without a word have no tokens and keep rate one.  Repeated rows
    get equal rates.  A domain without a target gets none of the tokens.
    """
    scored, names = domain_posteriors(docs, domains, text_col)
    table = materialize(scored, "posteriors")
    shift, share = fit_shifts(table, names, targets), target_shares(names, targets)

    @F.pandas_udf("double")
    def rate(tokens: pd.Series, p: pd.Series) -> pd.Series:
        if not len(tokens):
            return pd.Series([], dtype="float64")
        return pd.Series(np.where(tokens > 0, projected_rates(np.vstack(p.to_numpy()), shift, share), 1.0))

    labels = F.array(*[F.lit(name) for name in names]) if names else F.array(F.lit("all"))
    return table.select("doc", "tokens", "p", labels.alias("domains"), rate("tokens", "p").alias("rate"))


def draw_documents(
    docs: DataFrame, domains: DataFrame, targets: Mapping[str, float] = TARGETS, text_col: str = "text"
) -> DataFrame:
    """Rows of ``docs`` by their rates, with all columns.

    The whole part of a rate says how often a row is repeated; the fraction is
    met by a hash of id and text, so the draw is the same in every run.
    """
    mixed = mixing_rates(docs, domains, targets, text_col)
    draw = F.pmod(F.xxhash64("doc.doc_id", f"doc.{text_col}"), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("rate") + draw).cast("int")
    return mixed.where(times > 0).select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities and mixing rate of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rates = mixing_rates(docs, domain_of(read_table(spark, data_dir, "labels")))
    return rates.select(
        "doc.doc_id", F.col("tokens").cast("long").alias("n_tokens"), F.map_from_arrays("domains", "p").alias("posteriors"), "rate"
    )
