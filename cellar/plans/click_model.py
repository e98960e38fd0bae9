"""A click predictor: penalised logistic regression over the features of examples.

Each distinct kind, name and value of a feature is one input, which an example has or hasn't;
values are never read as numbers. There can be as many inputs as examples, so their weights are
rows of a table, in the fit as in the saved model. Only sums over them reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Model, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.session import new_work_dir

GROUP_KINDS = ("item", "user")  # kinds of the groups of exposure examples, in order
PENALTY = 0.005
GRADIENT = 1e-9  # length of the gradient at which the weights count as found


def inputs(kinds: Sequence[str] = GROUP_KINDS, groups: str = "groups") -> Column:
    """The inputs that an example has, as texts that differ whenever kind, name or value do."""

    def named(i: int, kind: str) -> Column:
        return F.transform(F.col(groups)[i], lambda f: F.to_json(F.array(F.lit(kind), f["name"], f["value"])))

    return F.array_sort(F.array_distinct(F.concat(*(named(i, kind) for i, kind in enumerate(kinds)))))


def _probability(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


class _WeightsWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.weights.write.parquet(f"{path}/weights")


class _WeightsReader(DefaultParamsReader):
    def load(self, path: str) -> InputWeights:
        model = super().load(path)
        model.weights = self.sparkSession.read.schema("input string, weight double").parquet(f"{path}/weights")
        return model


class InputWeights(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` to rows with ``inputs``, by a table ``input, weight`` and an intercept."""

    intercept = Param(Params._dummy(), "intercept", "score of rows without inputs", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, weights: DataFrame | None = None, intercept: float = 0.0):
        super().__init__()
        self.weights = weights
        self._set(intercept=intercept)

    def write(self) -> DefaultParamsWriter:
        return _WeightsWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _WeightsReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Rows with equal inputs are scored once. Merge joins keep tables off the driver.
        each = dataset.select("inputs").distinct().select("inputs", F.explode("inputs").alias("input"))
        sums = each.join(self.weights.hint("merge"), "input").groupBy("inputs").agg(F.sum("weight").alias("_sum"))
        score = F.coalesce("_sum", F.lit(0.0)) + F.lit(self.getOrDefault("intercept"))
        scored = dataset.join(sums.hint("merge"), "inputs", "left")
        return scored.withColumn("probability", _probability(score)).drop("_sum")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sums(df: DataFrame, **columns: Column) -> dict[str, float]:
    row = df.agg(*(F.sum(c).alias(name) for name, c in columns.items())).first()
    return {name: row[name] or 0.0 for name in columns}


def _fit(sets: DataFrame, names: DataFrame, penalty: float) -> tuple[DataFrame, float]:
    """The best weights, as ``id, w``, and the intercept, by Newton's method.

    ``sets`` has ``set, ids, n, clicks``: the inputs that some examples share, these examples' share of
    all, and the share of all that they are with clicks. Each step is solved by conjugate gradients, which need but sums of
    weights by set and sums over sets by input.
    """

    def by_set(table: DataFrame, column: str) -> DataFrame:
        has = sets.select("set", F.explode("ids").alias("id"))
        summed = has.join(table.select("id", column).hint("merge"), "id").groupBy("set").agg(F.sum(column).alias("sum"))
        return summed.hint("merge")

    def by_input(table: DataFrame, *columns: str) -> DataFrame:
        each = table.select(F.explode("ids").alias("id"), *columns)
        return each.groupBy("id").agg(*(F.sum(c).alias(c) for c in columns)).hint("merge")

    share = _sums(sets, clicks=F.col("clicks"))["clicks"]
    intercept, move, step, least = math.log(share / (1 - share)), 0.0, 1.0, math.inf
    state = names.select("id", F.lit(0.0).alias("w"), F.lit(0.0).alias("x"))
    while True:
        b = intercept + step * move
        tried = state.select("id", (F.col("w") + step * F.col("x")).alias("w"))
        score = F.coalesce("sum", F.lit(0.0)) + b
        p = _probability(score)
        loss = F.col("n") * (F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score)))) - F.col("clicks") * score
        at = _stored(
            sets.join(by_set(tried, "w"), "set", "left").select(
                "set", "ids", loss.alias("loss"), (F.col("clicks") - F.col("n") * p).alias("miss"), (F.col("n") * p * (1 - p)).alias("bend")
            ),
            "click-scores",
        )
        total = _sums(at, loss=F.col("loss"), miss=F.col("miss"), bend=F.col("bend"))
        now = total["loss"] + penalty * _sums(tried, squares=F.col("w") ** 2)["squares"]
        if now > least + 1e-12:  # too far
            step /= 2
            continue
        least, intercept, step = now, b, 1.0

        # r is what is left of the gradient, x the step so far and d its next direction.
        r = F.col("miss") - 2 * penalty * F.col("w")
        scale = F.col("bend") + 2 * penalty
        state = _stored(
            tried.join(by_input(at, "miss", "bend"), "id").select(
                "id", "w", "bend", F.lit(0.0).alias("x"), r.alias("r"), (r / scale).alias("d")
            ),
            "click-weights",
        )
        move, r_b, d_b = 0.0, total["miss"], total["miss"] / total["bend"]
        length = math.sqrt(_sums(state, rr=F.col("r") ** 2)["rr"] + r_b**2)
        if length < GRADIENT:
            return state.select("id", "w"), intercept
        enough = max(length * min(0.1, math.sqrt(length)), GRADIENT / 4)
        while length > enough:
            bent = at.join(by_set(state, "d"), "set", "left").select(
                "ids", (F.col("bend") * (F.coalesce("sum", F.lit(0.0)) + d_b)).alias("q")
            )
            q = F.col("q") + 2 * penalty * F.col("d")
            state = _stored(state.join(by_input(bent, "q"), "id").withColumn("q", q), "click-weights")
            r, q, d = F.col("r"), F.col("q"), F.col("d")
            s = _sums(
                state, dq=d * q, db=d * F.col("bend"), rr=r * r, rq=r * q, qq=q * q,
                zr=r * r / scale, zq=r * q / scale, yq=q * q / scale,
            )
            q_b = s["db"] + d_b * total["bend"]
            before = s["zr"] + r_b**2 / total["bend"]
            a = before / (s["dq"] + d_b * q_b)
            move, r_b = move + a * d_b, r_b - a * q_b
            length = math.sqrt(max(s["rr"] - 2 * a * s["rq"] + a * a * s["qq"], 0.0) + r_b**2)
            after = max(s["zr"] - 2 * a * s["zq"] + a * a * s["yq"], 0.0) + r_b**2 / total["bend"]
            d_b = r_b / total["bend"] + after / before * d_b
            left = r - a * q
            state = state.select(
                "id", "w", "bend", (F.col("x") + a * d).alias("x"), left.alias("r"), (left / scale + after / before * d).alias("d")
            )


def fit_click_model(examples: DataFrame, path: str, penalty: float = PENALTY) -> PipelineModel:
    """Fit the probability of label 1 to ``examples`` (``label, groups``), of which there has to be one,
    and save the model at ``path``, a new folder.

    The weights minimise the mean log loss plus ``penalty`` times the sum of their squares; the
    intercept is free, so the mean probability equals the share of label 1. Where all labels are
    equal, so is every probability. Returns the model as saved; later runs load it with
    ``PipelineModel.load(path)``.
    """
    rows = examples.select(F.col("label").cast("double").alias("label"), inputs().alias("inputs"))
    grouped = rows.groupBy("inputs").agg(F.count("*").alias("n"), F.sum("label").alias("clicks"))
    grouped = _stored(grouped.withColumn("set", F.monotonically_increasing_id()), "click-sets")
    each = grouped.select("set", F.explode("inputs").alias("input"))
    names = _stored(each.select("input").distinct().withColumn("id", F.monotonically_increasing_id()), "click-inputs")
    total = _sums(grouped, n=F.col("n"), clicks=F.col("clicks"))
    if 0 < total["clicks"] < total["n"]:
        ids = each.join(names.hint("merge"), "input").groupBy("set").agg(F.collect_list("id").alias("ids"))
        shares = grouped.select("set", *((F.col(c) / total["n"]).alias(c) for c in ("n", "clicks")))
        sets = _stored(shares.join(ids.hint("merge"), "set", "left"), "click-examples")
        found, intercept = _fit(sets, names, penalty)
        weights = names.join(found.hint("merge"), "id").select("input", F.col("w").alias("weight"))
    else:
        weights = names.select("input", F.lit(0.0).alias("weight"))
        intercept = math.inf if total["clicks"] else -math.inf
    PipelineModel([InputWeights(weights=weights, intercept=intercept)]).save(path)
    return PipelineModel.load(path)


def predict_clicks(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """``examples`` with ``probability``, that of label 1. Inputs that the model hasn't learned don't count."""
    scored = model.transform(examples.withColumn("inputs", inputs()))
    columns = [c for c in examples.columns if c != "probability"]
    return scored.select(*columns, "probability")
