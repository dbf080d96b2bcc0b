"""Predict the probability that an order line is returned.

A logistic regression uses the line's price, quantity and discount, plus target encodings (return-rate
lift) of its category and product. The encodings are stored in a table and joined, so the number of
products is not limited by memory. Training uses out-of-fold encodings, with folds assigned by order;
otherwise a rare product's encoding would leak the line's own label.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.casts import literal
from tillstar.functions.numbers import or_zero, ratio
from tillstar.model.facts import SALES
from tillstar.model.star import Star, open_star
from tillstar.operators.frames import aggregate, derive, literal_frame, project
from tillstar.operators.joins import key_lookup
from tillstar.operators.scd import UNKNOWN_KEY
from tillstar.operators.skew import hot_keys
from tillstar.session import materialize, scratch_path
from tillstar.sources.warehouse import Table

TARGET_ENCODED_COLUMNS = ("category_id", "product_id")
FEATURES = (
    *[f"{name}_lift" for name in TARGET_ENCODED_COLUMNS],
    "log_price",
    "log_quantity",
    "discount_share",
)
NUM_FOLDS = 5
FOLD_EXPR = f"pmod(hash(order_id), {NUM_FOLDS})"
# Smoothing prior added to both actual and expected returns, so that encodings of rare values stay near the average.
PRIOR_RETURNS = 5


def build_labelled_lines(star: Star) -> DataFrame:
    """Return dated sales lines with the attributes known at the time of sale and a ``was_returned`` label."""
    attributes = [
        "order_date",
        "quantity",
        "unit_price",
        "discount_amt",
        *[f"product.{name}" for name in TARGET_ENCODED_COLUMNS],
    ]
    sales = star.where({"sales.date_key": lambda key: key != UNKNOWN_KEY}).rows(
        SALES, *SALES.ids, *attributes
    )
    returned = derive(
        star.silver("returns", "order_item_id").distinct(), was_returned="true"
    )
    return sales.join(returned, "order_item_id", "left").fillna({"was_returned": False})


def _encoding_key(name: str) -> str:
    """Build the join key of a column's target encoding, such as ``product_id=7``. Null gets its own key."""
    return f"concat_ws('=', '{name}', string({name}))"


def _fit_target_encodings(lines: DataFrame, base_rate: float) -> DataFrame:
    """Compute the log ratio of actual to expected returns per encoding key, both overall and out-of-fold."""
    keyed_lines = project(
        lines,
        "was_returned",
        fold=FOLD_EXPR,
        subject=f"explode(array({', '.join(map(_encoding_key, TARGET_ENCODED_COLUMNS))}))",
    )
    fold_counts = aggregate(
        keyed_lines,
        ["subject", "fold"],
        sold="count(*)",
        returned="count_if(was_returned)",
    )

    def lift_expr(condition: str) -> str:
        returned, sold = (
            f"sum(if({condition}, {name}, 0))" for name in ("returned", "sold")
        )
        return f"ln(({returned} + {PRIOR_RETURNS}) / ({sold} * {literal(base_rate)} + {PRIOR_RETURNS}))"

    out_of_fold_lifts = ", ".join(
        lift_expr(f"fold <> {fold}") for fold in range(NUM_FOLDS)
    )
    return aggregate(
        fold_counts,
        ["subject"],
        lift=lift_expr("true"),
        lift_without_fold=f"array({out_of_fold_lifts})",
    )


def _with_features(lines: DataFrame, encodings: DataFrame, lift_expr: str) -> DataFrame:
    features = derive(
        lines,
        **{f"{name}_subject": _encoding_key(name) for name in TARGET_ENCODED_COLUMNS},
    )
    skewed_keys = hot_keys(
        features, {f"{name}_subject": encodings for name in TARGET_ENCODED_COLUMNS}
    )
    for name, join_key in zip(TARGET_ENCODED_COLUMNS, skewed_keys):
        joined = key_lookup(
            features,
            encodings,
            join_key,
            "subject",
            "order_item_id",
            skewed_keys[join_key],
        )
        features = project(
            joined, *features.columns, f"{or_zero(lift_expr)} AS {name}_lift"
        )
    discount_share = or_zero(ratio("discount_amt", "quantity * unit_price"))
    return derive(
        features,
        log_price="log1p(unit_price)",
        log_quantity="ln(quantity)",
        discount_share=f"least(greatest({discount_share}, 0), 1)",
    )


class ReturnRiskModel:
    """A return-risk model persisted in a folder as a table of target encodings and a table of weights."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = Table(spark, f"{folder}/track_records")
        self.weights = Table(spark, f"{folder}/weights")

    def train(self, lines: DataFrame) -> None:
        """Fit and save the model. If all lines have the same label, it predicts a constant probability."""
        num_lines, num_returns = project(
            lines, "count(*)", "count_if(was_returned)"
        ).first()
        base_rate = (num_returns + 0.5) / (num_lines + 1)
        self.records.replace(_fit_target_encodings(lines, base_rate))

        weights = {
            "intercept": math.log(base_rate / (1 - base_rate)),
            **dict.fromkeys(FEATURES, 0.0),
        }
        if 0 < num_returns < num_lines:
            examples = _with_features(
                lines, self.records.read(), f"lift_without_fold[{FOLD_EXPR}]"
            )
            examples = VectorAssembler(
                inputCols=list(FEATURES), outputCol="features"
            ).transform(examples)
            labelled = project(examples, "features", label="double(was_returned)")
            fitted = LogisticRegression(
                regParam=10 / num_lines, maxIter=25, tol=1e-5
            ).fit(labelled)
            weights = {
                "intercept": fitted.intercept,
                **dict(zip(FEATURES, fitted.coefficients.toArray().tolist())),
            }
        schema = ", ".join(f"{name} double" for name in weights)
        self.weights.replace(literal_frame(lines.sparkSession, [weights], schema))

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``return_probability``. A category or product not seen in training is treated as average."""
        weights = self.weights.read().first()
        terms = [
            literal(weights["intercept"]),
            *[f"{name} * {literal(weights[name])}" for name in FEATURES],
        ]
        features = _with_features(lines, self.records.read(), "lift")
        return project(
            features,
            *lines.columns,
            return_probability=f"1 / (1 + exp(-({' + '.join(terms)})))",
        )


def return_risk_scores(
    spark: SparkSession,
    source: str | Star,
    model_dir: str | None = None,
    cutoff: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Train on the lines ordered before ``cutoff``, save the model in ``model_dir`` and score the remaining lines."""
    lines = materialize(build_labelled_lines(open_star(spark, source)))
    model = ReturnRiskModel(spark, model_dir or scratch_path(spark, "return-risk"))
    model.train(lines.where(f"order_date < {literal(cutoff)}"))
    scored = model.score(lines.where(f"order_date >= {literal(cutoff)}"))
    return project(scored, "order_item_id", "was_returned", "return_probability")
