"""Supervised models for loan overdue risk and hold demand per bib.

Every fifth patron or bib, by id, is ``held_out`` of training but still scored, so that accuracy
can be measured from the result.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import date_literal
from duebell.functions.values import null_to_zero
from duebell.operators import joins, relations
from duebell.operators.filters import filter_present
from duebell.sources.tables import Source, open_tables
from duebell.storage.scratch import materialize

HOLDOUT_MODULUS = 5
RULE_PRIOR_LOANS = 10
FULL_WEIGHT_LOANS = 20


def overdue_risk_scores(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    full_weight_loans: float = FULL_WEIGHT_LOANS,
) -> DataFrame:
    """Predict the probability that each loan is overdue, so that reminders can be prioritised.

    Fits a logistic regression on the loan rule, the number of renewals and the patron's balance.
    No loans are sampled out, but each patron's total sample weight is capped at
    ``full_weight_loans``, so that institutional accounts do not dominate the balance coefficients.
    Pass ``math.inf`` to weight all loans equally.
    """
    tables = open_tables(spark, source)
    loans = relations.loans(tables["checkout"], run.zone)
    patron_loans = joins.join_patron(filter_present(loans, "due_gmt"), tables)
    balance = null_to_zero(F.col("owed_amt").cast("double"))
    numeric_features = {
        "debt": _clamped_log1p(balance),
        "credit": _clamped_log1p(-balance),
        "renewed": _clamped_log1p(F.col("renewals")),
    }
    output_cols = ["patron_id", "item_id", "due_gmt", "overdue", "held_out"]
    features_df = materialize(
        joins.join_count(patron_loans, loans, "patron_id", "loans")
        .withColumns(numeric_features)
        .withColumn("overdue", F.col("due_day") < date_literal(run.day))
        .withColumn("held_out", _is_held_out("patron_id"))
        .withColumn("weight", F.least(F.lit(1.0), full_weight_loans / F.col("loans")))
        .select(*output_cols, *numeric_features, "loan_rule", "weight")
    )
    labelled_df = features_df.withColumn("label", F.col("overdue").cast("double"))
    constant_prediction = _get_constant_prediction(labelled_df, default=0.5)
    if constant_prediction is not None:
        return features_df.select(
            *output_cols, F.lit(constant_prediction).alias("risk")
        )

    encoded_df = _with_rule_log_odds(labelled_df)
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, tol=1e-4, family="binomial"
    )
    log_odds = _fit_linear(estimator, encoded_df, [*numeric_features, "rule_odds"])
    return encoded_df.select(*output_cols, (1 / (1 + F.exp(-log_odds))).alias("risk"))


def hold_demand_model(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict ``ln(1 + holds)`` for each bib and return it alongside the actual ``holds``.

    Fits a linear regression on the bib's item count, items on loan and age. Large residuals
    indicate unusual demand.
    """
    tables = open_tables(spark, source)
    loans = relations.loans(tables["checkout"], run.zone)
    item_counts = (
        joins.join_count(
            relations.distinct_bib_item_links(tables), loans, "item_id", "loans"
        )
        .groupBy("bib_id")
        .agg(F.count("*").alias("copies"), F.count_if(F.col("loans") > 0).alias("lent"))
    )
    year = F.regexp_extract("imprint", "[12][0-9]{3}", 0).try_cast("int")
    bib_ages = (
        relations.subfields(tables, codes.PUBLICATION_YEAR, "imprint")
        .groupBy("bib_id")
        .agg((run.day.year - F.max(year)).alias("age"))
    )
    age = F.col("age")
    features = {
        "stocked": _clamped_log1p(F.col("copies")),
        "borrowed": _clamped_log1p(F.col("lent")),
        "share_lent": null_to_zero(F.try_divide("lent", "copies")),
        "novelty": F.when(age.isNull(), 0.0).otherwise(
            1 / (1 + F.greatest(age, F.lit(0)))
        ),
        "undated": age.isNull().cast("double"),
    }
    output_cols = ["bib_id", "copies", "holds", "held_out"]
    features_df = materialize(
        joins.join_bib_holds(relations.record_ids(tables, codes.BIB), tables)
        .join(item_counts, "bib_id", "left")
        .join(bib_ages, "bib_id", "left")
        .withColumns(features)
        .withColumns(
            {"copies": null_to_zero("copies"), "held_out": _is_held_out("bib_id")}
        )
        .withColumnRenamed("holds_on_bib", "holds")
        .select(*output_cols, *features)
    )
    labelled_df = features_df.withColumn("label", F.log1p("holds"))
    constant_prediction = _get_constant_prediction(labelled_df, default=0.0)
    if constant_prediction is not None:
        return features_df.select(
            *output_cols, F.lit(constant_prediction).alias("predicted_log_holds")
        )

    prediction = _fit_linear(
        LinearRegression(solver="normal", regParam=1e-4), labelled_df, list(features)
    )
    return features_df.select(
        *output_cols, F.greatest(prediction, F.lit(0.0)).alias("predicted_log_holds")
    )


def _fit_linear(
    estimator: Estimator, labelled_df: DataFrame, feature_cols: list[str]
) -> Column:
    """Fit on the training split and return the linear predictor as a column expression."""
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = estimator.fit(assembler.transform(labelled_df.filter("NOT held_out")))
    terms = [
        F.col(name) * float(coef)
        for name, coef in zip(feature_cols, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))


def _get_constant_prediction(labelled_df: DataFrame, default: float) -> float | None:
    """Return the only training label, ``default`` if there is none, or ``None`` if labels vary."""
    min_label, max_label = (
        labelled_df.filter("NOT held_out").agg(F.min("label"), F.max("label")).first()
    )
    if min_label != max_label:
        return None
    return default if min_label is None else min_label


def _with_rule_log_odds(labelled_df: DataFrame) -> DataFrame:
    """Target-encode the loan rule as its training log odds, smoothing rare rules towards zero."""
    overdue_weight = F.sum(F.col("weight") * F.col("label")) + RULE_PRIOR_LOANS
    on_time_weight = F.sum(F.col("weight") * (1 - F.col("label"))) + RULE_PRIOR_LOANS
    rule_log_odds = materialize(
        labelled_df.filter("NOT held_out")
        .groupBy(F.col("loan_rule").alias("rule"))
        .agg(F.log(overdue_weight / on_time_weight).alias("rule_odds"))
    )
    return labelled_df.join(rule_log_odds, F.expr("loan_rule <=> rule"), "left").fillna(
        0.0, ["rule_odds"]
    )


def _is_held_out(id_column: str) -> Column:
    return F.col(id_column) % HOLDOUT_MODULUS == 0


def _clamped_log1p(value: Column) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as zero."""
    return F.log1p(F.greatest(value, F.lit(0)))
