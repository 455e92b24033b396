"""Attrition risk: a logistic model trained on past leavers, scoring active employees.

The model learns from everybody employed at a date in the past: their features as of that date, and whether they left
in the time since. Active employees are scored by the same features as of today. Only what the tables record about
the time before a date counts, and fields that a leaver's record loses, such as the manager number, are not used.
Training and scoring run in Spark ML; only the fitted coefficients pass through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.operators.relational import is_live
from staffgrid.plans.reports import DEACTIVATE
from staffgrid.session import reliable_checkpoint
from staffgrid.sources.tables import Tables

#: How far ahead the score looks, and how far back features do; equal spans keep both dates comparable.
HORIZON_DAYS = 365
LOOK_BACK_DAYS = 730
LEFT = (3, 4)
FEATURES = ["tenure_years", "age_years", "recent_detail_changes", "recent_work_changes", "recent_deactivations",
            "leave_use_ratio"]


def attrition_features(t: Tables, at: dt.date) -> DataFrame:
    """``id``, ``organization_id_fk`` and the features of every live employee as of ``at``."""
    begin = at - dt.timedelta(days=LOOK_BACK_DAYS)
    kind = F.upper("type_of_change")
    changes = (t.employee_change_log
               .filter((F.col("create_datetime") >= F.lit(begin)) & (F.col("create_datetime") < F.lit(at)))
               .groupBy("employee_id_fk").agg(
                   F.count_if(kind.endswith("_DETAILS")).alias("recent_detail_changes"),
                   F.count_if(kind == "WORKING_DETAILS").alias("recent_work_changes"),
                   F.count_if(kind == DEACTIVATE).alias("recent_deactivations")))

    def days(suffix: str) -> Column:
        return F.sum(sum((F.coalesce(f"{k}_{suffix}", F.lit(0)) for k in ("cl", "el", "sl")), F.lit(0)))

    # A year's row changes until the year is over.
    leave = t.employee_leave_master.filter(F.col("year").between(at.year - 2, at.year - 1)).groupBy(
        F.col("employee_id_fk").alias("_leave_of")).agg(days("taken").alias("_taken"), days("this_year").alias("_quota"))
    emp = t.employee.filter(is_live()).select("id", "organization_id_fk", "dob", "date_of_joining")
    joined = emp.join(changes, F.col("id") == F.col("employee_id_fk"), "left").join(
        leave, F.col("id") == F.col("_leave_of"), "left")
    features = {
        "tenure_years": F.greatest(F.datediff(F.lit(at), "date_of_joining") / 365.25, F.lit(0.0)),
        "age_years": F.coalesce(F.datediff(F.lit(at), "dob") / 365.25, F.lit(35.0)),
        **{c: F.col(c) for c in FEATURES if c.startswith("recent_")},
        "leave_use_ratio": F.col("_taken") / F.when(F.col("_quota") > 0, F.col("_quota")),
    }
    return joined.select("id", "organization_id_fk", *[
        F.coalesce(features[c].cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def labelled_features(t: Tables, at: dt.date, until: dt.date) -> DataFrame:
    """Features as of ``at`` of everybody employed then, with ``label``: 1 for those who left before ``until``.

    Leavers without a leaving date are not used, since they may have left before.
    """
    left = F.col("status").isin(*LEFT)
    employed = t.employee.filter(
        F.col("status").isin(1, *LEFT) & (F.col("date_of_joining") < F.lit(at))
        & (~left | (F.col("date_of_leaving") >= F.lit(at))))
    labels = employed.select(F.col("id").alias("_id"), (
        left & (F.col("date_of_leaving") < F.lit(until))).cast("double").alias("label"))
    return attrition_features(t, at).join(labels, F.col("id") == F.col("_id")).drop("_id")


def fit_attrition_model(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit scaler and logistic regression on labelled feature rows."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=30),
    ])
    return pipeline.fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``risk_score``: the model's probability of leaving."""
    return model.transform(features).withColumn("risk_score", vector_to_array("probability")[1])


def attrition_risk_scores(t: Tables, as_of: dt.date) -> DataFrame:
    """Chance that each live active employee leaves within a year, from who left in the year before ``as_of``."""
    past = labelled_features(t, as_of - dt.timedelta(days=HORIZON_DAYS), as_of)
    model = fit_attrition_model(reliable_checkpoint(past))
    active = t.employee.filter(F.col("status") == 1).select(F.col("id").alias("_id"))
    scored = score(model, attrition_features(t, as_of).join(active, F.col("id") == F.col("_id"), "left_semi"))
    return scored.select("id", "organization_id_fk", F.round("risk_score", 6).alias("risk_score"))
