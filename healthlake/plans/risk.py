"""Smoking-risk model: who has ever smoked, learned from demographic answers.

A logistic regression (Spark ML, trained with distributed L-BFGS) is fitted on
2011-2013 respondents whose ever-smoked answer is yes or no, from their
cleansed demographic answers and state, and scores the 2014-2015 respondents.
Coded answers are categories, so each is one-hot encoded; weight and height
enter as numbers where they are real measurements, with a flag where not.
The fitted pipeline is saved in the lake for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.operators.cleanse import cleanse
from healthlake.operators.model import project_entity
from healthlake.plans.inputs import cleansed, staged
from healthlake.sources.lake import Lake

TRAIN_YEARS = S.MODEL_YEARS
SCORE_YEARS = (2014, 2015)
ANSWERS_YES_NO = (1, 2)

#: Coded answers used as categories.
CATEGORICAL = ("_STATE", "SEX", "MARITAL", "EDUCA", "EMPLOY", "CHILDREN", "INCOME2")


def features(demographic: DataFrame) -> DataFrame:
    """Model inputs from cleansed demographic rows: category codes and measurements."""
    weight_known = F.col("WEIGHT2").between(50, 999)
    height_known = F.col("HEIGHT3").between(36, 96)
    return demographic.withColumns(
        {
            **{f"_c_{c}": F.greatest(F.col(c), F.lit(0)).cast("double") for c in CATEGORICAL},
            "_weight": F.when(weight_known, F.col("WEIGHT2")).otherwise(0).cast("double"),
            "_weight_known": weight_known.cast("double"),
            "_height": F.when(height_known, F.col("HEIGHT3")).otherwise(0).cast("double"),
            "_height_known": height_known.cast("double"),
        }
    )


def risk_pipeline() -> Pipeline:
    encoded = [f"_oh_{c}" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=[f"_c_{c}" for c in CATEGORICAL], outputCols=encoded, handleInvalid="keep"
            ),
            VectorAssembler(
                inputCols=encoded + ["_weight", "_weight_known", "_height", "_height_known"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )


def answered_pairs(demographic: DataFrame, tobacco: DataFrame) -> DataFrame:
    """Demographic / tobacco pairs of a respondent with a yes or no ever-smoked answer."""
    answered = tobacco.filter(F.col("SMOKE100").isin(*ANSWERS_YES_NO)).select("_STATE", "SEQNO", "SMOKE100")
    return demographic.join(answered, list(S.KEY), "inner").select("_STATE", *S.DEMOGRAPHIC.answers, "SMOKE100")


def training_rows(pairs: DataFrame) -> DataFrame:
    """Model inputs and label of answered pairs."""
    return features(pairs).withColumn("label", (F.col("SMOKE100") == 1).cast("double"))


def scoring_rows(staged_rows: DataFrame) -> DataFrame:
    """Rows of later years, cut to both entities, rounded, exact repeats once, cleansed."""
    both = S.Entity("scored", S.DEMOGRAPHIC.answers + S.TOBACCO_USE.answers)
    rows = project_entity(staged_rows, both, keep_year=True).distinct()
    rows = cleanse(cleanse(rows, S.DEMOGRAPHIC), S.TOBACCO_USE)
    return features(rows.filter(F.col("SMOKE100").isin(*ANSWERS_YES_NO)))


def fit(spark: SparkSession, source_dir: str, lake: Lake) -> PipelineModel:
    """Train on the cleansed 2011-2013 entities and save the model in the lake.

    Fitting goes over the training rows several times, so the joined answers
    are stored first.
    """
    answers = answered_pairs(
        cleansed(spark, source_dir, S.DEMOGRAPHIC, years=TRAIN_YEARS),
        cleansed(spark, source_dir, S.TOBACCO_USE, years=TRAIN_YEARS),
    )
    lake.write_table(answers, "smoking_risk_training", partition_by=())
    model = risk_pipeline().fit(training_rows(lake.read_table("smoking_risk_training")))
    model.write().overwrite().save(lake.path("models/smoking_risk"))
    return model


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "_STATE", "SEQNO", "YEAR", "SMOKE100",
        vector_to_array("probability")[1].alias("PROBABILITY"),
    )


def smoking_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on 2011-2013, store the model, and score every 2014-2015 respondent
    with a yes / no ever-smoked answer: the estimated chance it is yes."""
    lake = Lake.for_source(spark, source_dir)
    fit(spark, source_dir, lake)
    stored = PipelineModel.load(lake.path("models/smoking_risk"))
    return score(stored, scoring_rows(staged(spark, source_dir, SCORE_YEARS)))
