"""Cohorts and outcome labels.

Patients are split into training and scoring cohorts by their batch prefix, never at random.
The outcome table may repeat rows; a subject whose rows disagree on the flag (NULL counting as a
value) makes any job that needs labels fail, through ``raise_error`` evaluated on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.operators.timeline import SCORING_BATCHES, TRAINING_BATCHES


def split_cohorts(patients: DataFrame, train: Iterable[int] = TRAINING_BATCHES,
                  score: Iterable[int] = SCORING_BATCHES) -> DataFrame:
    """``batch, patient_id, cohort`` for patients of the training or scoring batches."""
    cohort = (F.when(F.col("batch").isin(*list(train)), F.lit("train"))
              .when(F.col("batch").isin(*list(score)), F.lit("score")))
    return (patients.select("batch", "patient_id", cohort.alias("cohort"))
            .where(F.col("cohort").isNotNull()))


def _flag_profile(outcomes: DataFrame) -> DataFrame:
    f = F.col("expire_flag")
    return outcomes.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(f).alias("lo"), F.max(f).alias("hi"),
        F.count_if(f.isNull()).alias("n_null"))


def _conflicting():
    return ((F.col("lo") != F.col("hi"))
            | ((F.col("n_null") > 0) & (F.col("n_null") < F.col("n_rows"))))


def outcome_labels(outcomes: DataFrame) -> DataFrame:
    """One ``patient_id, label`` per subject; identical repeats count once.

    Fails the job when a subject's rows carry different flags.
    """
    p = _flag_profile(outcomes)
    label = F.when(_conflicting(),
                   F.raise_error(F.concat(F.lit("contradictory outcome rows for subject "),
                                          F.col("subject_id").cast("string")))
                   ).otherwise(F.col("lo"))
    return p.select(F.col("subject_id").cast("int").alias("patient_id"),
                    label.cast("int").alias("label"))


def attach_labels(cohorts: DataFrame, labels: DataFrame) -> DataFrame:
    """Training patients keep only a non-null label; scoring patients are all kept, label NULL
    when unknown."""
    j = cohorts.join(labels, "patient_id", "left")
    keep = (F.col("cohort") == "score") | F.col("label").isNotNull()
    return j.where(keep).select("batch", "patient_id", "cohort", "label")


def patients_without_outcome(patients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Archive patients with no outcome row ('absent') or only NULL flags ('null_flag')."""
    p = _flag_profile(outcomes).select(F.col("subject_id").cast("int").alias("patient_id"),
                                       "n_rows", "n_null")
    j = patients.join(p, "patient_id", "left")
    reason = (F.when(F.col("n_rows").isNull(), F.lit("absent"))
              .when(F.col("n_null") == F.col("n_rows"), F.lit("null_flag")))
    return j.select("batch", "patient_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def outcome_duplicates(outcomes: DataFrame) -> DataFrame:
    """Subjects with two or more rows: row count, distinct full rows, and whether flags differ."""
    distinct_rows = outcomes.groupBy(*outcomes.columns).agg(F.count(F.lit(1)).alias("c"))
    per_subject = distinct_rows.groupBy("subject_id").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("expire_flag").alias("lo"), F.max("expire_flag").alias("hi"),
        F.sum(F.when(F.col("expire_flag").isNull(), F.col("c")).otherwise(0)).alias("n_null"))
    return (per_subject.where(F.col("n_rows") >= 2)
            .select("subject_id", F.col("n_rows").cast("long"), F.col("n_distinct").cast("long"),
                    F.coalesce(_conflicting(), F.lit(False)).alias("conflicting")))


def outcomes_without_recordings(outcomes: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct subjects of the outcome table with no file in the archive."""
    subjects = outcomes.select("subject_id").where(F.col("subject_id").isNotNull()).distinct()
    return subjects.join(patients.select(F.col("patient_id").cast("long").alias("subject_id")),
                         "subject_id", "left_anti")


def cohort_balance(cohorts: DataFrame, labels: DataFrame, with_features: DataFrame) -> DataFrame:
    """Per cohort: patients, labelled patients, deaths and patients with a long enough series."""
    j = cohorts.join(labels, "patient_id", "left")
    f = with_features.select("patient_id", F.lit(True).alias("has_features"))
    j = j.join(f, "patient_id", "left")
    return j.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count_if(F.col("label").isNotNull()).alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_deaths"),
        F.count_if(F.coalesce(F.col("has_features"), F.lit(False))).alias("n_with_features"))
