"""Weights that give every state the same mix of people, for fair comparisons of any answer."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthlake import schema as S
from healthlake.plans.inputs import cleansed
from healthlake.sources.lake import Lake

#: Answers whose shares are made equal, with the codes that count as an answer.
BALANCED = {"SEX": (1, 2), "EDUCA": (1, 6), "MARITAL": (1, 6)}
#: Steps shorter than this end the search for a state's weights.
PRECISION = 1e-10
MAX_STEPS = 30


def balancing_weights(codes: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> np.ndarray | None:
    """One weight per cell of answers so that each code has its target share, or None if there are none.

    ``codes`` has a row per cell and a column per answer, ``counts`` the rows
    in a cell, and ``totals``, shaped like ``codes``, how common each cell's
    code is everywhere.  A weight is the product of one factor per code, and
    the weights of all rows average 1.

    Such weights minimise a convex function of the factors' logarithms, which
    Newton's method finds in a few steps.  Where only weights of zero would
    meet the targets, or none at all, the steps never become short.
    """
    columns, wanted = [], []
    for answer in range(codes.shape[1]):
        kinds, first = np.unique(codes[:, answer], return_index=True)
        columns += [codes[:, answer] == k for k in kinds]
        wanted.append(totals[first, answer] / totals[first, answer].sum())
    uses, target, share = np.array(columns, float).T, np.concatenate(wanted), counts / counts.sum()
    # one code's factor can stand in for another's; only directions that change a weight are searched
    _, size, directions = np.linalg.svd(uses, full_matrices=False)
    free = directions[size > 1e-9].T
    if np.abs(target - free @ (free.T @ target)).max() > PRECISION:  # the targets contradict each other
        return None
    uses, target = uses @ free, target @ free
    value = lambda logs: share @ np.exp(np.minimum(uses @ logs, 700)) - target @ logs
    logs = np.zeros(uses.shape[1])
    for _ in range(MAX_STEPS):
        mass = share * np.exp(uses @ logs)
        slope = uses.T @ mass - target
        try:
            step = np.linalg.solve(uses.T @ (uses * mass[:, None]), -slope)
        except np.linalg.LinAlgError:  # a weight has gone to zero
            return None
        if np.abs(uses @ step).max() < PRECISION:
            return np.exp(uses @ logs)
        length = 1.0
        while length > 1e-6 and value(logs + length * step) > value(logs) + 1e-4 * length * (slope @ step) + 1e-15:
            length /= 2
        logs = logs + length * step
    return None


def _weigh_state(cells: pd.DataFrame) -> pd.DataFrame:
    weights = balancing_weights(cells[list(BALANCED)].to_numpy(), cells["n"].to_numpy(float), cells[[f"ALL_{c}" for c in BALANCED]].to_numpy(float))
    return cells[["_STATE", *BALANCED]].assign(WEIGHT=weights)


def state_weights(people: DataFrame) -> DataFrame:
    """_STATE, SEX, EDUCA, MARITAL and the WEIGHT of respondents with these answers.

    Only the counts per state and combination of codes are worked on, at most
    72 a state, however many respondents there are.
    """
    cells = people.groupBy("_STATE", *BALANCED).agg(F.count(F.lit(1)).alias("n"))
    for answer in BALANCED:
        cells = cells.withColumn(f"ALL_{answer}", F.sum("n").over(Window.partitionBy(answer)))
    codes = ", ".join(f"{c} long" for c in ("_STATE", *BALANCED))
    return cells.groupBy("_STATE").applyInPandas(_weigh_state, f"{codes}, WEIGHT double")


def weight_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return ``respondent_weights``: every respondent who gave all three answers, with a weight.

    With these weights, the shares of each sex, education level and marital
    status in a state are those of all states together.  States where no
    weights achieve that have null weights, and are listed in
    ``states_without_weights`` with their number of rows.
    """
    lake = Lake.for_source(spark, source_dir)
    answered = " AND ".join(f"{c} BETWEEN {low} AND {high}" for c, (low, high) in BALANCED.items())
    people = cleansed(spark, source_dir, S.DEMOGRAPHIC).where(answered).select(*S.KEY, *BALANCED)
    lake.write_table(people, "weighted_people")
    people = lake.read_table("weighted_people")
    rows = people.join(state_weights(people), ["_STATE", *BALANCED]).select(*S.KEY, *BALANCED, "WEIGHT")
    schema = T.StructType([*[T.StructField(c, T.LongType()) for c in (*S.KEY, *BALANCED)], T.StructField("WEIGHT", T.DoubleType())])
    lake.write_table(rows, "respondent_weights", schema)
    weighted = lake.read_table("respondent_weights", tuple(schema.names))
    unmet = weighted.where("WEIGHT IS NULL").groupBy("_STATE").agg(F.count(F.lit(1)).alias("ROW_COUNT"))
    lake.write_table(unmet, "states_without_weights", partition_by=())
    return weighted
