"""How far the averages in the state reports could be off by chance."""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.plans.inputs import cleansed

#: The averages that the cross-state reports show, by entity.
REPORTED = {
    S.DEMOGRAPHIC: ("EDUCA", "INCOME2", "EMPLOY"),
    S.HEALTH_STATUS: S.HEALTH_STATUS.answers,
    S.TOBACCO_USE: S.TOBACCO_USE.answers,
}
DRAWS = 4000
#: Shares of the drawn averages below the lower and above the upper margin.
TAIL = 0.025


def _margins(kinds: pd.DataFrame) -> pd.DataFrame:
    """Draws all respondents of a state anew, many times, and averages each draw.

    Respondents with as many rows and the same sum are alike, so a draw only
    has to say how often each kind comes up.
    """
    state, answer = kinds["_STATE"].iloc[0], kinds["ANSWER"].iloc[0]
    kinds = kinds.sort_values(["ROWS", "TOTAL"])
    people, rows, total = (kinds[c].to_numpy(np.int64) for c in ("PEOPLE", "ROWS", "TOTAL"))
    rng = np.random.default_rng(zlib.crc32(f"{state} {answer}".encode()))
    drawn = rng.multinomial(people.sum(), people / people.sum(), size=DRAWS)
    averages = np.sort((drawn @ total) / (drawn @ rows))
    tail = int(DRAWS * TAIL)
    return pd.DataFrame({
        "_STATE": [state], "ANSWER": [answer], "AVERAGE": [(people @ total) / (people @ rows)],
        "LOWER": [averages[tail]], "UPPER": [averages[-tail - 1]],
    })


def error_margins(rows: DataFrame, answers: tuple[str, ...]) -> DataFrame:
    """_STATE, ANSWER, AVERAGE, LOWER and UPPER for answers of an entity.

    A respondent's rows are drawn together.  They are first summed up per
    respondent and then counted by kind, so one state's draws take as many
    numbers as there are kinds, a few hundred, whatever its size.
    """
    people = rows.groupBy("_STATE", "SEQNO").agg(F.count(F.lit(1)).alias("ROWS"), *[F.sum(c).alias(c) for c in answers])
    each = people.unpivot(["_STATE", "ROWS"], list(answers), "ANSWER", "TOTAL")
    kinds = each.groupBy("_STATE", "ANSWER", "ROWS", "TOTAL").agg(F.count(F.lit(1)).alias("PEOPLE"))
    return kinds.groupBy("_STATE", "ANSWER").applyInPandas(_margins, "_STATE long, ANSWER string, AVERAGE double, LOWER double, UPPER double")


def report_error_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The range that holds the middle 95 % of the averages chance could give, per state and reported answer."""
    parts = [error_margins(cleansed(spark, source_dir, entity).select(*S.KEY, *answers), answers) for entity, answers in REPORTED.items()]
    return reduce(DataFrame.unionByName, parts)
