"""Coded interviews with the codebook's wording in place of answer codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.functions import whole
from healthlake.plans.inputs import staged_sql
from healthlake.sources.extracts import conform_extract, read_codebook, read_raw_extract

#: Amounts and bands: these keep their numbers.
MEASURED = ("CHILDREN", "WEIGHT2", "HEIGHT3", "PHYSHLTH", "MENTHLTH", "LASTSMK2")
LABELLED = tuple(c for c in S.ENTITY_ANSWERS if c not in MEASURED)


def wording(codebook: DataFrame, year: int, names: dict[str, str]) -> DataFrame:
    """One row: YEAR, and per column of ``names`` its code ranges with their meaning in that year.

    ``names`` maps a column to the name that the codebook knows it by.  The
    range that counts, where several hold a code, comes first: that with the
    latest first year, then with the highest lower end.
    """
    valid = codebook.where((F.col("first_year") <= year) & (F.col("last_year") >= year))
    ranges = F.struct("first_year", "code_low", "code_high", "meaning")
    return valid.where(F.col("variable").isin(*names.values())).agg(
        *[F.sort_array(F.collect_list(F.when(F.col("variable") == name, ranges)), asc=False).alias(f"_{c}") for c, name in names.items()]
    ).withColumn("YEAR", F.lit(year).cast("long"))


def _meaning(c: str) -> Column:
    return F.get(F.filter(f"_{c}", lambda r: F.col(c).between(r["code_low"], r["code_high"])), F.lit(0))["meaning"]


def label_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every interview of all years in words; amounts and bands stay numbers.

    The wording of each year is a single row, joined to the year's interviews,
    so interviews are never dropped or multiplied, whatever the codebook says.
    A code that it doesn't hold gives null.
    """
    codebook, interviews, words = read_codebook(spark, source_dir), [], []
    for year in S.STAGED_YEARS:
        raw = read_raw_extract(spark, source_dir, year)
        published = {S.COLUMN_ALIASES.get(c, c): c for c in raw.columns}
        interviews.append(conform_extract(raw, year, S.KEY + S.ENTITY_ANSWERS))
        words.append(wording(codebook, year, {c: published.get(c, c) for c in LABELLED}))
    rows = reduce(DataFrame.unionByName, interviews).join(reduce(DataFrame.unionByName, words), "YEAR", "left")
    answers = [F.col(c) if c in MEASURED else _meaning(c).alias(c) for c in S.ENTITY_ANSWERS]
    return rows.select("YEAR", *[whole(c).alias(c) for c in S.KEY], *answers)


# -- the same result as SQL over the extract tables -------------------------------
def _meaning_sql(c: str) -> str:
    old = next((o for o, new in S.COLUMN_ALIASES.items() if new == c), c)
    name = f"CASE WHEN YEAR = 2013 THEN '{old}' ELSE '{c}' END"
    return (
        f"(SELECT arg_max(meaning, (first_year, code_low)) FROM codebook WHERE variable = {name} "
        f"AND YEAR BETWEEN first_year AND last_year AND s.{c} BETWEEN code_low AND code_high) AS {c}"
    )


LABEL_ANSWERS_SQL = (
    "SELECT CAST(YEAR AS BIGINT) AS YEAR, CAST(round(_STATE) AS BIGINT) AS _STATE, CAST(round(SEQNO) AS BIGINT) AS SEQNO, "
    + ", ".join(c if c in MEASURED else _meaning_sql(c) for c in S.ENTITY_ANSWERS)
    + f" FROM ({staged_sql(S.STAGED_YEARS)}) s"
)
