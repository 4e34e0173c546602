"""Survey layout: extract columns, respondent entities and answer codes.

The yearly extracts of the telephone health survey are wide tables in which
every answer is a numeric code stored as a double.  The modelled layer splits
them into narrow entity tables keyed by the respondent, which is the pair
(``_STATE``, ``SEQNO``): sequence numbers are issued per state and year, so the
same ``SEQNO`` recurs in other states.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

#: The respondent key.  ``SEQNO`` alone is not an identity across states.
KEY = ("_STATE", "SEQNO")

#: Columns of a yearly extract, in the canonical staging order.
EXTRACT_COLUMNS = (
    "_STATE", "FMONTH", "IMONTH", "IDAY", "IYEAR", "DISPCODE", "SEQNO", "_PSU",
    "NATTMPTS", "GENHLTH", "PHYSHLTH", "MENTHLTH", "POORHLTH", "HLTHPLN1",
    "PERSDOC2", "MEDCOST", "CHECKUP1", "ASTHNOW", "SEX", "MARITAL", "EDUCA",
    "EMPLOY", "CHILDREN", "INCOME2", "WEIGHT2", "HEIGHT3", "PREGNANT",
    "SMOKE100", "SMOKDAY2", "LASTSMK2", "USENOW3", "SEATBELT", "FLUSHOT6",
    "HIVTST6",
)

#: Columns that some survey years publish under another name (old -> canonical).
#: The 2013 extract calls the work-status question ``EMPLOY1``.
COLUMN_ALIASES = {"EMPLOY1": "EMPLOY"}

#: Survey years loaded into staging, and the years the entity model covers.
STAGED_YEARS = (2011, 2012, 2013, 2014, 2015)
MODEL_YEARS = (2011, 2012, 2013)

#: The two state codes the side-by-side state reports compare.
HOME_STATE = 48
PEER_STATE = 25


def extract_schema(with_year: bool = False) -> T.StructType:
    """Declared staging schema: every survey column a nullable double."""
    fields = [T.StructField(c, T.DoubleType(), True) for c in EXTRACT_COLUMNS]
    if with_year:
        fields.insert(0, T.StructField("YEAR", T.LongType(), True))
    return T.StructType(fields)


@dataclass(frozen=True)
class Entity:
    """A narrow respondent table cut out of the wide extracts."""

    name: str
    answers: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        if not self.answers:
            return KEY
        return ("SEQNO", "_STATE") + self.answers

    def schema(self) -> T.StructType:
        """Typed sink schema: every column a 64-bit integer."""
        return T.StructType([T.StructField(c, T.LongType(), True) for c in self.columns])


MEMBER = Entity("member", ())
DEMOGRAPHIC = Entity(
    "demographic",
    ("SEX", "MARITAL", "EDUCA", "EMPLOY", "CHILDREN", "INCOME2", "WEIGHT2", "HEIGHT3"),
)
HEALTH_STATUS = Entity("health_status", ("GENHLTH", "PHYSHLTH", "MENTHLTH"))
HEALTH_CARE = Entity("health_care", ("HLTHPLN1", "PERSDOC2", "MEDCOST", "CHECKUP1"))
TOBACCO_USE = Entity("tobacco_use", ("SMOKE100", "SMOKDAY2", "LASTSMK2", "USENOW3"))

#: Answer-bearing entities, parent first.  ``demographic`` is the parent table.
ANSWER_ENTITIES = (DEMOGRAPHIC, HEALTH_STATUS, HEALTH_CARE, TOBACCO_USE)
ENTITIES = (MEMBER,) + ANSWER_ENTITIES
ENTITY_BY_NAME = {e.name: e for e in ENTITIES}

#: Every answer column of the four answer entities, in entity order.
ENTITY_ANSWERS = tuple(c for e in ANSWER_ENTITIES for c in e.answers)

# No-answer codes the analyses leave out of a grouping column.
UNSURE_OR_REFUSED = (7, 9)          # GENHLTH and other one-digit questions
DAYS_NOT_COUNTED = (77, 88, 99)     # PHYSHLTH / MENTHLTH: unsure, none, refused
INCOME_NOT_COUNTED = (77, 99)       # INCOME2: unsure, refused
CHILDREN_NOT_COUNTED = (88, 99)     # CHILDREN: none, refused
EDUCATION_REFUSED = 9               # EDUCA: refused

# Cleansing constants.
CHILDREN_MAX = 20                   # more children than this is out of range ...
CHILDREN_KEPT_CODES = (88, 99)      # ... unless it is the "none" or "refused" code
WEIGHT_MISSING_CODES = (7777, 9000, 9999)   # unsure, stray metric prefix, refused
METRIC_PREFIX = 9000                # 9000 + kilograms / centimetres
METRIC_LOW, METRIC_HIGH = 9001, 9998
FEET_INCHES_LOW, FEET_INCHES_HIGH = 200, 711  # feet * 100 + inches
