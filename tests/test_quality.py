"""Quality checks find planted duplicates, conflicts, orphans, blanks and bad codes.

Every row here is made up for the test.
"""

from __future__ import annotations

from healthlake import schema as S
from healthlake.operators import quality as Q


def _entity(spark, entity, rows):
    return spark.createDataFrame(rows, entity.schema())


def test_key_checks_report_conflicts_and_pass_unique_keys(spark):
    unique = _entity(spark, S.HEALTH_STATUS, [(1, 48, 1, 1, 1), (1, 25, 1, 1, 1), (2, 48, 2, 2, 2)])
    conflict = _entity(spark, S.HEALTH_STATUS, [(1, 48, 1, 1, 1), (1, 48, 2, 1, 1)])
    nulls = _entity(spark, S.HEALTH_STATUS, [(None, 48, 1, 1, 1), (3, 48, 1, 1, 1)])
    rows = {r.ENTITY: r for r in Q.model_key_checks({"u": unique, "c": conflict, "n": nulls}).collect()}
    assert rows["u"].IS_KEY and rows["u"].DISTINCT_KEYS == 3
    assert not rows["c"].IS_KEY and (rows["c"].ROW_COUNT, rows["c"].DISTINCT_KEYS) == (2, 1)
    assert not rows["n"].IS_KEY and rows["n"].NULL_KEYS == 1


def test_staging_key_candidates(spark):
    cols = "_STATE double, SEQNO double, _PSU double"
    # SEQNO recurs across states; one exact repeat; one null _PSU.
    year = spark.createDataFrame(
        [(48.0, 1.0, 1.0), (25.0, 1.0, 1.0), (48.0, 2.0, None), (48.0, 2.0, None)], cols
    )
    rows = {r.CANDIDATE: r for r in Q.staging_key_checks({2011: year}).collect()}
    assert (rows["SEQNO"].DISTINCT_COUNT, rows["SEQNO"].IS_KEY) == (2, False)
    assert (rows["_PSU"].NON_NULL, rows["_PSU"].DISTINCT_COUNT) == (2, 1)
    assert (rows["_STATE,SEQNO"].DISTINCT_COUNT, rows["_STATE,SEQNO"].IS_KEY) == (3, False)


def test_foreign_key_check_counts_pairs_and_orphans(spark):
    parent = _entity(spark, S.DEMOGRAPHIC, [(1, 48) + (1,) * 8, (1, 48) + (2,) * 8, (2, 48) + (1,) * 8])
    child = _entity(spark, S.TOBACCO_USE, [(1, 48, 1, 1, 1, 1), (2, 48, 1, 1, 1, 1), (2, 25, 1, 1, 1, 1),
                                           (9, 48, 1, 1, 1, 1)])
    (row,) = Q.foreign_key_check(parent, {"tobacco_use": child}).collect()
    # Key (1, 48) pairs twice, (2, 48) once; (2, 25) and (9, 48) are orphans.
    assert (row.CHILD_ROWS, row.MATCHED_PAIRS, row.ORPHAN_ROWS) == (4, 3, 2)


def test_key_coverage_exposes_missing_respondents(spark):
    member = spark.createDataFrame([(48, 1), (48, 2), (25, 1)], S.MEMBER.schema())
    care = _entity(spark, S.HEALTH_CARE, [(1, 48, 1, 1, 1, 1), (7, 48, 1, 1, 1, 1)])
    (row,) = Q.key_coverage(member, {"health_care": care}).collect()
    assert (row.KEY_COUNT, row.MISSING_KEYS) == (2, 2)


def test_null_audit_before_and_after(spark):
    before = _entity(spark, S.HEALTH_STATUS, [(1, 48, None, 1, None), (2, 48, None, None, 3)])
    after = before.fillna(0)
    rows = {r.COLUMN_NAME: r for r in Q.null_audit({"health_status": before}, {"health_status": after}).collect()}
    assert (rows["GENHLTH"].NULLS_BEFORE, rows["GENHLTH"].NULLS_AFTER) == (2, 0)
    assert (rows["MENTHLTH"].NULLS_BEFORE, rows["MENTHLTH"].ROWS_BEFORE, rows["MENTHLTH"].ROWS_AFTER) == (1, 2, 2)


def test_domain_violations_by_year_and_name(spark):
    codebook = spark.createDataFrame(
        [("CHILDREN", 2011, 2015, 1.0, 20.0), ("CHILDREN", 2011, 2015, 88.0, 88.0),
         ("SEATBELT", 2011, 2013, 1.0, 5.0), ("EMPLOY1", 2013, 2013, 1.0, 9.0)],
        "variable string, first_year long, last_year long, code_low double, code_high double",
    )
    y2014 = spark.createDataFrame(
        [(2.0, 1.0, None), (28.0, 2.0, None), (28.0, None, None), (88.0, None, None), (None, None, 4.0)],
        "CHILDREN double, SEATBELT double, OTHER double",
    )
    y2013 = spark.createDataFrame([(3.0, 12.0), (9.0, 1.0)], "EMPLOY1 double, CHILDREN double")
    got = sorted(tuple(r) for r in Q.domain_violations({2014: y2014, 2013: y2013}, codebook).collect())
    # SEATBELT has no row for 2014, so every non-null value is a violation.
    assert got == [(2014, "CHILDREN", 28.0, 2), (2014, "SEATBELT", 1.0, 1), (2014, "SEATBELT", 2.0, 1)]


def test_conflicting_duplicates_lists_only_keys_with_several_rows(spark):
    demo = _entity(spark, S.DEMOGRAPHIC, [(1, 48) + (1,) * 8, (1, 48) + (1,) * 7 + (None,),
                                          (1, 25) + (1,) * 8])
    got = [tuple(r) for r in Q.conflicting_duplicates({"demographic": demo}).collect()]
    assert got == [("demographic", 48, 1, 2)]


def test_null_key_probe_counts_blank_answers(spark):
    y2011 = spark.createDataFrame([(None, 1.0), (1.0, None), (None, None)], "ASTHNOW double, LASTSMK2 double")
    y2012 = spark.createDataFrame([(None,), (2.0,)], "PREGNANT double")
    got = sorted(tuple(r) for r in Q.null_key_probe({2011: y2011, 2012: y2012}).collect())
    assert got == [(2011, "ASTHNOW", 2), (2011, "LASTSMK2", 2), (2012, "PREGNANT", 1)]
