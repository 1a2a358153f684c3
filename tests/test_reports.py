"""Report jobs against reference SQL on the shared tables, and report operators on made-up rows."""

import math
import os

import duckdb
import pytest
from icuwave.plans import archive as A
from icuwave.plans import reports as R
from icuwave.schemas import REPORT


def _duck(root, sql):
    con = duckdb.connect()
    for t in ("record_files", "patients", "patient_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _canon(rows):
    def norm(v):
        return ("nan",) if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


CASES = [
    (A.list_patients, A.ARCHIVE_PATIENTS_SQL),
    (A.parse_record_key, A.PARSED_KEYS_SQL),
    (A.filter_segment_files, A.SEGMENT_FILES_SQL),
    (A.split_cohorts, A.COHORTS_SQL),
    (A.read_patients, A.OUTCOME_LABELS_SQL),
    (A.attach_labels, A.LABELLED_COHORTS_SQL),
    (A.patients_without_outcome, A.UNLABELLED_PATIENTS_SQL),
    (A.outcomes_without_recordings, A.OUTCOMES_WITHOUT_FILES_SQL),
    (A.late_arrivals, A.LATE_PAIRS_SQL),
    (A.pair_segments, A.SEGMENT_PAIRS_SQL),
    (A.pair_orphans, A.SEGMENT_ORPHANS_SQL),
    (A.outcome_duplicates, A.OUTCOME_DUPLICATES_SQL),
    (A.archive_usage_by_batch, A.ARCHIVE_USAGE_SQL),
    (R.risk_report_long, R.REPORT_LONG_SQL),
    (R.dedupe_risk_report, R.DISTINCT_REPORT_ROWS_SQL),
    (R.class_probability, R.CLASS_PROBABILITY_SQL),
    (R.pivot_hourly_risk, R.HOURLY_RISK_PIVOT_SQL),
    (R.conform_report, R.CONFORMED_REPORT_SQL),
    (R.lookup_patient_risk, R.SMALLEST_ID_LOOKUP_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, sf, job, sql):
    root = os.path.join(data_dir, sf)
    cols, want = _duck(root, sql)
    got = [tuple(r[c] for c in cols) for r in job(spark, root).collect()]
    assert _canon(got) == _canon(want)


def _report(spark, rows):
    return spark.createDataFrame(rows, REPORT)
