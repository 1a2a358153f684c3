"""Jobs over the published risk reports (``patient_records``), each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuwave.operators import report as rp
from icuwave.sources.archive import read_report_table

# Reference SQL (DuckDB) over the table views, used by the tests of these jobs.
REPORT_LONG_SQL = """
SELECT DISTINCT id, hour, risk FROM (
  SELECT id, unnest(range(1, 13))::INT AS hour,
         unnest([h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12]) AS risk
  FROM patient_records)
WHERE risk IS NOT NULL
"""

DISTINCT_REPORT_ROWS_SQL = "SELECT DISTINCT * FROM patient_records"

CLASS_PROBABILITY_SQL = f"SELECT id, hour, risk, risk AS probability FROM ({REPORT_LONG_SQL})"

HOURLY_RISK_PIVOT_SQL = f"""
SELECT id AS patient_id,
{",".join(f"  round_even(max(risk) FILTER (WHERE hour = {k}) * 100, 0) / 100 AS h{k}" for k in range(1, 13))}
FROM ({REPORT_LONG_SQL}) GROUP BY id
"""

CONFORMED_REPORT_SQL = f"""
SELECT patient_id::INT AS id, {", ".join(f"h{k}" for k in range(1, 13))}, 'Test' AS services
FROM ({HOURLY_RISK_PIVOT_SQL})
"""

SMALLEST_ID_LOOKUP_SQL = f"""
SELECT * FROM ({REPORT_LONG_SQL}) WHERE id = (SELECT min(id) FROM patient_records)
"""


def _long(spark, root):
    return rp.risk_report_long(read_report_table(spark, root))


def risk_report_long(spark: SparkSession, root: str) -> DataFrame:
    """Every stored (id, hour, risk) value, once."""
    return _long(spark, root)


def lookup_patient_risk(spark: SparkSession, root: str, patient_id: int | None = None) -> DataFrame:
    """One patient's published hourly risks; without ``patient_id``, the smallest reported id."""
    report = read_report_table(spark, root)
    if patient_id is not None:
        return rp.lookup_patient_risk(report, patient_id)
    first = report.agg(F.min("id").alias("id"))
    return rp.risk_report_long(report.join(first, "id", "left_semi"))


def dedupe_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Published rows with exact repeats collapsed."""
    return rp.dedupe_risk_report(read_report_table(spark, root))


def class_probability(spark: SparkSession, root: str, class_index: int = 1) -> DataFrame:
    """Each stored risk with the probability of ``class_index`` from ``(1 - risk, risk)``."""
    return rp.with_class_probability(_long(spark, root), class_index)


def risk_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's stored hourly risks as one ordered list."""
    return rp.risk_trajectory(_long(spark, root))


def pivot_hourly_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's stored hourly risks in columns h1 .. h12."""
    return rp.pivot_hourly_risk(_long(spark, root))


def conform_report(spark: SparkSession, root: str, service: str = rp.DEFAULT_SERVICE) -> DataFrame:
    """The pivoted report in the published layout."""
    return rp.conform_report(rp.pivot_hourly_risk(_long(spark, root)), service)
