"""Column expressions shared by the operators: archive keys, rounding and missing-value handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive key layout: 1.0/p0<batch digit>/p<six-digit patient id>/<file name>.
KEY_PATTERN = r"^1\.0/p0([0-9])/p([0-9]{6})/([^/]+)$"

# Segment file names: 7-digit record number, '_', 4-digit segment number, '.hea' or '.dat'.
SEGMENT_KEY_LENGTH = 32


def key_batch(path: Column) -> Column:
    """Batch digit of an archive key, NULL when the key does not fit the layout."""
    return F.when(path.rlike(KEY_PATTERN),
                  F.regexp_extract(path, KEY_PATTERN, 1).cast("int"))


def key_patient(path: Column) -> Column:
    """Patient id of an archive key, NULL when the key does not fit the layout."""
    return F.when(path.rlike(KEY_PATTERN),
                  F.regexp_extract(path, KEY_PATTERN, 2).cast("int"))


def key_file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def key_directory(path: Column) -> Column:
    """Text before the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def record_name(file_name: Column) -> Column:
    """File name up to its first '.', or all of it without one."""
    return F.substring_index(file_name, ".", 1)


def extension(file_name: Column) -> Column:
    """Text after the last '.', NULL without one."""
    return F.when(file_name.contains("."), F.substring_index(file_name, ".", -1))


def is_segment_file(path: Column) -> Column:
    """Segment data or header keys: exactly 32 characters and no 'layout' (case-sensitive)."""
    return (F.length(path) == SEGMENT_KEY_LENGTH) & ~path.contains("layout")


def round2(x: Column) -> Column:
    """Two-decimal rounding of the features: scale by 100 in double, round half to even, divide.

    NULL stays NULL and NaN stays NaN.
    """
    return F.rint(x.cast("double") * 100.0) / 100.0


def zero_if_missing(x: Column) -> Column:
    """NULL or NaN become 0.0 (as a double); other values are kept."""
    return F.coalesce(F.nanvl(x.cast("double"), F.lit(0.0)), F.lit(0.0))


def rate_float(x: Column) -> Column:
    """Heart rate as stored: NULL or NaN become 0, narrowed to single precision, -0.0 made 0.0."""
    narrowed = F.coalesce(F.nanvl(x.cast("double"), F.lit(0.0)), F.lit(0.0)).cast("float")
    return F.when(narrowed == 0, F.lit(0.0).cast("float")).otherwise(narrowed)
