"""Segment headers: parsing, usability checks and channel statistics.

A segment header is ASCII text.  Line 1 is ``name n_sig fs sig_len``; each of the next ``n_sig``
lines is ``file format gain[(baseline)][/units] adc_resolution adc_zero initial_value checksum
block_size signal_name``.  Lines end in LF (a trailing CR is dropped); empty lines and ``#``
comments are skipped; fields are separated by runs of blanks.  Parsing is done with built-in
string and higher-order functions, so it stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sample formats the decoder supports: 8-bit offset, 16-bit little-endian, packed 12-bit.
SUPPORTED_FORMATS = (80, 16, 212)
MIN_SEGMENT_LENGTH = 200

_GAIN = r"^([^(/]+)(\(([^)]*)\))?(/(.*))?$"


def _lines(text):
    raw = F.transform(F.split(text, "\n"), lambda s: F.regexp_replace(s, "\r$", ""))
    return F.filter(raw, lambda s: (F.trim(s) != "") & ~F.trim(s).startswith("#"))


def _fields(line):
    return F.split(F.trim(line), "[ \t]+")


def parse_header_text(text):
    """Struct ``n_sig, fs, sig_len, channels, ok`` parsed from header text.

    ``channels`` holds per channel: ``fmt, gain, baseline, units, name, adc_zero, initial_value,
    checksum``.  ``ok`` is false when a needed field is missing or not a number, or fewer than
    ``n_sig`` channel lines follow.
    """
    lines = _lines(text)
    first = _fields(F.try_element_at(lines, F.lit(1)))
    n_sig = F.try_element_at(first, F.lit(2)).try_cast("int")
    fs = F.try_element_at(first, F.lit(3)).try_cast("double")
    sig_len = F.try_element_at(first, F.lit(4)).try_cast("long")

    def channel(line):
        f = _fields(line)
        spec = F.try_element_at(f, F.lit(3))
        zero = F.try_element_at(f, F.lit(5)).try_cast("int")
        base_txt = F.regexp_extract(spec, _GAIN, 3)
        has_base = F.regexp_extract(spec, _GAIN, 2) != ""
        units = F.regexp_extract(spec, _GAIN, 5)
        has_units = F.regexp_extract(spec, _GAIN, 4) != ""
        return F.struct(
            F.try_element_at(f, F.lit(2)).try_cast("int").alias("fmt"),
            F.regexp_extract(spec, _GAIN, 1).try_cast("double").alias("gain"),
            F.when(has_base, base_txt.try_cast("int")).otherwise(zero).alias("baseline"),
            F.when(has_units, units).alias("units"),
            F.when(F.size(f) >= 9,
                   F.array_join(F.slice(f, F.lit(9), F.greatest(F.size(f), F.lit(1))), " ")).alias("name"),
            zero.alias("adc_zero"),
            F.try_element_at(f, F.lit(6)).try_cast("int").alias("initial_value"),
            F.try_element_at(f, F.lit(7)).try_cast("int").alias("checksum"),
            F.try_element_at(f, F.lit(4)).try_cast("int").alias("adc_resolution"),
            F.try_element_at(f, F.lit(8)).try_cast("int").alias("block_size"),
            (F.regexp_extract(spec, _GAIN, 0) != "").alias("spec_ok"),
        )

    n_lines = F.size(lines)
    usable_n = F.when(n_sig.isNotNull() & (n_sig >= 0), n_sig).otherwise(F.lit(0))
    chans = F.when(n_lines > 0,
                   F.transform(F.slice(F.concat(lines, F.array(F.lit(""))), 2, usable_n), channel))
    bad_channel = F.exists(chans, lambda c: (
        c["fmt"].isNull() | c["gain"].isNull() | c["baseline"].isNull() | c["name"].isNull()
        | c["adc_zero"].isNull() | c["initial_value"].isNull() | c["checksum"].isNull()
        | c["adc_resolution"].isNull() | c["block_size"].isNull() | ~c["spec_ok"]))
    ok = (text.isNotNull() & (n_lines >= 1) & n_sig.isNotNull() & (n_sig >= 0) & fs.isNotNull()
          & sig_len.isNotNull() & (sig_len >= 0) & (n_lines - 1 >= n_sig)
          & ~F.coalesce(bad_channel, F.lit(True)))
    return F.struct(n_sig.alias("n_sig"), fs.alias("fs"), sig_len.alias("sig_len"),
                    chans.alias("channels"), ok.alias("ok"))


def parse_segment_headers(pairs: DataFrame, headers: DataFrame) -> DataFrame:
    """Parsed header of every pair.

    ``pairs`` comes from :func:`icuwave.operators.segments.pair_segments`; ``headers`` holds
    ``path, content`` of header files.  Returns the pair columns plus ``n_sig, fs, sig_len,
    channels (full per-channel structs), error`` where error = 'header' when parsing fails (and the
    parsed fields are NULL).
    """
    h = headers.select(F.col("path").alias("hea_path"),
                       parse_header_text(F.decode(F.col("content"), "ISO-8859-1")).alias("hp"))
    return with_header_fields(pairs.join(h, "hea_path", "left"), F.col("hp"), pairs.columns)


def with_header_fields(segments: DataFrame, header, columns: list[str]) -> DataFrame:
    """``columns`` of ``segments`` plus ``n_sig, fs, sig_len, channels, error`` from the struct that
    :func:`parse_header_text` gives."""
    ok = F.coalesce(header["ok"], F.lit(False))
    return segments.select(*columns, *[F.when(ok, header[c]).alias(c) for c in
                                       ("n_sig", "fs", "sig_len", "channels")],
                           F.when(~ok, F.lit("header")).alias("error"))


def public_channels(channels):
    """Channels as ``fmt, gain, baseline, units, name`` structs."""
    return F.transform(channels, lambda c: F.struct(
        c["fmt"].alias("fmt"), c["gain"].alias("gain"), c["baseline"].alias("baseline"),
        c["units"].alias("units"), c["name"].alias("name")))


def required_bytes(fmt, n_items):
    """Bytes a data file needs for ``n_items`` samples of format ``fmt``."""
    return (F.when(fmt == 80, n_items)
            .when(fmt == 16, n_items * 2)
            .when(fmt == 212, F.ceil(n_items / 2) * 3))


def with_decode_status(parsed: DataFrame) -> DataFrame:
    """Adds ``fmt`` (the common format) and ``reason``: the first of 'header', 'format',
    'short_data' that applies, NULL when the segment decodes.  Judged from the header and the data
    file's length alone."""
    fmts = F.array_distinct(F.transform(F.col("channels"), lambda c: c["fmt"]))
    single = F.when(F.size(fmts) == 1, F.try_element_at(fmts, F.lit(1)))
    need = required_bytes(single, F.col("sig_len") * F.col("n_sig"))
    reason = (F.when(F.col("error").isNotNull(), F.lit("header"))
              .when(single.isNull() | ~single.isin(*SUPPORTED_FORMATS), F.lit("format"))
              .when(F.coalesce(F.col("dat_length"), F.lit(0)) < need, F.lit("short_data")))
    return parsed.withColumn("fmt", single).withColumn("reason", reason)


def drop_short_segments(parsed: DataFrame, min_len: int = MIN_SEGMENT_LENGTH) -> DataFrame:
    """Segments whose header parses and declares at least ``min_len`` samples."""
    return parsed.where(F.col("error").isNull() & (F.col("sig_len") >= min_len))


def channel_inventory(parsed: DataFrame) -> DataFrame:
    """Per signal name (trimmed, case kept): segments carrying it, segments where it is
    channel 0, and samples spanned; a segment naming it twice counts once."""
    ok = parsed.where(F.col("error").isNull())
    names = ok.select(
        "patient_id", "segment", "sig_len",
        F.explode(F.array_distinct(F.transform(F.col("channels"), lambda c: F.trim(c["name"])))).alias("name"),
        F.trim(F.try_element_at(F.col("channels"), F.lit(1))["name"]).alias("lead0"))
    return names.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.count_if(F.col("name") == F.col("lead0")).alias("n_lead0"),
        F.sum("sig_len").alias("n_samples"))
