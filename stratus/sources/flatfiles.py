"""Landed flat CSV files: current versions, parsing, validation and reading.

Each landed file is one row holding its whole text.  It is split into fields once, and
validated within that row with higher-order functions, so deciding whether a file
is accepted needs no shuffle; only accepted files are exploded into lines.
Fields split on commas outside double quotes; a quoted field loses its quotes
and doubled quotes inside it become one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.contract import CONTRACT_COLUMNS, RAW_COLUMNS, RAW_TYPES
from stratus.functions import computed_once
from stratus.functions.numbers import pin, strict_cast, strict_fits
from stratus.session import new_work_dir
from stratus.store import write_parquet

# Null tokens of the strict loaders (every column) and of the lenient one.
STRICT_NULLS = ["", "NA", "-999"]
LENIENT_NULLS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]

_SPLIT = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def current_files(landed: DataFrame) -> DataFrame:
    """Landed files that are not overwritten: per path, the latest
    modified_at, then the greatest file_id.  The few overwritten ones are found from
    narrow columns and written first, so Spark knows the size of that list and can
    spare the file contents a shuffle."""
    versions = landed.select("path", "file_id", F.struct("modified_at", "file_id").alias("version"))
    latest = (versions.groupBy("path").agg(F.max("version").alias("latest"), F.count("*").alias("n"))
              .where("n > 1").select("path", "latest"))
    old = versions.join(latest, "path").where("version < latest").select("path", "file_id")
    listed = write_parquet(old, f"{new_work_dir(landed.sparkSession, 'overwritten_files')}/ids")
    return landed.join(listed, ["path", "file_id"], "left_anti").select(landed.columns)


def unquote(f: Column) -> Column:
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(f.rlike(r'^".*"$') & (F.length(f) >= 2), inner).otherwise(f)


def split_fields(line: Column) -> Column:
    """Fields of one line; the quote-aware split runs only on lines that
    contain a quote."""
    quoted = F.transform(F.split(line, _SPLIT, -1), unquote)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def with_lines(files: DataFrame) -> DataFrame:
    """Add ``header`` (names stripped of quotes and spaces) and ``lines`` (the
    data lines; a final line break does not start another line)."""
    f = computed_once(files, "_all", F.split(F.regexp_replace("content", r"\r\n", "\n"), "\n", -1))
    f = computed_once(f, "_all", F.when(F.element_at("_all", -1) == "",
                                    F.slice("_all", F.lit(1), F.size("_all") - 1)).otherwise(F.col("_all")))
    f = f.withColumn("header", F.transform(split_fields(F.element_at("_all", 1)),
                                           lambda h: F.trim(unquote(F.trim(h)))))
    f = f.withColumn("lines", F.when(F.size("_all") > 1, F.slice("_all", F.lit(2), F.size("_all") - 1))
                     .otherwise(F.array().cast("array<string>")))
    return f.drop("_all")


def _token_null(v: Column, tokens: Sequence[str]) -> Column:
    return F.when(~v.isin(list(tokens)), v)


def column_spec(by_position: bool, ignore_case: bool, columns: Sequence[str] = RAW_COLUMNS) -> Column:
    """Per file: where each raw column's field sits (1-based, 0 when the
    header lacks it) and its raw type, as an array of structs."""
    names = F.transform("header", F.lower) if ignore_case else F.col("header")
    types = dict(RAW_TYPES)
    return F.array(*[
        F.struct(F.lit(c).alias("name"),
                 (F.lit(i + 1) if by_position else F.array_position(names, F.lit(c))).cast("int").alias("pos"),
                 F.lit(types[c]).alias("type"))
        for i, c in enumerate(columns)])


def bound_text(fields: Column, pos: Column, tokens: Sequence[str]) -> Column:
    return _token_null(F.when(pos > 0, F.try_element_at(fields, pos)), tokens)


def fits(v: Column, type_name: Column) -> Column:
    """Whether non-null text fits a raw type given by name (strict loaders):
    numbers must be plain decimals, long ones within 64 bits, times
    yyyy-MM-dd HH:mm:ss[.ffffff]."""
    in_range = F.coalesce(v.try_cast("decimal(38,10)").between(F.lit(-(1 << 63)), F.lit((1 << 63) - 1)), F.lit(False))
    short = v.rlike(r"^[+-]?\d{1,18}(\.\d*)?$")  # surely in range, and much cheaper to tell
    return (F.when(type_name == "bigint", short | (strict_fits(v, "double") & in_range))
            .when(type_name == "double", strict_fits(v, "double"))
            .when(type_name == "timestamp_ntz", strict_fits(v, "timestamp_ntz"))
            .otherwise(F.lit(True)))


def with_fields(files: DataFrame) -> DataFrame:
    """Add ``header`` and ``lines``, each line as its fields; the file's text is dropped."""
    return computed_once(with_lines(files).drop("content"), "lines", F.transform("lines", split_fields))


def parse_strict(files: DataFrame, by_position: bool = False, ignore_case: bool = True,
                 tokens: Sequence[str] = STRICT_NULLS) -> DataFrame:
    """Add per-file ``problems`` (line, column, value, reason) and ``ok``.

    By name, a line must have as many fields as the header; by position, as
    many as the raw table has columns.  Values must fit the raw types."""
    f = with_fields(files)
    f = computed_once(f, "_spec", column_spec(by_position, ignore_case))
    expected = F.lit(len(RAW_COLUMNS)) if by_position else F.size("header")

    def per_line(fields: Column, i: Column) -> Column:
        def problem(column: Column, value: Column, reason: str) -> Column:
            return F.struct((i + 2).cast("long").alias("line"), column.alias("column"), value.alias("value"),
                            F.lit(reason).alias("reason"))

        cells = F.transform("_spec", lambda s: F.struct(
            s["name"].alias("name"), s["type"].alias("type"), bound_text(fields, s["pos"], tokens).alias("value")))
        unfit = F.filter(cells, lambda c: c["value"].isNotNull() & ~fits(c["value"], c["type"]))
        none = F.lit(None).cast("string")
        return (F.when(F.size(fields) != expected, F.array(problem(none, none, "field_count")))
                .otherwise(F.transform(unfit, lambda c: problem(c["name"], c["value"], "bad_type"))))

    f = computed_once(f, "problems", F.flatten(F.transform("lines", per_line)))
    return f.withColumn("ok", F.size("problems") == 0)


def _bound_lines(parsed: DataFrame, tokens: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The lines of accepted files, with ``_values``: the text of each column of the file's spec."""
    lines = parsed.filter("ok").select(*keep, "_spec", F.explode("lines").alias("_fields"))
    return computed_once(lines, "_values", F.transform("_spec", lambda s: bound_text(F.col("_fields"), s["pos"], tokens)))


def typed_rows(parsed: DataFrame, tokens: Sequence[str] = STRICT_NULLS,
               keep: Sequence[str] = ("path",)) -> DataFrame:
    """Explode accepted files into typed raw rows plus ``keep`` columns."""
    return _bound_lines(parsed, tokens, keep).select(
        *[strict_cast(F.get("_values", F.lit(i)), t).alias(c) for i, (c, t) in enumerate(RAW_TYPES)], *keep)


def read_by_name(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): rows of current files bound by header name ignoring
    case, and the rejected files with their first problem."""
    parsed = parse_strict(current_files(files))
    return typed_rows(parsed), rejected_files(parsed)


def read_positional(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): rows bound to raw columns by position."""
    parsed = parse_strict(current_files(files), by_position=True)
    return typed_rows(parsed), rejected_files(parsed)


def rejected_files(parsed: DataFrame) -> DataFrame:
    first = F.get(F.col("problems"), 0)
    return parsed.filter(~F.col("ok")).select(
        "file_id", "path", "file_name",
        F.size("problems").cast("long").alias("errors_seen"),
        first["line"].alias("first_error_line"), first["column"].alias("first_error_column_name"),
        F.concat_ws(": ", first["reason"], first["value"]).alias("first_error"))


def validation_problems(parsed: DataFrame) -> DataFrame:
    """One row per problem: path, line, column, value, reason."""
    return parsed.select("path", F.explode("problems").alias("p")).select(
        "path", "p.line", "p.column", "p.value", "p.reason")


def header_drift(files: DataFrame) -> DataFrame:
    """Per file: header names the raw table lacks (``unexpected``, or
    ``case`` when they match only ignoring case) and raw columns no header
    name matches ignoring case (``missing``, in lower case)."""
    f = with_lines(files)
    raw = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    lower_header = F.transform("header", F.lower)
    status = F.transform("header", lambda h: F.struct(
        h.alias("column"),
        F.when(F.array_contains(raw, h), F.lit(None))
        .when(F.array_contains(raw, F.lower(h)), F.lit("case"))
        .otherwise(F.lit("unexpected")).alias("status")))
    missing = F.transform(F.filter(raw, lambda c: ~F.array_contains(lower_header, c)),
                          lambda c: F.struct(c.alias("column"), F.lit("missing").alias("status")))
    all_ = F.filter(F.concat(status, missing), lambda s: s["status"].isNotNull())
    return f.select("file_id", F.explode(all_).alias("d")).select("file_id", "d.column", "d.status")


def parse_lenient(files: DataFrame) -> DataFrame:
    """Files with their lines, and ``ok``: no line has more fields than the header."""
    f = computed_once(with_fields(files), "_spec", column_spec(False, False, CONTRACT_COLUMNS))
    return f.withColumn("ok", ~F.exists("lines", lambda fields: F.size(fields) > F.size("header")))


def lenient_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of the accepted files of ``parse_lenient`` plus ``keep`` columns: exact header
    names, lineage and unknown columns dropped, short lines padded with null, lenient
    null tokens, and numbers pinned as for documents."""
    types = dict(RAW_TYPES)
    return _bound_lines(parsed, LENIENT_NULLS, keep).select(
        *keep, *[pin(F.get("_values", F.lit(i)), types[c]).alias(c) for i, c in enumerate(CONTRACT_COLUMNS)])
