"""Saved reports: warnings, visibility, reading saved JSON back, and saving results.

Saved results and warnings share one table.  The JSON is parsed with Spark's
strict ``try_parse_json``: broken text becomes a null payload, never a failure
and never a half-read value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import fold
from marketlens.sources.tables import Marketplace

WARNING = "Warning Report"


def parsed(col: str = "report_file") -> Column:
    """The JSON value of a whole text; null if it is broken or anything follows the value."""
    # try_parse_json ignores what follows a value, but then the end mark is not found behind it;
    # no text can hold its own digest
    end = F.md5(F.col(col).cast("binary"))
    marked = F.try_parse_json(F.concat(F.lit("["), col, F.lit(',"'), end, F.lit('"]')))
    whole = F.try_variant_get(marked, "$[1]", "string") == end
    return F.when(whole, F.try_parse_json(F.col(col)))


def json_field(v: Column, field: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, f"$.{field}", kind)


def integer_field(v: Column, field: str) -> Column:
    """A top-level field that reads as a whole number, as a JSON number or a string of digits."""
    text = F.trim(json_field(v, field, "string"))
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def warnings(m: Marketplace) -> DataFrame:
    """Saved warnings with the warned user and whether the warning is about a product."""
    rows = m.saved_reports.where(F.col("report_name") == WARNING).withColumn("_v", parsed())
    return rows.select(
        "system_report_id", "admin_id", "report_date",
        integer_field(F.col("_v"), "user_id").alias("user_id"),
        json_field(F.col("_v"), "product_id", "variant").isNotNull().alias("is_product_warning"),
    ).where(F.col("user_id").isNotNull())


def warning_counts(m: Marketplace) -> DataFrame:
    """Saved warnings per user, user and product warnings alike."""
    return warnings(m).groupBy("user_id").agg(F.count("*").alias("warnings"))


def visible_reports(m: Marketplace, viewers: DataFrame | None = None) -> DataFrame:
    """Saved reports each viewer may see: those addressed to its username, or public ones.

    ``viewers`` (user_id, username) defaults to all accounts.  A public report
    is returned once with a null viewer instead of once per viewer, so the
    result never grows with viewers x reports.  Staff see every report, which
    is the saved_reports table itself.
    """
    rows = m.saved_reports.withColumn("_to", json_field(parsed(), "username", "string"))
    public = rows.where(F.col("_to").isNull() | (F.col("_to") == "")).select(
        "system_report_id", F.lit(None).cast("bigint").alias("viewer_id"), "report_name", "report_date"
    )
    addressed = rows.where(F.col("_to").isNotNull() & (F.col("_to") != "")).withColumn("_k", fold("_to"))
    people = m.accounts if viewers is None else viewers
    keyed = people.select(F.col("user_id").alias("viewer_id"), fold("username").alias("_k"))
    matched = addressed.join(keyed, "_k").select("system_report_id", "viewer_id", "report_name", "report_date")
    return public.unionByName(matched)


def read_saved_reports(m: Marketplace, report_type: str | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Saved JSON back as rows: one per array element, one per object, one 'invalid' otherwise."""
    rows = m.saved_reports
    if report_type is not None:
        rows = rows.where(F.col("report_name") == report_type)
    if ids is not None:
        rows = rows.join(ids.select("system_report_id"), "system_report_id", "left_semi")
    v = parsed()
    arr = F.try_variant_get(v, "$", "array<variant>")
    obj_ok = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    shaped = rows.select(
        "system_report_id", "report_name",
        F.when(arr.isNotNull(), "array").when(obj_ok, "object").otherwise("invalid").alias("shape"),
        arr.alias("_arr"), F.when(obj_ok, F.to_json(v)).alias("_obj"),
    )
    arrays = shaped.where(F.col("shape") == "array").select(
        "system_report_id", "report_name", "shape", F.posexplode_outer("_arr").alias("position", "_e")
    ).select("system_report_id", "report_name", "shape", "position", F.to_json("_e").alias("element"))
    others = shaped.where(F.col("shape") != "array").select(
        "system_report_id", "report_name", "shape", F.lit(None).cast("int").alias("position"),
        F.col("_obj").alias("element"),
    )
    return arrays.unionByName(others)


# ---------------------------------------------------------------- saving results

def _json_ready(df: DataFrame) -> DataFrame:
    """Decimals and dates become strings so the JSON keeps their exact text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def report_json(result: DataFrame, order: list[Column], shape: str = "array") -> DataFrame:
    """One row with the result serialised: an array of rows in rank order, or highest/lowest.

    ``order`` lists ascending sort keys (negate a measure to rank it downwards).
    The result is a bounded ranking that carries its own limit, so one
    aggregate gathers it into a single row.
    """
    fields = result.columns
    ready = _json_ready(result.select(*fields, F.struct(*order).alias("_key")))
    opts = {"ignoreNullFields": "false"}

    def as_json() -> Column:
        return F.to_json(F.struct(*[F.col(f) for f in fields]), opts)

    if shape == "extremes":
        obj = ready.agg(
            F.max(F.when(F.col("which") == "highest", as_json())).alias("hi"),
            F.max(F.when(F.col("which") == "lowest", as_json())).alias("lo"),
        )
        return obj.select(F.format_string('{"highest": %s, "lowest": %s}',
                                          F.coalesce("hi", F.lit("null")),
                                          F.coalesce("lo", F.lit("null"))).alias("report_file"))
    gathered = ready.agg(F.sort_array(F.collect_list(F.struct("_key", *fields))).alias("_rows"))
    return gathered.select(
        F.to_json(F.transform("_rows", lambda r: F.struct(*[r[f].alias(f) for f in fields])), opts)
        .alias("report_file")
    )


def parameter_text(report_type: str, params: dict | None) -> str:
    lines = [f"Report Type: {report_type}"]
    for k, v in (params or {}).items():
        if v not in (None, "", "all"):
            lines.append(f"{k}: {v}")
    return "".join(line + "\n" for line in lines)


def save_report(
    m: Marketplace, result: DataFrame, order: list[Column], report_type: str, params: dict | None,
    admin_id: int, as_of: dt.datetime, shape: str = "array", offset: int = 1,
) -> DataFrame:
    """The saved_reports row for a result, numbered after the current largest id."""
    next_id = m.saved_reports.select(F.coalesce(F.max("system_report_id"), F.lit(0)) + offset).scalar()
    body = report_json(result, order, shape)
    return body.select(
        next_id.cast("bigint").alias("system_report_id"), F.lit(admin_id).cast("bigint").alias("admin_id"),
        F.lit(report_type).alias("report_name"), F.lit(as_of).cast("timestamp_ntz").alias("report_date"),
        F.lit(parameter_text(report_type, params)).alias("report_details"), "report_file",
    )


def strikes(m: Marketplace, threshold: int = 3) -> DataFrame:
    """Users blocked by the three-strike rule, at the user warning that blocks them.

    Warnings count in (report_date, system_report_id) order; product warnings
    count but never trigger.  The running count uses the skew-safe running
    sum, so a user with very many warnings is not counted inside one task.
    """
    from marketlens.functions.ranking import running_totals

    counted = running_totals(
        warnings(m), ["user_id"], ["report_date", "system_report_id"], {"warnings": F.lit(1)}, position=None
    )
    hits = counted.where(~F.col("is_product_warning") & (F.col("warnings") >= threshold))
    first = hits.groupBy("user_id").agg(
        F.min(F.struct("report_date", "system_report_id", "warnings")).alias("f")
    )
    return first.select(
        "user_id", F.col("f.system_report_id").alias("blocked_report_id"),
        F.col("f.report_date").alias("blocked_at"), F.col("f.warnings").cast("bigint").alias("warnings"),
    )
