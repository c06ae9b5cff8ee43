"""Quote documents: JSON text holding a date-keyed series of daily bars.

A usual document is an envelope whose ``Time Series (Daily)`` object maps
``yyyy-MM-dd`` to an object of numbered text fields. Some documents are the
bare date map, error messages, or cut off. Everything here is parsed with
Spark's JSON functions; no document is handed to Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capindex.functions import parse_day, parse_price, parse_volume, to_day, utc_date

SERIES_KEY = "Time Series (Daily)"
# The numbered field names of one daily entry and the bar column each feeds.
ENTRY_FIELDS = [
    ("1. open", "open_price"),
    ("2. high", "high_price"),
    ("3. low", "low_price"),
    ("4. close", "close_price"),
    ("5. volume", "volume"),
]
ENTRY_SCHEMA = "struct<" + ",".join(f"`{name}`:string" for name, _ in ENTRY_FIELDS) + ">"
END_MARK = "end of document"
DATE_KEY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def _is_date_key(k: Column) -> Column:
    return k.rlike(DATE_KEY) & k.try_cast("date").isNotNull()


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add the parse state of each document.

    ``valid_json``: the payload is JSON. ``top``: its top-level object as a
    map of raw JSON text (null for non-objects). ``series``: the date map
    under the envelope key, when that key holds an object. ``bare``: the
    payload itself is a non-empty map whose every key is a date.
    """
    top = F.from_json("payload", "map<string,string>")
    # With a mark behind it in an array, a text that is one whole value gives two
    # elements, and the second is the mark.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), "payload", F.lit(f',"{END_MARK}"]')), "array<string>", strict)
    series_raw = F.try_element_at(F.col("top"), F.lit(SERIES_KEY))
    return (
        docs.withColumn("valid_json", F.coalesce((F.size(values) == 2) & (F.get(values, 1) == END_MARK), F.lit(False)))
        .withColumn("top", F.when(F.col("valid_json"), top))
        .withColumn(
            "series",
            F.when(series_raw.startswith("{"), F.from_json(series_raw, "map<string,string>")),
        )
        .withColumn(
            "bare",
            F.coalesce(
                (F.size("top") > 0) & F.forall(F.map_keys("top"), _is_date_key),
                F.lit(False),
            ),
        )
    )


def entry_values(entry: Column) -> list[Column]:
    """The five typed values of a parsed daily entry (a struct of ``ENTRY_SCHEMA``)."""
    raw = [(entry.getField(name), col) for name, col in ENTRY_FIELDS]
    return [(parse_volume(text) if col == "volume" else parse_price(text)).alias(col) for text, col in raw]


def daily_quote_extract(docs: DataFrame, day: str | dt.date | None = None) -> DataFrame:
    """Take one day's bar from each document, or a reason it gives none.

    ``day`` defaults to each document's fetch date in UTC minus one calendar
    day. Reasons, first that applies: ``malformed_json``, ``no_series`` (no
    object under the envelope key; a bare map does not count),
    ``no_entry_for_day``, ``bad_value`` (a field missing or unparsable).
    Values are null unless the reason is null. Every document gives a row.
    """
    day_col = F.lit(to_day(day)) if day is not None else F.date_sub(utc_date("fetched_at"), 1)
    parsed = parse_documents(docs).withColumn("observation_date", day_col)
    key = F.date_format("observation_date", "yyyy-MM-dd")
    parsed = parsed.withColumns(
        {"entry": F.from_json(F.try_element_at(F.col("series"), key), ENTRY_SCHEMA), "has_entry": F.map_contains_key("series", key)}
    ).select(
        "marketsymbol", "fetched_at", "observation_date", "valid_json", "series", "has_entry", *entry_values(F.col("entry"))
    )
    any_bad = F.lit(False)
    for c in BAR_VALUES:
        any_bad = any_bad | F.col(c).isNull()
    reason = (
        F.when(~F.col("valid_json"), F.lit("malformed_json"))
        .when(F.col("series").isNull(), F.lit("no_series"))
        .when(~F.col("has_entry"), F.lit("no_entry_for_day"))
        .when(any_bad, F.lit("bad_value"))
    )
    ok = reason.isNull()
    return parsed.withColumn("reason", reason).select(
        "marketsymbol",
        "fetched_at",
        F.when(ok, F.col("observation_date")).alias("observation_date"),
        *[F.when(ok, F.col(c)).alias(c) for c in ["open_price", "high_price", "low_price", "close_price", "volume"]],
        "reason",
    )


def document_entries(docs: DataFrame, start: str | dt.date, end: str | dt.date | None = None) -> DataFrame:
    """Each document's parse state and its typed entries from ``start`` to
    ``end`` (open-ended when ``end`` is None), one row per document.

    The payload is dropped, so a run over many days parses every document once
    and each day then looks its entry up in this much smaller table. Columns:
    marketsymbol, fetched_at, valid_json, has_series and ``entries``, a map
    from ``yyyy-MM-dd`` to the five parsed values.
    """
    lo = F.lit(to_day(start))
    hi = F.lit(to_day(end)) if end is not None else None

    def in_window(k: Column, _v: Column) -> Column:
        d = k.try_cast("date")
        ok = k.rlike(DATE_KEY) & (d >= lo)
        return ok & (d <= hi) if hi is not None else ok

    window = F.map_filter(F.col("series"), in_window)
    parsed = F.transform_values(window, lambda _k, v: F.from_json(v, ENTRY_SCHEMA))
    typed = F.transform_values(parsed, lambda _k, v: F.struct(*entry_values(v)))
    return parse_documents(docs).select(
        "marketsymbol",
        "fetched_at",
        "valid_json",
        F.col("series").isNotNull().alias("has_series"),
        typed.alias("entries"),
    )


def extract_from_entries(entries: DataFrame, day: str | dt.date) -> DataFrame:
    """``daily_quote_extract`` for ``day`` over ``document_entries`` rows whose
    window covers ``day``: the same rows, values and reasons."""
    d = to_day(day)
    entry = F.try_element_at(F.col("entries"), F.lit(d.isoformat()))
    picked = entries.select("marketsymbol", "fetched_at", "valid_json", "has_series", entry.alias("entry"))
    any_bad = F.lit(False)
    for c in BAR_VALUES:
        any_bad = any_bad | F.col(f"entry.{c}").isNull()
    reason = (
        F.when(~F.col("valid_json"), F.lit("malformed_json"))
        .when(~F.col("has_series"), F.lit("no_series"))
        .when(F.col("entry").isNull(), F.lit("no_entry_for_day"))
        .when(any_bad, F.lit("bad_value"))
    )
    ok = reason.isNull()
    return picked.withColumn("reason", reason).select(
        "marketsymbol",
        "fetched_at",
        F.when(ok, F.lit(d)).alias("observation_date"),
        *[F.when(ok, F.col(f"entry.{c}")).alias(c) for c in BAR_VALUES],
        "reason",
    )


def entry_days(entries: DataFrame) -> DataFrame:
    """(marketsymbol, day) of every entry in ``document_entries`` rows whose
    five values all parse."""
    e = entries.select("marketsymbol", F.explode("entries").alias("key", "v"))
    ok = F.lit(True)
    for c in BAR_VALUES:
        ok = ok & F.col(f"v.{c}").isNotNull()
    return e.where(ok).select("marketsymbol", F.col("key").cast("date").alias("day"))


def _date_map() -> Column:
    """The date map of a parsed document: the payload itself when it is a bare
    date map, else the object under the envelope key."""
    return F.when(F.col("bare"), F.col("top")).otherwise(F.col("series"))


def documents_without_history(docs: DataFrame) -> DataFrame:
    """(marketsymbol, fetched_at) of each document that holds no date map."""
    return parse_documents(docs).where(_date_map().isNull()).select("marketsymbol", "fetched_at")


def unusable_documents(entries: DataFrame) -> DataFrame:
    """Documents among ``document_entries`` rows that can give no day a bar,
    with the reason ``daily_quote_extract`` gives."""
    reason = F.when(~F.col("valid_json"), F.lit("malformed_json")).otherwise(F.lit("no_series"))
    return entries.where(~F.col("valid_json") | ~F.col("has_series")).select("marketsymbol", "fetched_at", reason.alias("reason"))


def quote_history_explode(docs: DataFrame) -> DataFrame:
    """One row per (document, date key) of each document's date map.

    The map is the payload itself when it is a bare date map, else the object
    under the envelope key. Documents without a map give no rows; a missing
    or bad field is null and the row stays.
    """
    parsed = parse_documents(docs)
    exploded = parsed.select("marketsymbol", "fetched_at", F.explode(_date_map()).alias("key", "text"))
    exploded = exploded.withColumn("entry", F.from_json("text", ENTRY_SCHEMA))
    return exploded.select(
        "marketsymbol",
        "fetched_at",
        parse_day("key").alias("observation_date"),
        *entry_values(F.col("entry")),
    ).select(
        "marketsymbol",
        "fetched_at",
        "observation_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    )


def document_coverage(docs: DataFrame) -> DataFrame:
    """Describe each document: its form, entry count and date span.

    Forms: ``malformed`` (not JSON), ``envelope`` (object with an object under
    the envelope key), ``bare`` (non-empty object keyed only by dates) and
    ``message`` (any other JSON, such as a rate-limit notice).
    """
    parsed = parse_documents(docs)
    form = (
        F.when(~F.col("valid_json"), F.lit("malformed"))
        .when(F.col("series").isNotNull(), F.lit("envelope"))
        .when(F.col("bare"), F.lit("bare"))
        .otherwise(F.lit("message"))
    )
    date_map = F.when(F.col("form") == "envelope", F.col("series")).when(F.col("form") == "bare", F.col("top"))
    dates = F.transform(F.map_keys(F.col("date_map")), lambda k: F.when(k.rlike(DATE_KEY), k.try_cast("date")))
    return (
        parsed.withColumn("form", form)
        .withColumn("date_map", date_map)
        .select(
            "marketsymbol",
            "fetched_at",
            "form",
            F.size("date_map").cast("long").alias("entries_raw"),
            F.array_min(dates).alias("first_date"),
            F.array_max(dates).alias("last_date"),
            F.col("date_map").isNotNull().alias("has_map"),
        )
        .select(
            "marketsymbol",
            "fetched_at",
            "form",
            F.when(F.col("has_map"), F.col("entries_raw")).alias("entries"),
            "first_date",
            "last_date",
        )
    )


def dated_closes(docs: DataFrame) -> DataFrame:
    """Per document: marketsymbol, fetched_at and ``closes``, the typed date and close of
    each entry of its date map (null without one)."""
    entries = F.map_entries(F.transform_values(_date_map(), lambda _k, v: F.from_json(v, ENTRY_SCHEMA)))
    close = lambda entry: parse_price(entry["value"]["4. close"])
    closes = F.transform(entries, lambda entry: F.struct(parse_day(entry["key"]).alias("day"), close(entry).alias("close")))
    return parse_documents(docs).select("marketsymbol", "fetched_at", closes.alias("closes"))
