"""Report payloads: decoding, pre-load checks and typing into the raw tables.

A payload holds one report response: header names, and rows whose dimension
and metric values are positional text. A row's i-th dimension value is named by
the i-th dimension header (likewise for metrics); a header without a value at
its position is absent from that row.

Every check runs per payload with higher-order functions over its ``rows``
array, so checking is a map-only pass with no explode and no shuffle. Only the
accepted payloads are exploded into typed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import parse as P
from sitelens.schemas import FEED_REQUIRED_KEYS, FEED_SCHEMAS
from sitelens.session import shared_dir

# Raw column order and parse policy of each feed's typed table.
FEED_SPECS: dict[str, list[tuple[str, str]]] = {
    "pages": [
        ("date", "date"), ("pagePath", "text"), ("landingPage", "text"),
        ("landingPagePlusQueryString", "text"), ("pageTitle", "text"),
        ("sessionSource", "text"), ("sessionMedium", "text"), ("pageReferrer", "text"),
        ("screenPageViews", "lenient_int"), ("sessions", "lenient_int"),
        ("totalUsers", "lenient_int"), ("newUsers", "lenient_int"),
        ("userEngagementDuration", "lenient_float"),
    ],
    "engagement": [
        ("date", "date"), ("pagePath", "text"), ("pageTitle", "text"),
        ("dateHourMinute", "text"), ("eventName", "text"), ("sessionSource", "text"),
        ("sessionMedium", "text"), ("eventCount", "strict_int"),
        ("engagedSessions", "strict_int"), ("bounceRate", "strict_float"),
        ("averageSessionDuration", "strict_float"), ("userEngagementDuration", "strict_float"),
    ],
    "users": [
        ("date", "date"), ("city", "text"), ("region", "text"), ("deviceCategory", "text"),
        ("operatingSystem", "text"), ("browser", "text"),
        ("firstSessionDate", "first_session_date"), ("searchTerm", "text"), ("platform", "text"),
        ("totalUsers", "strict_int"), ("activeUsers", "strict_int"),
        ("engagementRate", "strict_float"), ("sessionsPerUser", "strict_float"),
    ],
}
SOURCE_SYSTEM = "api"


def _n_values(headers: Column, values: Column) -> Column:
    """How many headers have a value at their position."""
    return F.least(F.size(headers), F.greatest(F.coalesce(F.size(values), F.lit(0)), F.lit(0)))


def _pos(kind: str, key: str) -> str:
    return f"_{kind}_{key}"


def with_header_positions(payloads: DataFrame, keys) -> DataFrame:
    """Add, once per payload, the 1-based position of each key among the
    dimension and the metric headers (0 when absent), so per-row lookups index
    directly instead of searching the headers again for every row."""
    cols = {}
    for k in keys:
        cols[_pos("d", k)] = F.array_position("dimension_headers", k)
        cols[_pos("m", k)] = F.array_position("metric_headers", k)
    return payloads.withColumns(cols)


def _lookup(key: str, row: Column) -> tuple[Column, Column]:
    """(present, value) of one named field of a report row; needs the header
    positions from :func:`with_header_positions`."""
    pd, pm = F.col(_pos("d", key)), F.col(_pos("m", key))
    dv, mv = row["dimension_values"], row["metric_values"]
    in_d = (pd > 0) & (pd <= F.coalesce(F.size(dv), F.lit(0)))
    in_m = (pm > 0) & (pm <= F.coalesce(F.size(mv), F.lit(0)))
    value = F.when(in_d, F.get(dv, pd - 1)["value"]).when(in_m, F.get(mv, pm - 1)["value"])
    return F.coalesce(in_d | in_m, F.lit(False)), value


def record(row: Column) -> Column:
    """The row as a map from header name to value text.

    Headers are unique in practice and the map is built from two arrays; if a
    name repeats, the first occurrence wins.
    """
    dh, mh = F.col("dimension_headers"), F.col("metric_headers")
    dv, mv = row["dimension_values"], row["metric_values"]
    nd, nm = _n_values(dh, dv), _n_values(mh, mv)
    keys = F.concat(F.slice(dh, 1, nd), F.slice(mh, 1, nm))
    values = F.concat(F.transform(F.slice(dv, 1, nd), lambda x: x["value"]),
                      F.transform(F.slice(mv, 1, nm), lambda x: x["value"]))
    first_wins = F.aggregate(
        F.arrays_zip(keys.alias("k"), values.alias("v")),
        F.create_map().cast("map<string,string>"),
        lambda acc, e: F.when(F.map_contains_key(acc, e["k"]), acc)
        .otherwise(F.map_concat(acc, F.create_map(e["k"], e["v"]))))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys),
                  F.map_from_arrays(keys, values)).otherwise(first_wins)


def decode_report(payloads: DataFrame) -> DataFrame:
    """One row per report row of every payload, with its values named."""
    exploded = payloads.select("payload_id", "feed", "dimension_headers", "metric_headers",
                               F.posexplode("rows").alias("row_index", "row"))
    return exploded.select("payload_id", F.col("row_index").cast("int"), "feed",
                           record(F.col("row")).alias("record"))


def _required(feed: Column) -> Column:
    """Required key names of a feed, as an array column."""
    expr = None
    for name, keys in FEED_REQUIRED_KEYS.items():
        arr = F.array(*[F.lit(k) for k in keys])
        expr = F.when(feed == name, arr) if expr is None else expr.when(feed == name, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def _row_count(payload_rows: Column) -> Column:
    return F.coalesce(F.size(payload_rows), F.lit(0))


def check_has_data(payloads: DataFrame) -> DataFrame:
    n = _row_count(F.col("rows"))
    return payloads.select("payload_id", "feed", n.cast("int").alias("row_count"),
                           (n > 0).alias("passed"))


ALL_REQUIRED = sorted({k for keys in FEED_REQUIRED_KEYS.values() for k in keys})


def check_required_keys(payloads: DataFrame) -> DataFrame:
    """Required names missing from both header lists, rows lacking a required
    key, and whether the payload passes (it has rows and none is lacking)."""
    required = _required(F.col("feed"))
    headers = F.concat(F.col("dimension_headers"), F.col("metric_headers"))
    missing = F.array_sort(F.array_except(required, headers))
    positioned = with_header_positions(payloads, ALL_REQUIRED).withColumns(
        {f"_need_{k}": F.array_contains(required, k) for k in ALL_REQUIRED})

    def lacking(row: Column) -> Column:
        out = F.lit(False)
        for k in ALL_REQUIRED:
            out = out | (F.col(f"_need_{k}") & ~_lookup(k, row)[0])
        return out

    bad = F.size(F.filter(F.coalesce(F.col("rows"), F.array()), lacking)).cast("long")
    return positioned.select("payload_id", "feed", missing.alias("missing_headers"),
                             bad.alias("bad_rows"),
                             ((_row_count(F.col("rows")) > 0) & (bad == 0)).alias("passed"))


def _typed(kind: str, text: Column, date: Column) -> Column:
    if kind == "date":
        return P.report_date(text)
    if kind == "text":
        return text
    if kind == "lenient_int":
        return P.lenient_int(text)
    if kind == "lenient_float":
        return P.lenient_float(text)
    if kind == "strict_int":
        return P.strict_int(text)
    if kind == "strict_float":
        return P.strict_float(text)
    if kind == "first_session_date":
        return P.first_session_date(text, date)
    raise ValueError(kind)


def assess_payloads(payloads: DataFrame) -> DataFrame:
    """Check payloads of all feeds in one pass.

    Adds ``records``, each report row as an array of its feed's values in table
    order, and ``accepted``: the payload has rows, each has a value for every
    required name, and what must parse does, which is the date always and
    metrics under the strict policy.
    """
    def per_feed(value) -> Column:
        out = F.when(F.lit(False), value("pages"))
        for feed in FEED_SPECS:
            out = out.when(F.col("feed") == feed, value(feed))
        return out

    names = per_feed(lambda feed: F.array(*[F.lit(name) for name, _ in FEED_SPECS[feed]]))
    # where a row has the value: above 0 among its dimensions, below 0 among its metrics
    place = F.transform(names, lambda name: F.coalesce(
        F.nullif(F.array_position("dimension_headers", name), F.lit(0)),
        -F.array_position("metric_headers", name)).cast("int"))

    def values(row: Column) -> Column:
        return F.transform("place", lambda p: F.when(
            p > 0, F.get(row["dimension_values"], p - 1)["value"])
            .otherwise(F.get(row["metric_values"], -p - 1)["value"]))

    def complete(row: Column) -> Column:
        dims, metrics = (F.coalesce(F.size(row[c]), F.lit(0)) for c in ("dimension_values",
                                                                        "metric_values"))
        return F.forall("place", lambda p: ((p > 0) & (p <= dims)) | ((p < 0) & (-p <= metrics)))

    def parses(feed: str) -> Column:
        tests = {"date": lambda text: P.report_date(text).isNotNull(),
                 "strict_int": P.strict_int_ok, "strict_float": P.strict_float_ok}
        return F.forall("records", lambda v: reduce(lambda a, b: a & b, [
            F.coalesce(tests[kind](F.get(v, F.lit(i))), F.lit(False))
            for i, (_, kind) in enumerate(FEED_SPECS[feed]) if kind in tests]))

    rows = F.coalesce(F.col("rows"), F.array())
    placed = payloads.filter(F.col("feed").isin(*FEED_SPECS)).withColumn("place", place)
    return (placed.withColumns({"records": F.transform(rows, values),
                                "whole": F.forall(rows, complete)})
            .withColumn("accepted", (F.size("records") > 0) & F.col("whole") & per_feed(parses))
            .drop("place", "whole"))


def load_window(df: DataFrame, run_date: str, start: str | None = None,
                end: str | None = None, column: str = "date") -> DataFrame:
    """Rows of one load: the day before ``run_date`` by default, or the
    inclusive backfill range [start, end] when one is given."""
    if start or end:
        lo = F.lit(start or end).cast("date")
        hi = F.lit(end or start).cast("date")
    else:
        lo = hi = F.date_sub(F.lit(run_date).cast("date"), 1)
    return df.filter(F.col(column).between(lo, hi))


def typed_record(feed: str, record: str, received_at: str) -> list[Column]:
    """The raw table's columns from a record of :func:`assess_payloads`."""
    date = P.report_date(F.get(record, F.lit(0)))
    values = {name: _typed(kind, F.get(record, F.lit(i)), date)
              for i, (name, kind) in enumerate(FEED_SPECS[feed])}
    values |= {"loaded_date": F.date_sub(F.to_date(received_at), 1),  # the day before arrival
               "source_system": F.lit(SOURCE_SYSTEM)}
    return [values[f.name].cast(f.dataType).alias(f.name) for f in FEED_SCHEMAS[feed].fields]


def ingest_feed(payloads: DataFrame, feed: str, keep: list[str] | None = None) -> DataFrame:
    """Typed raw rows of every accepted payload of one feed; ``keep`` names
    payload columns to carry along."""
    keep = keep or []
    accepted = assess_payloads(payloads.filter(F.col("feed") == feed)).filter("accepted")
    rows = accepted.select(*{*keep, "received_at"}, F.explode("records").alias("record"))
    return rows.select(*keep, *typed_record(feed, "record", "received_at"))


def typed_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads of all feeds, checked and typed in one pass.

    One row per report row of an accepted payload: ``payload_id``, ``feed`` and
    a struct column per feed, of which the payload's own holds the raw row. A
    payload that is not accepted has one row without any.
    """
    rows = assess_payloads(payloads).select(
        "payload_id", "feed", "received_at",
        F.explode_outer(F.when(F.col("accepted"), F.col("records"))).alias("record"))
    return rows.select("payload_id", "feed", *[
        F.when((F.col("feed") == feed) & F.col("record").isNotNull(),
               F.struct(*typed_record(feed, "record", "received_at"))).alias(feed)
        for feed in FEED_SPECS])


def payload_days(payloads: DataFrame) -> DataFrame:
    """The distinct report days of every accepted payload, with its arrival and
    a hash of its content. Payloads are checked exactly as for loading."""
    days = F.array_distinct(F.transform("records", lambda v: P.report_date(F.get(v, F.lit(0)))))
    return assess_payloads(payloads).filter("accepted").select(
        "payload_id", "feed", "received_at",
        F.xxhash64("dimension_headers", "metric_headers", "rows").alias("content"),
        F.explode(days).alias("date"))


def report_arrival_lag(payloads: DataFrame) -> DataFrame:
    """Per feed and report day of accepted payloads: how many payloads carried
    the day, when the first and last arrived, the greatest delay in days after
    the report day, and how many were re-deliveries of content already seen
    under another payload id (same headers and rows).

    The per-day figures come from each payload's distinct report days, so rows
    are never exploded.
    """
    c = F.col
    shared_dir(payloads.sparkSession)
    # one narrow row per payload and day, written once: both sides of the join read it
    per_payload = payload_days(payloads).checkpoint()
    first_copy = per_payload.groupBy("feed", "content").agg(
        F.min(F.struct("received_at", "payload_id"))["payload_id"].alias("first_id"))
    tagged = per_payload.join(first_copy, ["feed", "content"])
    return tagged.groupBy("feed", "date").agg(
        F.count_distinct("payload_id").alias("payloads"),
        F.min("received_at").alias("first_arrival"),
        F.max("received_at").alias("last_arrival"),
        F.max(F.datediff(F.to_date("received_at"), c("date"))).alias("max_lag_days"),
        F.count_distinct(F.when(c("payload_id") != c("first_id"), c("payload_id")))
        .alias("redelivered"),
    )
