"""Observation fetches: landing winners, quarantine, revision log and staging.

A *landing* is one (economy, series_id, ingested_at). Several rows may land on
the same day; the one with the latest ``retrieved_at`` (then the greatest
``fetch_id``) wins and replaces the others, even when its body is bad. Bodies
are parsed map-side with ``from_json`` against an explicit schema, so no
response text is shuffled: the only exchange of the staging path is the
revision dedup on observation keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewatch.functions.columns import ordering_key, plain_number, try_date

ELEMENT_FIELDS: tuple[str, ...] = ("date", "realtime_start", "realtime_end", "value")
# Jobs that only need dated values parse a narrower element, which is markedly
# cheaper; validity and rejection reasons do not depend on the element fields.
VALUE_FIELDS: tuple[str, ...] = ("date", "value")

META_FIELDS: tuple[str, ...] = (
    "id", "title", "units", "units_short", "frequency", "frequency_short", "seasonal_adjustment",
    "seasonal_adjustment_short", "observation_start", "observation_end", "last_updated",
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _strings(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def response_schema(fields: Sequence[str] = ELEMENT_FIELDS) -> T.StructType:
    """Typed view of a response body. ``count`` stays text, so that any value of it can be read."""
    return _strings(("count", "error_code")).add("observations", T.ArrayType(_strings(fields)))


META_SCHEMA = T.StructType([T.StructField("seriess", T.ArrayType(_strings(META_FIELDS)))])


def _bound(value: Column, derive: Callable[[Column], Column]) -> Column:
    """``derive`` of a value that is computed once, however often ``derive`` mentions it."""
    return F.transform(F.array(value), derive)[0]


def _document(body: Column, schema: T.StructType, derive: Callable[[Column], Column]) -> Column:
    """``derive`` of ``body`` parsed as exactly one JSON object, or of NULL if it isn't one.

    The parser stops after the first value of a text and would pass over what
    follows. So the body is read as the first of two elements of an array. Only
    if the second is the marker put there, nothing else stands in the body.
    """
    mark = F.xxhash64(body).cast("string")
    text = F.concat(F.lit("["), body, F.lit(',{"_end":"'), mark, F.lit('"}]'))
    pair = F.from_json(text, T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.StringType())])), _JSON_OPTIONS)
    return _bound(pair, lambda p: derive(F.when((F.size(p) == 2) & (F.get(p, F.lit(1))["_end"] == mark), F.get(p, F.lit(0)))))


LANDING_KEY: tuple[str, ...] = ("series_id", "ingested_at")


def _landing_cols(keys: Sequence[str]) -> list[str]:
    return [*keys, *LANDING_KEY]


def landing_winners(fetches: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """``fetch_id`` of the winning row of every landing.

    Reads only the key columns, so the scan skips the bodies. Repeated rows
    share a ``fetch_id`` and therefore count once.
    """
    return (
        fetches.select(*_landing_cols(keys), "retrieved_at", "fetch_id")
        .groupBy(*_landing_cols(keys))
        .agg(F.max(F.struct("retrieved_at", "fetch_id")).alias("w"))
        .select(*_landing_cols(keys), F.col("w.fetch_id").alias("fetch_id"))
    )


def parse_response(response: str | Column = "response", fields: Sequence[str] = ELEMENT_FIELDS) -> Column:
    """Struct with the parsed body, its validity and its rejection reason.

    Fields: ``observations`` (array of string structs or NULL), ``count``
    (BIGINT or NULL) and ``reason`` (NULL when the body can be staged, else
    ``invalid_json``, ``error_document`` or ``count_mismatch``).
    """
    body = F.col(response) if isinstance(response, str) else response
    text = T.StructType([T.StructField("observations", T.StringType())])

    def elements(raw: Column) -> Column:
        """Each element of an array parsed alone, so that a stray one costs only itself."""
        return F.when(F.ltrim(raw).startswith("["), F.transform(
            F.from_json(raw, T.ArrayType(T.StringType())), lambda e: F.when(e.startswith("{"), F.from_json(e, _strings(fields)))))

    def judged(d: Column, observations: Column) -> Column:
        count = d["count"].try_cast("long")
        # An error code counts even if it is null; only bodies that mention one are looked at again.
        has_error = F.when(body.contains('"error_code"'), F.array_contains(F.json_object_keys(body), "error_code")).otherwise(False)
        reason = (
            F.when(d.isNull(), F.lit("invalid_json"))
            .when(has_error | observations.isNull(), F.lit("error_document"))
            .when(d["count"].isNotNull() & ~count.eqNullSafe(F.size(observations)), F.lit("count_mismatch"))
        )
        # Rejected bodies carry no observations, so exploding needs no filter (a
        # filter would be pushed below the parse and evaluate it twice).
        return _bound(reason, lambda r: F.struct(F.when(r.isNull(), observations).alias("observations"), count.alias("count"), r.alias("reason")))

    def derive(d: Column) -> Column:
        # An array with an element of another kind reads as none at all.
        rare = F.when(d.isNotNull(), elements(F.from_json(body, text, _JSON_OPTIONS)["observations"]))
        return _bound(F.coalesce(d["observations"], rare), lambda observations: judged(d, observations))

    return _document(body, response_schema(fields), derive)


def reject_bad_responses(fetches: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Rows whose response cannot be staged, one per ``fetch_id``, with the first reason that applies."""
    raw = fetches.select("fetch_id", *_landing_cols(keys), "response")
    # Validity and reasons do not depend on the element fields, so the narrowest element is parsed.
    reason = parse_response("response", ("date",))["reason"]
    parsed = raw.select("fetch_id", *_landing_cols(keys), reason.alias("reason"))
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("fetch_id")
        .agg(*[F.first(c).alias(c) for c in (*_landing_cols(keys), "reason")])
        .select("fetch_id", *keys, "series_id", "ingested_at", "reason")
    )


def winning_fetches(fetches: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """The winning row of every landing (one copy of it).

    The winners table holds one id per landing; adaptive execution broadcasts
    it when its measured size allows and shuffles the narrow ids otherwise.
    """
    ids = landing_winners(fetches, keys).select("fetch_id").distinct()
    return fetches.join(ids, "fetch_id", "left_semi")


def explode_observations(fetches: DataFrame, keys: Sequence[str] = ("economy",),
                         fields: Sequence[str] = ELEMENT_FIELDS) -> DataFrame:
    """One typed row per element of each stageable response, with its array position.

    Without the realtime fields in ``fields`` those columns are NULL.
    """
    raw = fetches.select(*_landing_cols(keys), "fetch_id", "response")
    parsed = raw.select(*_landing_cols(keys), "fetch_id", parse_response("response", fields).alias("p"))
    # The outer form keeps the optimizer from inferring a non-empty-array filter,
    # which would evaluate the parse once more inside the scan's filter.
    rows = parsed.select(*_landing_cols(keys), "fetch_id", F.posexplode_outer("p.observations").alias("pos", "o"))
    rows = rows.where(F.col("pos").isNotNull() & F.col("o").isNotNull())

    def date_field(name: str) -> Column:
        return try_date(f"o.{name}") if name in fields else F.lit(None).cast("date")

    return rows.select(
        *keys,
        "series_id",
        try_date("o.date").alias("observation_date"),
        plain_number("o.value").alias("value"),
        date_field("realtime_start").alias("realtime_start"),
        date_field("realtime_end").alias("realtime_end"),
        F.col("ingested_at").alias("_ingested_at"),
        "pos",
        "fetch_id",
    )


def revision_log(fetches: DataFrame, keys: Sequence[str] = ("economy",), with_position: bool = False,
                 distinct_copies: bool = False, fields: Sequence[str] = ELEMENT_FIELDS) -> DataFrame:
    """Every observation of every winning, stageable landing: all vintages, typed.

    Winner selection happens on the narrow exploded rows, so neither the
    response text nor the winners list forces a shuffle of the raw bodies.
    A row delivered twice shares its ``fetch_id``; with ``distinct_copies``
    its elements are kept once (deduplicated on the narrow rows). Callers
    that pick one version per observation do not need that exchange.
    """
    rows = explode_observations(fetches, keys, fields)
    ids = landing_winners(fetches, keys).select("fetch_id")
    rows = rows.join(ids, "fetch_id", "left_semi")
    if distinct_copies:
        rows = rows.dropDuplicates(["fetch_id", "pos"])
    cols = [*keys, "series_id", "observation_date", "value", "realtime_start", "realtime_end", "_ingested_at"]
    return rows.select(*cols, "pos") if with_position else rows.select(*cols)


def latest_revision(revisions: DataFrame, keys: Sequence[str] = ("economy",), by_month: bool = False) -> DataFrame:
    """Newest revision of every (keys, series_id, observation_date).

    ``revisions`` must carry ``pos`` (array position). The newest landing
    wins; within it, the later array element. A newer NULL value replaces an
    older number. One hash aggregate with a primitive ordering key, so the
    map side pre-aggregates before the shuffle. With ``by_month`` the month
    is part of the grouping, so a caller that pre-partitions by
    (keys, month) pays no further exchange.
    """
    order = ordering_key("_ingested_at", "pos")
    grouping = [*keys, "series_id", "observation_date"]
    if by_month:
        grouping = [*keys, "month", "series_id", "observation_date"]
        if "month" not in revisions.columns:
            revisions = revisions.withColumn("month", F.trunc("observation_date", "month"))
    out = (
        revisions.where(F.col("observation_date").isNotNull())
        .withColumn("_order", order)
        .groupBy(*grouping)
        .agg(
            F.max_by("value", "_order").alias("value"),
            F.max_by("realtime_start", "_order").alias("realtime_start"),
            F.max_by("realtime_end", "_order").alias("realtime_end"),
            F.max("_order").alias("_order"),
        )
        .withColumn("_ingested_at", F.date_from_unix_date(F.shiftright("_order", 32).cast("int")))
    )
    cols = [*keys, "series_id", "observation_date", "value", "realtime_start", "realtime_end", "_ingested_at"]
    return out.select(*(["month"] if by_month else []), *cols)


def stage_observations(fetches: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Staged observations: latest revision per (keys, series_id, observation_date)."""
    return latest_revision(revision_log(fetches, keys, with_position=True), keys)


def stage_series_metadata(fetches: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Latest metadata entry per (keys, series_id), the id taken from the document as written.

    Metadata documents are parsed where they are read; only the parsed
    entries, not the bodies, meet the winners list.
    """
    series = _document(F.col("series_meta"), META_SCHEMA, lambda m: m["seriess"])
    entries = fetches.select(*keys, "ingested_at", "fetch_id", F.posexplode_outer(series).alias("pos", "e")).where(F.col("e.id").isNotNull())
    entries = entries.join(landing_winners(fetches, keys).select("fetch_id"), "fetch_id", "left_semi")
    order = ordering_key("ingested_at", "pos")
    latest = (
        entries.withColumn("_order", order)
        .groupBy(*keys, F.col("e.id").alias("series_id"))
        .agg(F.max_by("e", "_order").alias("e"), F.max("ingested_at").alias("_ingested_at"))
    )
    return latest.select(
        *keys,
        "series_id",
        *[F.col(f"e.{f}").alias(f) for f in ("title", "units", "units_short", "frequency", "frequency_short",
                                              "seasonal_adjustment", "seasonal_adjustment_short")],
        try_date("e.observation_start").alias("observation_start"),
        try_date("e.observation_end").alias("observation_end"),
        F.col("e.last_updated").alias("last_updated"),
        "_ingested_at",
    )


def landing_manifests(fetches: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """One provenance record per landing, from its winning row.

    ``sha256`` digests the response exactly as stored; the request parameters
    keep every entry except the secret ``api_key``. Digest, count and
    metadata fields are computed where the rows are read, so only the narrow
    records meet the winners list and no body is shuffled.
    """
    fields = ("observation_start", "observation_end", "last_updated", "title", "units", "frequency_short", "seasonal_adjustment_short")
    first = _document(F.col("series_meta"), META_SCHEMA, lambda m: F.get(m["seriess"], F.lit(0)))
    params = F.filter("request_params", lambda p: p["name"].isNotNull() & (p["name"] != F.lit("api_key")))
    names = F.transform(params, lambda p: p["name"])
    # A map has one value per name: the first.
    params = F.filter(params, lambda p, i: F.array_position(names, p["name"]) == i + 1)
    raw = fetches.select(*_landing_cols(keys), "fetch_id", "retrieved_at", "request_params", "response",
                         "series_meta")
    records = raw.select(
        "fetch_id",
        *keys,
        "series_id",
        "ingested_at",
        "retrieved_at",
        F.sha2(F.col("response"), 256).alias("sha256"),
        parse_response("response", ("date",))["count"].alias("n_observations"),
        first.alias("_meta"),
        F.map_from_entries(params).alias("request_params"),
    )
    records = records.select(*[c for c in records.columns if c not in ("_meta", "request_params")],
                             *[F.col("_meta")[f].alias(f) for f in fields], "request_params")
    winners = records.join(landing_winners(fetches, keys).select("fetch_id"), "fetch_id", "left_semi")
    return winners.dropDuplicates(["fetch_id"]).drop("fetch_id")
