"""World event log: country filters, actor rankings, code descriptions and code validation.

The code table is a lookup with a bounded number of rows (event codes have at most four
digits); :func:`quarry.operators.joins.lookup_join` proves that bound by counting before it
broadcasts, so the event log is never shuffled for the join and the hot actor that appears
in a tenth of the rows does not skew it. Codes are joined as trimmed text: ``020`` and
``20`` are different codes. A numeric join is offered to expose codes that collide once
their leading zeros are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import lookup_join
from quarry.operators.ranking import count_by, count_top, top_k_per_group
from quarry.sources.readers import read_csv_typed, read_event_log, read_table
from quarry.sources.schemas import EVENT_CODES_SCHEMA

DEFAULT_COUNTRIES = ("USA", "RUS")

# An integer code: optional sign and digits only, after trimming spaces.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def read_event_codes(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated code table with a header; codes stay text."""
    return read_csv_typed(spark, path, EVENT_CODES_SCHEMA, sep="\t", header=True, quote="")


def _code_number(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def by_country(events: DataFrame, codes: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Whole rows whose first actor's country is one of ``codes`` (exact match)."""
    return events.where(F.col("Actor1CountryCode").isin(list(codes)))


def stacked_actors(events: DataFrame) -> DataFrame:
    """``(ActorName)``: both actor names of every row, NULLs skipped, in one scan."""
    names = F.filter(F.array("Actor1Name", "Actor2Name"), lambda x: x.isNotNull())
    return events.select(F.explode(names).alias("ActorName"))


def actor_counts(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` names that appear most often in either role (rows, not mentions)."""
    return count_top(stacked_actors(events), ["ActorName"], n)


def describe(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Events joined to the description of their code, compared as trimmed text.

    Keeps every event column plus the code table's ``id`` (as stored) and
    ``EventDescription``; events whose code is unknown or undescribed are dropped.
    """
    lookup = codes.where(F.col("EventDescription").isNotNull()).select(
        F.trim("id").alias("_code"), "id", "EventDescription"
    )
    keyed = events.withColumn("_event_code", F.trim("EventCode"))
    joined = lookup_join(keyed, lookup, F.col("_event_code") == F.col("_code"))
    return joined.select(*[F.col(c) for c in events.columns], "id", "EventDescription")


def describe_numeric(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Events joined to descriptions by the integer value of the code.

    ``020`` matches both ``020`` and ``20``; text that is not an integer never matches.
    """
    lookup = codes.where(F.col("EventDescription").isNotNull()).select(
        _code_number(F.col("id")).alias("_code"), "id", "EventDescription"
    ).where(F.col("_code").isNotNull())
    keyed = events.select("GLOBALEVENTID", "EventCode", _code_number(F.col("EventCode")).alias("_event_code"))
    joined = lookup_join(keyed, lookup, F.col("_event_code") == F.col("_code"))
    return joined.select("GLOBALEVENTID", "EventCode", "id", "EventDescription")


def event_type_counts(events: DataFrame, codes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent described ``(EventCode, EventDescription)`` pairs."""
    described = describe(events.select("EventCode"), codes)
    return count_top(described, ["EventCode", "EventDescription"], n)


def event_types_by_country(
    events: DataFrame,
    codes: DataFrame,
    countries: Sequence[str] = DEFAULT_COUNTRIES,
    n: int = 10,
) -> DataFrame:
    """For each first-actor country, its ``n`` most frequent described event types.

    Counting happens before ranking, so the per-country window only sees one row per
    distinct event type, however many events a country has.
    """
    filtered = by_country(events.select("Actor1CountryCode", "EventCode"), countries)
    described = describe(filtered, codes)
    counts = count_by(described, ["Actor1CountryCode", "EventCode", "EventDescription"])
    ranked = top_k_per_group(
        counts,
        ["Actor1CountryCode"],
        [F.col("count").desc(), F.col("EventCode").asc_nulls_last(), F.col("EventDescription").asc_nulls_last()],
        n,
    )
    return ranked.select("Actor1CountryCode", F.col("rank").cast("int"), "EventCode", "EventDescription", "count")


def code_collisions(codes: DataFrame) -> DataFrame:
    """Integer values shared by two or more distinct trimmed codes, with those codes."""
    keyed = codes.select(_code_number(F.col("id")).alias("code_value"), F.trim("id").alias("code"))
    return (
        keyed.where(F.col("code_value").isNotNull())
        .groupBy("code_value")
        .agg(F.array_sort(F.collect_set("code")).alias("codes"))
        .where(F.size("codes") >= 2)
    )


def digest(
    events: DataFrame,
    codes: DataFrame,
    countries: Sequence[str] = DEFAULT_COUNTRIES,
    n: int = 10,
) -> DataFrame:
    """``(section, rank, label, count)``: filtered events per country, top actors and top
    described event types, side by side in one small result."""
    per_country = count_by(by_country(events.select("Actor1CountryCode"), countries), ["Actor1CountryCode"])
    parts = [
        per_country.select(
            F.lit("events_by_country").alias("section"),
            F.row_number().over(Window.orderBy(F.col("count").desc(), "Actor1CountryCode")).alias("rank"),
            F.col("Actor1CountryCode").alias("label"),
            "count",
        ),
        _ranked_section(actor_counts(events, n), "top_actors", F.col("ActorName")),
        _ranked_section(
            event_type_counts(events, codes, n),
            "top_event_types",
            F.concat_ws(" ", "EventCode", "EventDescription"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ranked_section(top: DataFrame, name: str, label: Column) -> DataFrame:
    return top.select(
        F.lit(name).alias("section"),
        F.row_number().over(Window.orderBy(F.col("count").desc(), label)).alias("rank"),
        label.alias("label"),
        "count",
    )


def world_events_program(
    spark: SparkSession,
    events_path: str,
    codes_path: str,
    countries: Sequence[str] = DEFAULT_COUNTRIES,
    n: int = 10,
) -> DataFrame:
    """Read the raw event log and code table, show the filtered events, top actors and top
    event types, and return the digest rows."""
    events = read_event_log(spark, events_path)
    codes = read_event_codes(spark, codes_path)
    by_country(events, countries).show()
    actor_counts(events, n).show(truncate=False)
    event_type_counts(events, codes, n).show(truncate=False)
    return digest(events, codes, countries, n)


# Jobs over a folder of tables -------------------------------------------------------------


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "world_events")


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_codes")


def events_by_country(spark: SparkSession, folder: str, codes: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Whole event rows whose first actor is from one of ``codes``."""
    return by_country(_events(spark, folder), codes)


def stack_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Both actor names of every event stacked into one column."""
    return stacked_actors(_events(spark, folder))


def top_actors(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` actor names seen most often in either role."""
    return actor_counts(_events(spark, folder), n)


def describe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with the description of their code (trimmed text match)."""
    return describe(_events(spark, folder), _codes(spark, folder))


def describe_events_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Events matched to code descriptions by numeric code value."""
    return describe_numeric(_events(spark, folder), _codes(spark, folder))


def top_event_types(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent described event types."""
    return event_type_counts(_events(spark, folder), _codes(spark, folder), n)


def top_event_types_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each chosen country's 10 most frequent described event types."""
    return event_types_by_country(_events(spark, folder), _codes(spark, folder))


def event_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Code values shared by several codes once leading zeros are lost."""
    return code_collisions(_codes(spark, folder))


def world_events_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest rows: events per chosen country, top actors, top event types."""
    return digest(_events(spark, folder), _codes(spark, folder))


# DuckDB statements of the same results, used by the tests -------------------------------

EVENTS_BY_COUNTRY_SQL = "SELECT * FROM world_events WHERE Actor1CountryCode IN ('USA', 'RUS')"

STACK_ACTORS_SQL = """
SELECT Actor1Name AS ActorName FROM world_events WHERE Actor1Name IS NOT NULL
UNION ALL
SELECT Actor2Name FROM world_events WHERE Actor2Name IS NOT NULL
"""

TOP_ACTORS_SQL = f"""
SELECT ActorName, count(*)::BIGINT AS count FROM ({STACK_ACTORS_SQL}) a
GROUP BY ActorName ORDER BY count DESC, ActorName ASC NULLS LAST LIMIT 10
"""

DESCRIBE_EVENTS_SQL = """
SELECT e.*, c.id, c.EventDescription
FROM world_events e JOIN event_codes c ON trim(e.EventCode) = trim(c.id)
WHERE c.EventDescription IS NOT NULL
"""

DESCRIBE_EVENTS_NUMERIC_SQL = """
SELECT e.GLOBALEVENTID, e.EventCode, c.id, c.EventDescription
FROM world_events e JOIN event_codes c
  ON CASE WHEN regexp_full_match(trim(e.EventCode), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.EventCode) AS BIGINT) END
   = CASE WHEN regexp_full_match(trim(c.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(c.id) AS BIGINT) END
WHERE c.EventDescription IS NOT NULL
"""

TOP_EVENT_TYPES_SQL = f"""
SELECT EventCode, EventDescription, count(*)::BIGINT AS count FROM ({DESCRIBE_EVENTS_SQL}) d
GROUP BY EventCode, EventDescription
ORDER BY count DESC, EventCode ASC NULLS LAST, EventDescription ASC NULLS LAST LIMIT 10
"""

TOP_EVENT_TYPES_BY_COUNTRY_SQL = f"""
SELECT Actor1CountryCode, CAST(rank AS INTEGER) AS rank, EventCode, EventDescription, count FROM (
  SELECT Actor1CountryCode, EventCode, EventDescription, count,
         row_number() OVER (PARTITION BY Actor1CountryCode
                            ORDER BY count DESC, EventCode ASC NULLS LAST, EventDescription ASC NULLS LAST) AS rank
  FROM (SELECT Actor1CountryCode, EventCode, EventDescription, count(*)::BIGINT AS count
        FROM ({DESCRIBE_EVENTS_SQL}) d WHERE Actor1CountryCode IN ('USA', 'RUS')
        GROUP BY 1, 2, 3) c
) r WHERE rank <= 10
"""

WORLD_EVENTS_DIGEST_SQL = f"""
SELECT section, CAST(row_number() OVER (PARTITION BY section ORDER BY count DESC, label) AS INTEGER) AS rank, label, count
FROM (
  SELECT 'events_by_country' AS section, Actor1CountryCode AS label, count(*)::BIGINT AS count
  FROM ({EVENTS_BY_COUNTRY_SQL}) e GROUP BY Actor1CountryCode
  UNION ALL SELECT 'top_actors', ActorName, count FROM ({TOP_ACTORS_SQL}) a
  UNION ALL SELECT 'top_event_types', concat_ws(' ', EventCode, EventDescription), count FROM ({TOP_EVENT_TYPES_SQL}) t
) s
"""

EVENT_CODE_COLLISIONS_SQL = """
SELECT TRY_CAST(trim(id) AS BIGINT) AS code_value, list_sort(list(DISTINCT trim(id))) AS codes
FROM event_codes WHERE regexp_full_match(trim(id), '[+-]?[0-9]+')
GROUP BY 1 HAVING count(DISTINCT trim(id)) >= 2
"""
