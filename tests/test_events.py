import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import events as E
from quarry.sources.readers import read_event_log, read_table
from tests.oracle import assert_same_rows

CASES = [
    (E.events_by_country, E.EVENTS_BY_COUNTRY_SQL, False),
    (E.stack_actors, E.STACK_ACTORS_SQL, False),
    (E.top_actors, E.TOP_ACTORS_SQL, True),
    (E.describe_events, E.DESCRIBE_EVENTS_SQL, False),
    (E.describe_events_numeric, E.DESCRIBE_EVENTS_NUMERIC_SQL, False),
    (E.top_event_types, E.TOP_EVENT_TYPES_SQL, True),
    (E.top_event_types_by_country, E.TOP_EVENT_TYPES_BY_COUNTRY_SQL, False),
    (E.event_code_collisions, E.EVENT_CODE_COLLISIONS_SQL, False),
    (E.world_events_digest, E.WORLD_EVENTS_DIGEST_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_event_queries_match_duckdb(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    for job, sql, ordered in CASES:
        assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)


def codes_df(spark, rows):
    return spark.createDataFrame(rows, "id string, EventDescription string")


def test_text_and_numeric_code_joins(spark):
    codes = codes_df(spark, [("070", "a"), ("70", "A ROOT"), ("071 ", "spaced"), ("072", None), ("2a1", "x")])
    events = spark.createDataFrame(
        [(1, "070"), (2, "70"), (3, "071"), (4, "072"), (5, "999"), (6, "2a1")],
        "GLOBALEVENTID bigint, EventCode string",
    )
    text = sorted((r.GLOBALEVENTID, r.id) for r in E.describe(events, codes).collect())
    assert text == [(1, "070"), (2, "70"), (3, "071 "), (6, "2a1")]
    numeric = sorted((r.GLOBALEVENTID, r.id) for r in E.describe_numeric(events, codes).collect())
    assert numeric == [(1, "070"), (1, "70"), (2, "070"), (2, "70"), (3, "071 ")]
    collisions = [(r.code_value, r.codes) for r in E.code_collisions(codes).collect()]
    assert collisions == [(70, ["070", "70"])]


def test_lookup_join_is_broadcast(spark, sf001):
    plan = E.describe_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_country_filter_ignores_second_actor(spark):
    events = spark.createDataFrame(
        [(1, "USA", "RUS"), (2, "DEU", "USA"), (3, None, "RUS"), (4, "usa", None)],
        "GLOBALEVENTID bigint, Actor1CountryCode string, Actor2CountryCode string",
    )
    assert [r.GLOBALEVENTID for r in E.by_country(events).collect()] == [1]


def test_event_log_file_round_trip(spark, sf001, scratch):
    table = read_table(spark, sf001, "world_events")
    path = os.path.join(scratch, "events-tsv")
    table.write.mode("overwrite").options(sep="\t", quote="", emptyValue="").csv(path)
    back = read_event_log(spark, path)
    assert back.columns == table.columns
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_top_actors_tie_break(spark):
    events = spark.createDataFrame(
        [("B", "A"), ("A", None), (None, "B"), ("C", "C")], "Actor1Name string, Actor2Name string"
    )
    got = [(r.ActorName, r["count"]) for r in E.actor_counts(events, n=3).collect()]
    assert got == [("A", 2), ("B", 2), ("C", 2)]


def test_event_log_keeps_quotes_as_text(spark, scratch):
    # Made-up names; the log doesn't quote, so every quote is part of a name.
    path = os.path.join(scratch, "events-quotes.tsv")
    names = ['"OPEN', '"QUOTED"', 'IN"SIDE']
    with open(path, "w", encoding="utf-8") as out:
        for i, name in enumerate(names):
            out.write("\t".join([str(i), *[""] * 5, name, *[""] * 50, f"http://x.test/{i}"]) + "\n")
    rows = read_event_log(spark, path).orderBy("GLOBALEVENTID").collect()
    assert [r[6] for r in rows] == names and [r.SOURCEURL for r in rows] == [f"http://x.test/{i}" for i in range(3)]
