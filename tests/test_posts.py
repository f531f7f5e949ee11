import datetime as dt
import os

import pytest

from quarry.plans import posts as P
from quarry.sources.sinks import read_csv_export
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (P.parse_posted_time, P.PARSE_POSTED_TIME_SQL, False),
    (P.post_messages_export, P.POST_MESSAGES_EXPORT_SQL, False),
    (P.posts_by_author, P.POSTS_BY_AUTHOR_SQL, False),
    (P.posts_by_language, P.POSTS_BY_LANGUAGE_SQL, False),
    (P.post_mentions, P.POST_MENTIONS_SQL, False),
    (P.posts_per_author, P.POSTS_PER_AUTHOR_SQL, True),
    (P.mention_counts, P.MENTION_COUNTS_SQL, False),
    (P.distinct_mention_lists, P.DISTINCT_MENTION_LISTS_SQL, False),
    (P.distinct_mentioned_names, P.DISTINCT_MENTIONED_NAMES_SQL, False),
    (P.distinct_hashtag_entities, P.DISTINCT_HASHTAG_ENTITIES_SQL, False),
    (P.distinct_hashtag_texts, P.DISTINCT_HASHTAG_TEXTS_SQL, False),
    (P.top_languages, P.TOP_LANGUAGES_SQL, True),
    (P.top_languages_with_null, P.TOP_LANGUAGES_WITH_NULL_SQL, True),
    (P.top_devices, P.TOP_DEVICES_SQL, True),
    (P.latest_post, P.LATEST_POST_SQL, True),
    (P.earliest_post, P.EARLIEST_POST_SQL, True),
    (P.top_posts_by_friends, P.TOP_POSTS_BY_FRIENDS_SQL, True),
    (P.top_authors_by_friends, P.TOP_AUTHORS_BY_FRIENDS_SQL, True),
    (P.top_hashtag_entities, P.TOP_HASHTAG_ENTITIES_SQL, True),
    (P.body_hashtag_counts, P.BODY_HASHTAG_COUNTS_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_post_queries_match_duckdb(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    for job, sql, ordered in CASES:
        assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)


def test_posted_time_is_strict_and_zone_independent(spark):
    df = spark.createDataFrame(
        [(1, "2024-06-01T12:00:00.000Z"), (2, "2024-02-30T12:00:00.000Z"), (3, "2024-06-01T12:00:00Z"),
         (4, "yesterday"), (5, None), (6, "")],
        "post_id bigint, postedTime string",
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = {r.post_id: r.posted_at for r in P.posted_times(df).select(
            "post_id", P.F.date_format(P.F.to_utc_timestamp("posted_at", "Asia/Tokyo"), "yyyy-MM-dd HH:mm:ss")
            .alias("posted_at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == {1: "2024-06-01 12:00:00", 2: None, 3: None, 4: None, 5: None, 6: None}


def test_body_hashtags_keep_tokens_unchanged(spark):
    df = spark.createDataFrame([("#a #a, #A # x#y",), ("#a  #b ",), (None,)], "body string")
    got = {r.tag: r["count"] for r in P.body_hashtag_counts_of(df).collect()}
    assert got == {"#a": 2, "#a,": 1, "#A": 1, "#": 1, "#b": 1}


def test_csv_export_round_trip(spark, scratch):
    # Made-up authors and messages with the characters a CSV export tends to lose.
    rows = [
        ("ann", "  padded  "), (None, "no author"), ("", "empty author"), ("q\"uote", 'say "hi", ok'),
        ("multi", "line one\nline two"), ("Ёлка", "кириллица 😀"), ("tab", "a\tb"), ("blank", ""),
        ("returns", "a\rb\r\nc\r"), ("slash", "ends in \\"),
    ]
    posts = spark.createDataFrame(
        [(i, None, body, (name, None, None), None, None, None) for i, (name, body) in enumerate(rows)],
        P.POST_SCHEMA,
    )
    path = os.path.join(scratch, "messages-export")
    P.export_messages(posts, path)
    back = read_csv_export(spark, path, "author string, tweet string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    with pytest.raises(Exception):
        P.export_messages(posts, path)


def test_latest_without_any_valid_time_returns_a_row(spark):
    df = spark.createDataFrame(
        [(1, "bad", "x", ("a", None, None), None, None, None)], P.POST_SCHEMA
    )
    row = P.latest(df).collect()
    assert len(row) == 1 and row[0].latest is None


def test_mention_semantics(spark):
    def post(i, names):
        mentions = None if names is None else [(n,) for n in names]
        return (i, None, "x", ("a", None, None), None, None, (mentions, None))

    rows = [post(1, ["a", "b"]), post(2, ["b", "a"]), post(3, ["a", "a"]), post(4, []), post(5, None),
            post(6, ["a", "b"]), post(7, [None])]
    df = spark.createDataFrame(rows, P.POST_SCHEMA)
    lists = sorted((tuple(r.mentionedUsers) for r in P.mention_lists(df).collect()), key=repr)
    assert lists == sorted([("a", "b"), ("b", "a"), ("a", "a"), (None,)], key=repr)
    counts = {r.name: r["count"] for r in P.mention_name_counts(df).collect()}
    assert counts == {"a": 5, "b": 3, None: 1}
    assert sorted(r.name for r in P.mentioned_names(df).collect()) == ["a", "b"]
    assert P.mentions(df).count() == 5


def test_distinct_author_estimate_is_close(spark, sf001):
    exact = duckdb_rows(sf001, "SELECT count(DISTINCT actor.displayName) FROM posts")[1][0][0]
    assert P.approx_distinct_authors(spark, sf001).first().approx_authors == pytest.approx(exact, rel=0.05)


def test_language_report_lines(spark):
    # Made-up posts: two in Russian, one of them without an author name.
    rows = [
        (1, None, "привет", ("ann", ["ru"], 5), ("web",), ("ru",), None),
        (2, None, "hello", ("bob", None, 9), ("web",), ("en",), None),
        (3, None, "ещё", (None, ["ru"], None), ("app",), ("ru",), None),
    ]
    report = P.language_report(spark, spark.createDataFrame(rows, P.POST_SCHEMA))
    assert [r.line for r in report.orderBy("section", "part", "key", "sub", "line").collect()] == [
        "Posts in language ru:", "NULL | ещё", "ann | привет",
        "", "Top 25 author language lists (NULL kept):", '["ru"]\t2', "NULL\t1",
        "", "Top 25 posting clients:", "web\t2", "app\t1",
        "", "Top 25 posts by author friends:", "bob\t9", "ann\t5", "NULL\tNULL",
    ]
