"""Analytics over nested social posts: authors, languages, clients, mentions and hashtags.

Every job reads only the nested fields it needs; Catalyst prunes the nested schema down to
those leaves in the Parquet scan. Counts aggregate partially per task, so the hot account
that writes a large share of the posts only adds one partial row per task. Rankings are a
sort with a limit (``TakeOrderedAndProject``), never a full sort of the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import body_hashtags
from quarry.functions.times import parse_posted_time as posted_instant
from quarry.operators.ranking import count_by, count_top
from quarry.operators.report import report_lines, sectioned_report
from quarry.operators.sketches import approx_distinct
from quarry.sources.readers import read_json, read_table
from quarry.sources.schemas import POST_SCHEMA
from quarry.sources.sinks import write_csv



def _author() -> Column:
    return F.col("actor.displayName")


def _mentions() -> Column:
    return F.col("twitter_entities.user_mentions")


def _hashtags() -> Column:
    return F.col("twitter_entities.hashtags")


def _nonempty(arr: Column) -> Column:
    return arr.isNotNull() & (F.size(arr) > 0)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Posts from JSON lines with the declared nested schema and a parsed ``posted_at``."""
    return with_posted_time(read_json(spark, path, POST_SCHEMA))


def with_posted_time(posts: DataFrame) -> DataFrame:
    """Adds ``posted_at``: the UTC instant of ``postedTime``, NULL when not a valid time."""
    return posts.withColumn("posted_at", posted_instant("postedTime"))


def posted_times(posts: DataFrame) -> DataFrame:
    """``(post_id, posted_at)`` once per post id (redelivered copies are identical)."""
    return posts.select("post_id", posted_instant("postedTime").alias("posted_at")).dropDuplicates(
        ["post_id"]
    )


def post_messages(posts: DataFrame) -> DataFrame:
    """``(author, tweet)`` of every post with a body."""
    return posts.where(F.col("body").isNotNull()).select(_author().alias("author"), F.col("body").alias("tweet"))


def export_messages(posts: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``(author, tweet)`` as a headerless CSV folder; fails if the folder exists."""
    write_csv(post_messages(posts), path, mode=mode)


def messages_by_author(posts: DataFrame, name: str) -> DataFrame:
    """Messages of one exact display name."""
    return posts.where((_author() == F.lit(name)) & F.col("body").isNotNull()).select(
        _author().alias("author"), F.col("body").alias("tweet")
    )


def messages_in_language(posts: DataFrame, lang: str) -> DataFrame:
    """``(displayName, twitter_lang, body)`` of posts detected as ``lang``."""
    return posts.where(F.col("body").isNotNull() & (F.col("object.twitter_lang") == F.lit(lang))).select(
        _author().alias("displayName"), F.col("object.twitter_lang").alias("twitter_lang"), "body"
    )


def mentions(posts: DataFrame) -> DataFrame:
    """``(mentionedUsers, body)`` of posts that mention someone; names in stored order."""
    return posts.where(_nonempty(_mentions())).select(
        F.col("twitter_entities.user_mentions.name").alias("mentionedUsers"), "body"
    )


def author_post_counts(posts: DataFrame) -> DataFrame:
    """Posts per non-NULL display name, most active first."""
    counts = count_by(posts.where(_author().isNotNull()).select(_author().alias("author")), ["author"])
    return counts.orderBy(F.col("count").desc(), F.col("author").asc())


def mention_name_counts(posts: DataFrame) -> DataFrame:
    """Times each name is mentioned; repeats inside a post count, a NULL name is a group."""
    names = posts.select(F.explode(F.col("twitter_entities.user_mentions.name")).alias("name"))
    return count_by(names, ["name"])


def mention_lists(posts: DataFrame) -> DataFrame:
    """Distinct whole lists of mentioned names (order matters)."""
    return posts.where(_nonempty(_mentions())).select(
        F.col("twitter_entities.user_mentions.name").alias("mentionedUsers")
    ).distinct()


def mentioned_names(posts: DataFrame) -> DataFrame:
    """Distinct single mentioned names."""
    names = posts.select(F.explode(F.col("twitter_entities.user_mentions.name")).alias("name"))
    return names.where(F.col("name").isNotNull()).distinct()


def hashtag_entity_lists(posts: DataFrame) -> DataFrame:
    """Distinct per-post pairs of (hashtag texts, their offsets), each list taken whole."""
    return posts.where(_nonempty(_hashtags())).select(
        F.col("twitter_entities.hashtags.text").alias("hashTag"),
        F.col("twitter_entities.hashtags.indices").alias("indices"),
    ).distinct()


def hashtag_texts(posts: DataFrame) -> DataFrame:
    """Distinct single hashtag texts, case-sensitive."""
    texts = posts.select(F.explode(F.col("twitter_entities.hashtags.text")).alias("hashTag"))
    return texts.where(F.col("hashTag").isNotNull()).distinct()


def language_list_counts(posts: DataFrame, n: int = 25, keep_null: bool = False) -> DataFrame:
    """The ``n`` most common whole ``actor.languages`` lists.

    Without ``keep_null`` posts lacking a list are dropped and the columns are
    ``(language, count)``; with it they form one NULL group and the columns are
    ``(languages, cnt)``.
    """
    langs = F.col("actor.languages")
    if keep_null:
        return count_top(posts.select(langs.alias("languages")), ["languages"], n, count_name="cnt")
    return count_top(posts.where(langs.isNotNull()).select(langs.alias("language")), ["language"], n)


def device_counts(posts: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` posting clients used for the most posts."""
    dev = F.col("generator.displayName")
    return count_top(posts.where(dev.isNotNull()).select(dev.alias("device")), ["device"], n)


def _extreme_post(posts: DataFrame, name: str, newest: bool) -> DataFrame:
    t = posted_instant("postedTime")
    rows = posts.select(_author().alias("author"), t.alias(name), F.col("body").alias("tweet"))
    first = F.col(name).desc_nulls_last() if newest else F.col(name).asc_nulls_last()
    return rows.orderBy(first, F.col("author").asc_nulls_last(), F.col("tweet").asc_nulls_last()).limit(1)


def latest(posts: DataFrame) -> DataFrame:
    """``(author, latest, tweet)`` of the newest post; posts without a valid time come last."""
    return _extreme_post(posts, "latest", newest=True)


def earliest(posts: DataFrame) -> DataFrame:
    """``(author, earliest, tweet)`` of the oldest post; posts without a valid time come last."""
    return _extreme_post(posts, "earliest", newest=False)


def posts_by_friends(posts: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` posts whose authors had the most friends (posts are ranked, not authors)."""
    rows = posts.select(_author().alias("displayName"), F.col("actor.friendsCount").alias("friendsCount"))
    return rows.orderBy(
        F.col("friendsCount").desc_nulls_last(), F.col("displayName").asc_nulls_last()
    ).limit(n)


def authors_by_friends(posts: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` authors with the highest friend count seen on any of their posts."""
    per_author = (
        posts.where(_author().isNotNull())
        .groupBy(_author().alias("displayName"))
        .agg(F.max("actor.friendsCount").alias("friendsCount"))
    )
    return per_author.orderBy(
        F.col("friendsCount").desc_nulls_last(), F.col("displayName").asc()
    ).limit(n)


def hashtag_entity_counts(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used hashtags according to the hashtag entities."""
    texts = posts.select(F.explode(F.col("twitter_entities.hashtags.text")).alias("text"))
    return count_top(texts, ["text"], n)


def body_hashtag_counts_of(posts: DataFrame, body: str = "body") -> DataFrame:
    """``(tag, count)`` of hashtags written in the bodies, unchanged tokens."""
    tags = posts.select(F.explode(body_hashtags(body)).alias("tag"))
    return count_by(tags, ["tag"])


def language_report(spark: SparkSession, posts: DataFrame, lang: str = "ru", n: int = 25) -> DataFrame:
    """Printable report: posts in ``lang``, language lists with NULL, clients and friends."""
    in_lang = messages_in_language(posts, lang)
    langs = language_list_counts(posts, n, keep_null=True)
    devices = device_counts(posts, n)
    friends = posts_by_friends(posts, n)
    return sectioned_report(
        spark,
        [
            ([f"Posts in language {lang}:"],
             report_lines(in_lang, F.concat_ws(" | ", F.coalesce("displayName", F.lit("NULL")), "body"),
                          key=F.lit(0))),
            (["", f"Top {n} author language lists (NULL kept):"],
             report_lines(langs, F.concat_ws("\t", F.coalesce(F.to_json("languages"), F.lit("NULL")),
                                             F.col("cnt").cast("string")), key=-F.col("cnt"))),
            (["", f"Top {n} posting clients:"],
             report_lines(devices, F.concat_ws("\t", "device", F.col("count").cast("string")),
                          key=-F.col("count"))),
            (["", f"Top {n} posts by author friends:"],
             report_lines(friends, F.concat_ws("\t", F.coalesce("displayName", F.lit("NULL")),
                                               F.coalesce(F.col("friendsCount").cast("string"), F.lit("NULL"))),
                          key=-F.coalesce(F.col("friendsCount"), F.lit(-1)))),
        ],
    )


def post_sql_program(spark: SparkSession, json_path: str, export_path: str, name: str = "wire_desk_live") -> dict[str, DataFrame]:
    """Read posts from JSON lines, export ``(author, tweet)`` as CSV, show the post analytics
    and return them by name."""
    posts = read_posts(spark, json_path)
    export_messages(posts, export_path)
    results = {
        "top_languages": language_list_counts(posts),
        "latest_post": latest(posts),
        "earliest_post": earliest(posts),
        "top_devices": device_counts(posts),
        "posts_per_author": author_post_counts(posts),
        "posts_by_author": messages_by_author(posts, name),
        "post_mentions": mentions(posts),
        "distinct_mention_lists": mention_lists(posts),
        "mention_counts": mention_name_counts(posts).orderBy(F.col("count").desc(), F.col("name").asc_nulls_last()),
        "distinct_hashtag_entities": hashtag_entity_lists(posts),
        "top_hashtag_entities": hashtag_entity_counts(posts),
    }
    for title, df in results.items():
        print(title)
        df.show(truncate=False)
    return results


def language_program(spark: SparkSession, json_path: str, lang: str = "ru") -> DataFrame:
    """Read posts from JSON lines and print the language report; returns its lines."""
    report = language_report(spark, read_posts(spark, json_path), lang)
    for row in report.orderBy("section", "part", "key", "sub", "line").select("line").toLocalIterator():
        print(row.line)
    return report


# Jobs over a folder of tables -------------------------------------------------------------


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def parse_posted_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's posting time as a UTC timestamp (NULL when invalid)."""
    return posted_times(_posts(spark, folder))


def post_messages_export(spark: SparkSession, folder: str) -> DataFrame:
    """Author and text of every post with a body (the rows the CSV export writes)."""
    return post_messages(with_posted_time(_posts(spark, folder)))


def posts_by_author(spark: SparkSession, folder: str, name: str = "wire_desk_live") -> DataFrame:
    """Messages ``(author, tweet)`` of one exact display name."""
    return messages_by_author(_posts(spark, folder), name)


def posts_by_language(spark: SparkSession, folder: str, lang: str = "ru") -> DataFrame:
    """``(displayName, twitter_lang, body)`` of posts detected as ``lang``."""
    return messages_in_language(_posts(spark, folder), lang)


def post_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """``(mentionedUsers, body)`` of every post that mentions someone."""
    return mentions(_posts(spark, folder))


def posts_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """``(author, count)`` of posts per display name, most active first."""
    return author_post_counts(_posts(spark, folder))


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(name, count)``: how often each name is mentioned."""
    return mention_name_counts(_posts(spark, folder))


def distinct_mention_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct whole lists of mentioned names."""
    return mention_lists(_posts(spark, folder))


def distinct_mentioned_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct single mentioned names."""
    return mentioned_names(_posts(spark, folder))


def distinct_hashtag_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct per-post hashtag lists with their offsets."""
    return hashtag_entity_lists(_posts(spark, folder))


def distinct_hashtag_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct single hashtag texts."""
    return hashtag_texts(_posts(spark, folder))


def top_languages(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    """The ``n`` most common author language lists (posts without one dropped)."""
    return language_list_counts(_posts(spark, folder), n)


def top_languages_with_null(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    """The ``n`` most common author language lists, missing lists as one group."""
    return language_list_counts(_posts(spark, folder), n, keep_null=True)


def top_devices(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    """The ``n`` posting clients used for the most posts."""
    return device_counts(_posts(spark, folder), n)


def latest_post(spark: SparkSession, folder: str) -> DataFrame:
    """Author, time and text of the newest post."""
    return latest(_posts(spark, folder))


def earliest_post(spark: SparkSession, folder: str) -> DataFrame:
    """Author, time and text of the oldest post."""
    return earliest(_posts(spark, folder))


def top_posts_by_friends(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    """The ``n`` posts whose authors had the most friends."""
    return posts_by_friends(_posts(spark, folder), n)


def top_authors_by_friends(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    """The ``n`` authors with the highest friend count on any of their posts."""
    return authors_by_friends(_posts(spark, folder), n)


def top_hashtag_entities(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most used hashtags by the hashtag entities."""
    return hashtag_entity_counts(_posts(spark, folder), n)


def body_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(tag, count)`` of hashtags written in post bodies."""
    return body_hashtag_counts_of(_posts(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct author names (typically within about 1%)."""
    return approx_distinct(_posts(spark, folder), _author(), "approx_authors")


def post_language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines: posts in Russian, language lists, clients and friend rankings."""
    return language_report(spark, _posts(spark, folder))


# DuckDB statements of the same results, used by the tests -------------------------------

PARSE_POSTED_TIME_SQL = r"""
SELECT DISTINCT post_id,
       CASE WHEN regexp_full_match(postedTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN try_strptime(postedTime, '%Y-%m-%dT%H:%M:%S.%gZ') END AS posted_at
FROM posts
"""

POST_MESSAGES_EXPORT_SQL = "SELECT actor.displayName AS author, body AS tweet FROM posts WHERE body IS NOT NULL"

POSTS_BY_AUTHOR_SQL = """
SELECT actor.displayName AS author, body AS tweet FROM posts
WHERE actor.displayName = 'wire_desk_live' AND body IS NOT NULL
"""

POSTS_BY_LANGUAGE_SQL = """
SELECT actor.displayName AS displayName, object.twitter_lang AS twitter_lang, body FROM posts
WHERE body IS NOT NULL AND object.twitter_lang = 'ru'
"""

POST_MENTIONS_SQL = """
SELECT list_transform(twitter_entities.user_mentions, lambda m: m.name) AS mentionedUsers, body
FROM posts WHERE len(twitter_entities.user_mentions) > 0
"""

POSTS_PER_AUTHOR_SQL = """
SELECT actor.displayName AS author, count(*)::BIGINT AS count FROM posts
WHERE actor.displayName IS NOT NULL GROUP BY 1 ORDER BY count DESC, author
"""

MENTION_COUNTS_SQL = """
SELECT name, count(*)::BIGINT AS count
FROM (SELECT unnest(twitter_entities.user_mentions).name AS name FROM posts) m GROUP BY name
"""

DISTINCT_MENTION_LISTS_SQL = """
SELECT DISTINCT list_transform(twitter_entities.user_mentions, lambda m: m.name) AS mentionedUsers
FROM posts WHERE len(twitter_entities.user_mentions) > 0
"""

DISTINCT_MENTIONED_NAMES_SQL = """
SELECT DISTINCT name FROM (SELECT unnest(twitter_entities.user_mentions).name AS name FROM posts) m
WHERE name IS NOT NULL
"""

DISTINCT_HASHTAG_ENTITIES_SQL = """
SELECT DISTINCT list_transform(twitter_entities.hashtags, lambda h: h.text) AS hashTag,
                list_transform(twitter_entities.hashtags, lambda h: h.indices) AS indices
FROM posts WHERE len(twitter_entities.hashtags) > 0
"""

DISTINCT_HASHTAG_TEXTS_SQL = """
SELECT DISTINCT hashTag FROM (SELECT unnest(twitter_entities.hashtags).text AS hashTag FROM posts) h
WHERE hashTag IS NOT NULL
"""

TOP_LANGUAGES_SQL = """
SELECT actor.languages AS language, count(*)::BIGINT AS count FROM posts
WHERE actor.languages IS NOT NULL GROUP BY 1 ORDER BY count DESC, language ASC NULLS LAST LIMIT 25
"""

TOP_LANGUAGES_WITH_NULL_SQL = """
SELECT actor.languages AS languages, count(*)::BIGINT AS cnt FROM posts
GROUP BY 1 ORDER BY cnt DESC, languages ASC NULLS LAST LIMIT 25
"""

TOP_DEVICES_SQL = """
SELECT generator.displayName AS device, count(*)::BIGINT AS count FROM posts
WHERE generator.displayName IS NOT NULL GROUP BY 1 ORDER BY count DESC, device LIMIT 25
"""

_DUCKDB_TIMED = r"""
SELECT actor.displayName AS author,
       CASE WHEN regexp_full_match(postedTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN try_strptime(postedTime, '%Y-%m-%dT%H:%M:%S.%gZ') END AS t,
       body AS tweet
FROM posts
"""

LATEST_POST_SQL = f"""
SELECT author, t AS latest, tweet FROM ({_DUCKDB_TIMED}) p
ORDER BY t DESC NULLS LAST, author ASC NULLS LAST, tweet ASC NULLS LAST LIMIT 1
"""

EARLIEST_POST_SQL = f"""
SELECT author, t AS earliest, tweet FROM ({_DUCKDB_TIMED}) p
ORDER BY t ASC NULLS LAST, author ASC NULLS LAST, tweet ASC NULLS LAST LIMIT 1
"""

TOP_POSTS_BY_FRIENDS_SQL = """
SELECT actor.displayName AS displayName, actor.friendsCount AS friendsCount FROM posts
ORDER BY friendsCount DESC NULLS LAST, displayName ASC NULLS LAST LIMIT 25
"""

TOP_AUTHORS_BY_FRIENDS_SQL = """
SELECT actor.displayName AS displayName, max(actor.friendsCount) AS friendsCount FROM posts
WHERE actor.displayName IS NOT NULL GROUP BY 1
ORDER BY friendsCount DESC NULLS LAST, displayName LIMIT 25
"""

TOP_HASHTAG_ENTITIES_SQL = """
SELECT text, count(*)::BIGINT AS count
FROM (SELECT unnest(twitter_entities.hashtags).text AS text FROM posts) h
GROUP BY text ORDER BY count DESC, text ASC NULLS LAST LIMIT 10
"""

BODY_HASHTAG_COUNTS_SQL = """
SELECT tag, count(*)::BIGINT AS count
FROM (SELECT unnest(list_filter(string_split(body, ' '), lambda t: starts_with(t, '#'))) AS tag
      FROM posts WHERE body IS NOT NULL) t
GROUP BY tag
"""
