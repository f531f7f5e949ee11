"""Physical plan shapes: no Python evaluation outside feed parsing, distributed top-k,
pruned nested reads, pushed filters, broadcast lookups and partial per-group limits."""

import pytest

from quarry.plans import classify, events, numeric, posts, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    words.word_frequency_report, words.tokenize_lines, numeric.numeric_lines_report, numeric.number_totals,
    posts.posts_per_author, posts.mention_counts, posts.body_hashtag_counts, posts.parse_posted_time,
    events.describe_events, events.top_event_types_by_country, events.stack_actors,
    classify.split_train_test,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p


TOP_K = [
    posts.top_languages, posts.top_languages_with_null, posts.top_devices, posts.latest_post, posts.earliest_post,
    posts.top_posts_by_friends, posts.top_authors_by_friends, posts.top_hashtag_entities,
    events.top_actors, events.top_event_types, numeric.smallest_line_sums,
]


@pytest.mark.parametrize("job", TOP_K, ids=lambda j: j.__name__)
def test_top_k_is_distributed(spark, sf001, job):
    assert "TakeOrderedAndProject" in plan(job(spark, sf001))


def test_nested_columns_are_pruned(spark, sf001):
    p = plan(posts.top_languages(spark, sf001))
    assert "ReadSchema: struct<actor:struct<languages:array<string>>>" in p


def test_country_filter_reaches_the_scan(spark, sf001):
    p = plan(events.events_by_country(spark, sf001))
    assert "PushedFilters: [In(Actor1CountryCode" in p


def test_per_country_ranking_limits_before_the_shuffle(spark, sf001):
    p = plan(events.top_event_types_by_country(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "BroadcastHashJoin" in p
