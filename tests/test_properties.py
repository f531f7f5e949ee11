"""Generated strings checked against plain-Python statements of the text rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import body_hashtags, char_bigrams, split_tokens

ALPHABET = st.sampled_from([" ", " ", "a", "B", "#", ",", "\t", "é", "😀", "Ж", "\n"])
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=60)
CHECK = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split_on_space(s: str) -> list[str]:
    """Split at every single space and drop trailing empty tokens; "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def bigrams(s: str) -> list[str]:
    if len(s) <= 1:
        return [s] if s else []
    return [s[i: i + 2] for i in range(len(s) - 1)]


def hashtags(s: str) -> list[str]:
    return [t for t in s.split(" ") if t.startswith("#")]


def evaluate(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    return [r.out for r in df.select("i", expr.alias("out")).orderBy("i").collect()]


@CHECK
@given(texts=TEXTS)
def test_tokens_match_java_split(spark, texts):
    assert evaluate(spark, texts, split_tokens(F.col("s"))) == [java_split_on_space(t) for t in texts]


@CHECK
@given(texts=TEXTS)
def test_bigrams_are_code_point_pairs(spark, texts):
    assert evaluate(spark, texts, char_bigrams(F.col("s"))) == [bigrams(t) for t in texts]


@CHECK
@given(texts=TEXTS)
def test_body_hashtags_are_unchanged_tokens(spark, texts):
    assert evaluate(spark, texts, body_hashtags(F.col("s"))) == [hashtags(t) for t in texts]
