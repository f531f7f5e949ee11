import os

from pyspark.sql import functions as F

from quarry.functions.jsonlines import classify_line
from quarry.plans import posts as P
from quarry.sources import (
    read_csv_typed,
    read_lines,
    read_table,
    sql_over_views,
    write_single_text,
)
from quarry.sources.schemas import RATINGS_SCHEMA


def write_text(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_read_lines_keeps_header_as_data(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    write_text(path, "header line\n  spaced  \n\nКириллица 😀\n")
    assert [r.value for r in read_lines(spark, path).collect()] == ["header line", "  spaced  ", "", "Кириллица 😀"]


def test_posts_json_round_trip(spark, sf001, scratch):
    posts = read_table(spark, sf001, "posts")
    path = os.path.join(scratch, "posts-json")
    posts.write.mode("overwrite").json(path)
    back = P.read_posts(spark, path)
    assert "posted_at" in back.columns
    assert back.drop("posted_at").exceptAll(posts).count() == 0
    assert posts.exceptAll(back.drop("posted_at")).count() == 0


def test_sql_over_views(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    got = sql_over_views(
        spark,
        "SELECT actor.displayName AS author, count(*) AS count FROM tweets "
        "WHERE actor.displayName IS NOT NULL GROUP BY 1",
        tweets=posts,
    )
    assert got.exceptAll(P.author_post_counts(posts)).count() == 0


def test_typed_csv_positional_schema(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    # A header unlike the schema, a surplus column, a non-integer rating, CRLF line ends.
    write_text(path, "a;b;c;d;e\r\n1;10;4;100;label\r\n2;11;4.5;;x\r\n3;12;;300\r\n")
    rows = read_csv_typed(spark, path, RATINGS_SCHEMA, sep=";").orderBy("u_id").collect()
    assert [tuple(r) for r in rows] == [(1, 10, 4, 100), (2, 11, None, None), (3, 12, None, 300)]


def test_single_text_file_in_order(spark, scratch):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), F.format_string("line %05d", "id").alias("line"))
    path = os.path.join(scratch, "single-text")
    write_single_text(df.repartition(7), path, ["k"])
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(path, parts[0]), encoding="utf-8").read().splitlines()
    assert lines == [f"line {i:05d}" for i in range(5000)]


def test_any_json_field_can_be_extracted():
    assert classify_line('{"text": 5, "body": "x"}', "text") == ("valid", "5")
    assert classify_line('{"body": "x"}', "text") == ("no_body", None)


def test_numbered_lines_follow_file_order(spark, scratch):
    from quarry.sources import read_numbered_lines

    folder = os.path.join(scratch, "numbered")
    os.makedirs(folder, exist_ok=True)
    write_text(os.path.join(folder, "a.txt"), "".join(f"a{i}\n" for i in range(3000)))
    write_text(os.path.join(folder, "b.txt"), "b0\nb1\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_path), []).append((r.line_no, r.value))
    assert sorted(by_file["a.txt"]) == [(i + 1, f"a{i}") for i in range(3000)]
    assert sorted(by_file["b.txt"]) == [(1, "b0"), (2, "b1")]
