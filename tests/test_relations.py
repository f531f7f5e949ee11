import datetime as dt

import pytest

from quarry.plans.customers import CUSTOMER_RETENTION_SQL, customer_retention, retention
from quarry.plans.relations import CONFLICT_SURGES_SQL, COUNTRY_RELATIONS_SQL, conflict_surges, country_relations, monthly_relations, surges
from tests.oracle import assert_same_rows

EVENT = "GLOBALEVENTID long, SQLDATE int, MonthYear int, Actor1CountryCode string, Actor2CountryCode string, QuadClass string, GoldsteinScale double"


@pytest.mark.parametrize(
    "job, sql",
    [
        (country_relations, COUNTRY_RELATIONS_SQL),
        (conflict_surges, CONFLICT_SURGES_SQL),
        (customer_retention, CUSTOMER_RETENTION_SQL),
    ],
)
@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_same_rows_as_sql(spark, request, job, sql, name):
    folder = request.getfixturevalue(name)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_previous_month_may_lie_far_back(spark):
    rows = [
        (1, 20240105, 202401, "AAA", "BBB", "1", 2.0), (1, 20240105, 202401, "AAA", "BBB", "1", 2.0), (2, 20240106, 202401, "AAA", "BBB", "4", -1.0),
        (3, 20240501, 202405, "AAA", "BBB", "3", None), (4, 20240601, 202406, "AAA", "BBB", "1", 1.0), (5, 20240601, 202406, "BBB", "AAA", "1", 3.0),
        (6, 20240601, 202406, "AAA", "AAA", "1", 3.0), (7, 20240601, 202406, None, "AAA", "1", 3.0),
    ]
    got = {tuple(r) for r in monthly_relations(spark.createDataFrame(rows, EVENT)).collect()}
    assert got == {
        (202401, "AAA", "BBB", 2, 1, 0.5, None), (202405, "AAA", "BBB", 1, 1, None, 0.5),
        (202406, "AAA", "BBB", 1, 0, 1.0, None), (202406, "BBB", "AAA", 1, 0, 3.0, None),
    }


def test_surge_needs_more_than_three_deviations(spark):
    rows, start = [], dt.date(2024, 2, 1)
    # One conflict on every other day: a mean of 1/2 and a deviation of 1/2, so 2 is no surge and 3 is.
    for country, last in (("AAA", 2), ("BBB", 3)):
        days = [start + dt.timedelta(i) for i in range(0, 28, 2)] + [start + dt.timedelta(28)] * last
        rows += [(len(rows) + i, int(d.strftime("%Y%m%d")), 0, country, None, "3", 0.0) for i, d in enumerate(days)]
    rows.append((9_999, 20240231, 0, "CCC", None, "3", 0.0))
    got = [tuple(r) for r in surges(spark.createDataFrame(rows, EVENT)).where("day > '2024-02-20'").collect()]
    assert got == [("BBB", dt.date(2024, 2, 29), 3, 0.5, 0.5)]


def test_retention_of_a_few_customers(spark):
    rows = [
        (1, "10", "1/5/2024 9:05"), (1, "11", "3/5/2024 10:05"), (1, "11", "3/5/2024 10:05"), (2, "12", "01/31/2024 23:59"),
        (2, "C13", "2/1/2024 8:00"), (3, "14", "12/1/2023 8:00"), (3, None, "1/1/2024 8:00"), (3, "15", "13/1/2024 8:00"), (None, "16", "1/1/2024 8:00"),
    ]
    got = {tuple(r) for r in retention(spark.createDataFrame([(*r, "x") for r in rows], "CustomerID int, InvoiceNo string, InvoiceDate string, StockCode string")).collect()}
    assert got == {(202401, 202401, 2, 1.0), (202401, 202403, 1, 0.5), (202312, 202312, 1, 1.0)}
