"""Declared schemas of the raw files.

Delimited files are read positionally: the declared names replace whatever header the file
carries, so a job never depends on the spelling of a header line.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


def _actor_fields(prefix: str) -> list[tuple[str, object]]:
    # The ten string attributes recorded for each of the two actors of an event.
    names = ["Code", "Name", "CountryCode", "KnownGroupCode", "EthnicCode", "Religion1Code",
             "Religion2Code", "Type1Code", "Type2Code", "Type3Code"]
    return [(prefix + n, StringType()) for n in names]


def _geo_fields(prefix: str) -> list[tuple[str, object]]:
    # The seven attributes recorded for each of the three places of an event.
    return [
        (prefix + "Type", StringType()),
        (prefix + "FullName", StringType()),
        (prefix + "CountryCode", StringType()),
        (prefix + "ADM1Code", StringType()),
        (prefix + "Lat", FloatType()),
        (prefix + "Long", FloatType()),
        (prefix + "FeatureID", StringType()),
    ]


# The 58 columns of a headerless, tab-separated world event log, in file order.
EVENT_LOG_SCHEMA = _fields(
    [
        ("GLOBALEVENTID", LongType()),
        ("SQLDATE", IntegerType()),
        ("MonthYear", IntegerType()),
        ("Year", IntegerType()),
        ("FractionDate", DoubleType()),
    ]
    + _actor_fields("Actor1")
    + _actor_fields("Actor2")
    + [
        ("IsRootEvent", StringType()),
        ("EventCode", StringType()),
        ("EventBaseCode", StringType()),
        ("EventRootCode", StringType()),
        ("QuadClass", StringType()),
        ("GoldsteinScale", DoubleType()),
        ("NumMentions", IntegerType()),
        ("NumSources", IntegerType()),
        ("NumArticles", IntegerType()),
        ("AvgTone", DoubleType()),
    ]
    + _geo_fields("Actor1Geo_")
    + _geo_fields("Actor2Geo_")
    + _geo_fields("ActionGeo_")
    + [("DATEADDED", IntegerType()), ("SOURCEURL", StringType())]
)

EVENT_LOG_COLUMNS = [f.name for f in EVENT_LOG_SCHEMA.fields]

# Event code lookup (tab-separated, with a header). Codes stay text: leading zeros matter.
EVENT_CODES_SCHEMA = _fields([("id", StringType()), ("EventDescription", StringType())])

# Clinical rows as shipped: eight measurements and the diagnosis, comma-separated, with a header.
CLINICAL_FEATURES = [
    "pregnancy",
    "glucose",
    "arterial_pressure",
    "thickness_of_tc",
    "insulin",
    "body_mass_index",
    "heredity",
    "age",
]
CLINICAL_SCHEMA = _fields(
    [
        ("pregnancy", IntegerType()),
        ("glucose", IntegerType()),
        ("arterial_pressure", IntegerType()),
        ("thickness_of_tc", IntegerType()),
        ("insulin", IntegerType()),
        ("body_mass_index", DoubleType()),
        ("heredity", DoubleType()),
        ("age", IntegerType()),
        ("diabetes", IntegerType()),
    ]
)
PATIENTS_SCHEMA = StructType([StructField("patient_id", LongType(), True)] + CLINICAL_SCHEMA.fields)

# Invoice lines of a web shop (';'-separated, with a header).
RETAIL_SCHEMA = _fields(
    [
        ("InvoiceNo", StringType()),
        ("StockCode", StringType()),
        ("Description", StringType()),
        ("Quantity", IntegerType()),
        ("InvoiceDate", StringType()),
        ("UnitPrice", DoubleType()),
        ("CustomerID", IntegerType()),
        ("Country", StringType()),
    ]
)

# Rating files (';'-separated). Personal ratings share the first four columns.
RATINGS_SCHEMA = _fields(
    [("u_id", IntegerType()), ("m_id", IntegerType()), ("rating", IntegerType()), ("time", IntegerType())]
)
PERSONAL_RATINGS_SCHEMA = RATINGS_SCHEMA
MOVIES_SCHEMA = _fields([("movie_id", IntegerType()), ("movie_name", StringType()), ("genre", StringType())])

# Schemas chosen by dataset name for the rating job.
DATASET_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "personalRatings": PERSONAL_RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
}

# Nested social posts as a JSON reader types them.
POST_SCHEMA = StructType(
    [
        StructField("post_id", LongType(), True),
        StructField("postedTime", StringType(), True),
        StructField("body", StringType(), True),
        StructField(
            "actor",
            StructType(
                [
                    StructField("displayName", StringType(), True),
                    StructField("languages", ArrayType(StringType(), True), True),
                    StructField("friendsCount", LongType(), True),
                ]
            ),
            True,
        ),
        StructField("generator", StructType([StructField("displayName", StringType(), True)]), True),
        StructField("object", StructType([StructField("twitter_lang", StringType(), True)]), True),
        StructField(
            "twitter_entities",
            StructType(
                [
                    StructField(
                        "user_mentions",
                        ArrayType(StructType([StructField("name", StringType(), True)]), True),
                        True,
                    ),
                    StructField(
                        "hashtags",
                        ArrayType(
                            StructType(
                                [
                                    StructField("text", StringType(), True),
                                    StructField("indices", ArrayType(LongType(), True), True),
                                ]
                            ),
                            True,
                        ),
                        True,
                    ),
                ]
            ),
            True,
        ),
    ]
)
