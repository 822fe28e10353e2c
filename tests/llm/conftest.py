import pytest
from pyspark.sql import functions as F


# All texts here are made up for the tests.
BASE = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    (1, BASE, "a"), (2, BASE + " end", "b"), (3, "x " + BASE.upper(), "a"), (4, None, None), (5, "", "a"),
    (6, "one two", "b"), (7, "ONE  two", "b"), (8, " \t\n", None), (9, " ".join(f"other{i}" for i in range(3000)), "c"),
    (10, "ünï çode, isn't it? 12,5.", "c"), (11, BASE[100:500] + " tail", "a"), (12, "aaaa" * 200, "b"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Small documents with odd texts and columns whose names clash with results."""
    return spark.createDataFrame(TEXTS, "doc_id long, text string, source string") \
        .withColumn("length", F.lit("x")).withColumn("score", F.lit("y")).withColumn("rank", F.lit(0))


@pytest.fixture(scope="session")
def texts():
    return {doc_id: text or "" for doc_id, text, _ in TEXTS}
