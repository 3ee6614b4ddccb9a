import pytest

#: Made up for the tests: prose with copies, near copies, repeated lines, odd characters, and empty and null texts.
LINE = " ".join(f"word{i} of the ruled line" for i in range(12))
BODY = " ".join(f"body{i * i % 97} text{i}" for i in range(120))


@pytest.fixture(scope="session")
def texts():
    return [
        (1, BODY), (2, BODY), (3, BODY.replace("text60", "other")), (4, LINE + "\n" + BODY[:400]),
        (5, "Étude " + LINE + " fin"), (6, LINE + " " + LINE), (7, None), (8, ""), (9, " \t\n"), (10, "one two"),
        (11, "ONE two"), (12, "a" * 300), (13, "b" + "a" * 120), (None, BODY), (14, "x " * 3000 + BODY), (2, BODY),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, block int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
