import pytest

# Made-up rows with the oddities that real text tables have.
PASSAGE = " ".join(f"word{i}" for i in range(80))
ODD_ROWS = [
    (1, PASSAGE, "a"),
    (2, "Intro here. " + PASSAGE + " and an end", "a"),
    (3, PASSAGE.upper(), "b"),
    (3, PASSAGE.upper(), "b"),
    (4, None, None),
    (5, "", "a"),
    (6, " \n\t ", "b"),
    (7, "three short words", "a"),
    (8, "three short words", "a"),
    (9, "so " * 3000, "b"),
    (10, "so " * 40 + PASSAGE[:300], "c"),
    (11, "naïve café 漢字 🙂 " * 30, None),
    (12, "x" * 50_000, "a"),
    (None, PASSAGE, "a"),
    (None, None, None),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, repeated rows, empty and long texts, and columns named like those that the operators add."""
    rows = [(*r, "de", 1, "k", -1) for r in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, key string, hits int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def texts(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    return dict(sorted((r.doc_id, r.text or "") for r in rows))
