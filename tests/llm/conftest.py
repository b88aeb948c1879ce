import pytest

from kestrel.session import ship_package

COLUMNS = "doc_id long, text string, source string, component string, size int, n_chars long"


@pytest.fixture
def docs(spark):
    """Makes (doc_id, text[, source]) rows into documents with extra columns of clashing names."""
    ship_package(spark)

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "s", "x", 1, 0) for r in rows], COLUMNS)
    return make


@pytest.fixture
def odd_rows():
    """Made-up documents: NULLs, empty and very long texts, copies, repeated and missing ids."""
    shared = "This line is shared by many documents."
    words = " ".join(f"word{i}" for i in range(40))
    return [(1, f"{shared}\nfirst {words}"), (2, f"  {shared.upper()} \nsecond"), (3, None), (4, ""), (5, " \n\t "),
            (6, words), (7, words), (7, words), (8, words + " more"), (None, f"{shared}\nno id"), (9, "x" * 50_000),
            (10, " ".join(f"long{i % 977}" for i in range(20_000))), (11, "Ünï çödé 漢字 🎉 don't"), (12, "one")]
