import pytest

# Rows with nulls, an empty text, a repeated row, and columns named like those that
# the operators work with. All texts are made up for the tests.
ODD_DOCUMENTS = [
    (1, "The cat sat on the mat and looked at the big dog in the sun", "a", 1),
    (2, "The cat sat on the mat and looked at the big dog in the sun", "b", 1),
    (2, "The cat sat on the mat and looked at the big dog in the sun", "b", 1),
    (3, None, None, None),
    (None, "Ein Text über den Hund und die Katze im Garten des Nachbarn", "a", 2),
    (5, "", "b", 0),
    (6, "x" * 50_000 + " " + "la casa de la montaña " * 3000, None, 3),
    (7, " \t\n", "c", 4),
]
SCHEMA = "doc_id long, text string, source string, n_chars long, size string, ids string, key string, fingerprint string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame([(*row, "s", "i", "k", "f") for row in ODD_DOCUMENTS], SCHEMA)


@pytest.fixture
def stored_tables(tmp_path):
    """Writes tables into a folder of their own."""

    def write(**tables):
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/tables/{name}.parquet")
        return f"{tmp_path}/tables"

    return write
