import pytest

from logweave.llm.queries import piece_model

#: added by every operator that marks documents, so an input may already have them
CLASHING = ("ledger", "overlaps", "secrets", "licences", "code", "pseudonymised", "fingerprint", "chunk")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with extra columns under names that operators use."""
    def build(*rows):
        schema = "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)
        return spark.createDataFrame([(i, t, *CLASHING) for i, t in rows], schema)
    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null ids and texts, an empty text, a repeated row, and long texts with and without spaces."""
    return documents((None, "a word"), (1, None), (2, ""), (3, "same row"), (3, "same row"),
                     (4, "x" * 40_000), (5, "some words again " * 8_000), (None, None))


@pytest.fixture(scope="session")
def no_documents(documents, spark):
    return documents((1, "")).limit(0)


@pytest.fixture(scope="session")
def model():
    return piece_model()
