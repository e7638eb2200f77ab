import pytest


@pytest.fixture(scope="session")
def corpus(sample_data) -> str:
    """Return a directory containing 1,000 documents and their labels, pages and embeddings."""
    return str(sample_data / "sf0.01")
