import os

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the directory containing 1,000 documents, their labels and some web pages."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
