import pytest

from tidewater.llm.bpe import load_ranks


@pytest.fixture(scope="session")
def ranks():
    return load_ranks()
