from pathlib import Path

import pytest

from keepline.llm.byte_pairs import Vocabulary
from keepline.llm.queries import load_vocabulary
from tests.llm.corpus import Corpus


@pytest.fixture
def corpus(tiny: str, tmp_path: Path) -> Corpus:
    """Return a per-test copy of the smallest corpus, whose tables can be safely overwritten."""
    return Corpus(tiny, tmp_path / "corpus")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(params=["broadcast", "salted"])
def any_lookups(request: pytest.FixtureRequest) -> None:
    """Run the test with both lookup join strategies: broadcast and salted."""
    if request.param == "salted":
        request.getfixturevalue("large_lookups")
