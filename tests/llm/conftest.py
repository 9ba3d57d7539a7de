from __future__ import annotations

import pytest

# Made-up words for the tests' documents.
_WORDS = "river stone lamp quiet garden copper window yellow market winter bridge paper silver forest engine".split()


@pytest.fixture(scope="session")
def prose():
    """A made-up text of ``n`` words that differs with ``seed``."""

    def make(seed: int, n: int = 60) -> str:
        return " ".join(_WORDS[(seed * 7 + i * i + i * seed) % len(_WORDS)] + str((seed * 31 + i) % 97) for i in range(n))

    return make
