"""Which letter trigrams must a text hold for a regular expression to match?

The answer is a set of clauses: a match needs every trigram of at least one
clause. It is None when nothing is certain, so that every text must be searched.
Letters count in lower case, as the index does.
"""

from __future__ import annotations

from itertools import product
from re import _constants as ops
from re import _parser as parser

#: Most alternatives followed through one expression; beyond, that part counts as unknown.
MOST = 64
Clauses = frozenset[frozenset[str]]


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _literals(item: tuple) -> set[str] | None:
    """All texts that one element can stand for, if they are few."""
    kind, value = item
    if kind is ops.LITERAL:
        return {chr(value).lower()}
    if kind is ops.IN and all(k is ops.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is ops.SUBPATTERN:
        return _sequence(value[-1])
    if kind is ops.BRANCH:
        parts = [_sequence(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] <= 1:
        inner = _sequence(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence(items: parser.SubPattern) -> set[str] | None:
    texts = {""}
    for item in items:
        more = _literals(item)
        if more is None or len(texts) * len(more) > MOST:
            return None
        texts = {a + b for a, b in product(texts, more)}
    return texts


def required(pattern: str) -> Clauses | None:
    """Clauses of trigrams for ``pattern``, from the stretch of known text that asks for most."""
    stretches, texts = [], {""}
    for item in parser.parse(pattern):
        more = _literals(item)
        if more is None or len(texts) * len(more) > MOST:
            stretches.append(texts)
            texts = {""} if more is None else more
        else:
            texts = {a + b for a, b in product(texts, more)}
    clauses = [frozenset(map(_trigrams, texts)) for texts in [*stretches, texts]]
    certain = [c for c in clauses if all(c) and c]
    return max(certain, key=lambda c: min(map(len, c)), default=None)
