"""Find personal data in texts: fixed formats, and mentions that agree with them.

Email addresses, IP addresses, card and phone numbers in their usual form are
found by their format. Other mentions are less clear: a phone number without
its country code, or a card number with one digit mistyped. A skip-chain
conditional random field labels them. Its nodes are the number-like and
address-like tokens of a text; neighbours in the text are linked, and so are
distant tokens that are equal or share their ending. Loopy message passing lets
a clear mention decide about an unclear one far away. A token becomes a span of
its own only if it is linked to a clear mention and its label is likelier than
none.

The weights are fitted on all tokens of at most ``SAMPLE`` documents, where the
formats give the labels. Each text is processed whole, in one pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 3_000
#: Last characters by which two tokens count as similar.
ENDING = 7
ROUNDS = 10

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_STOP = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
_ADDRESS = re.compile(r"\S+")
_DIGIT = re.compile(r"[0-9]")
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while start > done and not _LOCAL_STOP.match(text, start - 1):
            start -= 1
        if domain and start < at:
            yield 0, start, domain.end()
            done = domain.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def clear_spans(text: str) -> list[Span]:
    """Personal data in its usual format: (number of the kind, start, end), by kind, then start."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        found += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        found += [(2, m.start(), m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return found


def _tokens(text: str) -> list[tuple[int, int]]:
    """Number-like and address-like stretches of a text."""
    places = [m.span() for m in _NUMBER.finditer(text)] if _DIGIT.search(text) else []
    at = text.find("@")
    while at >= 0:
        start = max(text.rfind(" ", 0, at), text.rfind("\n", 0, at)) + 1
        end = _ADDRESS.match(text, at).end()
        places.append((start, end))
        at = text.find("@", end)
    return sorted(places)


def _looks(text: str, start: int, end: int) -> list[int]:
    """How a token looks, without what its format is decided by."""
    token = text[start:end]
    digits = len(_DIGIT.findall(token))
    inside = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    marks = ("@" in token, "(" in token or ")" in token, token.count(".") == 3, " " in token, "-" in token, inside)
    return [1, *map(int, marks), *(int(low <= digits < high) for low, high in ((0, 7), (7, 10), (10, 12), (12, 16), (16, 20), (20, 10**9)))]


LOOKS = 13


class Graph:
    """The tokens of one text, their links, and the labels that their format gives (0: none)."""

    def __init__(self, text: str, spans: list[Span]):
        self.places = _tokens(text)
        self.looks = np.array([_looks(text, a, b) for a, b in self.places], float).reshape(-1, LOOKS)
        self.labels = np.zeros(len(self.places), np.int64)
        clear, i = sorted((a, b, kind) for kind, a, b in spans), 0
        for n, (a, b) in enumerate(self.places):
            while i < len(clear) and clear[i][1] <= a:
                i += 1
            if i < len(clear) and clear[i][0] < b:
                self.labels[n] = clear[i][2] + 1
        last: dict[str, int] = {}
        links = [(n - 1, n, 0) for n in range(1, len(self.places))]
        for n, (a, b) in enumerate(self.places):
            token = text[a:b]
            ending = token.lower().strip(".,;:\"'") if "@" in token else _digits(token)[-ENDING:]
            if ending in last:
                links.append((last[ending], n, 1))
            last[ending] = n
        self.links = np.array(links, np.int64).reshape(-1, 3)


def _soft(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(graphs: list[Graph], steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights of looks and of linked labels, by pseudo-likelihood: each token given its neighbours' labels.

    A token without a format of its own that resembles a clear mention has no
    known label and is no example. Instead each clear mention is an example
    twice: as it stands, and with its format hidden, linked to itself.
    """
    size = len(KINDS) + 1
    prior = np.stack([np.zeros((size, size)), 2 * np.eye(size)])  # similar tokens tend to mean the same
    own, pair = np.zeros((LOOKS, size)), prior.copy()
    graphs = [g for g in graphs if len(g.places)]
    if not graphs:
        return own, pair
    shift = np.cumsum([0, *(len(g.places) for g in graphs)])
    looks, labels = np.vstack([g.looks for g in graphs]), np.concatenate([g.labels for g in graphs])
    links = np.vstack([g.links + [[s, s, 0]] for g, s in zip(graphs, shift)])
    clear = labels > 0
    known = np.ones(len(labels), bool)
    for a, b, kind in links:
        if kind and clear[a] != clear[b]:
            known[b if clear[a] else a] = False
    near = np.zeros((2, len(labels), size))
    for a, b, kind in links:
        near[kind, a, labels[b]] += known[b]
        near[kind, b, labels[a]] += known[a]
    looks, near = np.vstack([looks[known], looks[clear]]), np.concatenate([near[:, known], np.stack([near[0, clear], np.eye(size)[labels[clear]]])], axis=1)
    labels = np.r_[labels[known], labels[clear]]
    truth = np.eye(size)[labels]
    for _ in range(steps):
        gap = (truth - _soft(looks @ own + near[0] @ pair[0] + near[1] @ pair[1])) / len(labels)
        own += 2 * (looks.T @ gap - 1e-4 * own)
        for k in range(2):
            slope = near[k].T @ gap
            pair[k] += (slope + slope.T) / (1 + near[k].sum(axis=1).max() / 4) - 1e-4 * (pair[k] - prior[k])
    return own, pair


def believe(graph: Graph, own: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Label probabilities of all tokens by loopy belief propagation; clear tokens keep their label."""
    unary = graph.looks @ own
    known = graph.labels > 0
    unary[known] = np.where(np.eye(unary.shape[1])[graph.labels[known]] > 0, 0.0, -30.0)
    a, b, kind = graph.links.T
    source, target, kinds = np.r_[a, b], np.r_[b, a], np.r_[kind, kind]
    back = np.r_[len(a) : 2 * len(a), 0 : len(a)]
    sent = np.zeros((len(source), unary.shape[1]))
    for _ in range(ROUNDS):
        belief = unary.copy()
        np.add.at(belief, target, sent)
        new = np.log(np.einsum("ex,exy->ey", _soft(belief[source] - sent[back]), np.exp(pair[kinds])))
        sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = unary.copy()
    np.add.at(belief, target, sent)
    return _soft(belief)


def agreeing_spans(text: str, spans: list[Span], own: np.ndarray, pair: np.ndarray) -> list[Span]:
    """Further mentions, in a form that no format covers, that are linked to clear ones."""
    if not spans:
        return []
    graph = Graph(text, spans)
    linked = np.zeros(len(graph.places), bool)
    for a, b, _ in graph.links[graph.links[:, 2] == 1]:  # in order of the text, so this reaches along a row of similar tokens
        linked[b] |= linked[a] or graph.labels[a] > 0
    for a, b, _ in graph.links[graph.links[:, 2] == 1][::-1]:
        linked[a] |= linked[b] or graph.labels[b] > 0
    open_ = np.flatnonzero(linked & (graph.labels == 0))
    if not len(open_):
        return []
    chance = believe(graph, own, pair)
    return [(int(chance[n, 1:].argmax()), *graph.places[n]) for n in open_ if chance[n, 0] < 0.5]


def _texts(batch: pd.Series) -> Iterator[str]:
    return (t if isinstance(t, str) else "" for t in batch)


def train(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit on a bounded sample of the documents (``doc_id``, ``text``) that hold numbers or addresses."""
    some = docs.where(F.col("text").rlike("[0-9]{3}|@")).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            graphs = [Graph(t, clear_spans(t)) for t in _texts(batch["text"])]
            yield pd.DataFrame({"looks": [g.looks.ravel() for g in graphs], "labels": [g.labels for g in graphs], "links": [g.links.ravel() for g in graphs]})

    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text").mapInPandas(run, "looks array<double>, labels array<long>, links array<long>").toPandas()
    graphs = []
    for looks, labels, links in rows.itertuples(index=False):
        graph = Graph("", [])
        graph.places, graph.looks = [(0, 0)] * len(labels), np.array(looks, float).reshape(-1, LOOKS)
        graph.labels, graph.links = np.array(labels, np.int64), np.array(links, np.int64).reshape(-1, 3)
        graphs.append(graph)
    return fit(graphs)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every document.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    mentions in usual format; ``base_sha256``, the hash of their list; and
    ``spans``, the list of all mentions as kind:start:end in code points, by
    kind, then start. A null or empty text has none. One row per row of ``docs``.
    """
    weights = train(docs)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in _texts(texts):
            clear = clear_spans(text)
            counts = [sum(kind == k for kind, *_ in clear) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(_listed(clear).encode()).hexdigest(), _listed(clear + agreeing_spans(text, clear, *weights))))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
