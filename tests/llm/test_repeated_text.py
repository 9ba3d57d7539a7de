"""Removing repeated passages, against a direct search of every string."""

import random

import numpy as np
import pytest

from staffbook.llm import repeated_text

SCHEMA = "doc_id long, text string, kept string"


def removed(rows, length):
    """Per row: which bytes a string covers that also starts in a row with a smaller id."""
    texts = [((2**63 if i is None else i), (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for id_, text in texts:
        for k in range(len(text) - length + 1):
            first[text[k : k + length]] = min(id_, first.get(text[k : k + length], id_))
    out = []
    for id_, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < id_:
                gone[k : k + length] = True
        out.append(bytes(b for b, g in zip(text, gone) if not g))
    return out


def made_up_corpus(seed=5):
    """Texts made up for this test: copies, passages, one line in changing surroundings, odd rows."""
    rng = random.Random(seed)

    def words(n):
        return " ".join(rng.choice(["ka", "rü", "lo", "mita", "söna", "x"]) for _ in range(n))

    passage, line = words(60), "all of this line stands nearly everywhere"
    texts = [words(rng.randrange(80)) for _ in range(40)]
    texts += [words(9) + passage[rng.randrange(40) :] + words(9) for _ in range(30)]
    texts += [words(5) + line + words(5) for _ in range(60)]
    texts += [texts[3]] * 5 + ["a" * 300, "b" + "a" * 200, "", None, "short", "\x00" * 70, "\x00" * 60]
    rng.shuffle(texts)
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return [*rows, (7, words(80), ""), (7, texts[7], None), (None, passage, None), (None, passage, None)]


@pytest.mark.parametrize("length, often, group_bytes", [(50, 10_000, 32 << 20), (50, 10, 2_000), (21, 20, 3_000)])
def test_equals_a_direct_search(spark, monkeypatch, length, often, group_bytes):
    monkeypatch.setattr(repeated_text, "OFTEN", often)
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 500)
    rows = made_up_corpus()
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA), length=length).collect()
    wanted = removed(rows, length)
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in found) == sorted((str(i), len((t or "").encode()), k) for (i, t, _), k in zip(rows, wanted))
    for r in found:
        assert r.n_removed == sum(b - a for a, b in r.spans) == r.n_bytes - len(r.kept)
        assert all(a[1] < b[0] for a, b in zip(r.spans, r.spans[1:]))


def test_text_longer_than_one_step(spark):
    rng = random.Random(1)
    long = "".join(rng.choice("abcd") for _ in range(200_000))
    rows = [(1, long, None), (2, "zz" + long[65_000:66_000] + "zz" + long[:100], None)]
    kept = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {1: long.encode(), 2: b"zzzz"}


def test_no_documents(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
    assert repeated_text.remove_repeats(spark.createDataFrame([(1, None, None)], SCHEMA)).first().n_bytes == 0


def test_groups_share_their_first_bytes():
    text = np.frombuffer(b"banana-bandana-ban\xff", np.uint8)
    order, group = repeated_text.backward_groups(text, 3)
    named = {}
    for place, number in zip(order, group):
        named.setdefault(number, set()).add(bytes(text[place : place + 3]))
    whole = [strings for strings in named.values() if not any(len(s) < 3 or 255 in s for s in strings)]
    assert all(len(strings) == 1 for strings in whole)
    assert len(whole) == len({bytes(text[i : i + 3]) for i in range(len(text) - 3)})
