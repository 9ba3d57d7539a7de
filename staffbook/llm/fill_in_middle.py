"""Rearrange documents so that a model learns to fill in a missing middle.

A share of the documents is cut into prefix, middle and suffix, and put together
again with the middle last, each part behind a marker. No text is copied while
this is planned: a document is a piece table, a short list of descriptors
(buffer, start, stop) over its immutable text and over the markers. Cutting
splits a descriptor, an arrangement permutes them, the inverse permutation
restores the text, and a hash runs over the buffers piece by piece. Only the
finished document is written out.

Cuts and forms follow from the document id, so reruns agree. Every row is worked
on alone: nothing is shuffled, however long or frequent a text is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word with the white space before it; white space at the end is a unit of its own.
_UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: What stands before each part: P prefix, M middle, S suffix.
MARKERS = {"P": "<P>", "M": "<M>", "S": "<S>"}
#: The parts as they follow each other in the text, and in each form.
IN_TEXT = "PMS"
FORMS = {"psm": "PSM", "spm": "SPM"}

Piece = tuple[str, int, int]


def split(piece: Piece, *places: int) -> list[Piece]:
    """Cut a piece at places of its buffer, given in rising order."""
    buffer, start, stop = piece
    edges = [start, *places, stop]
    return [(buffer, a, b) for a, b in zip(edges, edges[1:])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """The pieces of the rearranged document; ``parts``: prefix, middle, suffix."""
    named = dict(zip(IN_TEXT, parts))
    return [piece for name in FORMS[form] for piece in ((MARKERS[name], 0, len(MARKERS[name])), named[name])]


def recover(output: str, form: str) -> list[Piece]:
    """The pieces of a rearranged document in the order of the original text, without markers."""
    marks, at = [], 0
    for name in FORMS[form]:
        at = output.index(MARKERS[name], at)
        marks.append((name, at, at + len(MARKERS[name])))
        at = marks[-1][2]
    stops = [start for _, start, _ in marks[1:]] + [len(output)]
    named = {name: (output, begin, stop) for (name, _, begin), stop in zip(marks, stops)}
    return [named[name] for name in IN_TEXT]


def text_of(pieces: list[Piece]) -> str:
    """Write the pieces out."""
    return "".join(buffer[start:stop] for buffer, start, stop in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the text in UTF-8, read piece by piece."""
    total = hashlib.sha256()
    for buffer, start, stop in pieces:
        total.update(buffer[start:stop].encode())
    return total.hexdigest()


def _rearranged(text: str, cuts: tuple[int, int], form: str) -> tuple:
    """Units, form, characters of prefix and middle, new text and its hash."""
    ends = [0, *(unit.end() for unit in _UNIT.finditer(text))]
    units = len(ends) - 1
    whole = (text, 0, len(text))
    if form == "plain" or not text or any(marker in text for marker in MARKERS.values()):
        return units, "plain", None, None, text, digest([whole])
    first, second = sorted(ends[cut % (units + 1)] for cut in cuts)
    pieces = arrange(split(whole, first, second), form)
    return units, form, first, second - first, text_of(pieces), digest(pieces)


def _draw(id_column: str, seed: int, place: int) -> Column:
    """A number from 0 to 2**32 - 1 that the id decides; ``place``: 0 to 7 for independent ones."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(name, 256), 8 * place + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Move the middle of about ``percent`` of the documents to their end.

    Of those, ``suffix_first`` percent start with the suffix (form ``spm``), the
    others with the prefix (``psm``). Texts are cut between units: words with the
    white space before them. Returns one row per row of ``docs``: the id, ``n``
    (units), ``form``, ``prefix_chars`` and ``middle_chars``, ``output`` (the new
    text) and ``output_sha256``. An empty text, or one that holds a marker
    already, stays ``plain`` like the documents not chosen; its lengths are null.
    A null text counts as empty. Rows that share an id are cut by the same draws.
    An empty table gives an empty result; other columns are ignored.
    """
    h1, h2, h3, h4 = (_draw(id_column, seed, i) for i in range(4))
    form = F.when(h3 % 100 >= percent, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    drawn = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), h1.alias("h1"), h2.alias("h2"), form.alias("form"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_rearranged(t, (a, b), f) for t, a, b, f in zip(batch["text"], batch["h1"], batch["h2"], batch["form"])]
            made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
            yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"}).assign(id=batch["id"])

    id_type = drawn.schema["id"].dataType.simpleString()
    made = drawn.mapInPandas(run, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    return made.withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The original text of rearranged documents."""

    @F.pandas_udf("string")
    def run(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([o if f == "plain" else text_of(recover(o, f)) for o, f in zip(outputs, forms)], dtype=object)

    return run(output, form)


def rearrangement_report(docs: DataFrame) -> DataFrame:
    """How each document was rearranged, with hashes of the new text and of the text restored from it."""
    done = rearrange(docs)
    back = F.sha2(restored(F.col("output"), F.col("form")), 256)
    return done.withColumn("restored_sha256", back).drop("output")
