"""Find secrets in texts through an inverted index of trigrams.

For each rule, the trigrams that any match must hold are derived from its
regular expression. The index lists, for each such trigram, the texts that hold
it. Intersecting these lists leaves a few candidates for each rule, and only
they are searched with its expression. A rule without certain trigrams, such as
one for hexadecimal digits, searches every text.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffbook.llm.trigrams import required


@dataclass(frozen=True)
class Rule:
    """An expression, and the fewest characters that one of its groups must have."""

    kind: str
    pattern: str
    least: int
    group: int = 0


#: The order is that of spans which start at the same place.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]{8,}", 1),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", 1),
)
BASE = ("assign", "access", "hex")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed one time however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """Postings: one row for each ``trigram`` of the rules and each text (``code``, its hash) that holds it."""
    grams = sorted({g for r in rules for clause in required(r.pattern) or () for g in clause})
    listed = F.array(*[F.lit(g) for g in grams])
    held = _once(F.lower(text_column), lambda low: F.filter(listed, lambda g: F.contains(low, g)))
    return docs.select(F.xxhash64(text_column).alias("code"), F.explode(held).alias("trigram")).distinct()


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Texts that hold all trigrams of some clause of a rule: ``code`` and ``rules``, the kinds to search for."""
    clauses = [(r.kind, i, sorted(clause)) for r in rules for i, clause in enumerate(sorted(required(r.pattern) or (), key=sorted))]
    wanted = index.sparkSession.createDataFrame(clauses, "kind string, clause int, trigrams array<string>")
    terms = wanted.select("kind", "clause", F.size("trigrams").alias("all"), F.explode("trigrams").alias("trigram"))
    full = index.join(F.broadcast(terms), "trigram").groupBy("code", "kind", "clause").agg(F.count("*").alias("n"), F.first("all").alias("all"))
    return full.where("n = all").groupBy("code").agg(F.collect_set("kind").alias("rules"))


def _running(lengths: Column) -> Column:
    """Running totals of an array, in stretches of about its root, so that long arrays stay cheap."""
    zero = F.lit(0).cast("long")

    def totals(values: Column, start: Column) -> Column:
        empty = F.array().cast("array<long>")
        grown = F.aggregate(
            values,
            F.struct(start.alias("at"), empty.alias("seen")),
            lambda s, v: F.struct((s["at"] + v).alias("at"), F.concat(s["seen"], F.array(s["at"] + v)).alias("seen")),
        )
        return grown["seen"]

    def whole(values: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(values))).cast("int")
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / step).cast("int")), lambda i: F.slice(values, i * step + 1, step))
        sums = F.transform(parts, lambda p: F.aggregate(p, zero, lambda a, v: a + v))
        return F.flatten(F.zip_with(parts, F.concat(F.array(zero), totals(sums, zero)), lambda p, start: F.when(p.isNull(), F.array().cast("array<long>")).otherwise(totals(p, start))))

    return _once(lengths, whole)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches whose group is long enough: start, order, kind, end in code points."""
    kind = "array<struct<start:long,rank:int,kind:string,end:long>>"
    none = F.array().cast(kind)
    pattern = F.lit(rule.pattern)

    def placed(found: Column) -> Column:
        # The text between matches and the matches, in turn, add up to the positions.
        gaps = F.transform(F.slice(F.split(text, rule.pattern), 1, F.size(found)), lambda g: F.length(g).cast("long"))
        sizes = F.transform(found, lambda m: F.length(m).cast("long"))
        ends = _running(F.zip_with(gaps, sizes, lambda g, m: g + m))
        group = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
        rows = F.arrays_zip(ends.alias("end"), sizes.alias("size"), F.transform(group, lambda g: F.length(g)).alias("group"))
        long_enough = F.filter(rows, lambda r: r["group"] >= rule.least)
        return F.transform(
            long_enough, lambda r: F.struct((r["end"] - r["size"]).alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), r["end"].alias("end"))
        ).cast(kind)

    return _once(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text", name: str = "secrets") -> DataFrame:
    """Add ``name``: all secrets of each text, by start, then by order of the rules.

    Each has ``start``, ``rank``, ``kind`` and ``end``. Null and empty texts have
    none. All rows and columns stay, repeated rows too; an existing column
    ``name`` is replaced.
    """
    docs = docs.drop(name).withColumn("_code", F.xxhash64(text_column))
    chosen = candidates(trigram_index(docs, rules, text_column), rules).withColumnsRenamed({"code": "_key", "rules": "_rules"})
    joined = docs.join(chosen, F.col("_code") == F.col("_key"), "left")
    text = F.coalesce(F.col(text_column), F.lit(""))
    kind = "array<struct<start:long,rank:int,kind:string,end:long>>"
    found = []
    for order, rule in enumerate(rules):
        every = required(rule.pattern) is None
        searched = spans(text, rule, order)
        found.append(searched if every else F.when(F.array_contains("_rules", rule.kind), searched).otherwise(F.array().cast(kind)))
    return joined.withColumn(name, F.sort_array(F.concat(*found))).drop("_code", "_key", "_rules")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``, ``spans``.

    ``spans`` lists kind:start:end of every secret; ``base_sha256`` is the hash
    of the same list for the first three rules alone.
    """
    scanned = scan(docs.select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["rank"] < len(BASE))
    return scanned.select("doc_id", *map(counted, BASE), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
