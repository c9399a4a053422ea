"""Find and mask personal data with Spark's own text functions.

Patterns propose spans, checksums confirm card and bank account numbers, and words in front
of a span raise its score.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Characters before a span that are searched for context words.
CONTEXT = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _small_parts(text: Column) -> Column:
    """Whether every dotted part is at most 255, however many zeros lead it."""
    return text.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.|$))++$")


def _luhn(text: Column) -> Column:
    return F.length(_digits(text)).between(16, 19) & F.call_function("luhn_check", _digits(text))


def _mod97(text: Column) -> Column:
    """The check of international bank account numbers: rearranged, letters as 10 to 35, remainder 1."""
    bare = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substring(bare, 5, 34), F.substring(bare, 1, 4))

    def step(rest: Column, sign: Column) -> Column:
        letter = F.ascii(sign) >= 65
        return F.when(letter, rest * 100 + F.ascii(sign) - 55).otherwise(rest * 10 + F.ascii(sign) - 48) % 97

    return F.length(bare).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` finds candidates, ``holds`` confirms them; ``score`` is the certainty of a
    confirmed span, to which ``context`` (words in front of it) adds 0.3.  ``needs`` is a plain
    text without which the pattern cannot match: texts without it are not searched.
    """

    name: str
    pattern: str
    holds: Callable[[Column], Column]
    context: str
    score: float
    needs: str


# Possessive repeats (++) match the same text as greedy ones here, but need no stack for very
# long runs.  A match may start inside a run of its characters only where the last one ended
# (\G), so a long run without a match is read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: F.lit(True), r"mail|contact|write", 0.7, "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, r"\bip\b|address|host|server", 0.5, "."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _luhn, r"card|visa|master|credit|pay", 0.7, ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: F.length(_digits(t)).between(8, 15),
         r"phone|tel|call|mobile|fax", 0.5, "+"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?+[A-Z0-9]){11,30}+\b", _mod97, r"iban|account|bank|transfer", 0.7, ""),
)
SPAN = "struct<kind: string, start: int, end: int, score: double>"


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order; offsets in code points, ends exclusive."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    # Each match starts after the texts between matches, and the matches, before it.
    placed = F.aggregate(
        F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap"))),
        F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,match:string>>").alias("spans")),
        lambda done, x: F.struct(
            (done.at + F.length(x.gap) + F.length(x.match)).alias("at"),
            F.when(kind.holds(x.match), F.concat(done.spans, F.array(
                F.struct((done.at + F.length(x.gap)).alias("start"), x.match.alias("match"))))).otherwise(done.spans).alias("spans")),
        lambda done: done.spans)

    def scored(x: Column) -> Column:
        first = F.greatest(x.start - CONTEXT, F.lit(0))
        before = F.lower(F.substring(text, first + 1, x.start - first))
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), x.start.alias("start"),
                        (x.start + F.length(x.match)).alias("end"), score.alias("score"))

    spans = F.transform(placed, scored)
    return F.when(F.contains(text, F.lit(kind.needs)) & text.rlike("[0-9]" if kind.name != "email" else "@"), spans).otherwise(
        F.expr("array()").cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text", column: str = "personal_data") -> DataFrame:
    """Add an array of spans (kind, start, end, score) as ``column``.

    Spans are sorted by kind as in :data:`KINDS`, then by start; kinds may overlap.  Null and
    empty texts have none.  Rows, repeated ones too, and other columns stay.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.withColumn(column, F.concat(*(_spans(content, kind) for kind in KINDS)))


def mask_personal_data(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Replace confirmed spans of at least the score ``least`` by their kind, as in ``<email>``.

    Where kinds overlap, the span that starts first is masked, of those the longest; what
    another span has beyond its end is masked as that kind.  A null text stays null; nothing
    else changes.
    """
    spans = "__personal_data"
    content = F.col(f"`{text}`")
    chosen = F.array_sort(F.filter(spans, lambda s: s.score >= least),
                          lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(b.end - a.end))
    masked = F.aggregate(
        chosen, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, s: F.when(s.end <= done.at, done).otherwise(F.struct(
            s.end.alias("at"), F.concat(done.text, F.substring(content, done.at + 1, F.greatest(s.start - done.at, F.lit(0))),
                                        F.lit("<"), s.kind, F.lit(">")).alias("text"))),
        lambda done: F.concat(done.text, F.substring(content, done.at + 1, F.length(content))))
    return (find_personal_data(docs, text, spans)
            .withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(content)).drop(spans))
