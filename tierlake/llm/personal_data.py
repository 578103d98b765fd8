"""Personal data: patterns propose spans, checksums confirm them, and words
before them adjust their score.

Everything is a column expression of built-in functions. Positions are code
points, the end exclusive. The patterns never rescan a run they have failed
on, and running positions are folded in blocks, so that also very long texts
with very many matches take nearly linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start: int, rank: int, end: int, kind: string, score: double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits of a match pass the Luhn checksum."""
    digits = _digits(match)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, i, F.lit(1)).cast("int")
        doubled = 2 * d - F.when(d > 4, 9).otherwise(0)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(match: Column) -> Column:
    """Whether an account number passes its mod-97 checksum."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. Matches of `pattern` that pass `confirm` start
    with `score`; one of the `context` words shortly before adds 0.3."""

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda m: F.lit(True),
        0.7,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        ".",
        lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        0.6,
        "ip|address|host|server|login",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
        "",
        luhn,
        0.7,
        "card|visa|credit|debit|pay",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(10, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "",
        mod97,
        0.9,
        "iban|account|bank",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
        "",
        lambda m: F.lit(True),
        0.3,
        "phone|tel|call|mobile|fax",
    ),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", lambda m: F.lit(True), 0.3, "ssn|social security|tax id"),
)
BASE = ("email", "ip", "card", "phone")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of the value, which is worked out only once."""
    return F.transform(F.array(value), body)[0]


def _running(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state before each item, an int that starts at 0 and that step moves
    on by one item.

    Appending to an array copies it, so the items are folded block by block,
    each of about the square root of their number.
    """

    def noted(state: Column, kind: str) -> Column:
        return F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("out"))

    def in_block(state: Column, block: Column) -> Column:
        def add(done: Column, item: Column) -> Column:
            out = F.concat(done["out"], F.array(done["state"]))
            return F.struct(step(done["state"], item).alias("state"), out.alias("out"))

        return F.aggregate(block, noted(state, "int"), add)

    def folded(given: Column) -> Column:
        length = F.greatest(F.ceil(F.sqrt(F.size(given))), F.lit(1)).cast("int")

        def add(done: Column, start: Column) -> Column:
            return _bound(
                in_block(done["state"], F.slice(given, start, length)),
                lambda b: F.struct(b["state"].alias("state"), F.concat(done["out"], F.array(b["out"])).alias("out")),
            )

        starts = F.sequence(F.lit(1), F.greatest(F.size(given), F.lit(1)), length)
        return F.flatten(F.aggregate(starts, noted(F.lit(0), "array<int>"), add)["out"])

    return _bound(items, folded)


def _kind_spans(text: Column, kind: Kind, rank: int, reach: int) -> Column:
    """Confirmed spans of one kind. Positions come from the lengths of the
    matches and of the text between them."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    # The text behind the last match is a piece without one.
    pieces = F.arrays_zip(F.split(text, kind.pattern).alias("between"), found.alias("match"))
    # No match is shorter than this, so few of them fit before another.
    earlier = reach // 4 + 1

    def spans(pieces: Column) -> Column:
        at = _running(pieces, lambda at, p: at + F.length(p["between"]) + F.coalesce(F.length(p["match"]), F.lit(0)))
        numbered = F.transform(
            F.arrays_zip(pieces.alias("piece"), at.alias("at")),
            lambda p, i: F.struct(
                (p["at"] + F.length(p["piece"]["between"])).alias("start"), p["piece"]["match"].alias("match"), i.alias("i")
            ),
        )
        confirmed = F.filter(numbered, lambda m: F.when(m["match"].isNull(), False).otherwise(kind.confirm(m["match"])))
        return F.transform(confirmed, lambda m: scored(m, before(pieces, m["i"])))

    def before(pieces: Column, i: Column) -> Column:
        """The last characters before match i, a little more than `reach`."""
        some = F.slice(pieces, F.greatest(i - earlier, F.lit(0)) + 1, F.least(i, F.lit(earlier)))
        texts = F.transform(some, lambda p: F.concat(F.right(p["between"], F.lit(reach)), p["match"]))
        return F.right(F.concat(F.array_join(texts, ""), F.get(pieces, i)["between"]), F.lit(reach))

    def scored(m: Column, before: Column) -> Column:
        near = F.lower(before).rlike(rf"\b(?:{kind.context})")
        return F.struct(
            m["start"].alias("start"),
            F.lit(rank).alias("rank"),
            (m["start"] + F.length(m["match"])).alias("end"),
            F.lit(kind.name).alias("kind"),
            (F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)).alias("score"),
        )

    hinted = text.contains(kind.hint) if kind.hint else F.lit(True)
    return F.when(hinted & (F.regexp_instr(text, F.lit(kind.pattern)) > 0), _bound(pieces, spans)).otherwise(
        F.array().cast(f"array<{SPAN}>")
    )


def personal_spans(text: Column, min_score: float = 0.5, reach: int = 60) -> Column:
    """All spans of personal data with at least min_score, by start and then
    by the order of KINDS: an array of (start, rank, end, kind, score). Spans
    of different kinds may overlap. Null text has none."""
    whole = F.coalesce(text, F.lit(""))
    spans = F.concat(*[_kind_spans(whole, kind, rank, reach) for rank, kind in enumerate(KINDS)])
    return F.array_sort(F.filter(spans, lambda s: s["score"] >= min_score))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; what
    overlaps a span before it goes with that one. Null text stays null."""
    # Reading a position of a text means counting up to it, so it is cut up first.
    length = 1000
    parts = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{length}}}"), F.lit(0))

    def cut(given: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            low = F.floor(start / length).cast("int")
            some = F.slice(given["parts"], low + 1, F.floor(end / length).cast("int") - low + 1)
            return F.substr(F.array_join(some, ""), start % length + 1, end - start)

        def piece(s: Column) -> Column:
            mark = F.concat(F.lit("<"), s["span"]["kind"], F.lit(">"))
            return F.when(s["span"]["start"] >= s["at"], F.concat(between(s["at"], s["span"]["start"]), mark)).otherwise("")

        last = F.greatest(F.element_at(given["done"], -1), F.element_at(given["spans"], -1)["end"])
        pieces = F.transform(F.arrays_zip(given["spans"].alias("span"), given["done"].alias("at")), piece)
        return F.concat(F.array_join(pieces, ""), between(last, F.length(text)))

    def replaced(spans: Column) -> Column:
        done = _running(spans, lambda at, s: F.greatest(at, s["end"]))
        given = F.struct(parts.alias("parts"), spans.alias("spans"), done.alias("done"))
        return F.when(F.size(spans) == 0, text).otherwise(_bound(given, cut))

    return _bound(spans, replaced)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and spans. Other columns are ignored."""
    return docs.select(F.col(id_col), personal_spans(F.col(text_col)).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data in the text masked."""
    text = F.col(text_col)
    return docs.withColumn(text_col, masked(text, personal_spans(text)))
