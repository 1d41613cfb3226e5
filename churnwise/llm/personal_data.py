"""Personal data in texts, found and masked with Spark's own functions.

Regular expressions propose spans, checks confirm them (the Luhn sum of card
numbers, the mod-97 sum of account numbers, the range of address parts), and
words near a span raise its score.  Kinds that mean little by themselves
count only with such a word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

CONTEXT_CHARS = 40
MIN_SCORE = 0.5
#: Elements of an array that are gone through in one piece.
PIECE = 256
_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_ALNUM = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters of an account number, spaces left out, by its country code.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GF GP GQ GR IT KM MC MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


SPANS = "array<struct<start:int,rank:int,kind:string,end:int,first_byte:int,last_byte:int,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _mod97(value: Column) -> Column:
    """An account number read from its fifth character on, its first four last, letters as 10 to 35, leaves 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        number = F.instr(F.lit(_ALNUM), c) - 1
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _iban_pattern() -> str:
    """Account numbers of the length their country has, in one piece or in groups of four."""

    def of(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"

    return rf"(?<![A-Za-z0-9])(?:{'|'.join(of(*c) for c in _IBAN_COUNTRIES.items())})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A pattern, the check its matches must pass, and scores without and with one of the context words near it.

    Patterns start only where the character before cannot belong to the match,
    and never give back what they took, so their time is linear in the text.
    """

    name: str
    pattern: str
    check: object
    score: float
    context: str
    context_score: float


KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, "mail|contact|write", 1.0),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "address|host|server|login", 0.9),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.8, "card|visa|credit|payment", 1.0),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(10, 15), 0.7, "phone|call|tel|mobile|fax", 1.0),
    Kind("iban", _iban_pattern(), _mod97, 0.9, "iban|account|bank", 1.0),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "ssn|social|security", 0.9),
)


def _running(values: Column, zero: Column, add) -> Column:
    """For each value, what ``add`` makes of all values before it, beginning with ``zero``.

    ``add`` is associative and ``zero`` changes nothing.  An array that grows is
    copied at each step, so long ones are gone through in pieces, each from the
    total of those before it.
    """

    def bound(value: Column, use) -> Column:
        # As the only element of an array, a value is computed once for all its uses.
        return F.transform(F.array(value), use)[0]

    def walk(items: Column, start: Column, value_of=lambda item: item) -> Column:
        totals = F.aggregate(items, F.array(start), lambda done, item: F.concat(done, F.array(add(F.element_at(done, -1), value_of(item)))))
        return bound(totals, lambda all: F.slice(all, 1, F.size(all) - 1))

    def total(piece: Column) -> Column:
        return F.aggregate(piece, zero, add)

    def cut(values: Column) -> Column:
        last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / PIECE).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * PIECE + 1, F.lit(PIECE)))

    return F.flatten(bound(bound(values, cut), lambda pieces: F.zip_with(pieces, walk(pieces, zero, total), lambda piece, start: walk(piece, start))))


def _in_context(gaps: Column, context: str) -> Column:
    """For each match between the gaps, whether a context word stands within CONTEXT_CHARS before or after it.

    Matches no further apart than that are one list, and a word near one of them
    counts for all.
    """

    def walk(gaps: Column, nearest: object) -> Column:
        # A gap with a word says yes, a long one without says no, and a short one leaves it to the gap before.
        says = F.transform(gaps, lambda gap: F.when(F.lower(nearest(gap, F.lit(CONTEXT_CHARS))).rlike(context), True).when(F.length(gap) > CONTEXT_CHARS, False))
        return _running(says, F.lit(None).cast("boolean"), lambda earlier, later: F.coalesce(later, earlier))

    before = F.slice(walk(gaps, F.right), 2, F.size(gaps) - 1)
    after = F.slice(F.reverse(walk(F.reverse(gaps), F.left)), 1, F.size(gaps) - 1)
    return F.zip_with(before, after, lambda a, b: F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False)))


def _spans(text: Column, matches: Column, kind: Kind, rank: int) -> Column:
    """The confirmed matches of one kind as array<struct(start, rank, kind, end, first_byte, last_byte, score)>.

    Places follow from the lengths of the matches and of the text between them.
    """

    def lengths(gap: Column, value: Column) -> Column:
        return F.struct((F.length(gap) + F.coalesce(F.length(value), F.lit(0))).alias("at"), (F.octet_length(gap) + F.coalesce(F.octet_length(value), F.lit(0))).alias("byte"))

    def add(a: Column, b: Column) -> Column:
        return F.struct((a["at"] + b["at"]).alias("at"), (a["byte"] + b["byte"]).alias("byte"))

    def score(x: Column) -> Column:
        return F.when(x["near"], F.lit(kind.context_score)).otherwise(F.lit(kind.score))

    def span(x: Column) -> Column:
        start, first = x["before"]["at"] + F.length(x["gap"]), x["before"]["byte"] + F.octet_length(x["gap"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), (start + F.length(x["value"])).alias("end"),
                        first.alias("first_byte"), (first + F.octet_length(x["value"])).alias("last_byte"), score(x).alias("score"))

    def confirmed(gaps: Column) -> Column:
        before = _running(F.zip_with(gaps, matches, lengths), F.struct(F.lit(0).alias("at"), F.lit(0).alias("byte")), add)
        found = F.arrays_zip(gaps.alias("gap"), matches.alias("value"), _in_context(gaps, kind.context).alias("near"), before.alias("before"))
        return F.transform(F.filter(found, lambda x: x["value"].isNotNull() & (score(x) >= MIN_SCORE) & kind.check(x["value"])), span)

    # As the only element of an array, the split text is computed once for all its uses.
    spans = F.transform(F.array(F.split(text, kind.pattern, -1)), confirmed)[0]
    return F.when(F.size(matches) > 0, spans).otherwise(F.expr(f"cast(array() as {SPANS})"))


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """docs with an array of spans, by start and then kind in the order of KINDS.

    start and end count characters, first_byte and last_byte bytes of UTF-8; ends
    are exclusive.  Spans of one kind do not overlap; those of different kinds
    may.  A null text has none.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != spans_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    proposed = docs.select(*columns, *[F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(f"_proposed_{k.name}") for k in KINDS])
    spans = [_spans(text, F.col(f"_proposed_{k.name}"), k, i) for i, k in enumerate(KINDS)]
    return proposed.select(*columns, F.array_sort(F.concat(*spans)).alias(spans_col))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Of spans that overlap, the one that begins first is named and all are covered.
    """
    ends = F.transform(spans, lambda s: s["last_byte"])

    def covered(body: Column) -> Column:
        def part(s: Column, done: Column) -> Column:
            between = F.substring(body, done + 1, s["first_byte"] - done).cast("string")
            return F.when(s["first_byte"] >= done, F.concat(between, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        parts = F.zip_with(spans, _running(ends, F.lit(0), lambda a, b: F.greatest(a, b)), part)
        return F.concat(F.array_join(parts, ""), F.substring(body, F.array_max(ends) + 1, F.octet_length(body)).cast("string"))

    return F.when(F.size(spans) > 0, F.transform(F.array(text.cast("binary")), covered)[0]).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with personal data in the text masked; a null text stays null."""
    spans = "_personal_spans"
    found = find_personal_data(docs, text_col, spans)
    return found.select(*[mask(F.col(text_col), F.col(spans)).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
