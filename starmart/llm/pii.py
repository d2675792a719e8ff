r"""Personal data in texts, in DataFrame functions only.

Each kind has a pattern that proposes spans, a validator that confirms them (number ranges, digit counts,
the Luhn sum of cards, mod 97 of account numbers), and context words that raise the score when they occur
shortly before. Kinds whose pattern and validator are strong pass by themselves; a weak one, such as a
three-two-four digit number, passes only with context.

Patterns use possessive quantifiers and may start only at the edge of a run, so that long runs of digits or
letters neither overflow the stack nor take quadratic time. They find the same leftmost, non-overlapping matches
as the plain forms in the comments.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.quality import bind

CONTEXT_CHARS = 40
BLOCK = 64
CONTEXT_BONUS = 0.4
THRESHOLD = 0.5
SPAN_ARRAY = "array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Kind:
    name: str
    hint: str  # a text without a match of this has no span of the kind
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def octets_in_range(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def luhn(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum ends in 0."""
    def passes(digits: Column) -> Column:
        # What a doubled digit adds: the sum of the digits of its double.
        doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
        places = F.sequence(F.lit(1), F.length(digits))
        total = F.aggregate(places, F.lit(0), lambda sum_, at: sum_ + bind(
            F.substring(digits, -at, F.lit(1)).cast("int"), lambda d: F.when(at % 2 == 0, F.get(doubled, d)).otherwise(d)))
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)

    return bind(digits_of(match), passes)


def phone_digits(match: Column) -> Column:
    return F.length(digits_of(match)).between(9, 15)


# Characters of an account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers, at the length of their country, with a space allowed after every four characters.

    What follows a number thus never becomes part of it. Countries without a known length get the longest run.
    """
    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{last}}}" if last else "")

    known = [f"(?:{'|'.join(countries.split())})[0-9]{{2}}{rest(length)}" for length, countries in ACCOUNT_LENGTHS.items()]
    others = (rf"(?!{'|'.join(' '.join(ACCOUNT_LENGTHS.values()).split())})[A-Z]{{2}}[0-9]{{2}}"
              r"(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, others])})(?![A-Za-z0-9])"


def mod_97(match: Column) -> Column:
    """Account number check: country and check digits moved to the end, letters as 10 to 35, remainder 1."""
    def passes(code: Column) -> Column:
        moved = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))
        values = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), F.ascii)
        rest = F.aggregate(values, F.lit(0), lambda r, c: F.when(c >= 65, r * 100 + c - 55).otherwise(r * 10 + c - 48) % 97)
        return F.when(F.length(code).between(15, 34), rest == 1).otherwise(False)

    return bind(F.regexp_replace(match, " ", ""), passes)


KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.6, r"mail|contact|write|kontakt|correo|courriel"),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", octets_in_range, 0.5, r"\bip\b|host|address|server"),
    # [0-9]([\x20-]?[0-9])+
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12}", r"[0-9](?:[\x20-]?[0-9])++", luhn, 0.6, r"card|visa|credit|karte|carte|tarjeta"),
    # \+[0-9][\x20().0-9-]+[0-9]
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", phone_digits, 0.5, r"phone|call|\btel|fax|mobile"),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", account_pattern(), mod_97, 0.6, r"iban|account|konto|compte|cuenta"),
    Kind("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), 0.2, r"\bssn\b|social security"),
)


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items. Folding block by block keeps the growing lists short that each step copies."""
    def cut(all_: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int"))
        return F.when(F.size(all_) > 0, F.transform(numbers, lambda n: F.slice(all_, n * BLOCK + 1, BLOCK))).otherwise(F.array(all_))

    return bind(items, cut)


def last_chars(text: Column) -> Column:
    return F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)


def spans_of(text: Column, kind: Kind) -> Column:
    """Spans of a kind in order: start and end in code points (end exclusive) and score."""
    matches, between = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    steps = F.zip_with(matches, between, lambda m, gap: F.struct(m.alias("match"), gap.alias("gap")))
    steps = F.filter(steps, lambda s: s["match"].isNotNull())
    none = F.array().cast(SPAN_ARRAY)

    def place(state: Column, step: Column) -> Column:
        begin, before = state["at"] + F.length(step["gap"]), last_chars(F.concat(state["before"], step["gap"]))
        end = begin + F.length(step["match"])
        score = F.lit(kind.score) + F.when(before.rlike(f"(?i){kind.context}"), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(begin.alias("start"), end.alias("end"), score.alias("score"))
        return F.struct(end.alias("at"), last_chars(F.concat(before, step["match"])).alias("before"),
                        F.when(kind.valid(step["match"]), F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def placed(blocks: Column) -> Column:
        """Spans of all blocks, given where each block starts in the text."""
        lengths = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(0), lambda n, s: n + F.length(s["gap"]) + F.length(s["match"])))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda found, n: F.concat(found, F.array(F.element_at(found, -1) + n)))

        def spans(starts: Column) -> Column:
            def begin(number: Column) -> Column:
                at = F.get(starts, number)
                before = F.substring(text, F.greatest(at - CONTEXT_CHARS, F.lit(0)) + 1, F.least(at, F.lit(CONTEXT_CHARS)))
                return F.struct(at.alias("at"), before.alias("before"), none.alias("found"))

            return F.flatten(F.transform(blocks, lambda block, number: F.aggregate(block, begin(number), place, lambda state: state["found"])))

        return bind(starts, spans)

    accepted = F.filter(bind(in_blocks(steps), placed), lambda one: one["score"] >= THRESHOLD)
    hinted = F.contains(text, F.lit(kind.hint)) if kind.hint == "@" else text.rlike(kind.hint)
    return F.when(hinted, accepted).otherwise(none)


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """Personal data of every document.

    Returns ``row`` (a struct of the input's columns, so no name can clash), ``text`` (null as empty) and one array of spans per
    kind of ``KINDS``. Every row is searched by itself and over its whole text; an empty table gives an empty one.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.withColumns({k.name: spans_of(F.col("text"), k) for k in KINDS})


def span_list(kinds: tuple[str, ...]) -> Column:
    """Spans of the given kinds as ``kind:start:end``, joined with commas, by kind and start."""
    def written(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(written, kinds)), ",")


def mask(found: DataFrame) -> Column:
    """The text of ``find``'s rows with each span replaced by its kind in brackets; overlapping spans merge."""
    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("tag")))

    named = [tagged(k.name) for k in KINDS]
    text = F.col("text")

    def start(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast("array<string>").alias("parts"))

    def masked(state: Column, block: Column) -> Column:
        """Appends the masked text up to the end of a block's last span. Only that part of the text is cut further."""
        base = state["at"]

        def within(part: Column) -> Column:
            def cut(inner: Column, one: Column) -> Column:
                gap = F.substring(part, inner["at"] - base + 1, one["start"] - inner["at"])
                parts = F.when(one["start"] >= inner["at"], F.concat(inner["parts"], F.array(gap, one["tag"]))).otherwise(inner["parts"])
                return F.struct(F.greatest(inner["at"], one["end"]).alias("at"), parts.alias("parts"))

            return F.aggregate(block, start(base), cut)

        last = F.array_max(F.transform(block, lambda one: one["end"]))
        return bind(bind(F.substring(text, base + 1, F.greatest(last - base, F.lit(0))), within), lambda inner: F.struct(
            inner["at"].alias("at"), F.concat(state["parts"], F.array(F.array_join(inner["parts"], ""))).alias("parts")))

    def joined(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    spans = in_blocks(F.sort_array(F.concat(*named)))
    return F.when(F.size(F.concat(*[F.col(k.name) for k in KINDS])) == 0, text).otherwise(F.aggregate(spans, start(F.lit(0)), masked, joined))
