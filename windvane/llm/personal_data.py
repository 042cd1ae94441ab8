"""Personal data in texts, found by patterns and by voters that learn how far to trust each other.

Everything here is built from column functions, so the work stays in Spark's own engine.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  Phone,
card and account numbers are also written differently, so every long group of digits is a
candidate.  Four labelers vote on each: one on its form, one looks its first digits up in a
gazetteer of calling codes and card issuers, one reads the words near it, and one the
characters around it.  Nobody labels by hand: expectation-maximisation estimates from
the votes alone how reliable each labeler is and how likely each candidate is personal data,
and a classifier on the span's own features learns from these estimates and decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns that can't run long on long texts: a run of characters is taken whole or not at all.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Phone numbers whose end is plain from their form.
WHOLE_NUMBER = r"(?:(?:[0-9]{1,2}[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}|0[1-9](?:[\x20.-][0-9]{2}){4})(?![A-Za-z0-9])"
#: Groups of digits, as many as follow each other, but for a whole number before another one or an IP address.
#: Those with fewer than NUMBER_DIGITS digits in all are no candidates.
NUMBERS = rf"(?<![A-Za-z0-9.+-])(?:{WHOLE_NUMBER}(?=[\x20/]{{1,2}}(?:{WHOLE_NUMBER}|[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}(?![0-9])))|" + r"\(?[0-9]++(?![A-Za-z0-9])(?:[)\x20./-]{1,2}[0-9]++(?![A-Za-z0-9]))*+)"
NUMBER_DIGITS = 9
#: A text without this has no match of the pattern.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Calling codes of countries, and first digits of the numbers that card issuers give out.
CALLING_CODES = (
    "1|7|20|21[12368]|22[0-9]|23[0-9]|24[0-9]|25[0-8]|26[0-9]|27|29[01789]|3[0-469]|35[0-9]|37[0-8]|38[0-35-79]|4[013-9]|42[013]|50[0-9]|5[1-8]|59[0-9]|"
    "6[0-6]|67[02-9]|68[0-35-9]|69[0-2]|8[1246]|85[02356]|88[06]|9[0-58]|96[0-8]|97[0-7]|99[2-68]"
)
CARD_ISSUERS = "222[1-9]|22[3-9]|2[3-6]|27[01]|2720|30[0-5]|34|352[89]|35[3-8]|3[678]|4|5[1-5]|6011|62|64[4-9]|65"
#: Words that stand near personal numbers, and words that stand near other numbers.
NEAR_WORDS = r"(?i)\b(phone|tel|telephone|mobile|cell|fax|call|contact|account|iban|card|passport|ssn)\b"
OTHER_WORDS = r"(?i)\b(version|page|pages|chapter|section|isbn|issn|doi|order|invoice|model|date)\b"
PLACEHOLDERS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "number": "<NUMBER>"}
CONTEXT = 30
#: Bytes of a string that grows match by match; then it is put aside, so that long texts aren't copied each time.
PIECE_BYTES = 2_000


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _with_piece(so_far: Column, *new: Column) -> list[Column]:
    """The fields ``piece`` and ``pieces`` of an aggregation's state after appending strings.

    Appending to an array copies all its elements, so strings are gathered in pieces first.
    """
    full = F.octet_length(so_far["piece"]) > PIECE_BYTES
    piece = F.concat(F.when(full, "").otherwise(so_far["piece"]), *new)
    return [piece.alias("piece"), F.when(full, F.concat(so_far["pieces"], F.array(so_far["piece"]))).otherwise(so_far["pieces"]).alias("pieces")]


def _no_pieces() -> list[Column]:
    return [F.lit("").alias("piece"), F.expr("cast(array() as array<string>)").alias("pieces")]


def _all_pieces(state: Column, *last: Column) -> Column:
    return F.concat(F.array_join(state["pieces"], ""), state["piece"], *last)


def matches(text: Column, pattern: str) -> Column:
    """All matches with their spans in characters: array of (value, start, end), the end exclusive.

    The texts between the matches tell how far apart they are.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.filter(F.arrays_zip(values.alias("value"), gaps.alias("gap")), lambda pair: pair["value"].isNotNull())

    def step(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + pair["gap"]
        return F.struct((start + F.length(pair["value"])).alias("at"), *_with_piece(so_far, start.cast("string"), F.lit(",")))

    starts = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), *_no_pieces()), step, lambda state: F.split(_all_pieces(state), ","))

    def span(pair: Column) -> Column:
        start = pair["start"].cast("int")
        return F.struct(pair["value"].alias("value"), start.alias("start"), (start + F.length(pair["value"])).alias("end"))

    return F.transform(F.filter(F.arrays_zip(values.alias("value"), starts.alias("start")), lambda pair: pair["value"].isNotNull()), span)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts double, less 9 if over 9."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})?"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """What the four patterns find, by kind and then by start: array of (kind, value, start, end)."""

    def of(kind: str, pattern: str) -> Column:
        found = F.filter(matches(text, pattern), lambda span: _valid(kind, span["value"]))
        spans = F.transform(found, lambda span: F.struct(F.lit(kind).alias("kind"), span["value"], span["start"], span["end"]))
        needed = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
        return F.when(needed, spans).otherwise(F.expr("cast(array() as array<struct<kind: string, value: string, start: int, end: int>>)"))

    return F.concat(*[of(kind, pattern) for kind, pattern in PATTERNS.items()])


def _choice(cases: list[tuple[Column, str | Column]], otherwise: str) -> Column:
    return reduce(lambda chain, case: chain.when(*case), cases[1:], F.when(*cases[0])).otherwise(otherwise)


def _votes(span: Column, text: Column) -> list[Column]:
    """For, against or neither, by form, by gazetteer, by the words near, and by the characters around."""
    value, digits = span["value"], _digits(span["value"])
    near = F.substring(text, F.greatest(span["start"] + 1 - CONTEXT, F.lit(1)), F.least(span["start"], F.lit(CONTEXT)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    date = value.rlike(r"^(?:[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}|[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4})")
    dialled = value.rlike(r"^00[\x20./-]?[1-9][0-9]*[\x20./-]") & (F.length(digits) <= 17)  # from abroad
    long_number = F.length(digits).between(13, 19) & ~dialled
    form = _choice(
        [
            (date | (F.length(digits) > 19) | digits.rlike(r"([0-9])\1{5}") | (long_number & ~passes_luhn(digits)), "against"),
            (long_number | value.rlike(r"^\([0-9]{3}\)|^0[0-9]|^(?:1[ -])?[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}$"), "for"),
        ],
        "neither",
    )
    listed = _choice(
        [
            (dialled, F.when(digits.rlike(f"^00(?:{CALLING_CODES})"), "for").otherwise("against")),
            (long_number, F.when(digits.rlike(f"^(?:{CARD_ISSUERS})"), "for").otherwise("against")),
        ],
        "neither",
    )
    words = _choice([(near.rlike(NEAR_WORDS), "for"), (near.rlike(OTHER_WORDS), "against")], "neither")
    around = _choice([(near.rlike(r"[A-Za-z0-9$€£#=/]$") | after.rlike("[A-Za-z0-9%$€£=/]"), "against"), (near.rlike(r"[:(]\s?$"), "for")], "neither")
    return [form, listed, words, around]


def _features(span: Column) -> list[Column]:
    """What the classifier sees of a span: its digits, their checksum, its groups and what separates them."""
    value = span["value"]
    groups = F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[^0]", ""))
    separator = _choice([(value.contains("("), "("), (value.contains("/"), "/"), (value.contains("."), "."), (value.contains("-"), "-")], " ")
    digits = F.substring(_digits(value), 1, 20)
    return [F.length(digits).cast("string"), passes_luhn(digits).cast("string"), F.least(groups, F.lit(20)).cast("string"), separator]


def number_groups(text: Column) -> Column:
    """All long groups of digits with their votes and features."""
    long = F.filter(matches(text, NUMBERS), lambda span: F.length(_digits(span["value"])) >= NUMBER_DIGITS)
    described = F.transform(long, lambda span: F.struct(F.lit("number").alias("kind"), span["value"], span["start"], span["end"], F.array(*_votes(span, text)).alias("votes"), F.array(*_features(span)).alias("features")))
    nothing = "cast(array() as array<struct<kind: string, value: string, start: int, end: int, votes: array<string>, features: array<string>>>)"
    return F.when(text.rlike("[0-9][) ./-]{1,2}[0-9]|[0-9]{9}"), described).otherwise(F.expr(nothing))


#: How a labeler is thought to vote before the first count: by side, for, against and neither.
EXPECTED_VOTES = ({"for": 0.1, "against": 0.6, "neither": 0.3}, {"for": 0.6, "against": 0.1, "neither": 0.3})


def estimate(patterns: dict[tuple[str, ...], float], rounds: int = 50) -> dict[tuple[str, ...], float]:
    """How likely each combination of votes means personal data, by expectation-maximisation.

    Starts from the share of votes for it, and then in turn estimates how often each labeler
    votes which way on either class, and the chance of each combination.  The expected
    votes and even classes weigh as much as all candidates together: without them nothing
    tells the two classes apart where only one labeler has an opinion.
    """
    chances = {votes: (1 + votes.count("for")) / (2 + votes.count("for") + 2 * votes.count("against")) for votes in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        share = (total / 2 + sum(patterns[v] * chances[v] for v in patterns)) / (2 * total)
        labelers = range(len(next(iter(patterns))))
        seen = {(labeler, vote, side): total * expected[vote] for labeler in labelers for side, expected in enumerate(EXPECTED_VOTES) for vote in expected}
        for votes, count in patterns.items():
            for labeler, vote in enumerate(votes):
                seen[labeler, vote, 1] += count * chances[votes]
                seen[labeler, vote, 0] += count * (1 - chances[votes])
        for votes in patterns:
            odds = math.log(share / (1 - share))
            for labeler, vote in enumerate(votes):
                sizes = [sum(seen[labeler, v, side] for v in ("for", "against", "neither")) for side in (0, 1)]
                odds += math.log(seen[labeler, vote, 1] / sizes[1]) - math.log(seen[labeler, vote, 0] / sizes[0])
            chances[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chances


def train_span_classifier(docs: DataFrame) -> dict[str, float]:
    """Log odds of each vote and feature value, learnt from all long groups of digits in ``docs``.

    Only counts of the combinations of votes and features leave Spark; there are at most as
    many as combinations exist, however large the table is.  Keys are ``place:value``; the
    key ``all`` has the odds of the class itself.  Without candidates nothing is accepted.
    """
    spans = docs.select(F.explode(number_groups(_text())).alias("span"))
    rows = spans.groupBy("span.votes", "span.features").agg(F.count("*").alias("n")).collect()
    patterns: dict[tuple[str, ...], float] = defaultdict(float)
    for row in rows:
        patterns[tuple(row["votes"])] += row["n"]
    if not patterns:
        return {"all": -30.0}
    chances = estimate(patterns)
    sums: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for row in rows:
        chance = chances[tuple(row["votes"])]
        for key in ["all", *(f"{place}:{value}" for place, value in enumerate(row["votes"] + row["features"]))]:
            sums[key][0] += row["n"] * (1 - chance)
            sums[key][1] += row["n"] * chance
    prior = math.log(sums["all"][1] / sums["all"][0])
    return {key: math.log(yes / no) - (prior if key != "all" else 0.0) for key, (no, yes) in sums.items()}


def personal_spans(docs: DataFrame, odds: dict[str, float]) -> DataFrame:
    """Add ``base_spans`` (what the patterns find) and ``spans`` (with accepted numbers) to ``docs``.

    ``docs`` has a text, where null counts as empty; its other columns stay.  Spans are
    ordered by kind and then by start; those of different kinds may overlap.
    """
    text = _text()
    weights = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair])

    def accepted(span: Column) -> Column:
        keys = F.transform(F.concat(span["votes"], span["features"]), lambda value, place: F.concat_ws(":", place.cast("string"), value))
        return F.aggregate(keys, F.lit(odds["all"]), lambda total, key: total + F.coalesce(F.try_element_at(weights, key), F.lit(0.0))) > 0

    def free(span: Column) -> Column:
        return ~F.exists("base_spans", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))

    with_base = docs.withColumn("base_spans", pattern_spans(text))
    others = F.transform(F.filter(number_groups(text), lambda span: accepted(span) & free(span)), lambda span: F.struct(span["kind"], span["value"], span["start"], span["end"]))
    return with_base.withColumn("spans", F.concat("base_spans", others))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by the name of its kind; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda span: F.struct(span["start"].alias("start"), (-span["end"]).alias("back"), span["kind"].alias("kind"))))
    names = F.create_map(*[F.lit(x) for pair in PLACEHOLDERS.items() for x in pair])

    def step(state: Column, span: Column) -> Column:
        start, end = span["start"], -span["back"]
        between = F.substring(text, state["at"] + 1, F.greatest(start - state["at"], F.lit(0)))
        name = F.when(start >= state["at"], names[span["kind"]]).otherwise("")
        return F.struct(F.greatest(state["at"], end).alias("at"), *_with_piece(state, between, name))

    begin = F.struct(F.lit(0).alias("at"), *_no_pieces())
    whole = F.aggregate(ordered, begin, step, lambda state: _all_pieces(state, F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document, with a checksum of those found by pattern."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = personal_spans(docs, train_span_classifier(docs))
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in PATTERNS]
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select("doc_id", *counts, F.sha2(F.expr(joined.format("base_spans")), 256).alias("base_sha256"), F.expr(joined.format("spans")).alias("spans"))
