"""Personal data in texts: fixed patterns, and spans that weak labelers and a classifier add."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, unused

#: Kinds of the fixed patterns, in the order in which spans that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like; the later kinds have no fixed rule. Possessive repeats give the same
#: matches as greedy ones here, in linear time and without recursion.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{2,3}[\x20.-][0-9]{4}(?![0-9-])",
    "credential": r"\b(?i:token|password|passwd|secret|api[_-]?key)\x20?[=:]\x20?[\"']?(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{8,}",
}
#: A text without these has no span of any kind, or of the kind, and the patterns aren't run.
ANY = "[0-9@]"
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
#: A block of text: so many characters, and on to the next place that no span can lie across. That is after a
#: sign that no pattern has, between two words, or after a character beyond ASCII.
BLOCK = (
    r"[\s\S]{1,1000}+[\s\S]*?"
    r"(?:(?<=[\x00-\x1F,;<>|])|(?<=[A-Za-z]\x20)(?=[A-Za-z])|(?<=[^\x00-\x7F])(?![A-Za-z])|\z)"
)
#: Names and endings that personal data of the kinds have.
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "card": "^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "number": r"^\(?[2-9][0-9]{2}",
    "credential": r"[0-9].*[A-Za-z]|[A-Za-z].*[=:].*[0-9]",
}
#: Words before a span that speak for or against personal data.
FOR = r"(?i)\b(?:call|phone|tel|mobile|fax|contact|mail|e-mail|email|write to|card|visa|account|ssn|address|login|user|key)\b[^\n]{0,12}$"
AGAINST = r"(?i)\b(?:version|release|isbn|issn|section|chapter|figure|table|build|order|page|no)\b[.:]?\x20?$"
LABELERS = 4
#: Characters looked at before a span, and rounds of expectation-maximisation.
REACH, ROUNDS = 30, 50
SPAN = "array<struct<start:int,stop:int,match:string>>"
CANDIDATE = "array<struct<start:int,rank:int,stop:int,kind:string,base:boolean,votes:string,features:array<string>>>"
#: Votes for and against imagined for each labeler, on personal data and on other spans.
TRUSTED = {True: {"+": 8.0, "-": 2.0, "0": 5.0}, False: {"+": 2.0, "-": 8.0, "0": 5.0}}


def _matches(text: Column, kind: str) -> Column:
    """Leftmost matches that don't overlap, with their places in code points."""
    pattern = F.lit(PATTERNS[kind])
    between = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    steps = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        stop = start + F.length(step["match"])
        return F.struct(
            stop.alias("at"),
            F.concat(state["found"], F.array(F.struct(start.alias("start"), stop.alias("stop"), step["match"].alias("match")))).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    found = F.aggregate(F.filter(steps, lambda s: s["match"].isNotNull()), start, add, lambda s: s["found"])
    possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike(PATTERNS[kind])
    return F.when(possible, found).otherwise(F.array().cast(SPAN))


def _luhn(digits: Column) -> Column:
    """True when the check digit of a card number is right."""
    doubled = F.transform(
        F.split(F.reverse(digits), "(?<=.)(?=.)"),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + (d.cast("int") >= 5).cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _passes(kind: str, match: Column) -> Column:
    """The fixed rule of a kind; false for kinds that have none."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(False)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise("0")


def _described(found: Column, text: Column, lead: Column, kind: str, rank: int) -> Column:
    """Add labelers' votes and classifier features to the matches of ``kind``; ``lead`` stands before ``text``.

    In steps, so that nothing is worked out twice for a match.
    """

    def surrounded(span: Column) -> Column:
        begin = F.greatest(span["start"] - REACH, F.lit(0))
        before = F.substring(text, begin + 1, span["start"] - begin)
        return F.struct(
            span["start"].alias("start"), span["stop"].alias("stop"), span["match"].alias("match"),
            F.when(span["start"] < REACH, F.concat(F.substring(lead, span["start"] + 1, F.lit(REACH)), before)).otherwise(before).alias("before"),
            F.substring(text, span["stop"] + 1, F.lit(1)).alias("after"),
            _passes(kind, span["match"]).alias("base"),
        )

    def judged(span: Column) -> Column:
        touching = span["before"].rlike(r"[\w.]$") | span["after"].rlike(r"\w")
        known = span["match"].rlike(GAZETTEER[kind]) if kind in GAZETTEER else F.lit(False)
        return F.struct(
            span["start"].alias("start"), span["stop"].alias("stop"), span["base"].alias("base"), touching.alias("touching"),
            known.alias("known"), _vote(span["before"].rlike(FOR), span["before"].rlike(AGAINST)).alias("cue"),
            F.least(F.length(span["match"]), F.lit(40)).cast("string").alias("length"),
        )

    def described(span: Column) -> Column:
        base, touching, cue = span["base"], span["touching"], span["cue"]
        rule = _vote(base, ~base) if kind in BASE_KINDS else F.lit("0")
        gazetteer = _vote(span["known"], ~span["known"]) if kind in GAZETTEER else F.lit("0")
        features = F.array(
            F.concat(F.lit(f"{kind} length "), span["length"]),
            F.concat(F.lit(f"{kind} passes "), base.cast("string")),
            F.concat(F.lit("cue "), cue),
            F.concat(F.lit("touching "), touching.cast("string")),
        )
        return F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), span["stop"].alias("stop"), F.lit(kind).alias("kind"),
            base.alias("base"), F.concat(rule, gazetteer, cue, _vote(~touching, touching)).alias("votes"), features.alias("features"),
        )

    return F.transform(F.transform(F.transform(found, surrounded), judged), described)


def blocks(text: Column) -> Column:
    """The text in blocks, so that the time spent on a match doesn't grow with the text."""
    return F.regexp_extract_all(text, F.lit(BLOCK), F.lit(0))


def candidates(parts: Column) -> Column:
    """For each block, all spans that may be personal data, with labelers' votes and features for the classifier.

    Places count from the start of the block. The labelers are the kind's own rule, a gazetteer, the words
    before the span and what it touches.
    """

    def search(part: Column, i: Column) -> Column:
        lead = F.when(i > 0, F.right(F.get(parts, i - 1), F.lit(REACH))).otherwise("")
        found = F.concat(*(_described(_matches(part, kind), part, lead, kind, rank) for rank, kind in enumerate(PATTERNS)))
        return F.when(part.rlike(ANY), found).otherwise(F.array().cast(CANDIDATE))

    return F.transform(parts, search)


@dataclass
class SpanModel:
    """Log odds of each feature, and the log odds of any candidate."""

    prior: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)


def reliabilities(votes: dict[str, int]) -> dict[str, float]:
    """Chance that a candidate with the given votes is personal data, for each pattern of votes.

    Expectation-maximisation: how often each labeler votes how on either class follows from the
    chances, and the chances from those. It starts from the majority of the votes.
    """
    chance = {v: (1 + v.count("+")) / (2 + v.count("+") + v.count("-")) for v in votes}
    for _ in range(ROUNDS):
        share = {y: {(i, v): n for i in range(LABELERS) for v, n in TRUSTED[y].items()} for y in TRUSTED}
        size = {y: sum(TRUSTED[y].values()) for y in TRUSTED}
        for pattern, n in votes.items():
            for personal, weight in ((True, n * chance[pattern]), (False, n * (1 - chance[pattern]))):
                size[personal] += weight
                for place in enumerate(pattern):
                    share[personal][place] += weight
        for pattern in votes:
            odds = math.log(size[True] / size[False])
            for place in enumerate(pattern):
                odds += math.log(share[True][place] / size[True] * size[False] / share[False][place])
            chance[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def learn_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Train the span classifier on all candidates of ``docs``, weighed by the labelers' verdict.

    Counts are summed by votes and feature, so the driver sees a table whose size is fixed by the
    number of labelers and features.
    """
    parts = docs.select(blocks(filled(text_col)).alias("parts"))
    found = parts.select(F.explode(F.flatten(candidates(F.col("parts")))).alias("c")).select("c.votes", F.explode("c.features").alias("feature"))
    counts = [(r.votes, r.feature, r["count"]) for r in found.groupBy("votes", "feature").count().collect()]
    votes: dict[str, int] = defaultdict(int)
    for pattern, feature, n in counts:
        votes[pattern] += n * feature.startswith("touching ")  # one such feature for each candidate
    chance = reliabilities(votes)
    personal: dict[str, float] = defaultdict(float)
    other: dict[str, float] = defaultdict(float)
    for pattern, feature, n in counts:
        personal[feature] += n * chance[pattern]
        other[feature] += n * (1 - chance[pattern])
    yes = 1 + sum(n * chance[p] for p, n in votes.items())
    no = 1 + sum(n * (1 - chance[p]) for p, n in votes.items())
    weights = {f: math.log((personal[f] + 0.5) / (yes + 1) * (no + 1) / (other[f] + 0.5)) for f in personal}
    return SpanModel(math.log(yes / no), weights)


def with_spans(df: DataFrame, parts: str, model: SpanModel, name: str) -> DataFrame:
    """Add column ``name``: for each block in column ``parts``, its spans of personal data, sorted by start and kind.

    Spans of the fixed patterns always stay; other candidates need odds above one and may not
    overlap a fixed span.
    """
    weights = F.create_map(*(F.lit(x) for pair in model.weights.items() for x in pair)) if model.weights else F.create_map().cast("map<string,double>")

    def likely(span: Column) -> Column:
        return F.aggregate(span["features"], F.lit(model.prior), lambda a, f: a + F.coalesce(F.try_element_at(weights, f), F.lit(0.0))) > 0

    def chosen(block: Column) -> Column:
        found, base = block["found"], block["base"]
        added = F.filter(
            found, lambda s: ~s["base"] & ~F.exists(base, lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])) & likely(s)
        )
        return F.when(F.size(found) == 0, found).otherwise(F.array_sort(F.concat(base, added)))

    split = F.transform(F.col(name), lambda found: F.struct(found.alias("found"), F.filter(found, lambda s: s["base"]).alias("base")))
    # Column by column, so that no text is searched twice.
    return df.withColumn(name, candidates(F.col(parts))).withColumn(name, split).withColumn(name, F.transform(name, chosen))


def _placed(parts: Column, spans: Column) -> Column:
    """The spans of all blocks in one list, with places in the whole text."""

    def add(state: Column, part: Column) -> Column:
        return F.struct((state["at"] + F.length(part)).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(parts, start, add, lambda s: s["starts"])

    def move(found: Column, at: Column) -> Column:
        return F.transform(found, lambda s: s.withField("start", s["start"] + at).withField("stop", s["stop"] + at))

    return F.flatten(F.zip_with(spans, starts, move))


def printed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id and ``found``, the spans of personal data in every text, fixed ones marked ``base``.

    Places count code points from 0 and ends are exclusive. Null and empty texts have no spans;
    repeated rows are searched alike.
    """
    model = learn_spans(docs, text_col)
    texts = docs.select(F.col(id_col), blocks(filled(text_col)).alias("_parts"))
    return with_spans(texts, "_parts", model, "_spans").select(id_col, _placed(F.col("_parts"), F.col("_spans")).alias("found"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` by its kind in angle brackets; null texts stay null.

    Of spans that overlap, the first gives its name and all are removed.
    """
    model = learn_spans(docs, text_col)
    parts, spans = unused(docs, "_parts"), unused(docs, "_spans")

    def cleared(part: Column, found: Column) -> Column:
        def cut(state: Column, span: Column) -> Column:
            fresh = span["start"] >= state["at"]
            gap = F.substring(part, state["at"] + 1, span["start"] - state["at"])
            return F.struct(
                F.greatest(state["at"], span["stop"]).alias("at"),
                F.when(fresh, F.concat(state["done"], gap, F.lit("<"), span["kind"], F.lit(">"))).otherwise(state["done"]).alias("done"),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
        whole = F.aggregate(found, start, cut, lambda s: F.concat(s["done"], F.substring(part, s["at"] + 1, F.length(part))))
        return F.when(F.size(found) > 0, whole).otherwise(part)

    found = with_spans(docs.withColumn(parts, blocks(filled(text_col))), parts, model, spans)
    whole = F.array_join(F.zip_with(parts, spans, cleared), "")
    return found.withColumn(text_col, F.when(F.col(text_col).isNotNull(), whole)).drop(parts, spans)
