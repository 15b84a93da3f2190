"""Find personal data in texts: email and IP addresses, payment cards and phone numbers.

Base spans follow strict patterns with checks (parts of an IP address up to 255, Luhn's check
digit, numbers of digits) and are always reported. Looser forms, such as a phone
number without country code or an address written with "(at)", are added where a
classifier accepts them. Nobody labels spans by hand; several weak labelers vote instead:

* pattern: did the strict checks pass?
* gazetteer: known card issuers, mail domains, area codes and reserved address ranges
* context: words just before the span that announce personal data, or something else
* edges: does the span stand alone, or is it part of a longer token?

Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler
is, and with it the probability that a span is personal. These probabilities train the final
classifier, naive Bayes over a span's features.

NULL texts count as empty. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import kept

KINDS = ("email", "ip", "card", "phone")

# Where a run of name characters or digits begins, or the last match ended: no other
# start can match, so long runs are read once.
_RUN = r"(?:(?<![{0}])|\G)[{0}]++"
STRICT = {
    "email": _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _RUN.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
}
# What a text must contain before a pattern is worth running.
NEEDS = {"email": "@", "phone": "+"}
LOOSE_NEEDS = {"email": r"[(\[]at[)\]]", "phone": r"[0-9]{3}[.-][0-9]{4}"}

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
GAZETTEER = {  # starts or ends that are typical (first) or impossible (second) for a kind
    "email": (r"(?i)(?:com|org|net|edu|gov|info|de|fr|es|uk)$", r"(?i)\.(?:png|jpg|gif|js|css)$"),
    "ip": (r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.", r"^(?:0|127|22[4-9]|2[3-5][0-9])\."),
    "card": (r"^(?:4|5[1-5]|2[2-7]|3[47]|6)", r"^[0178]"),
    "phone": (r"^(?:\+|\(?[2-9])", r"^\(?[01]"),
}
CONTEXT = (r"(?i)\b(?:mail|contact|write|call|phone|tel|mobile|fax|card|visa|pay|ip|host|address|from)\b",
           r"(?i)\b(?:version|isbn|order|invoice|page|section|figure|build|release)\b")
CONTEXT_LENGTH = 30
BLOCK = 256  # matches
LABELERS = 4
EM_ROUNDS = 25


def _spans(text: Column, kind: str, pattern: str, worth: Column) -> Column:
    """All matches with their places in code points, from the pieces between them.

    Places are running sums. They are taken within blocks of matches first and then over the blocks, so that
    a text full of matches copies no long list per match.
    """
    pieces, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    shape = "array<struct<kind:string,start:int,end:int,match:string,before:string,after:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("found"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["piece"])
        end = start + F.length(piece["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["match"].alias("match"),
                        F.right(piece["piece"], F.lit(CONTEXT_LENGTH)).alias("before"), piece["next"].alias("after"))
        return F.struct(end.alias("at"),
                        F.when(piece["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["found"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["match"].alias("match"),
            s["before"].alias("before"), s["after"].alias("after")))

    following = F.transform(F.slice(F.transform(F.array(pieces), lambda p: p)[0], 2, 1 << 30), lambda p: F.left(p, F.lit(1)))
    rows = F.arrays_zip(pieces.alias("piece"), matches.alias("match"), following.alias("next"))

    def placed(rows: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(rows), F.lit(BLOCK)),
                             lambda first: F.aggregate(F.slice(rows, first, F.lit(BLOCK)), begin, add))
        return F.transform(F.array(blocks), _after_each_other(moved))[0]

    # One-element arrays bind a value to a name, so that it is computed once.
    return F.when(worth, F.transform(F.array(rows), placed)[0]).otherwise(F.array().cast(shape))


def _after_each_other(moved: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    """Join blocks whose places count from the block's begin."""
    def join(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, b: F.concat(
            sums, F.array(F.element_at(sums, -1) + F.coalesce(b["at"], F.lit(0)))))
        return F.flatten(F.zip_with(blocks, F.slice(begins, F.lit(1), F.size(blocks)), moved))
    return join


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int") * (1 + at % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _passes(span: Column) -> Column:
    """The strict checks of the span's kind."""
    digits = F.regexp_replace(span["match"], "[^0-9]", "")
    count = F.length(digits)
    return (F.when(span["kind"] == "ip", span["match"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(span["kind"] == "card", F.when(count.between(13, 19), _luhn(digits)).otherwise(False))
            .when(span["kind"] == "phone", count.between(9, 15)).otherwise(True))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, -1).when(yes, 1).otherwise(0)


def _by_kind(span: Column, side: int) -> Column:
    match = F.lit(False)
    for kind, patterns in GAZETTEER.items():
        match = match | ((span["kind"] == kind) & span["match"].rlike(patterns[side]))
    return match


def _described(span: Column, strict: bool) -> Column:
    """A span with its labelers' votes and the classifier's features."""
    passed = _passes(span) if strict else F.lit(False)
    glued = span["before"].rlike("[A-Za-z0-9_]$") | span["after"].rlike("[A-Za-z0-9_]")
    context = _vote(span["before"].rlike(CONTEXT[0]), span["before"].rlike(CONTEXT[1]))
    known = _vote(_by_kind(span, 0), _by_kind(span, 1))
    votes = F.array(_vote(passed, ~passed) if strict else F.lit(0), known, context, _vote(~glued, glued))
    features = F.transform(F.array(
        F.concat(F.lit("known"), known), F.concat(F.lit("context"), context), F.concat(F.lit("glued"), glued),
        F.concat(F.lit("digits"), F.least(F.regexp_count(span["match"], F.lit("[0-9]")), F.lit(20)))),
        lambda f: F.concat_ws(":", span["kind"], f))
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    passed.alias("passed"), votes.alias("votes"), features.alias("features"))


def _estimate(patterns: Column) -> Column:
    """Prior and labeler accuracies from ``patterns``, an array of ``(votes, n)``, in one expression."""
    def log_odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    def belief(state: Column, votes: Column) -> Column:
        total = F.aggregate(F.zip_with(votes, state["accuracy"], lambda v, a: v * log_odds(a)), F.lit(0.0), lambda x, y: x + y)
        return 1 / (1 + F.exp(-(total + log_odds(state["prior"]))))

    def total(rows: Column, value) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda sum_, r: sum_ + value(r))

    def step(state: Column, _: Column) -> Column:
        rows = F.transform(patterns, lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"),
                                                        belief(state, p["votes"]).alias("q")))
        def updated(rows: Column) -> Column:
            accuracy = [(total(rows, lambda r: r["n"] * F.when(r["votes"][j] == 1, r["q"]).when(r["votes"][j] == -1, 1 - r["q"]).otherwise(0.0)) + 8)
                        / (total(rows, lambda r: r["n"] * F.abs(r["votes"][j])) + 10) for j in range(LABELERS)]
            prior = (total(rows, lambda r: r["n"] * r["q"]) + 1) / (total(rows, lambda r: r["n"]) + 2)
            return F.struct(prior.alias("prior"), F.array(*accuracy).alias("accuracy"))
        return F.transform(F.array(rows), updated)[0]

    begin = F.struct(F.lit(0.5).alias("prior"), F.array(*[F.lit(0.8)] * LABELERS).alias("accuracy"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(EM_ROUNDS)), begin, step)


def learn_classifier(spans: DataFrame) -> tuple[float, dict[str, float]]:
    """Prior log-odds and feature weights from unlabelled ``spans (votes, features)``.

    There are at most 3^4 vote patterns and some hundred features, so the driver gets small tables.
    """
    counts = spans.groupBy("votes").agg(F.count("*").cast("double").alias("n"))
    model = (counts.agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))
             .select(_estimate(F.col("patterns")).alias("m")).first()["m"])
    belief = F.log(F.lit(model.prior / (1 - model.prior)))
    for j, accuracy in enumerate(model.accuracy):
        belief = belief + F.col("votes")[j] * F.log(F.lit(accuracy / (1 - accuracy)))
    believed = spans.withColumn("q", 1 / (1 + F.exp(-belief)))
    yes, no = believed.agg(F.coalesce(F.sum("q"), F.lit(0.0)) + 1, F.coalesce(F.sum(1 - F.col("q")), F.lit(0.0)) + 1).first()
    weights = (believed.select("q", F.explode("features").alias("feature")).groupBy("feature")
               .agg((F.log((F.sum("q") + 1) / yes) - F.log((F.sum(1 - F.col("q")) + 1) / no)).alias("weight")))
    bias = F.log(F.lit(yes / no))
    return spans.sparkSession.range(1).select(bias).first()[0], {r.feature: r.weight for r in weights.collect()}


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, added)`` for every row of ``docs (doc_id, text)``.

    Both are arrays of ``(kind, start, end)`` in the order of ``KINDS``, then by start; places count
    code points and ends are exclusive. Added spans overlap no base span.
    """
    text = F.coalesce("text", F.lit(""))
    strict = F.concat(*[_spans(text, kind, STRICT[kind], F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS
                               else text.rlike(r"[0-9]\.[0-9]" if kind == "ip" else "[0-9][ -]?[0-9]")) for kind in KINDS])
    loose = F.concat(*[_spans(text, kind, LOOSE[kind], text.rlike(LOOSE_NEEDS[kind])) for kind in LOOSE])
    found = docs.select("doc_id", strict.alias("strict"), loose.alias("loose"))
    found = kept(found.select("doc_id", F.transform("strict", lambda s: _described(s, True)).alias("strict"),
                              F.transform("loose", lambda s: _described(s, False)).alias("loose")), "spans")
    both = found.select(F.explode(F.concat("strict", "loose")).alias("span")).select("span.votes", "span.features")
    bias, weights = learn_classifier(both)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map(F.lit(""), F.lit(0.0))

    def accepted(span: Column) -> Column:
        return F.aggregate(span["features"], F.lit(bias), lambda total, f: total + F.coalesce(table[f], F.lit(0.0))) > 0

    base = F.filter("strict", lambda s: s["passed"])
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", plain(base).alias("base"), "loose").select("doc_id", "base", plain(F.filter(
        "loose", lambda s: accepted(s) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
        .alias("added"))


def _of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def span_digest(found: DataFrame) -> DataFrame:
    """Counts of base spans, the digest of their places, and all places as text."""
    every = F.concat(*[F.array_sort(_of_kind(F.concat("base", "added"), kind)) for kind in KINDS])
    return found.select(
        "doc_id", *[F.size(_of_kind("base", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(every).alias("spans"))
