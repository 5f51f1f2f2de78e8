"""Find personal data and credentials in texts, with Spark's built-in functions only.

Mail addresses, IP addresses, card numbers and phone numbers follow from their
patterns.  Credentials (passwords, tokens, keys) have no common pattern, so they are
learned without labelled examples.  Every run of letters and digits that holds a
digit is a candidate, and four labelers vote on it: a pattern, a list of names that
stand before credentials, the layout around it, and how letters and digits mix.
Expectation-maximisation estimates how reliable each labeler is from how they agree
over the whole corpus.  The labels so found train a Naive Bayes classifier on the
form of candidates, and that classifier decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = 128
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"

# Quantifiers ending in ++ or *+ never give back what they took.  That changes no
# match here, and keeps long runs from using up the stack or quadratic time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_CREDENTIAL = r"^(?:AKIA[0-9A-Z]{16}|(?=.*[a-f])[0-9a-f]{16,128})$"
_NAMES = r"(?i)(?:passw(?:or)?d|pwd|secret|token|credential|api.?key|access.?key)[^A-Za-z0-9]*$"
_ASSIGNED = r"[=:][\x20]?[\"']?$"

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
VOTES = ("pattern", "name", "layout", "mixture")
FORMS = {"length": 11, "switches": 9, "letters": 4, "after": 4}


def _found(text: Column, pattern: str, possible: Column) -> Column:
    """All matches with their place in characters; ``possible`` spares texts that cannot have any.

    The stretches between matches and the matches themselves take turns, so their lengths add up to the places.
    They are added up in parts, as appending to one long array copies it each time.
    """
    none = F.array().cast(SPANS)
    turns = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(found, turn):
        start = found["at"] + F.length(turn["gap"])
        end = start + F.length(turn["value"])
        span = F.struct(start.alias("start"), end.alias("end"), turn["value"].alias("value"), F.right(turn["gap"], F.lit(24)).alias("before"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(turn["value"].isNull(), found["spans"]).otherwise(F.array_append(found["spans"], span)).alias("spans"))

    def add_part(found, part):
        inner = F.aggregate(part, F.struct(found["at"].alias("at"), none.alias("spans")), add)
        return F.struct(inner["at"].alias("at"), F.array_append(found["parts"], inner["spans"]).alias("parts"))

    def places(turns):
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(turns) / PART).cast("int")), lambda i: F.slice(turns, i * PART + 1, PART))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
        return F.aggregate(parts, start, add_part, lambda found: F.flatten(found["parts"]))

    # As the one element of an array, the matches are looked for once and not for every part.
    return F.when(possible, F.transform(F.array(turns), places)[0]).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_base_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with a column for each base kind and one for candidates; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("_digit", text.rlike("[0-9]"))
    digit = F.col("_digit")
    return docs.withColumns({
        "_email": _found(text, EMAIL, F.contains(text, F.lit("@"))),
        "_ip": F.filter(_found(text, IP, digit), lambda s: s["value"].rlike(rf"^{_TO_255}(?:\.{_TO_255}){{3}}$")),
        "_card": F.filter(_found(text, CARD, digit), lambda s: F.length(_digits(s["value"])).between(13, 19) & F.call_function("luhn_check", _digits(s["value"]))),
        "_phone": F.filter(_found(text, PHONE, digit & F.contains(text, F.lit("+"))), lambda s: F.length(_digits(s["value"])).between(9, 15)),
        "_candidates": _found(text, CANDIDATE, digit),
    })


def _vote(yes: Column, no: Column) -> Column:
    """1 for, 0 against, 2 no opinion."""
    return F.when(yes, 1).when(no, 0).otherwise(2)


def _switches(value: Column) -> Column:
    """How often letters and digits take turns."""
    return F.length(F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]+", "9")) - 1


def _votes(span: Column) -> dict[str, Column]:
    value, before = span["value"], span["before"]
    plain = value.rlike("^[0-9]*$")
    return {
        "pattern": _vote(value.rlike(_CREDENTIAL), plain | (F.length(value) < 8)),
        "name": _vote(before.rlike(_NAMES), F.length(value) < 6),
        "layout": _vote(before.rlike(_ASSIGNED), before.rlike(r"[A-Za-z,;.-][\x20]?$")),
        "mixture": _vote(_switches(value) >= 3, _switches(value) <= 1),
    }


def _forms(span: Column) -> dict[str, Column]:
    value, before = span["value"], span["before"]
    upper, lower = value.rlike("[A-Z]"), value.rlike("[a-z]")
    return {
        "length": F.least(F.floor(F.length(value) / 4), F.lit(FORMS["length"] - 1)).cast("int"),
        "switches": F.least(_switches(value), F.lit(FORMS["switches"] - 1)).cast("int"),
        "letters": upper.cast("int") * 2 + lower.cast("int"),
        "after": F.when(before.rlike("[=:]$"), 0).when(before.rlike("[\"']$"), 1).when(before.rlike(r"(^|\s)$"), 2).otherwise(3),
    }


@dataclass
class SecretModel:
    """Log odds of a candidate being a credential: ``prior``, and ``weights`` for each value of each form."""

    prior: float
    weights: dict[str, list[float]]

    def accepts(self, span: Column) -> Column:
        odds = F.lit(self.prior)
        for name, value in _forms(span).items():
            odds = odds + F.element_at(F.array(*map(F.lit, self.weights[name])), value + 1)
        return odds > 0


def _reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes means a credential, by expectation-maximisation from the majority's view."""
    belief = {}
    for votes in patterns:
        yes, no = votes.count(1), votes.count(0)
        belief[votes] = (yes + 0.1) / (yes + no + 0.2)
    for _ in range(rounds):
        share = [1.0, 1.0]
        says = [[[1.0, 1.0, 1.0] for _ in VOTES] for _ in share]  # by truth, labeler and vote
        for votes, n in patterns.items():
            for truth, p in ((1, belief[votes]), (0, 1 - belief[votes])):
                share[truth] += n * p
                for labeler, vote in enumerate(votes):
                    says[truth][labeler][vote] += n * p
        for votes in patterns:
            log = [math.log(share[t]) + sum(math.log(says[t][i][v] / sum(says[t][i])) for i, v in enumerate(votes)) for t in (0, 1)]
            belief[votes] = 1 / (1 + math.exp(min(max(log[0] - log[1], -500), 500)))
    return belief


def learn_secrets(docs: DataFrame) -> SecretModel:
    """Estimate the labelers' reliability over all texts and train the classifier on the labels they give.

    Only counts reach the driver: one row for each mix of votes and forms,
    of which there are a few hundred however many texts there are.
    """
    spans = _with_base_spans(docs.select("text")).select(F.explode("_candidates").alias("span"))
    span = F.col("span")
    columns = {**_votes(span), **_forms(span)}
    rows = spans.select(*(c.alias(name) for name, c in columns.items())).groupBy(*columns).count().collect()
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for row in rows:
        patterns[tuple(row[v] for v in VOTES)] += row["count"]
    belief = _reliabilities(patterns)
    total, by_form = [1.0, 1.0], {name: [[0.0, 0.0] for _ in range(size)] for name, size in FORMS.items()}
    for row in rows:
        p = belief[tuple(row[v] for v in VOTES)]
        for truth, weight in ((1, p * row["count"]), (0, (1 - p) * row["count"])):
            total[truth] += weight
            for name in FORMS:
                by_form[name][row[name]][truth] += weight
    ratio, (no_share, yes_share) = math.log(total[1] / total[0]), (t / sum(total) for t in total)  # an unseen form says nothing
    weights = {name: [math.log((yes + yes_share) / (no + no_share)) - ratio for no, yes in values] for name, values in by_form.items()}
    return SecretModel(ratio, weights)


def _named(kind: str) -> Column:
    return F.transform(f"_{kind}", lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_private_data(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """All columns of ``docs`` and ``private_spans``: ``kind``, ``start`` and ``end`` (exclusive) in characters.

    Kinds come in the order email, ip, card, phone, secret, each in the order
    of the text; those of one kind don't overlap, those of two kinds may, but
    for secrets, which overlap nothing else.  Whole texts are read; a null or
    empty text has no spans.  Without a ``model`` one is learned from ``docs``.
    """
    model = model or learn_secrets(docs)
    docs = docs.drop("private_spans").select("text", F.struct("*").alias("_row"))
    base = F.concat(*(F.col(f"_{kind}") for kind in BASE_KINDS))

    def apart(span):
        return ~F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    found = _with_base_spans(docs).withColumn("_secret", F.filter("_candidates", lambda s: model.accepts(s) & apart(s)))
    return found.select("_row.*", F.concat(*map(_named, KINDS)).alias("private_spans"))


def redact_private_data(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """``docs`` with each span of private data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Where spans overlap, the one that starts first names them all.  Null texts
    stay null and all other columns stay as they are.
    """
    found = find_private_data(docs.select("text", F.struct("*").alias("_row")), model)
    spans = F.array_sort(F.transform("private_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replace(done, span):
        gap = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], F.concat(done["out"], mark)).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, replace, lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    clean = F.when(F.size("private_spans") > 0, clean).otherwise(F.col("text"))
    return found.select(*(clean.alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
