"""Spans of personal data in texts, in Spark's own expressions.

Strict patterns with checksums find e-mail addresses, IP addresses, card
numbers and phone numbers.  Broader patterns then propose further spans, and
boosted trees decide which of them to add by their format and surroundings.
The trees learn from the strict spans, also written in looser forms, and from
proposals that fail a check; they are applied as plain expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "A-Za-z0-9._%+-"
_LABEL = "A-Za-z0-9-"
# Repeated groups are written as single characters that look back, since groups of
# varying length would need a stack frame for each repetition.
_STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[{_LABEL}]++\.[{_LABEL}](?:[{_LABEL}.](?<![.][.]))*(?<![.])",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9 -](?<![ -][ -]))+(?<=[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Cheap tests that a text with such a span passes.
_HINT = {"email": "[@]", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){11}", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Broader patterns, each with its cheap test.
_PROPOSED = {
    "email": (r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z]{2,12}){1,3}\b",
              r"@|\(at\)|\[at\]"),
    "card": (r"(?<![\w.+-])(?:[0-9]{12,19}|[0-9]{4}[ .-][0-9]{4}[ .-][0-9]{4}[ .-][0-9]{1,7})(?![\w-])", r"[0-9][0-9 .-]{10}"),
    "phone": (r"(?<![\w.-])[+(]?[0-9][0-9 ().-]{5,20}[0-9](?![\w-])", r"[0-9][0-9 ().-]{5}"),
}
#: Words before a number that tell what it is.
_TOLD = r"(?i)\b(?:tel|phone|call|fax|mobile|cell|whatsapp|card|visa|mastercard|credit|mail|contact)\b[^\n]{0,12}\z"
_OTHER = r"(?i)\b(?:version|isbn|issn|doi|order|invoice|id|no|nr|item|serial|token|key)\b[^\n]{0,12}\z"
#: Dates, years, thousands, decimals, versions and plain digits: no phone numbers unless a word before says so.
_NO_PHONE = (r"\A(?:[0-9]{4}([-. ])[0-9]{1,2}\1[0-9]{1,2}(?: [0-9]{1,2})?|[0-9]{1,2}([-. ])[0-9]{1,2}\2[0-9]{4}(?: [0-9]{1,2})?"
             r"|(?:1[0-9]|20)[0-9]{2}[ -]+(?:1[0-9]|20)[0-9]{2}|[1-9][0-9]{0,2}(?:[ .][0-9]{3})+|[0-9]+(?:\.[0-9]+)?"
             r"|[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9](?: [0-9])+)\z")
_FEATURES = ("kind_number", "size", "digits", "groups", "dots", "brackets", "longest", "told", "other", "joined", "luhn")


@dataclass
class SpanTrees:
    """Boosted trees and the score from which a proposed span is added."""

    model: GBTClassificationModel | None
    threshold: float


def find_spans(docs: DataFrame, trees: SpanTrees, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``strict`` and ``added`` spans of every text of ``docs``, one row per row, after the columns ``keep``.

    Spans are arrays of (start, place of the kind in ``KINDS``, end), counted in code
    points with the end exclusive, in order.  An added span overlaps no strict
    one and no other added one.  A null or empty text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.struct(*keep).alias("kept"), text.alias("text")).select(
        "kept", "text", strict_spans(F.col("text")).alias("strict"))
    if trees.model is None:
        return found.select("kept.*", "strict", F.slice("strict", 1, 0).alias("added"))
    proposed = found.select("kept", "strict", _proposals(F.col("text")).alias("proposed"))
    chosen = F.filter("proposed", lambda span: ~span["failed"] & (_score(trees.model, span) >= trees.threshold)
                      & ~F.exists("strict", lambda strict: _overlap(span, strict)))
    staged = proposed.select("kept", "strict", chosen.alias("chosen"))
    first = F.filter("chosen", lambda span: ~F.exists("chosen", lambda other: _overlap(span, other) & (
        other["kind_number"] < span["kind_number"])))
    return staged.select("kept.*", "strict", F.array_sort(F.transform(first, lambda span: F.struct(
        span["start"].alias("start"), span["kind_number"].alias("kind"), span["end"].alias("end")))).alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; spans are in order."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, lambda done, span: F.when(span["start"] >= done["at"], F.struct(
            span["end"].alias("at"), F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                                              F.get(names, span["kind"])).alias("text"))).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))))


def strict_spans(text: Column) -> Column:
    """Spans that match a strict pattern and its check."""
    checks = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: value.rlike(rf"\A{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}\z"),
        "card": lambda value: _digits(value).between(12, 19) & F.call_function(
            "luhn_check", F.regexp_replace(value, "[ -]", "")),
        "phone": lambda value: _digits(value).between(9, 15),
    }

    def spans(number: int, kind: str) -> Column:
        checked = F.filter(_matches(text, _STRICT[kind], _HINT[kind]), lambda m: checks[kind](m["value"]))
        return F.transform(checked, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end")))

    return F.array_sort(F.concat(*[spans(number, kind) for number, kind in enumerate(KINDS)]))


def learn_spans(docs: DataFrame, precision: float = 0.995) -> SpanTrees:
    """Trees that tell proposed spans which are personal data from others.

    Strict spans, as they are and in looser forms, count as personal data; proposals
    that fail a check or lie on a strict span of another kind count as others.  What
    is neither teaches nothing.  The trees are fitted on all of these in all
    documents; those with equal features are one row that weighs as much.  A
    proposal is added from the score that all but 1 - ``precision`` of the others
    stay below, and 0.5 at least.  If there are not both sorts, nothing is added.
    """
    texts = docs.select(F.col("text").cast("string")).where("text is not null")
    both = texts.select("text", strict_spans(F.col("text")).alias("strict"))
    others = both.select("strict", F.explode(_proposals(F.col("text"))).alias("span")).where(
        ~F.exists("strict", lambda strict: (strict["kind"] == F.col("span.kind_number")) & _overlap(strict, F.col("span")))
        & (F.col("span.failed") | F.exists("strict", lambda strict: _overlap(strict, F.col("span")))))
    forms = both.select("text", F.explode("strict").alias("strict")).select(
        "strict.kind", F.explode(_written(F.col("text"), F.col("strict"))).alias("form"))
    real = forms.select("kind", "form", F.explode(_proposals(F.concat("form.before", "form.value", "form.after"))).alias("span")).where(
        (F.col("span.kind_number") == F.col("kind")) & ~F.col("span.failed")
        & (F.abs(F.col("span.start") - F.length("form.before")) <= 1)
        & (F.col("span.end") == F.length("form.before") + F.length("form.value")))
    rows = others.select("span.*", F.lit(0.0).alias("label")).union(real.select("span.*", F.lit(1.0).alias("label")))
    counted = rows.groupBy(*_FEATURES, "label").agg(F.count("*").alias("n")).orderBy(*_FEATURES, "label")
    weighed = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(counted).select(
        "features", "label", "n", F.col("n").cast("double").alias("weight")).checkpoint()
    if weighed.select("label").distinct().count() < 2:
        return SpanTrees(None, 1.0)
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=3, weightCol="weight").fit(weighed)
    others = model.transform(weighed.where("label = 0")).select("n", vector_to_array("probability")[1].alias("score"))
    return SpanTrees(model, max(0.5, others.agg(F.percentile("score", precision, F.col("n"))).first()[0] + 1e-6))


def _written(text: Column, span: Column) -> Column:
    """A strict span as it is and in looser forms, with the text around it."""
    value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
    national = F.regexp_replace(value, r"\A\+[0-9]{1,3}[ .-]*(?=[(0-9])", "")
    bare = F.regexp_replace(national, "[()]", "")
    host_dot = r"\.(?=[^@]*\z)"
    card = F.regexp_replace(value, "[ -]", "")
    forms = F.when(span["kind"] == KINDS.index("phone"), F.array(
        value, national, *[F.regexp_replace(bare, "[ .-]+", mark) for mark in " -."])).when(
        span["kind"] == KINDS.index("email"), F.array(
            value, F.regexp_replace(value, "@", " (at) "), F.regexp_replace(value, "@", "[at]"),
            F.regexp_replace(F.regexp_replace(value, host_dot, " (dot) "), "@", " (at) "),
            F.regexp_replace(F.regexp_replace(value, host_dot, "[dot]"), "@", "[at]"))).when(
        span["kind"] == KINDS.index("card"), F.array(
            value, *[F.regexp_replace(card, "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in " -."]))
    before = F.substring(text, F.greatest(span["start"] - 24, F.lit(0)) + 1, F.least(span["start"], F.lit(24)))
    return F.transform(forms, lambda form: F.struct(
        before.alias("before"), form.alias("value"), F.substring(text, span["end"] + 1, F.lit(1)).alias("after")))


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]+", ""))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Matches with their place and the text around them, from left to right."""
    inside = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    outside = F.split(text, pattern, -1)
    schema = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(schema).alias("found"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(24)).alias("before"), F.left(pair["next"], F.lit(1)).alias("after")))).alias("found"))

    pairs = F.filter(F.arrays_zip(outside.alias("gap"), inside.alias("value"), F.slice(outside, 2, F.length(text) + 1).alias("next")),
                     lambda pair: pair["value"].isNotNull())
    return F.when(text.rlike(hint), F.aggregate(pairs, begin, step, lambda done: done["found"])).otherwise(F.array().cast(schema))


def _proposals(text: Column) -> Column:
    """Spans of the broader patterns with their features."""
    def described(kind: str) -> Column:
        pattern, hint = _PROPOSED[kind]

        def features(m: Column) -> Column:
            value = m["value"]
            runs = F.split(value, "[^0-9]+")
            told, other = m["before"].rlike(_TOLD), m["before"].rlike(_OTHER)
            luhn = F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]+", "")) if kind == "card" else F.lit(True)
            failed = {
                "email": F.lit(False), "card": ~luhn,
                "phone": ~_digits(value).between(7, 15) | m["before"].rlike(r"[\w=/]\z") | m["after"].rlike(r"[\w=/]")
                | (~told & (other | value.rlike(_NO_PHONE)))}[kind]
            return F.struct(
                m["start"].alias("start"), m["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind_number"),
                F.length(value).alias("size"), _digits(value).alias("digits"), F.size(runs).alias("groups"),
                F.length(F.regexp_replace(value, "[^.]+", "")).alias("dots"),
                F.length(F.regexp_replace(value, "[^()]+", "")).alias("brackets"),
                F.array_max(F.transform(runs, F.length)).alias("longest"),
                told.cast("int").alias("told"), other.cast("int").alias("other"),
                (m["before"].rlike(r"[\w=\"'/]\z") | m["after"].rlike(r"[\w=\"'/]")).cast("int").alias("joined"),
                luhn.cast("int").alias("luhn"), failed.alias("failed"))
        return F.transform(_matches(text, pattern, hint), features)

    return F.concat(*[described(kind) for kind in _PROPOSED])


def _score(model: GBTClassificationModel, span: Column) -> Column:
    """The model's probability as an expression over a span's features."""
    def value(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(span[_FEATURES[split.featureIndex()]] <= float(split.threshold()), value(node.leftChild())).otherwise(
            value(node.rightChild()))

    margin = sum((weight * value(tree._java_obj.rootNode()) for tree, weight in zip(model.trees, model.treeWeights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))
