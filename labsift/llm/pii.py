"""Personal data in texts: exact formats, and candidates that a boosted model selects.

E-mail addresses, IP addresses, card numbers and phone numbers in their exact format are
always found. Generators with a high recall propose further, overlapping spans that look
like one of these kinds. Gradient-boosted trees score them by format and context. They learn
from the texts themselves: spans in exact format are written in another way, in their place,
and candidates that hold one are positive examples. So are candidates that show by their form
or a word before them what they are. A threshold per kind, calibrated on texts that the trees
haven't seen, selects candidates only where nearly all of that score are personal data.

Model and formats are expressions over the text's own row: no text is shuffled. Long texts are
searched in pieces, so time grows with a text's length only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsift.llm.common import let, settle

KINDS = ("email", "ip", "card", "phone")

#: A match begins where the one before it ended, or not inside a run of such characters.
_FRESH = r"(?:\G|(?<![{0}]))"
_LOCAL = "A-Za-z0-9._%+-"

#: Exact formats. Runs are never split anew, so that time grows with the text's length.
FORMATS = {
    "email": _FRESH.format(_LOCAL) + rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _FRESH.format("0-9") + r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Candidates by kind; numbers are told apart by their form.
_OUTSIDE = r"\x20\x09-\x0D@,;:<>()\[\]"
CANDIDATES = {
    "address": _FRESH.format("^" + _OUTSIDE) + rf"[^{_OUTSIDE}]++(?:@|\x20?[\[(]at[\])]\x20?)[^{_OUTSIDE}]++",
    "grouped": r"\+?\(?[0-9](?:[\x20().,:/-]{0,3}+[0-9]){6,}+",
    "plain": r"[0-9]{9,}+",
    "dotted": r"(?<![0-9])[0-9]{1,3}+(?:\x20?[\[(]?\.[\])]?\x20?[0-9]{1,3}+){3}(?![0-9])",
}
_FOUR_BYTES = rf"^{_BYTE}(?:\x20?[\[(]?\.[\])]?\x20?{_BYTE}){{3}}$"

#: Characters of a piece, about. It ends between two letters with a space, where no span can be;
#: a longer text without such a place is one piece.
PIECE = 8_192
_PIECE = rf"(?s).{{{PIECE}}}.*?\p{{L}}\x20(?=\p{{L}})|.+"

#: Characters before a span that tell what it is.
NEAR = 24

#: Most texts, about, that the model learns from. A fixed share of all texts calibrates it.
SAMPLE_TEXTS = 20_000

#: Share of personal data that a selected score must have, and least candidates to tell it.
PRECISION = 0.95
LEAST_CASES = 20

FEATURES = (
    "kind", "digits", "length", "others", "dots", "plus", "brackets", "letters",
    "after_space", "before_space", "cue", "digits_before",
)
_CUE = r"(?i)mail|tel|phone|fon|call|card|karte|carte|tarjeta|\bip\b|contact"


def _pieces(text: Column) -> Column:
    """The text as an array of pieces; joined, they are the text."""
    return F.when(F.length(text) <= 2 * PIECE, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)))


def _spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern: start, end (exclusive), text and what is around."""
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(gaps: Column) -> Column:
        near = lambda hit, i: F.struct(
            F.length(F.get(gaps, i)).alias("gap"),
            hit.alias("hit"),
            F.right(F.get(gaps, i), F.lit(NEAR)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"),
        )
        none = F.expr(
            "named_struct('at', 0, 'spans',"
            " cast(array() as array<struct<start:int,end:int,hit:string,before:string,after:string>>))"
        )

        def add(acc: Column, x: Column) -> Column:
            start = acc["at"] + x["gap"]
            end = start + F.length(x["hit"])
            span = F.struct(start.alias("start"), end.alias("end"), x["hit"], x["before"], x["after"])
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        return F.aggregate(F.transform(hits, near), none, add, lambda acc: acc["spans"])

    return let(gaps, placed)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the end counts twice."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(hit)).between(14, 19), let(_digits(hit), _luhn)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(hit)).between(10, 15)
    return F.lit(True)


_NO_SPANS = "cast(array() as array<struct<start:int,kind:int,end:int>>)"


def _exact(text: Column) -> Column:
    """Spans in exact format as (start, number of the kind, end), in order."""
    maybe = {"email": text.contains("@"), "phone": text.contains("+")}
    number = text.rlike("[0-9][ .-]?[0-9]")

    def of_kind(i: int, kind: str) -> Column:
        spans = F.filter(_spans(text, FORMATS[kind]), lambda x: _is_valid(kind, x["hit"]))
        bare = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(i).alias("kind"), x["end"].alias("end")))
        return F.when(maybe.get(kind, number), bare).otherwise(F.expr(_NO_SPANS))

    found = [of_kind(i, kind) for i, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def _overlaps(spans: Column, x: Column) -> Column:
    return F.exists(spans, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))


def _is_evident(kind: Column, hit: Column, before: Column) -> Column:
    """Whether a candidate's form, or a word before it, shows that it is personal data."""
    digits = F.length(_digits(hit))
    fours = hit.rlike(r"^[0-9]{4}([^0-9]{1,3})[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}$")
    called = before.rlike(r"(?i)(?:tel|phone|fon|fax|call|mobil)[^0-9]{0,12}$") & digits.between(7, 15)
    grouped = hit.rlike(r"^(?:(?:00)?[0-9]{1,3}[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}$")
    return (
        F.when(kind == 0, hit.rlike(rf"[{_LOCAL}]\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]+\.[A-Za-z]{{2}}"))
        .when(kind == 1, hit.rlike(r"[\[(]\.[\])]"))
        .when(kind == 2, F.when(fours, _is_valid("card", hit)).otherwise(False))
        .otherwise(called | grouped)
    )


def _candidates(text: Column, judged: bool = False) -> Column:
    """Proposed spans as (start, kind, end, features), if `judged` with `evident`, too."""

    def featured(name: str, x: Column) -> Column:
        hit, digits = x["hit"], F.length(_digits(x["hit"]))
        dots = F.length(F.regexp_replace(hit, r"[^.]+", ""))
        if name == "address":
            kind = F.lit(0)
        else:
            kind = F.when(hit.rlike(_FOUR_BYTES), 1).when((digits < 14) | hit.rlike(r"^\+|^00|[()]"), 3).otherwise(2)
        letters = F.length(F.regexp_replace(hit, r"\P{L}+", ""))
        values = [
            kind, digits, F.length(hit), F.length(hit) - digits, dots, hit.startswith("+"), hit.contains("("),
            letters, x["before"].rlike(r"(^|\s)$"), x["after"].rlike(r"^(\s|$)"), x["before"].rlike(_CUE),
            F.length(_digits(x["before"])),
        ]
        features = F.array(*[v.cast("int").cast("double") for v in values])
        evident = [_is_evident(kind, hit, x["before"]).alias("evident")] if judged else []
        return F.struct(x["start"].alias("start"), kind.alias("kind"), x["end"].alias("end"), features.alias("features"), *evident)

    of = lambda name: F.transform(_spans(text, CANDIDATES[name]), lambda x: featured(name, x))
    proposed = [of(name) for name in CANDIDATES]
    fields = "start:int,kind:int,end:int,features:array<double>" + ",evident:boolean" * judged
    none = F.expr(f"cast(array() as array<struct<{fields}>>)")
    return F.when(text.rlike(r"[0-9]|@|[\[(]at[\])]"), F.concat(*proposed)).otherwise(none)


def _otherwise_written(kind: Column, hit: Column) -> Column:
    """Data in exact format in one of several other ways, which its hash chooses."""
    digits, bare = _digits(hit), F.regexp_replace(hit, r"^\+", "")
    groups = lambda size, gap: F.regexp_replace(digits, f"([0-9]{{{size}}})(?=[0-9])", f"$1{gap}")
    ways = [
        [F.regexp_replace(hit, "@", mark) for mark in (" (at) ", "(at)", " [at] ", "[at]")],
        [F.regexp_replace(hit, r"\.", dot) for dot in ("[.]", "(.)", ". ", " . ")],
        [groups(4, gap) for gap in (".", "/", "  ", " - ")],
        [bare, F.concat(F.lit("00"), bare), digits, F.regexp_replace(bare, "[^0-9]+", " "), groups(2, " "), groups(3, ".")],
    ]
    chosen = [F.get(F.array(*w), F.pmod(F.xxhash64(hit), F.lit(len(w))).cast("int")) for w in ways]
    return F.when(kind == 0, chosen[0]).when(kind == 1, chosen[1]).when(kind == 2, chosen[2]).otherwise(chosen[3])


def _rewritten(text: Column, spans: Column) -> Column:
    """The text with its spans written otherwise, and where they are then: (at, text, spans)."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"), F.expr(_NO_SPANS).alias("spans"))

    def add(acc: Column, x: Column) -> Column:
        ahead = F.concat(acc["text"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]))
        other = _otherwise_written(x["kind"], F.substring(text, x["start"] + 1, x["end"] - x["start"]))

        def joined(y: Column) -> Column:
            begin = F.length(y["ahead"])
            span = F.struct(begin.alias("start"), x["kind"].alias("kind"), (begin + F.length(y["other"])).alias("end"))
            spans = F.concat(acc["spans"], F.array(span))
            return F.struct(x["end"].alias("at"), F.concat(y["ahead"], y["other"]).alias("text"), spans.alias("spans"))

        return F.when(x["start"] >= acc["at"], let(F.struct(ahead.alias("ahead"), other.alias("other")), joined)).otherwise(acc)

    def done(acc: Column) -> Column:
        whole = F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text)))
        return F.struct(acc["at"].alias("at"), whole.alias("text"), acc["spans"].alias("spans"))

    return F.aggregate(spans, start, add, done)


def _cases(texts: DataFrame) -> DataFrame:
    """(label, features) of all candidates that exact formats leave to the model."""
    pieces = texts.select(F.explode(_pieces(F.col("text"))).alias("text"))
    whole = pieces.select("text", _exact(F.col("text")).alias("spans"))
    other = whole.select(_rewritten(F.col("text"), F.col("spans")).alias("other")).select("other.*")
    seen = other.select("spans", _exact(F.col("text")).alias("exact"), _candidates(F.col("text"), judged=True).alias("x"))
    left = seen.select("spans", F.explode(F.filter("x", lambda x: ~_overlaps(F.col("exact"), x))).alias("x"))
    holds = F.exists("spans", lambda y: (y["kind"] == F.col("x.kind")) & (y["start"] < F.col("x.end")) & (F.col("x.start") < y["end"]))
    features = [F.col("x.features")[i].alias(name) for i, name in enumerate(FEATURES)]
    return left.select((holds | F.col("x.evident")).cast("double").alias("label"), *features)


def _tree(lines: list[str], features: Column) -> Column:
    """The expression of a tree that is written as nested If and Else lines."""
    line = lines.pop(0).strip()
    if leaf := re.match(r"Predict: (\S+)", line):
        return F.lit(float(leaf[1]))
    number, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, features)
    lines.pop(0)
    return F.when(features[int(number)] <= float(threshold), low).otherwise(_tree(lines, features))


def _score(model: GBTClassificationModel, features: Column) -> Column:
    """The model's raw score as an expression."""
    trees = [_tree(t.toDebugString.splitlines()[1:], features) for t in model.trees]
    return sum((w * t for w, t in zip(model.treeWeights, trees, strict=True)), F.lit(0.0))


@dataclass(frozen=True)
class Selector:
    """Selects candidates; without a model, none. `thresholds` are by number of the kind."""

    model: GBTClassificationModel | None = None
    thresholds: tuple[float, ...] = (float("inf"),) * len(KINDS)

    def selects(self, x: Column) -> Column:
        if self.model is None or min(self.thresholds) == float("inf"):
            return F.lit(False)
        least = F.element_at(F.lit(list(self.thresholds)), x["kind"] + 1)
        return _score(self.model, x["features"]) >= least


def fit_selector(df: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> Selector:
    """A selector that learns from about `sample_texts` of the texts, or fewer.

    A third of all texts is held out and calibrates it, so that kinds that few texts have
    are told by all their cases.
    """
    share = min(1.0, sample_texts / max(df.count(), 1))
    texts = df.select(F.col(text).cast("string").alias("text")).where("text is not null")
    held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    learned = settle(_cases(texts.where(~held_out).sample(min(1.0, 1.5 * share), seed=11)))
    if learned.select("label").distinct().count() < 2:
        return Selector()
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=3)
    model = trees.fit(assembled.transform(learned))
    # Scores are rounded down, so that their number doesn't grow with the texts.
    score = (F.floor(_score(model, F.array(*FEATURES)) * 1024) / 1024).alias("score")
    # A score is good if those at least as high are nearly all right; the lowest such counts.
    by_score = _cases(texts.where(held_out)).select(F.col("kind").cast("int").alias("kind"), score, "label")
    sums = by_score.groupBy("kind", "score").agg(F.count("*").alias("n"), F.sum("label").alias("good")).collect()
    thresholds = []
    for kind in range(len(KINDS)):
        n = good = 0
        least = float("inf")
        for row in sorted((r for r in sums if r["kind"] == kind), key=lambda r: -r["score"]):
            n, good = n + row["n"], good + row["good"]
            if n >= LEAST_CASES and good >= PRECISION * n:
                least = row["score"]
        thresholds.append(least)
    return Selector(model, tuple(thresholds))


def _found(text: Column, selector: Selector) -> Column:
    """The text's pieces as (text, at, exact, all): where each begins, and its spans from there.

    `exact` has the spans in exact format, `all` the selected candidates, too.
    """

    def searched(piece: Column, ahead: Column, at: Column) -> Column:
        skipped = F.length(ahead)

        def own(spans: Column) -> Column:
            moved = lambda x: F.struct((x["start"] - skipped).alias("start"), x["kind"].alias("kind"), (x["end"] - skipped).alias("end"))
            return F.transform(F.filter(spans, lambda x: x["start"] >= skipped), moved)

        def both(whole: Column) -> Column:
            def with_candidates(exact: Column) -> Column:
                if selector.model is None or min(selector.thresholds) == float("inf"):
                    return F.struct(piece.alias("text"), at.alias("at"), own(exact).alias("exact"), own(exact).alias("all"))
                chosen = F.filter(_candidates(whole), lambda x: selector.selects(x) & ~_overlaps(exact, x))
                every = F.array_sort(F.array_distinct(F.concat(own(exact), own(chosen))))
                return F.struct(piece.alias("text"), at.alias("at"), own(exact).alias("exact"), every.alias("all"))

            return let(_exact(whole), with_candidates)

        return let(F.concat(ahead, piece), both)

    def each(pieces: Column) -> Column:
        sizes = F.transform(pieces, F.length)
        at = lambda i: F.aggregate(F.slice(sizes, F.lit(1), i), F.lit(0), lambda total, n: total + n)
        # What stands before a piece tells about its first span.
        ahead = lambda i: F.coalesce(F.right(F.get(pieces, i - 1), F.lit(NEAR)), F.lit(""))
        return F.transform(pieces, lambda piece, i: searched(piece, ahead(i), at(i)))

    return let(_pieces(text), each)


def find(df: DataFrame, selector: Selector, text: str = "text") -> DataFrame:
    """The rows with `exact_spans` and `pii_spans`, which has the selected candidates, too.

    Spans are (start, kind, end) in order: code points, the end exclusive, and the number of
    the kind in KINDS. A candidate that touches an exact span adds nothing. Null and empty
    texts have no spans.
    """
    found = df.withColumn("_found", _found(F.coalesce(F.col(text).cast("string"), F.lit("")), selector))

    def placed(spans: str) -> Column:
        moved = lambda p, x: F.struct((p["at"] + x["start"]).alias("start"), x["kind"].alias("kind"), (p["at"] + x["end"]).alias("end"))
        return F.flatten(F.transform("_found", lambda p: F.transform(p[spans], lambda x: moved(p, x))))

    return found.withColumns({"exact_spans": placed("exact"), "pii_spans": placed("all")}).drop("_found")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, such as <email>; overlaps count once."""
    start = F.struct(F.lit(0).alias("at"), text.alias("rest"), F.array().cast("array<string>").alias("parts"))
    names = F.lit([f"<{kind}>" for kind in KINDS])

    def add(acc: Column, x: Column) -> Column:
        ahead = F.greatest(x["start"] - acc["at"], F.lit(0))
        end = F.greatest(x["end"], acc["at"])
        mark = F.when(x["start"] >= acc["at"], F.get(names, x["kind"])).otherwise("")
        rest = F.substring(acc["rest"], end - acc["at"] + 1, F.length(acc["rest"]))
        parts = F.concat(acc["parts"], F.array(F.left(acc["rest"], ahead), mark))
        return F.struct(end.alias("at"), rest.alias("rest"), parts.alias("parts"))

    done = lambda acc: F.concat(F.array_join(acc["parts"], ""), acc["rest"])
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, done)).otherwise(text)


def redact(df: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """The rows with personal data in their texts replaced; other columns stay as they are."""
    columns = df.columns
    row = df.select(F.struct(*columns).alias("row"), F.col(text).cast("string").alias("text"))
    found = row.withColumn("found", _found(F.coalesce("text", F.lit("")), fit_selector(df, text, sample_texts)))
    whole = F.array_join(F.transform("found", lambda p: redacted(p["text"], p["all"])), "")
    clean = F.when(F.col("text").isNotNull(), whole)
    return found.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in columns])
