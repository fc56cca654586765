"""Text quality rules, run as a short-circuit cascade.

Every rule rejects a text by one condition on a few measures. A sample tells how many texts
each rule rejects and how much text it has to look at for that; the cascade then asks the
rules with the most rejections per cost first, and later rules never see a rejected text.
The order changes the time, not the verdict: a text is kept if no rule rejects it.

Null and empty texts have no words, so the rule on the number of words rejects them. A
column that already bears the name of a result column is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsift.llm.common import WORD, let

#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 5

#: About so many rows tell the order of the rules.
SAMPLE_ROWS = 2_000

#: Measures that an assessment has for every text.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Measures = dict[str, Column]


@dataclass(frozen=True)
class Rule:
    """Rejects a text if `rejects` holds for the measures.

    `cost` is the work per text, in characters read by a regular expression or as much.
    """

    name: str
    rejects: Callable[[Measures], Column]
    cost: Callable[[Measures], Column]


def _left_over(text: Column, dropped: str) -> Column:
    """Characters of a text that are left after dropping all matches."""
    return F.length(F.regexp_replace(text, dropped, "")).cast("long")


def _has_word(line: Column) -> Column:
    return line.rlike(WORD)


def _repeat_words(words: Column) -> Column:
    """Words in windows that the text holds twice or more, the first one included."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def covered(h: Column) -> Column:
        # Equal windows stand side by side once sorted, each with its place in the text.
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda s, x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        starts = let(placed, lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

        def add(acc: Column, i: Column) -> Column:
            new = F.least(F.lit(WINDOW), i + WINDOW - acc["end"])
            return F.struct((i + WINDOW).alias("end"), (acc["n"] + new).alias("n"))

        places = F.sort_array(F.transform(starts, lambda x: x["i"]))
        return F.aggregate(places, none, add, lambda acc: acc["n"])

    repeats = let(
        hashes(words),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0),
    )
    return F.when(F.size(words) > WINDOW, repeats).otherwise(0).cast("long")


def _dup_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), _has_word)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measures(text: Column, words: Column) -> Measures:
    """What the rules look at, each for one text without nulls and its words."""
    return {
        "n_chars": F.length(text).cast("long"),
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": _left_over(text, r"[^#*$%&|<>]+"),
        "n_shouts": _left_over(text, r"[^!]+"),
        "n_capitals": _left_over(text, r"\P{Lu}+"),
        "n_lines": F.size(F.filter(F.split(text, "\n"), _has_word)).cast("long"),
        "n_dup_lines": _dup_lines(text),
        "n_repeat_words": _repeat_words(words),
    }


def default_rules() -> list[Rule]:
    """Rules for prose in any language that has spaces between words or not."""
    chars = lambda times: lambda m: times * m["n_chars"]
    return [
        Rule("few_words", lambda m: m["n_words"] < 10, lambda m: F.lit(1)),
        Rule("symbols", lambda m: 5 * m["n_symbols"] > m["n_words"], chars(1)),
        Rule("shouting", lambda m: 10 * m["n_shouts"] > 3 * m["n_words"], chars(1)),
        Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"], chars(2)),
        Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 4 * m["n_lines"], chars(3)),
        Rule(
            "repeated_words",
            lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
            lambda m: 60 * m["n_words"],
        ),
    ]


def _about(text: Column, body: Callable[[Measures], Column]) -> Column:
    """`body` of a text's measures; the text is split into words once."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    return let(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), lambda words: body(measures(whole, words)))


def ordered(df: DataFrame, rules: Sequence[Rule], text: str = "text") -> list[Rule]:
    """The rules by rejections per cost on a sample of about SAMPLE_ROWS rows.

    Ties, and rules over an empty table, stay in the order given.
    """
    n = df.count()
    if not n:
        return list(rules)

    def told(m: Measures) -> Column:
        return F.array(*[x.cast("double") for r in rules for x in (r.rejects(m), r.cost(m))])

    sample = df.select(text).sample(min(1.0, SAMPLE_ROWS / n), seed=7).select(_about(F.col(text), told).alias("told"))
    means = sample.agg(*[F.avg(F.get("told", F.lit(i))) for i in range(2 * len(rules))]).first()
    gain = lambda i: (means[2 * i] or 0.0) / max(means[2 * i + 1] or 0.0, 1.0)
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain(i), i))]


def _cascade(rules: Sequence[Rule], m: Measures) -> Column:
    """Name of the first rule that rejects; null if none does. Later rules aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(m), rule.name).otherwise(verdict)
    return verdict


def keep(df: DataFrame, rules: Sequence[Rule] | None = None, text: str = "text") -> DataFrame:
    """The rows that no rule rejects, with their columns as they are."""
    rules = ordered(df, default_rules() if rules is None else rules, text)
    return df.where(_about(F.col(text), lambda m: _cascade(rules, m)).isNull())


def assess(df: DataFrame, rules: Sequence[Rule] | None = None, text: str = "text", reported: Sequence[str] = REPORTED) -> DataFrame:
    """All rows with the `reported` measures, `kept`, and `rejected_by`, the rule that rejected first.

    Other measures are taken only where the cascade comes to a rule that needs them.
    """
    rules = ordered(df, default_rules() if rules is None else rules, text)

    def told(m: Measures) -> Column:
        taken = F.struct(*[m[n].alias(n) for n in reported])
        verdict = lambda known: _cascade(rules, m | {n: known[n] for n in reported}).alias("rejected_by")
        return let(taken, lambda known: F.struct(known.alias("measures"), verdict(known)))

    found = df.withColumn("__found", _about(F.col(text), told))
    columns = {n: F.col(f"__found.measures.{n}") for n in reported}
    rejected_by = F.col("__found.rejected_by")
    return found.withColumns({"rejected_by": rejected_by, "kept": rejected_by.isNull(), **columns}).drop("__found")
