"""Languages of texts that may mix several, from letter n-grams.

Each word of a text comes from one language, with the likelihood that its letter trigrams
have there. Expectation-maximisation estimates which proportion each language has among a
text's words. The set of languages starts with the likeliest one and grows as long as the
likelihood gains more than the penalty for another proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigrams are counted in so many classes of their hash.
CLASSES = 1 << 16

#: Likelihoods of letters that are held at once: letters times languages.
AT_ONCE = 1 << 22

#: Steps of expectation-maximisation.
STEPS = 12

#: What a further language must gain in log-likelihood, times the logarithm of the words.
PENALTY = 1.5


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of the trigram around each letter, where words start in it, and their texts."""
    lowered = [t.lower() + " " for t in texts]
    codes = np.frombuffer((" " + "".join(lowered) + " ").encode("utf-32-le"), np.uint32)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    at = np.flatnonzero(letter)
    mixed = codes[at - 1] * np.uint64(0x9E3779B97F4A7C15) + codes[at] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x165667B19E3779F9) + codes[at + 1] * np.uint64(0xD6E8FEB86659FD93)
    words = np.flatnonzero(~letter[at - 1])
    ends = np.cumsum([len(t) for t in lowered])
    return (mixed >> np.uint64(48)).astype(np.int64), words, np.searchsorted(ends, at[words] - 1, side="right")


def _batches(texts: pa.Array, most: int) -> Iterator[list[str]]:
    """The texts in lists of about `most` characters; a longer text is on its own at most."""
    some, size = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram class (rows) in each language (columns)."""

    languages: tuple[str, ...]
    likelihood: np.ndarray

    def _mix(self, words: np.ndarray, of: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions per text, and the log-likelihood they reach.

        `words` has the words' likelihoods, `of` each one's text, `allowed` each text's set.
        """
        share = allowed / allowed.sum(1, keepdims=True)
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        for _ in range(STEPS):
            parts = words * share[of]
            total = parts.sum(1, keepdims=True)
            sums = np.add.reduceat(parts / np.maximum(total, 1e-30), starts, axis=0)
            share = sums / sums.sum(1, keepdims=True)
        reached = np.log(np.maximum((words * share[of]).sum(1), 1e-30))
        return share, np.add.reduceat(reached, starts)

    def proportions(self, texts: list[str]) -> np.ndarray:
        """Proportion of each language (columns) in each text; zeros for texts without letters."""
        out = np.zeros((len(texts), len(self.languages)), np.float32)
        grams, starts, of = _trigrams(texts)
        if not len(starts) or not self.languages:
            return out
        logs = np.add.reduceat(self.likelihood[grams], starts, axis=0)
        there, of = np.unique(of, return_inverse=True)
        alone = np.add.reduceat(logs, np.flatnonzero(np.diff(of, prepend=-1)), axis=0)
        best = logs.max(1, keepdims=True)
        words = np.exp(logs - best)
        everything, _ = self._mix(words, of, np.ones_like(alone))
        chosen = np.zeros_like(alone)
        chosen[np.arange(len(there)), alone.argmax(1)] = 1
        share, reached = self._mix(words, of, chosen)
        penalty = PENALTY * np.log(np.bincount(of) + 1)
        growing = np.arange(len(there))
        while len(growing) and chosen[growing[0]].sum() < len(self.languages):
            wider = chosen[growing]
            further = np.where(wider > 0, -1, everything[growing]).argmax(1)
            wider[np.arange(len(growing)), further] = 1
            inside = np.isin(of, growing)
            mixed, gained = self._mix(words[inside], np.searchsorted(growing, of[inside]), wider)
            better = gained - reached[growing] > penalty[growing]
            growing, wider, mixed, gained = growing[better], wider[better], mixed[better], gained[better]
            chosen[growing], share[growing], reached[growing] = wider, mixed, gained
        out[there] = share
        return out


def fit(df: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learns from all rows with a text and a language.

    The counts that reach the session's own process have a row for each language and trigram
    class, however many texts there are. No such rows give a model without languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["language"].to_pylist(), object)
            for name in set(names):
                own = batch["text"].filter(pa.array(names == name))
                seen = counts.setdefault(name, np.zeros(CLASSES, np.int64))
                for some in _batches(own, AT_ONCE // 4):
                    seen += np.bincount(_trigrams(some)[0], minlength=CLASSES)
        for name, seen in counts.items():
            used = np.flatnonzero(seen)
            columns = {"language": [name] * len(used), "gram": used, "n": seen[used]}
            yield pa.RecordBatch.from_pydict(columns)

    labelled = df.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language"))
    counted = labelled.dropna().mapInArrow(count, "language string, gram long, n long")
    sums = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(sums["language"].to_pylist(), object)
    languages = tuple(sorted(set(names)))
    table = np.full((CLASSES, len(languages)), 0.5)
    columns = np.searchsorted(np.array(languages, object), names) if languages else names
    table[sums["gram"].to_numpy(), columns.astype(np.int64)] += sums["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32))


def with_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows with `languages`, an array of (language, proportion), the largest first.

    The array is empty for null texts and texts without a letter.
    """

    @F.arrow_udf("array<struct<language:string,proportion:double>>")
    def mixture(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        most = AT_ONCE // max(len(model.languages), 1)
        names = pa.array(model.languages, pa.string())
        for texts in batches:
            parts = [model.proportions(some) for some in _batches(texts, most)]
            share = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            order = np.argsort(-share, axis=1, kind="stable")
            ranked = np.take_along_axis(share, order, 1)
            kept = ranked > 0
            offsets = np.concatenate([[0], np.cumsum(kept.sum(1))]).astype(np.int32)
            pairs = pa.StructArray.from_arrays(
                [names.take(pa.array(order[kept])), pa.array(ranked[kept].astype(np.float64))],
                ["language", "proportion"],
            )
            yield pa.ListArray.from_arrays(pa.array(offsets), pairs)

    return df.withColumn("languages", mixture(F.col(text).cast("string")))
