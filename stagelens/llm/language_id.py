"""Language identification by interpolated Kneser-Ney character models."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagelens.llm.shingles import mix

ORDER = 4
SAMPLE_DOCUMENTS = 1500
CACHED_WORDS = 500_000

_LETTERS = r"[^\W\d_]+"
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the 1 to ``order`` characters that end at each place of ``codes``, from the last one back."""
    hashes, result = np.zeros(len(codes), np.uint64), []
    for back in range(order):
        shifted = np.concatenate([np.zeros(back, np.uint64), codes[: len(codes) - back]])
        hashes = mix(hashes * _SALT + shifted + np.uint64(1))
        result.append(hashes)
    return result


def _word_codes(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words with a mark between them, and the word of each character to predict (-1: none)."""
    text = "".join("\x00" * (order - 1) + w + "\x00" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + order for w in words])
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return codes, np.where(place >= order - 1, owner, -1)


class KneserNey:
    """One language's model: for each order, sorted n-gram hashes with their discounted
    probabilities, and sorted context hashes with the weight left for the lower order."""

    def __init__(self, words: list[str], counts: np.ndarray, order: int = ORDER):
        codes, owner = _word_codes(words, order)
        use = np.flatnonzero(owner >= 0)
        whole = _gram_hashes(codes, order)
        before = [np.zeros(len(codes), np.uint64), *(np.concatenate([[np.uint64(0)], h[:-1]]) for h in whole[:-1])]
        grams, contexts = [h[use] for h in whole], [h[use] for h in before]
        weight, self.levels = counts[owner[use]].astype(float), []
        for n in reversed(range(order)):
            keys, first, inverse = np.unique(grams[n], return_index=True, return_inverse=True)
            seen = np.bincount(inverse, weight)
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            heads, of = np.unique(contexts[n][first], return_inverse=True)
            total, kinds = np.bincount(of, seen), np.bincount(of)
            share = np.maximum(seen - discount, 0) / total[of]
            self.levels.append((keys, share.astype(np.float32), heads, (discount * kinds / total).astype(np.float32)))
            # Lower orders count in how many different longer n-grams they end, not how often they occur.
            grams, contexts = [g[first] for g in grams], [c[first] for c in contexts]
            weight = np.ones(len(first))
        self.levels.reverse()

    def log_probabilities(self, whole: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
        chance = np.full(len(whole[0]), 1e-4)  # a character that the language never showed
        for (keys, share, heads, left), gram, context in zip(self.levels, whole, before):
            chance = _look_up(heads, left, context, 1.0) * chance + _look_up(keys, share, gram, 0.0)
        return np.log(chance)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class LanguageIdentifier:
    """Picks the language whose model gives a text the lowest cross-entropy a character."""

    def __init__(self, models: dict[str, KneserNey], order: int = ORDER):
        self.names, self.models, self.order = sorted(models), [models[n] for n in sorted(models)], order
        self.sharpness, self.ceiling = 10.0, np.inf
        self.known = {}

    def _learn(self, words: list[str]) -> None:
        """Score new words, in the order of their hashes so that look-ups stay close together."""
        codes, owner = _word_codes(words, self.order)
        use = np.flatnonzero(owner >= 0)
        whole = _gram_hashes(codes, self.order)
        before = [np.zeros(len(codes), np.uint64), *(np.concatenate([[np.uint64(0)], h[:-1]]) for h in whole[:-1])]
        _, first, inverse = np.unique(whole[-1][use], return_index=True, return_inverse=True)
        grams, contexts = [h[use][first] for h in whole], [h[use][first] for h in before]
        scores = [np.bincount(owner[use], m.log_probabilities(grams, contexts)[inverse], len(words)) for m in self.models]
        self.known.update(zip(words, np.stack(scores, axis=1)))

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Cross-entropy a character of each text under each language; NaN for a text without a letter."""
        result, find = np.full((len(texts), len(self.models)), np.nan), re.compile(_LETTERS).findall
        for first in range(0, len(texts), 500):
            split = [find(t.lower()) if isinstance(t, str) and any(map(str.isalpha, t)) else [] for t in texts[first : first + 500]]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            if new := list({w for words in split for w in words}.difference(self.known)):
                self._learn(new)
            for i, words in enumerate(split, first):
                if words:
                    letters = sum(map(len, words)) + len(words)
                    result[i] = -np.sum([self.known[w] for w in words], axis=0) / letters
        return result

    def calibrate(self, texts: list[str], languages: list[str], rejected: float = 0.001) -> None:
        """Fit how sure a lead in entropy makes, and the entropy above which a text is no known language."""
        entropy = self.entropies(texts)
        use = ~np.isnan(entropy[:, 0])
        entropy, right = entropy[use], np.array([self.names.index(n) for n in languages])[use]
        if not len(right):
            return
        losses = {}
        for sharpness in (1, 2, 4, 8, 16, 32):
            odds = _softmax(-sharpness * entropy)
            losses[sharpness] = -np.log(np.maximum(odds[np.arange(len(right)), right], 1e-9)).mean()
        self.sharpness = min(losses, key=losses.get)
        self.ceiling = float(np.quantile(entropy.min(axis=1), 1 - rejected))

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        if not self.models:
            return pd.DataFrame({"language": ["und"] * len(texts), "score": 0.0, "known": False})
        entropy = self.entropies(texts)
        blank = np.isnan(entropy[:, 0])
        entropy[blank] = 0
        best, odds = entropy.argmin(axis=1), _softmax(-self.sharpness * entropy)
        return pd.DataFrame(
            {
                "language": np.where(blank, "und", np.array(self.names, object)[best]),
                "score": np.where(blank, 0.0, odds.max(axis=1)),
                "known": ~blank & (entropy.min(axis=1) <= self.ceiling),
            }
        )


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit_language_identifier(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS, order: int = ORDER) -> LanguageIdentifier:
    """Learn from ``labelled(doc_id, text, lang)``: ``sample`` whole texts of each language, drawn by a hash of the id.

    Word counts of the sample come to the driver, whose size ``sample`` bounds; a twentieth of
    the sample is kept back to calibrate scores.  Rows without a text or language are not used;
    if no word is left to learn from, every text is ``und``.
    """
    rows = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    order_ = Window.partitionBy("lang").orderBy("draw", "doc_id")
    drawn = rows.withColumn("rank", F.row_number().over(order_)).filter(F.col("rank") <= sample).select("doc_id", "lang", "rank")
    texts = labelled.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    words = texts.filter("rank % 20 != 0").select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").count().toPandas()
    models = {lang: KneserNey(g["word"].tolist(), g["count"].to_numpy(), order) for lang, g in counts.groupby("lang")}
    identifier = LanguageIdentifier(models, order)
    if not models:
        return identifier
    held = texts.filter("rank % 20 = 0").select("text", "lang").toPandas()
    held = held[held["lang"].isin(identifier.names)]
    identifier.calibrate(held["text"].tolist(), held["lang"].tolist())
    identifier.known.clear()
    return identifier


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """``docs`` with ``language(language, score, known)``, from the whole text alone, in place of a column ``language``.

    ``score`` is the calibrated chance of the named language; ``known`` is false where even the
    best model fits worse than nearly all texts of known languages.  A text that is missing or
    has no letter is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts.tolist()).set_index(texts.index)

    return docs.withColumn("language", F.pandas_udf(predict, "language string, score double, known boolean")("text"))
