"""Toxicity of texts by weak supervision.

Many simple voters, each a list of words or a pattern, say where a text may be toxic.  A model of
how often each is right, and which of them go together, turns their votes into a
chance for each text, and a linear classifier learns from these chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.llm.shingles import mix, shingle_sets
from stagelens.session import ensure_checkpoint_dir

# Common insults and expressions of contempt in English, German, French and Spanish.
LEXICONS = (
    "idiot idiots moron morons stupid dumb fool fools imbecile clown clowns",
    "trash scum garbage filth vermin worthless pathetic loser losers disgusting",
    "dummkopf idioten abschaum wertlos versager erbärmlich widerlich blöd",
    "idiote imbécile débile ordure minable dégoûtant connard crétin",
    "imbécil estúpido estúpida basura escoria patético asqueroso perdedor",
)
PATTERNS = (
    r"(?i)\b(?:kill|hurt|hate) (?:you|them|yourself)\b",
    r"(?i)\byou(?:'re| are) (?:an?|such|so|all) ",
    r"[!?]{3}",
)
LEARNT_VOTERS = 8
SAMPLE_DOCUMENTS = 20_000
FEATURES = 1 << 16
STEM = 5
BANDS, BAND_ROWS = 6, 3


def distinct_words(text: Column) -> Column:
    """The different words of a text, runs of letters in lower case."""
    return F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), ""))


def _band_keys(texts: pd.Series) -> pd.Series:
    """``BANDS`` keys of each text, each made of the least of its shingles under ``BAND_ROWS`` hash functions."""
    keys = np.zeros((len(texts), BANDS), np.uint64)
    for first, shingles, offsets in shingle_sets(texts.tolist()):
        filled = np.flatnonzero(np.diff(offsets))
        for n in range(BANDS * BAND_ROWS if len(filled) else 0):
            least = np.minimum.reduceat(mix(shingles + np.uint64(n + 1) * np.uint64(0xD1B54A32D192ED03)), offsets[filled])
            keys[first + filled, n % BANDS] = mix(keys[first + filled, n % BANDS] + least)
    return pd.Series(list(keys.view(np.int64)), index=texts.index)


def unlike_texts(docs: DataFrame) -> DataFrame:
    """The ids of ``docs(doc_id, text)`` without most near copies.

    Of texts with an equal band key one stays, band after band.  Two texts with a similarity of 0.8 have
    an equal key in a band with a chance of a half, unlike texts almost never.  So of a large group of copies
    about one in a hundred stays, and no step compares pairs.
    """
    rows = docs.select("doc_id", F.pandas_udf(_band_keys, "array<long>")("text").alias("keys"))
    for band in range(BANDS):
        rows = rows.groupBy(F.get("keys", F.lit(band)).alias("key")).agg(F.min(F.struct("doc_id", "keys")).alias("first")).select("first.*")
    return rows.select("doc_id")


def telling_words(labelled: DataFrame) -> list[str]:
    """Words of ``labelled(doc_id, text, toxic)`` most of whose texts are toxic, in more texts than chance explains.

    The bound on that chance (Chernoff) is set so low that less than one word is expected to pass
    without a reason, however many words there are.  Near copies would all hold the same chance
    words, so few of each group of them count.  ``labelled`` is a sample of bounded size, so
    its ids can be broadcast.
    """
    labelled = labelled.checkpoint()
    labelled = labelled.join(F.broadcast(unlike_texts(labelled)), "doc_id", "left_semi")
    labelled = labelled.select("toxic", distinct_words(F.col("text")).alias("words")).checkpoint()
    n, toxic = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return []
    held = labelled.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.avg("toxic").alias("share"))
    held = held.filter("n > 1").checkpoint()
    share, usual = F.col("share"), toxic / n
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    surprise = F.col("n") * (share * F.log(share / usual) + other)
    found = held.filter(share > max(0.5, usual)).select("word", surprise.alias("surprise"))
    least = float(np.log(max(held.count(), 1)))
    return [r["word"] for r in found.filter(F.col("surprise") > least).orderBy(F.desc("surprise"), "word").limit(LEARNT_VOTERS * 500).collect()]


def votes(text: Column, words: Column, lexicons: list[list[str]]) -> Column:
    """One bit for each voter that speaks: the lexicons, then the patterns."""

    def holds_one_of(known: list[str]) -> Column:
        return F.exists(words, lambda w: w.isin(known))

    speaks = [holds_one_of(x) for x in lexicons] + [F.coalesce(text, F.lit("")).rlike(p) for p in PATTERNS]
    result = F.lit(0)
    for place, voter in enumerate(speaks):
        result = result + F.when(voter, 1 << place).otherwise(0)
    return result


@dataclass
class LabelModel:
    """For toxic and other texts: how common they are, and how each voter votes given the voter it follows."""

    prior: float
    leader: list[int]
    rates: np.ndarray  # [class, voter, vote of the leader]: chance of a vote

    def chances(self, cast: np.ndarray) -> np.ndarray:
        """The chance that a text with these votes is toxic."""
        led = np.where(np.array(self.leader) >= 0, cast[:, self.leader], 0)
        rate = self.rates[:, np.arange(cast.shape[1]), led]
        fits = np.log(np.where(cast == 1, rate, 1 - rate)).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(fits[0] - fits[1] + np.log((1 - self.prior) / self.prior), -50, 50)))


def _leaders(both: np.ndarray) -> list[int]:
    """The tree of voters that agree most beyond what the class explains; -1 at its root.

    ``both[class, i, j, a, b]`` is how often voters i and j vote a and b.
    """
    share = both / both.sum(axis=(0, 3, 4), keepdims=True)
    alone = share.sum(axis=4, keepdims=True) * share.sum(axis=3, keepdims=True)
    strength = (share * np.log(share * share.sum(axis=(3, 4), keepdims=True) / alone)).sum(axis=(0, 3, 4))
    leader, best = [-1] * len(strength), strength[0].copy()
    nearest, outside = [0] * len(strength), set(range(1, len(strength)))
    while outside:
        new = max(sorted(outside), key=lambda i: best[i])
        leader[new] = nearest[new]
        outside.remove(new)
        for i in outside:
            if strength[new, i] > best[i]:
                best[i], nearest[i] = strength[new, i], new
    return leader


def fit_label_model(cast: np.ndarray, known: np.ndarray, counts: np.ndarray, start: np.ndarray, rounds: int = 25) -> LabelModel:
    """Learn from rows of votes that ``counts`` texts share; ``known`` is their label, or NaN where nobody gave one.

    Expectation maximisation from the chances ``start``.  Known labels hold.
    """
    chance = np.where(np.isnan(known), start, known)
    value = np.stack([1 - cast, cast], axis=2).astype(float)
    for _ in range(rounds):
        weight = np.stack([1 - chance, chance]) * counts
        both = np.einsum("cp,pia,pjb->cijab", weight, value, value, optimize=True) + 0.25
        leader = _leaders(both)
        rates = np.stack([[both[c, i, i, 1, 1] / (both[c, i, i, 0, 0] + both[c, i, i, 1, 1]) * np.ones(2) if j < 0 else both[c, i, j, 1] / both[c, i, j].sum(axis=0) for i, j in enumerate(leader)] for c in (0, 1)])
        prior = float(np.clip(weight[1].sum() / weight.sum(), 1e-6, 1 - 1e-6))
        model = LabelModel(prior, leader, rates)
        chance = np.where(np.isnan(known), model.chances(cast), known)
    return model


def _features(words: Column) -> Column:
    """All different words, and the beginnings of the longer ones."""
    return F.concat(words, F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.left(w, F.lit(STEM)), F.lit("-"))))


def fit_toxicity_scorer(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LogisticRegressionModel | None:
    """A classifier learnt from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, of which any part may be missing.

    Besides the lists and patterns of this module, words that labelled toxic texts hold far more
    often than others vote, in ``LEARNT_VOTERS`` groups; they are learnt from about ``sample``
    labelled texts.  The label model counts the votes on all of ``docs``; at most 2 to the power of
    the number of voters rows come to the driver.  The classifier is then fitted on about ``sample``
    whole texts, labelled or not; toxic texts weigh as much as all others, or the telling words of
    rarer languages would be lost.  Both samples are drawn by a hash of the id.  Without any text
    there is nothing to learn and the result is None.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    docs = docs.filter(F.col("text").isNotNull()).select("doc_id", "text")

    def drawn(rows: DataFrame, total: int) -> DataFrame:
        """About ``sample`` of ``total`` rows."""
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
        return rows.filter(draw < int(min(sample / max(total, 1), 1.0) * (1 << 30)))

    n_labels = labels.count()
    learnt = telling_words(drawn(docs, n_labels).join(F.broadcast(drawn(labels, n_labels)), "doc_id"))
    lexicons = [x.split() for x in LEXICONS] + [learnt[i::LEARNT_VOTERS] for i in range(min(LEARNT_VOTERS, len(learnt)))]
    listed = sorted({w for x in lexicons for w in x})
    docs = docs.withColumn("words", distinct_words(F.col("text")))
    docs = docs.withColumn("listed", F.filter("words", lambda w: w.isin(listed)))  # few words, for all lists to look at
    cast_votes = votes(F.col("text"), F.col("listed"), lexicons).alias("votes")
    seen = docs.select("doc_id", cast_votes).join(labels, "doc_id", "left").groupBy("votes", "toxic").count().toPandas()
    if seen.empty:
        return None
    cast = seen["votes"].to_numpy()[:, None] >> np.arange(len(lexicons) + len(PATTERNS)) & 1
    known, counts = seen["toxic"].to_numpy(float), seen["count"].to_numpy()
    model = fit_label_model(cast, known, counts, np.where(cast[:, : len(lexicons)].any(axis=1), 0.9, 0.05))
    seen["chance"] = np.where(np.isnan(known), model.chances(cast), known)
    toxic = float((seen["chance"] * counts).sum())
    balance = (counts.sum() - toxic) / max(toxic, 1.0)

    total = max(int(counts.sum()), n_labels)  # so that at most about ``sample`` labels are broadcast
    rows = drawn(docs, total).select("doc_id", cast_votes, _features(F.col("words")).alias("terms"))
    rows = rows.join(F.broadcast(drawn(labels, total)), "doc_id", "left")
    chances = docs.sparkSession.createDataFrame(seen[["votes", "toxic", "chance"]].astype(object).where(seen.notna(), None), "votes int, toxic double, chance double")
    same = (F.col("d.votes") == F.col("c.votes")) & F.col("d.toxic").eqNullSafe(F.col("c.toxic"))
    rows = rows.alias("d").join(F.broadcast(chances.alias("c")), same)
    sides = F.array(F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight")))
    rows = rows.select("terms", F.inline(sides)).filter("weight > 0.001")
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, F.col("weight") * balance).otherwise(F.col("weight")))
    counted = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES).transform(rows)
    learner = LogisticRegression(weightCol="weight", regParam=0.0005, elasticNetParam=1.0, maxIter=40)
    return learner.fit(counted.select("features", "label", "weight"))


def score_toxicity(docs: DataFrame, scorer: LogisticRegressionModel | None) -> DataFrame:
    """``docs`` with ``toxicity``, the chance from 0 to 1 that the whole text is toxic, in place of a column of this name.

    A missing or empty text gets the chance of a text without a telling word; without a scorer
    all get 0.  Texts are scored one by one, so equal ones score alike.
    """
    own = [c for c in docs.columns if c != "toxicity"]
    if scorer is None:
        return docs.select(*own, F.lit(0.0).alias("toxicity"))
    rows = docs.select(F.struct(*own).alias("row"), distinct_words(F.col("text")).alias("words")).select("row", _features(F.col("words")).alias("terms"))
    counted = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES).transform(rows)
    scored = scorer.transform(counted.select("row", "features"))
    return scored.select(*[F.col("row").getField(c).alias(c) for c in own], vector_to_array("probability")[1].alias("toxicity"))
