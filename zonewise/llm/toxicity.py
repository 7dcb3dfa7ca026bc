"""Toxicity scores by a small convolutional network, trained on every labelled text.

Spark deals the labelled texts into parts, each of which one task learns from.
The driver holds the network's weights and counts, no texts.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.session import ship_package

BUCKETS = 2**16
#: Each word has an embedding for itself and for its first letters, which
#: inflected and compound forms share.
PREFIXES = (4, 5, 6)
PARTS = 1 + len(PREFIXES)
#: Texts a training step learns from.
BATCH = 64
#: Every so many labelled texts, one sets the thresholds instead of the weights.
CALIBRATING = 5
#: The most bits that tell which documents have a label, 8 MB.
MOST_MARKS = 2**26
#: Words scored at once, which bounds a worker's memory however long a text is.
BLOCK_WORDS = 100_000
#: Words whose buckets a Python worker remembers: about 150 MB.
CACHED_WORDS = 1_000_000
WORD = re.compile(r"[^\W\d_]+")


class Training(NamedTuple):
    """How many texts a task learns from, the network's size, and the pace of learning.

    ``steps`` is how long the network learns from the first part. It sees every
    text of the others once, or a few times if that text's class is rare.
    """

    part: int = 2_048
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    dimensions: int = 8
    steps: int = 800
    dropout: float = 0.3
    smoothing: float = 0.05
    harmless_per_toxic: float = 10
    rate: float = 0.02
    seed: int = 7


class WordBuckets(dict):
    """The bucket numbers of each word, as bytes. Words repeat, so each is hashed once."""

    def __missing__(self, word: str) -> bytes:
        pieces = [word, *[f"^{word[:n]}" for n in PREFIXES]]
        numbers = [xxhash.xxh64_intdigest(piece, seed=42) % BUCKETS for piece in pieces]
        self[word] = np.array(numbers, "i4").tobytes()
        return self[word]

    def rows(self, text: str) -> np.ndarray:
        """``PARTS`` bucket numbers for each word of ``text``."""
        if len(self) > CACHED_WORDS:
            self.clear()
        found = b"".join(map(self.__getitem__, WORD.findall(text.lower())))
        return np.frombuffer(found, "i4").reshape(-1, PARTS)


class Network:
    """Embeddings, filters of several widths, the largest value of each, a logit."""

    def __init__(self, training: Training):
        rng = np.random.default_rng(training.seed)
        d, f = training.dimensions, training.filters
        self.widths = training.widths
        self.weights = {
            "embed": rng.normal(0, 0.01, (BUCKETS, d)).astype("f4"),
            "out": rng.normal(0, 0.3, f * len(self.widths)).astype("f4"),
            "bias": np.zeros(1, "f4"),
            **{f"filter{w}": rng.normal(0, 0.5, (w, d, f)).astype("f4") for w in self.widths},
            **{f"shift{w}": np.zeros(f, "f4") for w in self.widths},
        }

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def move(self, places: np.ndarray, changes: np.ndarray) -> None:
        """Add ``changes`` to the weights at these places of ``flat``."""
        flat = self.flat()
        flat[places] += changes.astype("f4")
        cuts = np.cumsum([w.size for w in self.weights.values()])[:-1]
        self.weights = {k: new.reshape(w.shape) for (k, w), new in zip(self.weights.items(), np.split(flat, cuts))}

    def activations(self, ids: np.ndarray) -> list[np.ndarray]:
        """For each width the filters' values at every word.

        Texts are padded by the caller; a window that leaves the array sees zeros.
        """
        weights = self.weights
        vectors = weights["embed"][ids].sum(1)
        values = []
        for w in self.widths:
            out = vectors @ weights[f"filter{w}"][0] + weights[f"shift{w}"]
            for k in range(1, w):
                out[:-k] += vectors[k:] @ weights[f"filter{w}"][k]
            values.append(out)
        return values

    def blocks(self, ids: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """First word, texts and filter values of each ``BLOCK_WORDS`` words."""
        for at in range(0, len(ids), BLOCK_WORDS):
            # The last windows of a block look into the next one.
            values = self.activations(ids[at : at + BLOCK_WORDS + max(self.widths) - 1])
            block = np.concatenate(values, 1)[:BLOCK_WORDS]
            first = np.searchsorted(starts, at, "right") - 1
            yield at, slice(first, np.searchsorted(starts, at + len(block))), block

    def pooled(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The largest value of each filter in each text, 0 at least."""
        best = np.zeros((len(starts), len(self.weights["out"])), "f4")
        for at, texts, block in self.blocks(ids, starts):
            largest = np.maximum.reduceat(block, np.maximum(starts[texts] - at, 0))
            best[texts] = np.maximum(best[texts], largest)
        return best

    def peaks(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest value of each filter in each text, and the word where it is reached."""
        best = np.full((len(starts), len(self.weights["out"])), -np.inf, "f4")
        words, ends = np.zeros(best.shape, "i8"), [*starts[1:], len(ids)]
        for at, texts, block in self.blocks(ids, starts):
            for i in range(texts.start, texts.stop):
                start = max(starts[i] - at, 0)
                own = block[start : ends[i] - at]
                places = own.argmax(0)
                values = np.take_along_axis(own, places[None], 0)[0]
                words[i] = np.where(values > best[i], places + at + start, words[i])
                best[i] = np.maximum(best[i], values)
        return best, words

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights["out"] + self.weights["bias"], -30, 30)))


def padded(texts: list[np.ndarray], widest: int) -> tuple[np.ndarray, np.ndarray]:
    """Word rows of all texts and where each starts. Bucket 0 pads and means nothing."""
    gap = np.zeros((widest, PARTS), "i4")
    rows = np.concatenate([x for text in texts for x in (text, gap)])
    sizes = np.array([len(text) + widest for text in texts])
    return rows, np.cumsum(sizes) - sizes


def batches(labels: np.ndarray, steps: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Indices of the texts for each step: all of them in random order, until ``steps`` are full.

    Texts of the rarer class are repeated to make up a quarter.
    """
    rare, common = sorted((np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)), key=len)
    repeated = np.resize(rare, max(len(common) // 3, len(rare))) if len(rare) else rare
    order = np.concatenate([common, repeated])
    passes = max(1, -(-steps * BATCH // len(order)))
    queue = np.concatenate([rng.permutation(order) for _ in range(passes)])
    return np.array_split(queue, -(-len(queue) // BATCH))


def train(network: Network, texts: list[np.ndarray], labels: np.ndarray, training: Training, steps: int = 0) -> None:
    """Teach ``network`` all texts by Adam on batches; both classes weigh the same.

    Each step hides a share of the words, so that no text is known by a few of
    its own and every telling word gets a weight. The targets are a little off
    0 and 1, so that scores stay within the range that thresholds are sought in.
    """
    weights, widest, f = network.weights, max(training.widths), training.filters
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    rng = np.random.default_rng(training.seed)
    order = batches(labels, steps, rng)
    toxic = labels[np.concatenate(order)].mean()
    weigh = np.where(labels == 1, 0.5 / max(toxic, 1e-6), 0.5 / max(1 - toxic, 1e-6))
    targets = np.where(labels == 1, 1 - training.smoothing, training.smoothing)
    for step, batch in enumerate(order, 1):
        ids, starts = padded([texts[i] for i in batch], widest)
        ids[rng.random(len(ids), "f4") < training.dropout] = 0
        weights["embed"][0] = 0
        top, best = network.peaks(ids, starts)
        pooled = np.maximum(top, 0)
        error = (network.scores(pooled) - targets[batch]) * weigh[batch] / len(batch)
        slopes = {"out": error @ pooled, "bias": np.array([error.sum()])}
        back = error[:, None] * weights["out"] * (top > 0)
        touched, moved = [], []
        for j, w in enumerate(network.widths):
            part, at = back[:, j * f : (j + 1) * f], best[:, j * f : (j + 1) * f]
            slopes[f"shift{w}"] = part.sum(0)
            slope = np.zeros_like(weights[f"filter{w}"])
            for k in range(w):
                seen = np.minimum(at + k, len(ids) - 1)
                slope[k] = np.einsum("bfd,bf->df", weights["embed"][ids[seen]].sum(2), part)
                moved.append((part[:, :, None] * weights[f"filter{w}"][k].T).reshape(-1, training.dimensions))
                touched.append(seen.ravel())
            slopes[f"filter{w}"] = slope
        rows, back_rows = ids[np.concatenate(touched)], np.concatenate(moved)
        # Each row of gradients goes to all buckets of its word.
        places = rows[:, :, None] * training.dimensions + np.arange(training.dimensions)
        spread = np.broadcast_to(back_rows[:, None], places.shape)
        sums = np.bincount(places.ravel(), spread.ravel(), weights["embed"].size)
        slopes["embed"] = sums.astype("f4").reshape(weights["embed"].shape)
        slower = training.rate * (1 - (step - 1) / len(order))
        for k, slope in slopes.items():
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            rate = slower * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights[k] -= (rate * first / (np.sqrt(second) + 1e-8)).astype("f4")
    weights["embed"][0] = 0


def _scorer(network):
    """A function of a text column that gives each text's score."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, buckets = network.value, WordBuckets()
        for texts in batches:
            rows, starts = padded([buckets.rows(text) for text in texts], max(model.widths))
            yield pd.Series(model.scores(model.pooled(rows, starts)).astype("f8"))

    return F.pandas_udf(score, "double")


def with_marks(docs: DataFrame, known: DataFrame, count: int) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``known``, and a few others.

    Each key sets one bit, 16 bits or more for each key up to ``MOST_MARKS``.
    So texts without a label need no shuffle to find that out.
    """
    bits = min(MOST_MARKS, 2 ** (16 * count).bit_length())
    place = F.pmod(F.xxhash64("key"), F.lit(bits))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = known.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("bucket", bucket).join(F.broadcast(marks), "bucket")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("bucket", "marks")


def learn(network: Network, docs: DataFrame, known: DataFrame, training: Training, steps: int = 0) -> None:
    """Teach ``network`` the labelled texts of each ``part`` in a task, and average what changed.

    A weight moves by the mean over the parts that changed it, so that words
    which few parts hold count in full.
    """
    # Labels meet texts in the shuffle that gathers a part; one text each, however many rows share an id.
    both = docs.select("part", "key", "text", F.lit(None).cast("int").alias("toxic")).unionByName(
        known.select("part", "key", F.lit(None).cast("string").alias("text"), "toxic")
    )
    texts = both.repartition("part").groupBy("part", "key").agg(F.min("text").alias("text"), F.collect_set("toxic").alias("toxic"))
    start = docs.sparkSession.sparkContext.broadcast(network)

    def changes(part: pd.DataFrame) -> pd.DataFrame:
        rows, buckets, own = part.sort_values("key").explode("toxic"), WordBuckets(), copy.deepcopy(start.value)
        labels = rows["toxic"].to_numpy("i4")
        # One class alone says nothing about what sets a first part's texts apart.
        if steps == 0 or len(set(labels)) == 2:
            train(own, [buckets.rows(text) for text in rows["text"]], labels, training, steps)
        moved = own.flat() - start.value.flat()
        places = np.flatnonzero(moved)
        return pd.DataFrame({"place": places.astype("i4"), "change": moved[places]})

    labelled = texts.where((F.size("toxic") > 0) & F.col("text").isNotNull())
    moved = labelled.groupBy("part").applyInPandas(changes, "place int, change float")
    means = moved.groupBy("place").agg(F.avg("change").alias("change")).toPandas()
    network.move(means["place"].to_numpy("i8"), means["change"].to_numpy("f8"))


def best_cut(counts: pd.DataFrame, harmless_per_toxic: float) -> int:
    """The middle of the cuts with the fewest errors at the given mix of classes, in tenths of a logit."""
    cuts = np.arange(-80, 81)

    def reached(toxic: int) -> np.ndarray:
        own = counts[counts["toxic"] == toxic]
        above = own["tenths"].to_numpy()[:, None] >= cuts
        return (above * own["count"].to_numpy()[:, None]).sum(0) / own["count"].sum()

    errors = 1 - reached(1) + harmless_per_toxic * reached(0)
    best = cuts[np.isclose(errors, errors.min())]
    return int(best[len(best) // 2])


def calibrate(network: Network, docs: DataFrame, known: DataFrame, training: Training) -> dict[str, float]:
    """Shift the scores so that 0.5 parts the classes best; returns each language's own best threshold."""
    score = _scorer(docs.sparkSession.sparkContext.broadcast(network))
    scored = docs.select("key", "lang", score("text").alias("score"))
    bounded = F.greatest(F.least("score", F.lit(0.9999)), F.lit(0.0001))  # no cut lies beyond
    tenths = F.floor(10 * F.log(bounded / (1 - bounded))).cast("int")
    single = scored.join(known, "key").groupBy("key", "toxic").agg(F.min(F.struct("lang", tenths.alias("tenths"))).alias("one"))
    counts = single.groupBy("one.lang", "toxic", "one.tenths").count().toPandas()
    if counts["toxic"].nunique() < 2:
        return {}
    cut = best_cut(counts, training.harmless_per_toxic)
    network.weights["bias"] -= np.float32(cut / 10)
    return {
        lang: float(1 / (1 + np.exp((cut - best_cut(own, training.harmless_per_toxic)) / 10)))
        for lang, own in counts.groupby("lang")
        if own["toxic"].nunique() == 2
    }


def fit(docs: DataFrame, labels: DataFrame, training: Training) -> tuple[Network, dict[str, float]]:
    """A network, and per language the score that best tells the two classes apart.

    Every labelled text takes part, whole. Four fifths teach the network: it
    starts with one part of them, and all others continue from there at once.
    The last fifth calibrates the scores and the thresholds; a language without
    both classes there has 0.5.
    """
    network = Network(training)
    known = labels.select(F.col("doc_id").cast("string").alias("key"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(F.col("key").isNotNull() & F.col("toxic").isin(0, 1)).distinct()
    classes = [row["count"] for row in known.groupBy("toxic").count().collect()]
    if len(classes) < 2:
        return network, {}
    parts = max(1, round(sum(classes) * (1 - 1 / CALIBRATING) / training.part))
    spot = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(CALIBRATING * parts))
    part = F.when(spot >= parts, spot % parts).otherwise(-1)  # -1 calibrates
    known = known.withColumn("part", part)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = docs.select(
        F.col("doc_id").cast("string").alias("key"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(lang, F.lit("")).alias("lang")
    ).withColumn("part", part)

    def chosen(which: Column) -> tuple[DataFrame, DataFrame]:
        own = known.where(which)
        return with_marks(texts.where(which), own, sum(classes)), own

    learn(network, *chosen(F.col("part") == 0), training, training.steps)
    if parts > 1:
        learn(network, *chosen(F.col("part") > 0), training)
    return network, calibrate(network, *chosen(F.col("part") < 0), training)


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic``, by the threshold of the row's language.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) for some of the documents.
    The network sees the words of the whole text and nothing else. NULL and
    empty texts have no words and all get the same low score. Without labels of
    both classes scores mean nothing and are 0.5. Columns of ``docs`` pass
    through, except those named as an added one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    network, thresholds = fit(docs, labels, training)
    score = _scorer(spark.sparkContext.broadcast(network))
    limit = F.lit(0.5)
    if "lang" in docs.columns:
        for lang, threshold in thresholds.items():
            limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    scored = docs.withColumn("score", score(F.coalesce("text", F.lit(""))))
    return scored.withColumn("toxic", F.col("score") >= limit)
