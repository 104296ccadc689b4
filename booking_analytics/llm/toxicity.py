"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as two vectors: one of its own, and the mean of its
character n-grams' vectors, by which it knows spellings that it was not trained
on. Texts are read in overlapping windows, forwards and backwards. In each
window, attention weighs the words' states, and their weighted mean gives the
window's score. A text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booking_analytics.llm.storage import corpus_table
from booking_analytics.llm.words import Words, code_points, gram_keys, slices, split

#: Documents of each label, at most about so many, that the network is trained on.
TRAINING_DOCS = 1_500
THRESHOLD, SURE = 0.7, 0.9
WINDOW, STRIDE = 128, 96
WORD_ROWS, GRAM_ROWS, WIDTH, HIDDEN = 1 << 15, 1 << 16, 8, 8
GRAMS = (4, 5)
BATCH, EPOCHS, RATE, WORD_RATE = 384, 3, 0.015, 0.2
#: A small training set is gone through more often, until the network was adjusted so many times.
STEPS = 120
#: Words and n-grams seen less often in training keep their first vectors, lest the network learn single texts by heart.
RARE = 20
#: Windows that are scored in one go.
SCORED = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Inputs:
    """What the network sees of some distinct words: rows of the word table, and of the n-gram table by word."""

    word: np.ndarray
    gram: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, types: pa.Array) -> Inputs:
        lower = pc.utf8_lower(types)
        trimmed = pc.replace_substring_regex(lower, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
        points, starts = code_points(pc.binary_join_element_wise("<", trimmed, ">", ""))
        found = [gram_keys(points, starts, n) for n in GRAMS]
        gram, owner = (np.concatenate(x) for x in zip(*found))
        place = np.arange(len(points)) - np.repeat(starts[:-1], np.diff(starts))
        factors = np.cumprod(np.full(place.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
        powers = (points + np.uint64(7)) * factors[place]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers)])
        word = total[starts[1:]] - total[starts[:-1]]
        word ^= word >> np.uint64(32)
        return cls((word & np.uint64(WORD_ROWS - 1)).astype(np.int32), (gram & np.uint64(GRAM_ROWS - 1)).astype(np.int32), owner.astype(np.int32))

    def ordered(self) -> Inputs:
        """The same with the n-grams in the order of their words, as ``take`` needs them."""
        order = np.argsort(self.owner, kind="stable")
        return Inputs(self.word, self.gram[order], self.owner[order])

    def take(self, rows: np.ndarray) -> Inputs:
        """The inputs of the words ``rows`` alone."""
        first = np.searchsorted(self.owner, rows)
        count = np.searchsorted(self.owner, rows, side="right") - first
        place = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return Inputs(self.word[rows], self.gram[place], np.repeat(np.arange(len(rows)), count))


class Network:
    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)

        def normal(*shape: int, scale: float = 0.3) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        self.words, self.grams = normal(WORD_ROWS, WIDTH, scale=0.1), normal(GRAM_ROWS, WIDTH, scale=0.1)
        #: Both directions' weights side by side: update gate, reset gate, new state.
        self.weights = {
            "input": normal(2, 2 * WIDTH, 3 * HIDDEN),
            "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "state": normal(2, HIDDEN, 3 * HIDDEN),
            "attention": normal(2 * HIDDEN, scale=0.1),
            "output": normal(2 * HIDDEN),
            "output_bias": np.zeros(1, np.float32),
        }

    def embed(self, inputs: Inputs) -> np.ndarray:
        counts = np.bincount(inputs.owner, minlength=len(inputs.word))
        vectors = self.grams[inputs.gram]
        mean = np.stack([np.bincount(inputs.owner, vectors[:, i], minlength=len(counts)) for i in range(WIDTH)], axis=1)
        return np.concatenate([self.words[inputs.word], mean / np.maximum(counts, 1)[:, None]], axis=1).astype(np.float32)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What each distinct word adds to the gates, by direction."""
        return vectors @ self.weights["input"] + self.weights["bias"]

    def read(self, projected: np.ndarray, codes: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple:
        """States (word, window, unit) of both directions for windows of word ``codes`` (word, window)."""
        length, n = codes.shape
        states, steps = np.empty((length, n, 2 * HIDDEN), np.float32), ([], [])
        for way, order in enumerate((range(length), range(length - 1, -1, -1))):
            h, table, weights = np.zeros((n, HIDDEN), np.float32), projected[way], self.weights["state"][way]
            for t in order:
                x, u = table[codes[t]], h @ weights
                gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
                z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
                if keep:
                    steps[way].append((t, h, z, r, new, u[:, 2 * HIDDEN :]))
                h = h + mask[t][:, None] * (1 - z) * (new - h)
                states[t, :, way * HIDDEN : (way + 1) * HIDDEN] = h
        return states, steps

    def pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows' scores, their pooled states, and the attention to each word."""
        weight = np.where(mask > 0, states @ self.weights["attention"], -np.inf)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return _sigmoid(pooled @ self.weights["output"] + self.weights["output_bias"]), pooled, weight

    def gradients(self, vectors: np.ndarray, codes: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the windows' mean cross entropy by weights, and by the distinct words' vectors."""
        weights = self.weights
        states, steps = self.read(self.project(vectors), codes, mask, keep=True)
        scores, pooled, attention = self.pool(states, mask)
        error = ((scores - labels) / len(labels)).astype(np.float32)
        by_pooled = error[:, None] * weights["output"]
        by_attention = attention * (np.einsum("tbh,bh->tb", states, by_pooled) - (pooled * by_pooled).sum(1))
        by_states = attention[:, :, None] * by_pooled + by_attention[:, :, None] * weights["attention"]
        found = {"output": error @ pooled, "output_bias": error.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", by_attention, states)}
        by_input, by_bias, by_state = (np.zeros_like(weights[x]) for x in ("input", "bias", "state"))
        by_vectors = np.zeros_like(vectors)
        for way in (0, 1):
            by_gates = np.zeros((*codes.shape, 3 * HIDDEN), np.float32)
            by_h = np.zeros((codes.shape[1], HIDDEN), np.float32)
            for t, h, z, r, new, u in reversed(steps[way]):
                by_h = by_h + by_states[t, :, way * HIDDEN : (way + 1) * HIDDEN]
                step = by_h * mask[t][:, None]
                by_new = step * (1 - z) * (1 - new**2)
                by_z = step * (h - new) * z * (1 - z)
                by_r = by_new * u * r * (1 - r)
                by_gates[t] = np.concatenate([by_z, by_r, by_new], axis=1)
                by_u = np.concatenate([by_z, by_r, by_new * r], axis=1)
                by_state[way] += h.T @ by_u
                by_h = by_h - step * (1 - z) + by_u @ weights["state"][way].T
            flat, order = codes.ravel(), np.argsort(codes.ravel(), kind="stable")
            used, first = np.unique(flat[order], return_index=True)
            by_word = np.add.reduceat(by_gates.reshape(-1, 3 * HIDDEN)[order], first)
            by_input[way], by_bias[way, 0] = vectors[used].T @ by_word, by_word.sum(0)
            by_vectors[used] += by_word @ weights["input"][way].T
        return found | {"input": by_input, "bias": by_bias, "state": by_state}, by_vectors

    def scores(self, found: Words) -> np.ndarray:
        """The score of each text's worst window, 0 for texts without words."""
        result = np.zeros(len(found.starts) - 1)
        if not len(found.types):
            return result
        projected = self.project(self.embed(Inputs.of(found.types)))
        for owner, codes, mask in windows(found, SCORED):
            states, _ = self.read(projected, codes, mask)
            np.maximum.at(result, owner, self.pool(states, mask)[0])
        return result


def windows(found: Words, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All overlapping windows, about equally long ones together: their texts, word codes and masks."""
    size = np.diff(found.starts)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(size)), count)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    length = np.minimum(WINDOW, size[owner] - first)
    order = np.argsort(length, kind="stable")
    for at in range(0, len(order), n):
        own = order[at : at + n]
        steps = np.arange(length[own].max())[:, None]
        mask = steps < length[own]
        place = np.where(mask, found.starts[owner[own]] + first[own] + steps, 0)
        yield owner[own], found.codes[place], mask.astype(np.float32)


def train(texts: list[str], labels: np.ndarray, seed: int = 1) -> Network:
    """A network trained on ``texts`` (0 or 1 by ``labels``).

    Not every window of a toxic text is toxic. After the first pass, a toxic
    text's windows count only where the network finds them toxic by now, its
    worst window always. The worst of many windows scores high by chance, so in
    the end all scores are lowered as far as leaves nearly all toxic texts at
    ``SURE`` or above.
    """
    network, draw = Network(seed), np.random.default_rng(seed)
    found = split(pa.array(texts, pa.string()))
    inputs = Inputs.of(found.types).ordered()
    parts = list(windows(found, BATCH))
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in network.weights.items()}
    seen = np.bincount(found.codes, minlength=len(found.types))
    common = (
        np.bincount(inputs.word, seen, minlength=WORD_ROWS) >= RARE,
        np.bincount(inputs.gram, seen[inputs.owner], minlength=GRAM_ROWS) >= RARE,
    )
    squares = np.full(WORD_ROWS, 1e-8, np.float32), np.full(GRAM_ROWS, 1e-8, np.float32)
    scores, worst, step = [np.ones(len(owner)) for owner, _, _ in parts], np.zeros(len(texts)), 0
    for _ in range(max(EPOCHS, -(-STEPS // max(len(parts), 1)))):
        for i in draw.permutation(len(parts)):
            owner, codes, mask = parts[i]
            counts = (labels[owner] == 0) | (scores[i] >= np.minimum(0.5, worst[owner]))
            if not counts.any():
                continue
            owner, codes, mask = owner[counts], codes[:, counts], mask[:, counts]
            used, place = np.unique(codes, return_inverse=True)
            own = inputs.take(used)
            vectors, codes = network.embed(own), place.reshape(codes.shape)
            found_by, by_vectors = network.gradients(vectors, codes, mask, labels[owner])
            step += 1
            for name, gradient in found_by.items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                network.weights[name] -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            counts = np.maximum(np.bincount(own.owner, minlength=len(used)), 1)
            by_grams = (by_vectors[:, WIDTH:] / counts[:, None])[own.owner]
            for table, rows, gradient, square, learns in (
                (network.words, own.word, by_vectors[:, :WIDTH], squares[0], common[0]),
                (network.grams, own.gram, by_grams, squares[1], common[1]),
            ):
                rows, place = np.unique(rows, return_inverse=True)
                total = np.stack([np.bincount(place, gradient[:, j]) for j in range(WIDTH)], axis=1).astype(np.float32)
                rows, total = rows[learns[rows]], total[learns[rows]]
                square[rows] += (total**2).mean(1)
                table[rows] -= WORD_RATE * total / np.sqrt(square[rows])[:, None]
        projected, worst = network.project(network.embed(inputs)), np.zeros(len(texts))
        scores = [network.pool(network.read(projected, codes, mask)[0], mask)[0] for _, codes, mask in parts]
        for (owner, _, _), score in zip(parts, scores):
            np.maximum.at(worst, owner, score)
    toxic = np.clip(worst[labels == 1], 1e-6, 1 - 1e-6)
    spare = np.quantile(np.log(toxic / (1 - toxic)), 0.01) - np.log(SURE / (1 - SURE))
    network.weights["output_bias"] -= np.float32(max(spare, 0))
    return network


def train_on(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", max_docs: int = TRAINING_DOCS) -> Network | None:
    """A network trained on about ``max_docs`` rows of each label, chosen by a hash of their id.

    The ids are chosen among ``labels`` first, so only the texts of these few
    documents are gathered. Rows whose text or label is NULL are left out. None if
    a label has no rows.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)").distinct()
    sizes = dict(rows.groupBy("label").count().collect())
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    rate = F.when(F.col("label") == 1, max_docs / sizes[1]).otherwise(max_docs / sizes[0])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(rows.where(draw < rate)), "id").toPandas().sort_values(["id", "text", "label"])
    return train(sample["text"].tolist(), sample["label"].to_numpy()) if sample["label"].nunique() == 2 else None


def toxicity(text: str | Column, network: Network | None) -> Column:
    """Score from 0 to 1 of a text column: 0 for NULL and blank texts, and for all if there is no network."""
    if network is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [network.scores(split(part)) for part in slices(texts)]
        return pa.array(np.concatenate(parts or [np.empty(0)]), pa.float64())

    return scored(text)


def is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; those with crc32(doc_id) mod 3 = 1 are held out of training."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", is_held_out().alias("held_out"))
    labels = corpus_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    network = train_on(docs.where("not held_out"), labels.where(~is_held_out()))
    scored = docs.select("doc_id", "held_out", toxicity("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
