"""Masked pseudo-likelihood of documents under a small network trained on the corpus itself.

The network sees two words on either side of a masked one and predicts it; a document's score is the
sum of the log-probabilities of all its words, each predicted from both sides. Words are known by their
hash, in `GROUPS` groups of `GROUPS`; the network predicts the group, then the word within it.

Training masks every word of every document once, an equal share in each round. Each task trains its own copy on its documents, and
the copies are averaged by the number of words they saw, round after round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.llm.rolling import mixed
from bondlake.llm.shingles import in_parts, word_hashes

GROUPS = 64
WORDS = GROUPS * GROUPS
SIDE = 2
WIDTH, HIDDEN = 16, 32
#: Training rounds; each masks one word in so many, and together they mask all.
ROUNDS = 2
#: Masked words of one training step.
STEP = 1024
#: Words scored at once.
BATCH = 8192

SHAPES = {"words": (WORDS + 1, WIDTH), "inner": (2 * SIDE * WIDTH + 1, HIDDEN), "outer": (HIDDEN + 1, 2 * GROUPS), "within": (GROUPS, GROUPS)}


def split_weights(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([a * b for a, b in SHAPES.values()])
    return {k: part.reshape(s) for (k, s), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}


def first_weights(seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.normal(0, s[0] ** -0.5 if k != "words" else 0.3, s).ravel() for k, s in SHAPES.items()]).astype(np.float32)


def contexts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts, the words around each (WORDS beyond a text's ends), and words per text."""
    hashes, counts = word_hashes(texts)
    words = (hashes >> np.uint64(52)).astype(np.int64) % WORDS
    ends = np.repeat(np.cumsum(counts), counts)
    starts = ends - np.repeat(counts, counts)
    around = np.empty((len(words), 2 * SIDE), np.int64)
    at = np.arange(len(words))
    for k, step in enumerate([*range(-SIDE, 0), *range(1, SIDE + 1)]):
        there = (at + step >= starts) & (at + step < ends)
        around[:, k] = np.where(there, words[np.clip(at + step, 0, max(0, len(words) - 1))], WORDS)
    return words, around, counts


def predict(w: dict[str, np.ndarray], words: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's inputs and hidden units, and how much speaks for every group and every word in its group.

    Words lie along the last axis, so that sums over groups add whole rows. The exponents of the result, at
    most 0, are in proportion to the probabilities.
    """
    seen = w["words"].take(around, 0).reshape(len(around), -1)
    hidden = np.tanh(w["inner"][:-1].T @ seen.T + w["inner"][-1][:, None])
    out = (w["outer"][:-1].T @ hidden + w["outer"][-1][:, None]).reshape(2, GROUPS, -1)
    out[1] += w["within"].T.take(words // GROUPS, 1)
    out -= out.max(1, keepdims=True)
    return seen, hidden, out


def log_probabilities(w: dict[str, np.ndarray], words: np.ndarray, around: np.ndarray) -> np.ndarray:
    out = [np.empty(0)]
    for a in range(0, len(words), BATCH):
        x = words[a : a + BATCH]
        _, _, found = predict(w, x, around[a : a + BATCH])
        true = found[[[0], [1]], np.stack([x // GROUPS, x % GROUPS]), np.arange(len(x))]
        out.append((true - np.log(np.exp(found, out=found).sum(1))).sum(0))
    return np.concatenate(out)


def learn(w: dict[str, np.ndarray], seen: dict[str, np.ndarray], words: np.ndarray, around: np.ndarray, rate: float = 0.05) -> None:
    """One step of gradient descent with a rate for each weight."""
    inputs, hidden, found = predict(w, words, around)
    at, n = np.arange(len(words)), np.float32(len(words))
    wrong = np.exp(found, out=found)
    wrong /= wrong.sum(1, keepdims=True) * n
    wrong[0, words // GROUPS, at] -= 1 / n
    wrong[1, words % GROUPS, at] -= 1 / n
    both = wrong.reshape(2 * GROUPS, -1)
    back = (w["outer"][:-1] @ both) * (1 - hidden**2)
    slopes = {"outer": np.vstack([hidden @ both.T, both.sum(1)]), "inner": np.vstack([inputs.T @ back.T, back.sum(1)])}
    slopes["within"] = (wrong[1] @ np.eye(GROUPS, dtype=np.float32)[words // GROUPS]).T
    to_words = (w["inner"][:-1] @ back).reshape(2 * SIDE, WIDTH, -1).transpose(1, 0, 2).reshape(WIDTH, -1)
    places = around.T.ravel()
    slopes["words"] = np.array([np.bincount(places, column, WORDS + 1) for column in to_words], np.float32).T
    for name, slope in slopes.items():
        seen[name] += slope**2
        w[name] -= rate * slope / np.sqrt(seen[name])


def train(docs: DataFrame) -> np.ndarray:
    """Weights fitted to all documents; only the model itself comes to the driver."""
    weights = first_weights()
    for turn in range(ROUNDS):

        def copies(it, start=weights, turn=turn) -> Iterator[pa.RecordBatch]:
            flat, used = start.copy(), 0
            w = split_weights(flat)
            seen = {k: np.full(s, 1e-8, np.float32) for k, s in SHAPES.items()}
            for batch in it:
                for part in in_parts(t.as_py() for t in batch.column("text")):
                    words, around, counts = contexts(part)
                    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
                    masked = np.flatnonzero(mixed(place.astype(np.uint64)) % np.uint64(ROUNDS) == turn)
                    np.random.default_rng(turn).shuffle(masked)
                    for a in range(0, len(masked), STEP):
                        learn(w, seen, words[masked[a : a + STEP]], around[masked[a : a + STEP]])
                    used += len(masked)
            if used:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat.astype(float) * used), pa.array(np.full(len(flat), used))],
                    ["place", "value", "words"],
                )

        mean = docs.select("text").mapInArrow(copies, "place int, value double, words long").groupBy("place").agg(
            (F.sum("value") / F.sum("words")).alias("value")
        )
        if rows := mean.collect():  # as many as the network has weights
            weights = np.array([r["value"] for r in sorted(rows)], np.float32)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on all documents, then score each by how well its words are predicted from both sides.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns one row per input row: `doc_id`,
    `n_words`, `log_likelihood` (the sum over all words) and `mean_log_likelihood`. A text that is null
    or has no word has the sum 0 and a null mean.
    """
    weights = train(docs)

    def batches(it):
        w = split_weights(weights)
        for batch in it:
            sizes, sums = [np.empty(0, np.int64)], [np.empty(0)]
            for part in in_parts(t.as_py() for t in batch.column("text")):
                words, around, counts = contexts(part)
                total = np.concatenate([[0], np.cumsum(log_probabilities(w, words, around))])
                ends = np.cumsum(counts)
                sizes.append(counts)
                sums.append(total[ends] - total[ends - counts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums))], ["doc_id", "n_words", "log_likelihood"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, n_words long, log_likelihood double").withColumn(
        "mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    )
