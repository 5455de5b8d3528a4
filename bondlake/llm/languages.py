"""Language identification with a linear-chain conditional random field over words.

Each word's scores come from its affixes, its character n-grams and the word itself (a lexicon learned
with the rest); learned transitions tie neighbouring words together. Forward-backward gives every word
a probability for each language, so text that changes language is labelled word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.llm.rolling import Rolling, mixed

#: Rows of the weight table; features share rows by their hash.
BUCKETS = 1 << 16
#: Words that one chain labels; longer texts go on in the next chain.
CHAIN = 128
#: Words that a chain also looks at on either side, so that moves count between chains too.
MARGIN = 12
#: Words remembered by one Python worker; beyond it the memory is emptied and filled anew.
MEMO_WORDS = 150_000
#: Words labelled at once.
WORDS_AT_ONCE = 100_000
UNDETERMINED = "und"

#: Marks and digits that may stand around a word.
MARKS = "".join(chr(c) for c in range(33, 192) if not chr(c).isalpha()) + "‐‑‒–—―‘’‚“”„…‹›«»"
_letter = regex.compile(r"\p{L}")


def core(word: str) -> str:
    """A word in lower case without the marks around it; empty if it has no letter."""
    word = word.lower().strip(MARKS)
    return word if _letter.search(word) else ""


def features(cores: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for words (each not empty), and how many rows each word has.

    A word has a row for itself, for its first and last three characters, and for every trigram of the
    word between two border marks.
    """
    codes = np.frombuffer("".join(f"\x02{c}\x03" for c in cores).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(c) + 2 for c in cores])
    starts = np.concatenate([[0], ends[:-1]])
    text = Rolling(mixed(codes.astype(np.uint64)))
    trigrams = text.every(3)
    inside = np.ones(len(trigrams), bool)
    inside[ends[:-1] - 1] = inside[ends[:-1] - 2] = False
    of = np.repeat(np.arange(len(cores)), ends - starts)[: len(trigrams)][inside]
    whole = text.slices(starts, ends)
    first, last = text.slices(starts, np.minimum(starts + 4, ends)), text.slices(np.maximum(ends - 4, starts), ends)
    hashes = np.concatenate([whole, first, last, trigrams[inside]])
    order = np.argsort(np.concatenate([*[np.arange(len(cores))] * 3, of]), kind="stable")
    return (hashes[order] >> np.uint64(40)).astype(np.int64) % BUCKETS, ends - starts + 1


class Chain:
    """The field's weights: `words` (feature rows by language) and `moves` (from language to language)."""

    def __init__(self, languages: list[str], words: np.ndarray, moves: np.ndarray):
        self.languages, self.words, self.moves = languages, words, moves


class _Scores:
    """The scores of words, kept from text to text."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._cores = {"": -1}
        self._table = np.empty((0, self._weights.shape[1]), np.float32)

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, the scores of its words that have a letter."""
        if len(self._rows) > MEMO_WORDS:
            self._forget()
        words = {w: core(w) for w in set().union(*texts) - self._rows.keys()}
        if new := sorted(set(words.values()) - self._cores.keys()):
            self._cores.update(zip(new, range(len(self._cores) - 1, len(self._cores) + len(new))))
            rows, sizes = features(new)
            scores = np.add.reduceat(self._weights[rows], np.cumsum(sizes) - sizes)
            self._table = np.concatenate([self._table, scores])
        self._rows.update((w, self._cores[c]) for w, c in words.items())
        found = (np.array(list(map(self._rows.__getitem__, t)), np.int64) for t in texts)
        return [self._table[f[f >= 0]] for f in found]


def forward_backward(scores: np.ndarray, moves: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's language, and the expected number of moves between languages.

    `scores` is (chains, words, languages); `valid` marks the words that exist, which come first.
    """
    chains, length, n = scores.shape
    step = np.exp(moves - moves.max())
    local = np.exp(scores - scores.max(2, keepdims=True))
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        a = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = a / a.sum(1, keepdims=True)
    expected = np.zeros((n, n))
    for t in range(length - 2, -1, -1):
        follow = local[:, t + 1] * back[:, t + 1]
        b = follow @ step.T
        on = valid[:, t + 1, None]
        back[:, t] = np.where(on, b / b.sum(1, keepdims=True), 1)
        weight = np.where(on, ahead[:, t] / (ahead[:, t] * b).sum(1, keepdims=True), 0)
        expected += (weight.T @ follow) * step
    both = ahead * back
    return both / both.sum(2, keepdims=True), expected


def _chained(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of one text as chains, which of them exist, and which of them each chain labels."""
    first = np.arange(0, len(parts), CHAIN)[:, None]
    at = np.maximum(first - MARGIN, 0) + np.arange(CHAIN + 2 * MARGIN)
    valid = at < len(parts)
    return parts[np.minimum(at, len(parts) - 1)], valid, valid & (at >= first) & (at < first + CHAIN)


def train(lines: list[tuple[str, str]], rounds: int = 4, rate: float = 0.3, seed: int = 7) -> Chain:
    """Fit the field to (line, language) pairs.

    Lines of all languages follow each other in random order within the chains, so that the moves
    between languages are learned from places where the language does change.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in lines})
    n = len(languages)
    words, label = [], []
    for k in rng.permutation(len(lines)):
        found = [c for w in lines[k][0].split() if (c := core(w))]
        words += found
        label += [languages.index(lines[k][1])] * len(found)
    used = len(words) // CHAIN * CHAIN or len(words)
    length = min(CHAIN, used) or 1
    rows, sizes = features(words[:used]) if used else (np.empty(0, np.int64),) * 2
    ends = np.concatenate([[0], np.cumsum(sizes)])
    label = np.array(label[:used], np.int64)
    weights, moves = np.zeros((BUCKETS, n)), np.zeros((n, n))
    seen, seen_moves = np.full((BUCKETS, n), 1e-6), np.full((n, n), 1e-6)
    at_once = 128 * length
    for _ in range(rounds if used else 0):
        for a in rng.permutation(np.arange(0, used, at_once)):
            b = min(used, a + at_once)
            flat, of = rows[ends[a] : ends[b]], np.repeat(np.arange(b - a), sizes[a:b])
            scores = np.zeros((b - a, n))
            for k in range(n):
                scores[:, k] = np.bincount(of, weights[flat, k], b - a)
            shape = (-1, length, n)
            likely, expected = forward_backward(scores.reshape(shape), moves, np.ones((len(scores) // length, length), bool))
            truth = np.eye(n)[label[a:b]]
            slope = truth - likely.reshape(-1, n)
            t = truth.reshape(shape)
            slope_moves = np.einsum("cti,ctj->ij", t[:, :-1], t[:, 1:]) - expected
            for k in range(n):
                g = np.bincount(flat, slope[of, k], BUCKETS)
                seen[:, k] += g * g
                weights[:, k] += rate * g / np.sqrt(seen[:, k])
            seen_moves += slope_moves**2
            moves += rate * slope_moves / np.sqrt(seen_moves)
    return Chain(languages, weights.astype(np.float32), moves.astype(np.float32))


def sample_lines(labelled: DataFrame, most_lines: int) -> list[tuple[str, str]]:
    """About `most_lines` lines of text, as many from each language where it has them.

    Lines are taken by their hash, so the same rows give the same sample however they are stored.
    """
    lines = labelled.filter("lang is not null and text is not null").select("lang", F.explode(F.split("text", "\n")).alias("line"))
    counts = {r["lang"]: r["count"] for r in lines.groupBy("lang").count().collect()}  # a row per language
    share = most_lines / max(1, len(counts))
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("line"), F.lit(1_000_000)) < int(1_000_000 * min(1, share / n)))
    return sorted((r["line"], r["lang"]) for r in lines.filter(wanted).collect())


def label_languages(docs: DataFrame, model: Chain) -> DataFrame:
    """Predict each whole text's language from its words.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns one row per input row with
    `doc_id`, `lang_pred` (the language with the largest share of the words), `score` (that share) and
    `switches` (how often the most probable language changes from word to word). A text that is null or
    has no letter gives `und`, 0 and 0.
    """
    languages, weights, moves = model.languages, model.words, model.moves

    def judged(texts: list[np.ndarray]) -> list[tuple[str, float, int]]:
        parts = [_chained(s) for s in texts]
        chains, valid, own = (np.concatenate(p) for p in zip(*parts))
        likely, _ = forward_backward(chains, moves, valid)
        best = likely.argmax(2)
        changes = ((best[:, 1:] != best[:, :-1]) & own[:, 1:]).sum(1)
        likely *= own[:, :, None]
        firsts = np.cumsum([0, *(len(p[0]) for p in parts[:-1])])
        shares = np.add.reduceat(likely.sum(1), firsts, 0)
        shares /= shares.sum(1, keepdims=True)
        return [(languages[s.argmax()], float(s.max()), int(c)) for s, c in zip(shares, np.add.reduceat(changes, firsts))]

    def batches(it):
        scores = _Scores(weights)
        for batch in it:
            out = [(UNDETERMINED, 0.0, 0)] * len(batch)
            held, rows, size = [], [], 0
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                if languages and text and _letter.search(text):
                    held.append(text.split())
                    rows.append(row)
                    size += len(held[-1])
                if held and (size > WORDS_AT_ONCE or row == len(batch) - 1):
                    for r, found in zip(rows, judged(scores.of(held))):
                        out[r] = found
                    held, rows, size = [], [], 0
            lang, score, switches = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(switches, pa.int64())],
                ["doc_id", "lang_pred", "score", "switches"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, lang_pred string, score double, switches long")


def held_out() -> Column:
    """Whether a document takes no part in training: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, most_lines: int = 8_000) -> Chain:
    """Train on the labelled documents that are not held out; without any, the model has no languages."""
    return train(sample_lines(docs.filter(~held_out()), most_lines))


def identify(docs: DataFrame, most_lines: int = 8_000) -> DataFrame:
    """Train on at most about `most_lines` lines of labelled documents, then label every document.

    `docs` needs `doc_id`, `text` and `lang`. Returns `label_languages` of all rows, with `held_out`.
    """
    return label_languages(docs, learn(docs, most_lines)).withColumn("held_out", held_out())
