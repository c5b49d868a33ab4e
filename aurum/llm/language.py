"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions, labels every
position and pools the positions' probabilities into one answer per document.
It is trained in numpy by backpropagation through time on a bounded sample of
labelled texts and sent to the executors, where it reads whole texts.

Long texts are cut into windows of 128 bytes that run side by side; the state
starts anew in each.  Gates use the curve x / (1 + |x|), which costs far less
than the exponential and trains as well here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.words import blocks, text_bytes

UNKNOWN = "und"
#: Share of the way from a mere guess among the languages to certainty that a text must reach to count as one of them.
LEAST_CERTAINTY = 0.05
WINDOW = 128
ROWS = 2048
RESULT = "struct<lang:string,score:double>"


def _curve(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place."""
    x /= np.abs(x) + 1
    return x


class ByteNetwork:
    """One recurrent layer per direction and a softmax over ``labels`` at each byte."""

    def __init__(self, labels: list[str], hidden: int = 6, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        small = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {"out": small(len(labels), 2 * hidden), "bias": np.zeros((len(labels), 1), np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": small(256, 3 * hidden), f"{way}_state": small(3 * hidden, hidden)}

    def _read(self, x: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States (position, unit, text) after each of the rows of ``x`` (position, text)."""
        inp, rec, n = self.weights[f"{way}_in"], self.weights[f"{way}_state"], self.hidden
        state = np.zeros((n, x.shape[1]), inp.dtype)
        out = np.empty((len(x), n, x.shape[1]), inp.dtype)
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            a, g = inp[x[t]].T, rec @ state
            gates = _curve(a[: 2 * n] + g[: 2 * n])
            gates *= 0.5
            gates += 0.5
            keep, reset = gates[:n], gates[n:]
            new = _curve(a[2 * n :] + reset * g[2 * n :])
            if trace is not None:
                trace.append((t, state, keep, reset, new, g[2 * n :]))
            state = new + keep * (state - new)
            out[t] = state
        return out

    def _chances(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        n, out = self.hidden, self.weights["out"]
        z = out[:, :n] @ ahead + out[:, n:] @ back + self.weights["bias"]
        z -= z.max(1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(1, keepdims=True)
        return z

    def positions(self, x: np.ndarray) -> np.ndarray:
        """Probability of each label at each position: (position, label, text)."""
        return self._chances(self._read(x, "ahead"), self._read(x, "back"))

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean cross-entropy over all positions of the windows ``x`` with labels ``y``."""
        n, w = self.hidden, self.weights
        traces: dict[str, list] = {"ahead": [], "back": []}
        states = [self._read(x, way, traces[way]) for way in traces]
        error = self._chances(*states)
        error[:, y, np.arange(x.shape[1])] -= 1
        error /= x.size
        slope = {"out": np.tensordot(error, np.concatenate(states, 1), ((0, 2), (0, 2))), "bias": error.sum((0, 2))[:, None]}
        back = w["out"].T @ error
        for k, way in enumerate(traces):
            rec = w[f"{way}_state"]
            carry = np.zeros((n, x.shape[1]), rec.dtype)
            to_rec, to_in = np.zeros_like(rec), np.empty((len(x), 3 * n, x.shape[1]), rec.dtype)
            for t, before, keep, reset, new, g in reversed(traces[way]):
                d = carry + back[t, k * n : (k + 1) * n]
                d_new = d * (1 - keep) * (1 - np.abs(new)) ** 2
                d_keep = d * (before - new) * 0.5 * (1 - np.abs(2 * keep - 1)) ** 2
                d_reset = d_new * g * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
                d_g = np.concatenate([d_keep, d_reset, d_new * reset])
                to_in[t] = np.concatenate([d_keep, d_reset, d_new])
                to_rec += d_g @ before.T
                carry = d * keep + rec.T @ d_g
            slope[f"{way}_state"] = to_rec
            slope[f"{way}_in"] = np.stack([np.bincount(x.ravel(), to_in[:, j].ravel(), 256) for j in range(3 * n)], 1)
        return slope

    def fit(self, texts: list[bytes], labels: list[str], steps: int = 500, batch: int = 64, span: int = 64, rate: float = 0.02, seed: int = 7) -> None:
        """Adam steps on random windows; every label is drawn equally often."""
        rng = np.random.default_rng(seed)
        by = [[np.frombuffer(t, np.uint8) for t, own in zip(texts, labels) if own == label] for label in self.labels]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            y = rng.integers(len(self.labels), size=batch)
            x = np.zeros((span, batch), np.uint8)
            for j, label in enumerate(y):
                text = by[label][rng.integers(len(by[label]))]
                at = rng.integers(max(1, len(text) - span + 1))
                part = text[at : at + span]
                x[: len(part), j] = part
            for k, g in self.gradient(x, y).items():
                mean[k] = (0.9 * mean[k] + 0.1 * g).astype(np.float32)
                square[k] = (0.99 * square[k] + 0.01 * g * g).astype(np.float32)
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                self.weights[k] = (self.weights[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Mean probability of each label over all bytes of each whole text; 0 for an empty one."""
        raw, at = text_bytes(texts)
        size = np.diff(at)
        parts = -(-size // WINDOW)
        owner = np.repeat(np.arange(len(size)), parts)
        start = at[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * WINDOW
        length = np.minimum(at[1:][owner] - start, WINDOW)
        data = np.append(np.frombuffer(raw, np.uint8), np.zeros(WINDOW, np.uint8))
        total = np.zeros((len(size), len(self.labels)))
        order = np.argsort(length, kind="stable")
        for a in range(0, len(order), ROWS):
            rows = order[a : a + ROWS]
            longest = int(length[rows].max())
            place = np.arange(longest)[:, None]
            real = place < length[rows]
            x = np.where(real, data[start[rows] + place], 0).astype(np.uint8)
            p = self.positions(x)
            p *= real[:, None]
            for j, own in enumerate(p.sum(0)):
                total[:, j] += np.bincount(owner[rows], own, len(size))
        return total / np.maximum(size, 1)[:, None]


#: Windows drawn from each text to learn from, and their characters.
SAMPLE_WINDOWS, SAMPLE_WINDOW = 32, 96


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def sample(docs: DataFrame, text_col: str, lang_col: str, per_language: int) -> list[tuple[str, str]]:
    """(language, window) for windows from ``per_language`` distinct texts of each language, or of all if there are fewer.

    Each text gives the same number of windows, drawn from all over the whole
    text, so what comes together is bounded however long texts are.
    Those with the least hashes are taken, so the sample is the same on each
    run and copies of a text count once.  The estimated number of distinct
    texts only bounds how many rows are looked at.
    """
    docs = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col, F.lit("sample")).alias("key"))
    counts = {r[0]: r[1] for r in docs.groupBy("lang").agg(F.approx_count_distinct("key")).collect()}
    if not counts:
        return []
    part = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 2 * per_language / max(n, 1)))])
    place = F.shiftrightunsigned("key", 11)
    last = F.greatest(F.length("text") - SAMPLE_WINDOW, F.lit(0)) + 1
    windows = F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_WINDOWS)), lambda i: F.substring("text", (F.pmod(F.xxhash64("key", i), last) + 1).cast("int"), F.lit(SAMPLE_WINDOW)))
    drawn = docs.filter(place < part[F.col("lang")] * float(1 << 53)).select("lang", place.alias("place"), windows.alias("windows"))
    taken: dict[str, list[list[str]]] = {k: [] for k in sorted(counts)}
    for lang, _, own in sorted(drawn.groupBy("lang", "place").agg(F.min("windows")).collect()):
        taken[lang] += [own] if len(taken[lang]) < per_language else []
    return [(lang, window) for lang, texts in taken.items() for own in texts for window in own]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400) -> ByteNetwork | None:
    """A network trained on up to ``per_language`` distinct whole texts of each language.

    Rows without text or language teach nothing.  None if there is no other row.
    """
    rows = sample(docs, text_col, lang_col, per_language)
    if not rows:
        return None
    network = ByteNetwork(sorted({r[0] for r in rows}))
    network.fit([r[1].encode() for r in rows], [r[0] for r in rows])
    return network


def least_score(network: ByteNetwork) -> float:
    """Score below which the network can't tell a text's language.

    A guess among n languages has the score 1 / n.  Clean texts are far above
    it, even single words; texts that fit all languages equally stay near it.
    """
    n = len(network.labels)
    return (1 + LEAST_CERTAINTY * (n - 1)) / n if n > 1 else 0.5


def drop_unidentified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without texts that hold no letter or whose language can't be told.

    If no row has a language to learn from, all texts with letters stay.
    """
    network = train(docs, text_col, lang_col)
    if network is None:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    return docs.filter(predictor(network)(text_col)["score"] >= least_score(network))


def predictor(network: ByteNetwork | None):
    """Column function: text to (lang, score).

    Null, empty and letterless texts give ``und`` with score 0, and so does
    every text if there was nothing to learn from.
    """

    @F.arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        langs: list[str] = []
        scores: list[float] = []
        for a, b in blocks(texts):
            own = texts.slice(a, b - a)
            letters = [network is not None and _has_letter(t.as_py()) for t in own]
            if any(letters):
                p = network.documents(own)
                best = p.argmax(1)
            for i, known in enumerate(letters):
                langs.append(network.labels[best[i]] if known else UNKNOWN)
                scores.append(min(1.0, float(p[i, best[i]])) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict
