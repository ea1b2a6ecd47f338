"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions, gives every position a
probability for each language, and a document the mean over its letters. Its
cell has one gate: ``h += gate(x, h) * (candidate(x, h) - h)``. Long texts are
read in windows of equal length that advance together, each starting afresh, so
every byte of every text is labelled.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.llm.quality import held_out
from fieldtrail.llm.texts import LOWER, keep_rows, slices, text_bytes

WINDOW = 64
STATE = 8
TOGETHER = 4096
TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 6
KEEP_AT = 0.5
SURE_LETTERS = 100
UNKNOWN = "und"

LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[97:123] = LETTER_BYTES[65:91] = LETTER_BYTES[128:] = True
ASCII_LETTERS = LETTER_BYTES & (np.arange(256) < 128)


@dataclass
class Network:
    """Per direction: byte codes and state weights of gate and candidate; then the labels' weights."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def fresh_weights(labels: int, state: int = STATE, seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    out = {"out": rng.normal(0, 0.3, (2 * state, labels)), "bias": np.zeros(labels)}
    for way in "fb":
        out |= {f"{way}_gate": rng.normal(0.3, 0.1, (256, state)), f"{way}_code": rng.normal(0, 0.4, (256, state)),
                f"{way}_gate_h": rng.normal(0, 0.1, (state, state)), f"{way}_code_h": rng.normal(0, 0.2, (state, state))}
    return {k: v.astype(np.float32) for k, v in out.items()}


def run_states(steps: np.ndarray, w: dict[str, np.ndarray], way: str, saved: list | None = None) -> np.ndarray:
    """The state after each byte, in reading order: steps by windows by state size."""
    length, many = steps.shape
    gate_x, code_x, gate_h, code_h = (w[f"{way}_{k}"] for k in ("gate", "code", "gate_h", "code_h"))
    states = np.zeros((length + 1, many, gate_h.shape[0]), np.float32)
    own = np.empty_like(states[0])
    for t in range(length):
        h, new = states[t], states[t + 1]
        gate = h @ gate_h
        gate += np.take(gate_x, steps[t], axis=0, out=own, mode="clip")
        code = np.matmul(h, code_h, out=new)
        code += np.take(code_x, steps[t], axis=0, out=own, mode="clip")
        if saved is not None:
            saved.append(((gate > 0) & (gate < 1), np.abs(code) < 1))
        np.clip(gate, 0, 1, out=gate)
        np.clip(code, -1, 1, out=code)
        if saved is not None:
            saved[-1] += (gate, code.copy())
        code -= h
        code *= gate
        code += h
    return states


def both_states(steps: np.ndarray, w: dict[str, np.ndarray], saved: dict[str, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
    forward = run_states(steps, w, "f", None if saved is None else saved["f"])
    backward = run_states(steps[::-1], w, "b", None if saved is None else saved["b"])
    return forward, backward


def position_chances(forward: np.ndarray, backward: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Each position's probability of each language: languages by steps by windows."""
    half, shape = forward.shape[2], backward[1:].shape[:2]
    logits = w["out"][:half].T @ forward[1:].reshape(-1, half).T
    logits = logits.reshape(-1, *shape)
    logits += (w["out"][half:].T @ backward[1:].reshape(-1, half).T).reshape(-1, *shape)[:, ::-1]
    logits += w["bias"][:, None, None]
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


def gradients(steps: np.ndarray, labels: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Backpropagation through time of the mean log loss over all letter positions."""
    saved: dict[str, list] = {"f": [], "b": []}
    forward, backward = both_states(steps, w, saved)
    half = forward.shape[2]
    error = position_chances(forward, backward, w)
    error[labels, :, np.arange(steps.shape[1])] -= 1
    error *= LETTER_BYTES[steps] / np.float32(max(1, LETTER_BYTES[steps].sum()))
    error = np.moveaxis(error, 0, 2)
    flat = error.reshape(-1, error.shape[2])
    out = {"bias": flat.sum(axis=0), "out": np.concatenate([forward[1:].reshape(-1, half).T @ flat, backward[:0:-1].reshape(-1, half).T @ flat])}
    for way, states, wrong, order in (("f", forward, error @ w["out"][:half].T, steps), ("b", backward, (error @ w["out"][half:].T)[::-1], steps[::-1])):
        gate_h, code_h = w[f"{way}_gate_h"], w[f"{way}_code_h"]
        to_gate, to_code = np.zeros_like(states[1:]), np.zeros_like(states[1:])
        carry = np.zeros_like(states[0])
        for t in range(len(order) - 1, -1, -1):
            gate_open, code_open, gate, code = saved[way][t]
            carry += wrong[t]
            to_gate[t] = carry * (code - states[t]) * gate_open
            to_code[t] = carry * gate * code_open
            carry = carry * (1 - gate) + to_gate[t] @ gate_h.T + to_code[t] @ code_h.T
        before = states[:-1].reshape(-1, half).T
        for name, delta in (("gate", to_gate.reshape(-1, half)), ("code", to_code.reshape(-1, half))):
            out[f"{way}_{name}_h"] = before @ delta
            out[f"{way}_{name}"] = np.stack([np.bincount(order.ravel(), delta[:, k], 256) for k in range(half)], axis=1)
    return out


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], *, rounds: int = 500, together: int = 256, rate: float = 0.02, seed: int = 5) -> Network:
    """Fit a network to windows of bytes (one per row), drawing every language equally often."""
    w, rng = fresh_weights(len(languages), seed=seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    members = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, rounds + 1 if len(languages) > 1 else 1):
        drawn = rng.integers(0, len(languages), together)
        rows = np.array([members[k][int(u * len(members[k]))] for k, u in zip(drawn, rng.random(together))])
        slope = gradients(np.ascontiguousarray(windows[rows].T), labels[rows], w)
        pace = rate * min(1, 2 * (1 - step / (rounds + 1)))
        for k, g in slope.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    return Network(languages, {k: v.astype(np.float32) for k, v in w.items()})


def window_places(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``WINDOW`` bytes begins that all texts are cut into, and its text's index."""
    many = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(many)), many)
    return offsets[:-1][owner] + (np.arange(len(owner)) - np.repeat(many.cumsum() - many, many)) * WINDOW, owner


def cut_windows(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows of lower-cased bytes from the given places; spaces follow where a text ends."""
    at = begins[:, None] + np.arange(WINDOW)
    outside = at >= ends[:, None]
    windows = LOWER[data[np.minimum(at, len(data) - 1)]]
    windows[outside] = 32
    return windows


def has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    filled = np.diff(offsets) > 0
    found = np.zeros(len(texts), bool)
    if filled.any():
        found[filled] = np.logical_or.reduceat(ASCII_LETTERS[data], offsets[:-1][filled])
    for i in np.flatnonzero(~found & filled):
        found[i] = any(unicodedata.category(c)[0] == "L" for c in set(texts[int(i)].as_py()))
    return found


def text_languages(texts: pa.Array, network: Network) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's likeliest language as an index (-1: no letter), its mean probability over the letters, and their bytes."""
    data, offsets = text_bytes(texts)
    begins, owner = window_places(offsets)
    sums = np.zeros((len(texts), len(network.languages)))
    for at in range(0, len(begins), TOGETHER):
        steps = np.ascontiguousarray(cut_windows(data, begins[at : at + TOGETHER], offsets[1:][owner[at : at + TOGETHER]]).T)
        chances = position_chances(*both_states(steps, network.weights), network.weights)
        chances *= LETTER_BYTES[steps]
        for k, pooled in enumerate(chances.sum(axis=1)):
            sums[:, k] += np.bincount(owner[at : at + TOGETHER], pooled, len(texts))
    total = sums.sum(axis=1)
    known = has_letter(texts) & (total > 0)
    return np.where(known, sums.argmax(axis=1), -1), np.where(known, np.minimum(sums.max(axis=1) / np.maximum(total, 1e-9), 1.0), 0.0), total


def fit_languages(documents: DataFrame, *, key: str = "doc_id", text: str = "text", language: str = "lang",
                  texts_per_language: int = TEXTS_PER_LANGUAGE, windows_per_text: int = WINDOWS_PER_TEXT) -> Network:
    """Learn from about ``texts_per_language`` documents of each language, a few windows of each.

    The windows are spread over the whole text. Documents held out of learning
    and rows without a language or text are never used.
    """
    usable = documents.where(~held_out(key, 5, 0) & F.col(language).isNotNull() & (F.length(text) > 0)) \
        .select(F.xxhash64(key).alias("draw"), F.col(text).alias("text"), F.col(language).alias("language"))
    counts = usable.groupBy("language").count().toPandas().sort_values("language")
    languages = counts["language"].tolist()
    if not languages:
        return Network([UNKNOWN], fresh_weights(1))
    shares = documents.sparkSession.createDataFrame([(l, k, min(1.0, texts_per_language / n)) for k, (l, n) in enumerate(zip(languages, counts["count"]))],
                                                    "language string, label int, share double")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column(1))
            begins, owner = window_places(offsets)
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            many = np.diff(first)
            rows = np.concatenate([a + np.unique(np.linspace(0, n - 1, min(n, windows_per_text)).astype(int)) for a, n in zip(first, many)])
            windows = cut_windows(data, begins[rows], offsets[1:][owner[rows]])
            yield pa.RecordBatch.from_arrays([pa.array(batch.column(0).to_numpy()[owner[rows]]), pa.array([w.tobytes() for w in windows], pa.binary())], ["label", "bytes"])

    drawn = F.pmod("draw", F.lit(1 << 20)) < F.col("share") * (1 << 20)
    rows = usable.join(F.broadcast(shares), "language").where(drawn).select("label", "text") \
        .mapInArrow(cut, "label int, bytes binary").toPandas().sort_values(["label", "bytes"])
    windows = np.frombuffer(b"".join(rows["bytes"]), np.uint8).reshape(-1, WINDOW)
    return train(windows, rows["label"].to_numpy(np.int64), languages)


def identify_languages(documents: DataFrame, network: Network, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of each whole text: key, held_out, lang_pred, score.

    One row comes out for each row that goes in. A text that is null, empty or
    without a letter is ``und`` with score 0.
    """
    names = np.array([*network.languages, UNKNOWN], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            best, scores, _ = text_languages(batch.column(2), network)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names[best], pa.string()), pa.array(scores)],
                                             ["key", "held_out", "lang_pred", "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.coalesce(held_out(key, 5, 0), F.lit(False)).alias("_held_out"), text) \
        .mapInArrow(identify, f"`{key}` {kind}, held_out boolean, lang_pred string, score double")


def keep_identified(documents: DataFrame, network: Network, *, text: str = "text", sure_letters: int = SURE_LETTERS) -> DataFrame:
    """The documents in a language that the network knows, with all their columns.

    Texts without a letter go, null and empty ones included, and so do those with
    no language likelier than not. A few letters can't show that a text is in no
    known language, so that second rule is for texts with at least
    ``sure_letters`` bytes of letters; 0 applies it to all.
    """

    def decide():
        def choose(texts: pa.Array) -> np.ndarray:
            best, scores, letters = text_languages(texts, network)
            return (best >= 0) & ((scores >= KEEP_AT) | (letters < sure_letters))

        return choose

    return keep_rows(documents, text, decide)
