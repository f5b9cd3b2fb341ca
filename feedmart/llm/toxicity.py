"""Toxicity scores from a small recurrent network over words and characters.

Each word enters as the sum of what is learned for the word itself and for its groups of
three characters, so that new spellings of known words are recognised.  Gated recurrent
units read every window forwards and backwards, attention pools their states, and a
logistic unit scores the window.  Windows overlap by half and cover the whole text; a
document's score is that of its most toxic window.

The network is trained here, in numpy, on a bounded sample of labelled documents, read whole.
A label marks a document, not a place.  At first a toxic document teaches through the window
with the most telling word, one that toxic documents of the sample have and clean ones lack.
Then, in every pass over the sample, it teaches through the window that the network currently
finds most toxic, and a clean document through its most toxic and one more, drawn at random.
Toxic documents in which the network by then finds nothing toxic are left out as mislabelled.

Texts are scored in slices of a bounded number of words, so that memory does not depend on how
long or how many the texts are.

Defined results for odd input: null and blank texts score 0; a null label is no label;
without toxic or without clean documents in the sample every score is 0; repeated rows
get equal scores; very long texts are read whole; other columns are carried along and never read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.common import materialised

#: Words per window, and from one window's start to the next.
WINDOW, STEP = 32, 16
UNITS = 6
WIDTH = 8
WORD_ROWS, CHAR_ROWS = 1 << 15, 1 << 13
#: Learning rate of the table rows.
TABLE_RATE = 3.0
#: A toxic document needs a window of this score to be learned from after the warm-up.
TRUSTED = 0.7

#: Words scored at a time, and characters of a text that are split at a time.
SLICE, CUT = 1 << 16, 1 << 19

_WORDS, _GAP = re.compile(r"\w+"), re.compile(r"\W")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def word_inputs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table row of each word, and the rows of its character triples with the place
    where each word's triples start."""
    rows = np.array([zlib.crc32(w.encode()) for w in words], np.int64) % WORD_ROWS
    chars = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    triples = (chars[:-2] * np.uint64(961) + chars[1:-1] * np.uint64(31) + chars[2:]) * np.uint64(0x9E3779B1)
    ends = np.cumsum([len(w) + 2 for w in words])
    inside = np.ones(len(triples), bool)
    inside[ends[:-1] - 1] = inside[ends[:-1] - 2] = False
    lengths = np.array([len(w) for w in words])
    return rows, ((triples[inside] >> np.uint64(12)) % np.uint64(CHAR_ROWS)).astype(np.int64), np.cumsum(lengths) - lengths


class Network:
    """Parameters by name, with the forward pass, its gradients and the training loop."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        init = lambda *shape, scale: (r.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"word": np.zeros((WORD_ROWS, WIDTH), np.float32), "char": init(CHAR_ROWS, WIDTH, scale=0.1),
                  "look": init(2 * UNITS, scale=0.3), "out": init(2 * UNITS, scale=0.3),
                  "bias": np.full(1, -1.0, np.float32)}
        for way in "fb":
            self.p |= {f"in_{way}": init(WIDTH, 3 * UNITS, scale=0.3), f"own_{way}": init(UNITS, 3 * UNITS, scale=0.3),
                       f"off_{way}": np.zeros(3 * UNITS, np.float32)}

    def vectors(self, words: list[str]) -> np.ndarray:
        rows, triples, starts = word_inputs(words)
        sizes = np.diff(np.r_[starts, len(triples)])[:, None].astype(np.float32)
        return self.p["word"][rows] + np.add.reduceat(self.p["char"][triples], starts, axis=0) / sizes

    def _read(self, gates: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each step; ``gates`` (steps, windows, 3 units) in reading order."""
        own, h = self.p[f"own_{way}"], np.zeros((gates.shape[1], UNITS), np.float32)
        states = np.empty((*gates.shape[:2], UNITS), np.float32)
        for t, g in enumerate(gates):
            u = h @ own
            zr = _sigmoid(g[:, :2 * UNITS] + u[:, :2 * UNITS])
            z, r = zr[:, :UNITS], zr[:, UNITS:]
            n = np.tanh(g[:, 2 * UNITS:] + r * u[:, 2 * UNITS:])
            if keep is not None:
                keep.append((h, z, r, n, u[:, 2 * UNITS:]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.exp(np.clip(states @ self.p["look"], -30, 30)) * mask
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnu->nu", weight, states)
        return weight, pooled, _sigmoid(pooled @ self.p["out"] + self.p["bias"])

    def score(self, gates_f: np.ndarray, gates_b: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(gates_f, "f"), self._read(gates_b[::-1], "b")[::-1]], axis=2)
        return self._pool(both, mask)[2]

    def gradients(self, x: np.ndarray, mask: np.ndarray, target: np.ndarray) -> tuple[dict, np.ndarray]:
        """Of the mean log loss, by parameter, and for the inputs ``x`` (steps, windows, width)."""
        p, kept, states, grad = self.p, {}, {}, {}
        for way, step in (("f", 1), ("b", -1)):
            states[way] = self._read((x @ p[f"in_{way}"] + p[f"off_{way}"])[::step], way, kept.setdefault(way, []))[::step]
        both = np.concatenate([states["f"], states["b"]], axis=2)
        weight, pooled, score = self._pool(both, mask)
        d = (score - target) / len(target)
        grad["bias"], grad["out"] = d.sum(keepdims=True), pooled.T @ d
        d_pooled = d[:, None] * p["out"]
        d_weight = np.einsum("tnu,nu->tn", both, d_pooled)
        d_look = weight * (d_weight - (weight * d_weight).sum(0))
        grad["look"] = np.einsum("tn,tnu->u", d_look, both)
        d_both = weight[:, :, None] * d_pooled + d_look[:, :, None] * p["look"]
        d_x = np.zeros_like(x)
        for way, step, part in (("f", 1, slice(0, UNITS)), ("b", -1, slice(UNITS, None))):
            d_states, own = d_both[::step, :, part], p[f"own_{way}"]
            d_gates, d_own, d_h = np.empty((*x.shape[:2], 3 * UNITS), np.float32), np.zeros_like(own), 0
            for t in reversed(range(len(x))):
                h, z, r, n, u = kept[way][t]
                d_h = d_h + d_states[t]
                d_n = d_h * (1 - z) * (1 - n * n)
                d_z, d_r = d_h * (h - n) * z * (1 - z), d_n * u * r * (1 - r)
                d_gates[t] = np.concatenate([d_z, d_r, d_n], axis=1)
                d_u = np.concatenate([d_z, d_r, d_n * r], axis=1)
                d_own += h.T @ d_u
                d_h = d_h * z + d_u @ own.T
            d_gates = d_gates[::step]
            grad |= {f"own_{way}": d_own, f"off_{way}": d_gates.sum((0, 1)),
                     f"in_{way}": np.einsum("tnw,tng->wg", x, d_gates, optimize=True)}
            d_x += d_gates @ p[f"in_{way}"].T
        return grad, d_x


class Scorer:
    """Scores texts with a trained network.  What the network computes for a word alone is
    kept per distinct word, so a text costs two look-ups and the recurrent steps."""

    MOST_WORDS = 200_000

    def __init__(self, network: Network):
        self.net = network
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.gates = {way: np.zeros((1024, 3 * UNITS), np.float32) for way in "fb"}

    def learn(self, words: Iterable[str]) -> None:
        """Number new words in the order given."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if not new:
            return
        start, end, vectors = len(self.known), len(self.known) + len(new), self.net.vectors(new)
        for way in "fb":
            if end > len(self.gates[way]):
                self.gates[way] = np.resize(self.gates[way], (2 * end, 3 * UNITS))
            self.gates[way][start:end] = vectors @ self.net.p[f"in_{way}"] + self.net.p[f"off_{way}"]
        self.known.update(zip(new, range(start, end)))

    def windows(self, words: list[str]) -> np.ndarray:
        """Word numbers of all windows over ``words``; 0 fills the last."""
        self.learn(words)
        x = np.zeros(max(0, -(-(len(words) - WINDOW) // STEP)) * STEP + WINDOW, np.int32)
        x[:len(words)] = np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))
        return np.lib.stride_tricks.sliding_window_view(x, WINDOW)[::STEP]

    def window_scores(self, windows: np.ndarray, at_a_time: int = 2048) -> np.ndarray:
        out = [self.net.score(self.gates["f"][w.T], self.gates["b"][w.T], (w.T > 0).astype(np.float32))
               for w in (windows[i:i + at_a_time] for i in range(0, len(windows), at_a_time))]
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        best, rows, owners, n = [], [], [], 0

        def settle() -> None:
            if rows:
                np.maximum.at(scores := np.array(best), np.concatenate(owners), self.window_scores(np.concatenate(rows)))
                best[:] = scores
            rows.clear()
            owners.clear()
            if len(self.known) > self.MOST_WORDS:
                self.forget()

        for text in texts:
            best.append(0.0)
            for words in pieces(text):
                rows.append(self.windows(words))
                owners.append(np.full(len(rows[-1]), len(best) - 1))
                n += len(words)
                if n >= SLICE:
                    settle()
                    n = 0
        settle()
        return np.array(best)


def pieces(text: str | None) -> Iterator[list[str]]:
    """The words of a text, a bounded number at a time.  A piece repeats the end of the one before
    it, so that every run of words that fits into an overlap stands whole in some window."""
    at, words = 0, []
    while text and at < len(text):
        gap = _GAP.search(text, at + CUT)
        end = gap.start() if gap else len(text)
        words = words[STEP - WINDOW:] + _WORDS.findall(text[at:end].lower())
        at = end
        if words:
            yield words


def telling(docs: list[np.ndarray], labels: np.ndarray, n_words: int) -> np.ndarray:
    """For each word number, how much likelier it stands in a toxic text than in a clean one, as a
    logarithm.  ``docs`` holds the word numbers of each text."""
    share = []
    for kind in (1, 0):
        found = np.zeros(n_words)
        for numbers in (d for d, k in zip(docs, labels) if k == kind):
            found[np.unique(numbers)] += 1
        share.append((found + 0.5) / ((labels == kind).sum() + 1))
    return np.log(share[0]) - np.log(share[1])


def train(texts: list[str | None], labels: np.ndarray, warm_steps: int = 240, passes: int = 5, batch: int = 64, rate: float = 0.01,
          seed: int = 5) -> Network | None:
    """Train on documents labelled 1 (toxic) or 0; None without both kinds.  ``warm_steps``
    batches, a quarter of them windows of toxic documents, come before the ``passes``.  Dense
    parameters move by Adam, table rows by plain gradient steps, so that a word seen once
    teaches little."""
    reader = Scorer(Network(seed))
    each = [np.concatenate([reader.windows(words) for words in pieces(text)] or [np.zeros((0, WINDOW), np.int32)]) for text in texts]
    labels, each = labels[[len(w) > 0 for w in each]], [w for w in each if len(w)]
    if len(set(labels)) < 2:
        return None
    net, random = reader.net, np.random.default_rng(seed)
    words = list(reader.known)[1:]
    weight = telling(each, labels, len(reader.known))
    weight[0] = -np.inf
    windows, owners = np.concatenate(each), np.repeat(np.arange(len(each)), [len(w) for w in each])
    most_telling = np.lexsort((weight[windows].max(1), owners))
    rows, triples, starts = word_inputs(words)
    ends = np.r_[starts[1:], len(triples)]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items() if k not in ("word", "char")}
    n_step = 0

    first = np.flatnonzero(np.r_[True, np.diff(owners) > 0])
    count, kind = np.diff(np.r_[first, len(owners)]), labels[owners[first]]
    for turn in range(passes + 1):
        drawn = first + random.integers(0, count)
        if turn == 0:
            clean, toxic = (random.choice(np.flatnonzero(kind == k), warm_steps * batch * part // 4) for k, part in ((0, 3), (1, 1)))
            drawn = np.r_[first[clean] + random.integers(0, count[clean]), most_telling[first[toxic] + count[toxic] - 1]]
        else:
            reader.forget()
            reader.learn(words)
            scores = reader.window_scores(windows)
            order = np.lexsort((scores, owners))
            worst = order[np.r_[first[1:], len(order)] - 1]
            toxic = labels[owners[worst]] == 1
            trusted = worst[toxic & (scores[worst] >= TRUSTED)]
            drawn = np.r_[trusted if len(trusted) else worst[toxic], worst[~toxic], drawn[~toxic]]
            drawn = np.tile(drawn, max(1, batch * 10 // len(drawn)))
        random.shuffle(drawn)
        for i in range(0, len(drawn), batch):
            n_step += 1
            mine = drawn[i:i + batch]
            w = windows[mine].T
            seen, at = np.unique(w, return_inverse=True)
            ids = seen[seen > 0] - 1
            x = np.zeros((len(seen), WIDTH), np.float32)
            x[seen > 0] = net.vectors([words[k] for k in ids])
            grad, d_x = net.gradients(x[at.reshape(w.shape)], (w > 0).astype(np.float32),
                                      labels[owners[mine]].astype(np.float32))
            for name, g in grad.items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.p[name] -= rate * (m / (1 - 0.9 ** n_step)) / (np.sqrt(v / (1 - 0.99 ** n_step)) + 1e-6)
            d_word = np.stack([np.bincount(at.ravel(), d, len(seen)) for d in d_x.reshape(-1, WIDTH).T], 1)[seen > 0]
            np.subtract.at(net.p["word"], rows[ids], TABLE_RATE * d_word.astype(np.float32))
            sizes = ends[ids] - starts[ids]
            each = np.repeat(starts[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            np.subtract.at(net.p["char"], triples[each],
                           np.repeat(TABLE_RATE * d_word / sizes[:, None], sizes, axis=0).astype(np.float32))
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, n_toxic: int, n_clean: int,
                    most_chars: int = 1 << 23) -> tuple[list[str], np.ndarray]:
    """At most so many labelled documents of each kind, and of each kind at most ``most_chars``
    characters, taken whole in the order of a hash of their ids: (texts, labels).  Rows held out for testing, those whose crc32 of the id as
    text leaves remainder 1 by 3, are never learned from."""
    usable = (labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
              .dropDuplicates(["doc_id"]))
    chosen = None
    for kind, n in ((1, n_toxic), (0, n_clean)):
        part = usable.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = materialised(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    so_far = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    rows = (texts.withColumn("chars", F.sum(F.coalesce(F.length("text"), F.lit(0))).over(so_far))
            .filter(F.col("chars") <= most_chars).select("text", "toxic").toPandas())
    rows = rows.sort_values(["toxic", "text"], na_position="first")
    return rows["text"].tolist(), rows["toxic"].to_numpy(np.int64)


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame, n_toxic: int = 1000, n_clean: int = 3000) -> Column:
    """A column function of ``text``: the score of each text by a network trained on a
    sample of ``labels`` (doc_id, toxic) and ``docs``."""
    texts, marks = labelled_sample(docs, labels, n_toxic, n_clean)
    network = train(texts, marks)
    if network is None:
        return F.lit(0.0)
    return scoring(docs, network)(F.col("text"))


def scoring(docs: DataFrame, network: Network):
    shared = docs.sparkSession.sparkContext.broadcast(network.p)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = Network.__new__(Network)
        net.p = shared.value
        scorer = Scorer(net)
        for batch in batches:
            yield pd.Series(scorer.score(batch.tolist()))
    return score


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) per document."""
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(docs, labels).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents scored ``threshold`` or more."""
    return docs.filter(toxicity(docs, labels) < threshold)
