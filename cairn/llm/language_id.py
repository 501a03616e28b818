"""Language identification by a linear-chain conditional random field over words.

Every word gets a score per language from its affixes, its character n-grams
and a learned lexicon; learned transitions say how rarely a text switches its
language.  Forward-backward gives each word's language posteriors, also in
texts that switch, and a document's language is the one with the largest
share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ranking import top_k_within

WORD = re.compile(r"[^\W\d_]+")
TABLE = 1 << 18  # hashed feature weights
UNKNOWN = "und"
#: Characters scored together, and word forms remembered per task.
BATCH_CHARS, MEMORY = 4_000_000, 1_000_000


def find_words(text: str) -> list[str]:
    """Words in lower case; number signs such as a superscript alone make none."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, first feature of each word): bigrams, trigrams, four-letter affixes, the word itself."""
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(codes)) - starts[word]
    left = sizes[word] - at  # characters from here to the word's end
    padded = np.concatenate([codes, np.zeros(4, np.uint64)])
    prime = np.uint64(0x9E3779B97F4A7C15)

    def gram(n: int, kind: int) -> np.ndarray:
        h = np.full(len(codes), kind, np.uint64)
        for i in range(n):
            h = (h + padded[i:i + len(codes)]) * prime
            h ^= h >> np.uint64(29)
        return h

    with np.errstate(over="ignore"):
        whole = np.add.reduceat(codes * (prime ** (at.astype(np.uint64) + np.uint64(1))), starts)
        parts = [(gram(2, 1), left >= 2), (gram(3, 2), left >= 3), (gram(4, 3), (left >= 4) & (at == 0)),
                 (gram(4, 4), left == 4)]
    features = np.concatenate([whole ^ (whole >> np.uint64(31)), *(h[ok] for h, ok in parts)])
    owner = np.concatenate([np.arange(len(words)), *(word[ok] for _, ok in parts)])
    order = np.argsort(owner, kind="stable")
    return (features[order] % np.uint64(TABLE)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(words)))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, chunk: int = 128
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(forward, backward, emissions) of many sequences laid end to end; their product is the posterior.

    Long sequences are cut into chunks whose transfer matrices are chained
    first, so that all chunks of all sequences then advance together.
    """
    emit, move = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(transitions)
    lengths = np.asarray(lengths)
    first = np.cumsum(lengths) - lengths
    count = -(-lengths // chunk)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(first, count) + number * chunk
    size = np.minimum(np.repeat(first + lengths, count) - start, chunk)
    order = np.argsort(-size, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    start, size = start[order], size[order]
    active = [np.searchsorted(-size, -t, "left") for t in range(size.max(initial=0))]  # chunks longer than t
    k = scores.shape[1]
    transfer = np.repeat(np.eye(k)[None], len(start), axis=0)
    for t, n in enumerate(active):
        step = (transfer[:n] @ move) * emit[start[:n] + t][:, None, :]
        transfer[:n] = step / step.sum(axis=(1, 2), keepdims=True)
    into, out = np.full((len(start), k), 1 / k), np.full((len(start), k), 1 / k)
    later = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])[1:]
    for chunks in later:
        before, here = place[chunks - 1], place[chunks]
        into[here] = _unit(np.einsum("ni,nij->nj", into[before], transfer[before]))
    for chunks in reversed(later):
        before, here = place[chunks - 1], place[chunks]
        out[before] = _unit(np.einsum("nij,nj->ni", transfer[here], out[here]))
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    for t, n in enumerate(active):
        into[:n] = _unit((into[:n] @ move) * emit[start[:n] + t])
        forward[start[:n] + t] = into[:n]
    for t, n in reversed(list(enumerate(active))):
        backward[start[:n] + t] = out[:n]
        out[:n] = _unit((emit[start[:n] + t] * out[:n]) @ move.T)
    return forward, backward, emit


class LanguageModel:
    """Word scores and transitions of a trained field."""

    def __init__(self, languages: list[str], weights: np.ndarray, transitions: np.ndarray):
        self.languages, self.weights, self.transitions = languages, weights, transitions
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(languages)))

    def __getstate__(self):
        return self.languages, self.weights, self.transitions

    def __setstate__(self, state):
        self.__init__(*state)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A score per language for each word, remembered by word form."""
        if len(self._rows) > MEMORY:
            self._rows, self._scores = {}, self._scores[:0]
        new = list(set(words).difference(self._rows))
        if new:
            features, starts = word_features(new)
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
            self._scores = np.concatenate([self._scores, np.add.reduceat(self.weights[features], starts)])
        return self._scores[np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))]

    def label_words(self, texts: list[str]) -> list[np.ndarray]:
        """Posteriors (words by languages) of each text's words."""
        return [posteriors for posteriors, _ in self.rate_words(texts)]

    def rate_words(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(posteriors, confidence of each word's best label without its neighbours) of each text's words.

        Neighbours of an unknown language agree on some label; a word by itself does not.
        """
        words = [find_words(t) for t in texts]
        lengths = np.array([len(w) for w in words])
        flat = [w for ws in words for w in ws]
        if not flat:
            return [(np.zeros((0, len(self.languages))), np.zeros(0))] * len(texts)
        full = lengths > 0
        forward, backward, emit = forward_backward(self.word_scores(flat), lengths[full], self.transitions)
        edges = np.cumsum(lengths)[:-1]
        return list(zip(np.split(_unit(forward * backward), edges), np.split(1 / emit.sum(axis=1), edges)))


def train(texts: list[str], labels: list[str], steps: int = 300, sequences: int = 48, rate: float = 0.3,
          seed: int = 0) -> LanguageModel:
    """Fit a field on texts of one language each.

    Each step splices stretches of texts of different languages into
    sequences that switch, and follows the gradient of their likelihood.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    by_language = [[w for t, lang in zip(texts, labels) if lang == known and len(w := find_words(t)) >= 3]
                   for known in languages]
    usable = [i for i, ws in enumerate(by_language) if ws]
    k = len(languages)
    weights, transitions = np.zeros((TABLE, k)), np.eye(k)
    squares, squares_t = np.full((TABLE, k), 1e-3), np.full((k, k), 1e-3)
    for _ in range(steps if usable else 0):
        words, gold, lengths = [], [], []
        for _ in range(sequences):
            size = len(words)
            for lang in rng.choice(usable, rng.integers(1, 4)):
                source = by_language[lang][rng.integers(len(by_language[lang]))]
                at = rng.integers(0, max(1, len(source) - 10))
                part = source[at:at + rng.integers(5, 40)]
                words += part
                gold += [lang] * len(part)
            lengths.append(len(words) - size)
        forms, form = np.unique(words, return_inverse=True)
        features, starts = word_features(forms.tolist())
        scores = np.add.reduceat(weights[features], starts)[form]
        forward, backward, emit = forward_backward(scores, lengths, transitions)
        gold, error = np.array(gold), -_unit(forward * backward)
        error[np.arange(len(gold)), gold] += 1
        inner = np.ones(len(gold), bool)
        inner[np.cumsum(lengths) - lengths] = False
        now = np.flatnonzero(inner)
        pairs = forward[now - 1][:, :, None] * np.exp(transitions) * (emit[now] * backward[now])[:, None, :]
        moved = -(pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        np.add.at(moved, (gold[now - 1], gold[now]), 1)
        by_form = np.zeros((len(forms), k))
        np.add.at(by_form, form, error)
        counts = np.diff([*starts, len(features)])
        used, which = np.unique(features, return_inverse=True)
        slope = np.zeros((len(used), k))
        np.add.at(slope, which, np.repeat(by_form, counts, axis=0))
        slope -= 1e-3 * weights[used]
        squares[used] += slope ** 2
        weights[used] += rate * slope / np.sqrt(squares[used])
        squares_t += moved ** 2
        transitions += rate * moved / np.sqrt(squares_t)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def fit(docs: DataFrame, per_language: int = 400, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "lang") -> LanguageModel:
    """Train on at most ``per_language`` labelled rows of each language, those with the smallest hashes.

    Rows are picked by the hash of id and text, and of equal rows one is
    picked, so repeated ids or texts cannot enlarge the sample.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(label_col).alias("label"), F.xxhash64(F.col(id_col).cast("string"), text_col).alias("hash"), F.col(text_col).alias("text"))
    # Each hash range of a language ranks its own rows first, so that no task meets a whole language.
    chosen = top_k_within(labelled.select("label", "hash").distinct(), ["label"], [F.col("hash")], per_language,
                          salt_cols=["hash"]).select("label", "hash")
    rows = (labelled.join(F.broadcast(chosen), ["label", "hash"])  # at most per_language rows a language
            .groupBy("label", "hash").agg(F.first("text").alias("text")).orderBy("label", "hash").collect())
    return train([r.text for r in rows], [r.label for r in rows])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             keep: Sequence[str] | None = None) -> DataFrame:
    """(id, lang_pred, score, n_words, fit) per row, from its whole text.

    ``score`` is the predicted language's share of all word posteriors.
    ``fit`` says how well the words, each by itself, fit any of the learned
    languages: from 0 (all languages alike) to 1 (certain of one).  A
    text that is null or has no letter gets ``und`` with score and fit 0, as does
    every text under a model without languages.  Repeated rows each get a
    result.  ``keep`` names the columns of ``docs`` to return beside the
    result, the id alone by default; others are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = list(keep or [id_col])
    rows = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(kept)], F.col(text_col).alias("text"))
    found = ["lang_pred", "score", "n_words", "fit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        chance = 1 / len(known.languages) if len(known.languages) > 1 else 0
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            edges = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            out = []
            for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(edges)) + 1):
                for words, sure in known.rate_words([texts[i] for i in at]) if known.languages else [((), ())] * len(at):
                    share = np.mean(words, axis=0) if len(words) else np.zeros(1)
                    best = int(share.argmax())
                    out.append((known.languages[best] if len(words) else UNKNOWN, float(min(share[best], 1)), len(words),
                                float((np.mean(sure) - chance) / (1 - chance)) if len(words) else 0.0))
            columns = zip(*out) if out else ((), (), (), ())
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *map(pa.array, columns, kinds)],
                                             [*batch.schema.names[:len(kept)], *found])

    kinds = [f"k{i} {rows.schema[f'k{i}'].dataType.simpleString()}" for i in range(len(kept))]
    done = rows.mapInArrow(run, ", ".join([*kinds, "lang_pred string, score double, n_words long, fit double"]))
    return done.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(kept)], *found)
