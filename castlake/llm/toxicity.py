"""Toxicity scores from subword embeddings, so that unseen spellings still count.

A word is the average of the embeddings of its character n-grams, a passage the average of
its words, and a linear softmax turns a passage into a probability. Embeddings and softmax
are trained together in numpy. Toxic words are rare in long documents, so a document is
judged by its worst passages: its logit is a soft maximum over all passages of the text.

With two classes only the difference u of the softmax's weight vectors matters, and the
model is linear up to the soft maximum. Each n-gram therefore acts through one number, the
product of its embedding with u. Training and scoring gather these numbers and never
matrices, which is the same model for a fraction of the work.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.batches import document_batches, giving_back
from castlake.llm.text_bytes import BASE, BASE_INVERSE, mix, powers

WORD = re.compile(r"[^\W_]+(?:[*@$!'_-]+[^\W_]+)*")
PASSAGE_WORDS = 2
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 12
SHARPNESS = 4.0
# Training leaves out words seen in fewer texts: with them it would learn texts by heart.
LEAST_TEXTS = 4
DECAY = 1e-5
# Word scores a worker remembers before it starts afresh.
CACHED_WORDS = 250_000


def ngram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word itself and of its character n-grams, word after word, and
    where each word's begin. A word is wrapped in spaces first."""
    codes = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "replace"),
                          dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    left = ends[word] - np.arange(len(codes))
    whole = np.add.reduceat(codes * powers(BASE, len(codes)), ends - sizes)
    hashes, owners = [whole * powers(BASE_INVERSE, len(codes))[ends - sizes]], [np.arange(len(words))]
    value = codes + np.uint64(1)
    for n in range(2, max(NGRAMS) + 1):
        value = value[:-1] * BASE + codes[n - 1:] + np.uint64(1)
        if n in NGRAMS:
            inside = left[:len(value)] >= n
            hashes.append(value[inside])
            owners.append(word[:len(value)][inside])
    owner, value = np.concatenate(owners), mix(np.concatenate(hashes))
    order = np.argsort(owner, kind="stable")
    return (value[order] % np.uint64(BUCKETS)).astype(np.int32), \
        np.searchsorted(owner[order], np.arange(len(words)))


def means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean of each run of values; every run has at least one."""
    return np.add.reduceat(values, starts) / np.diff(starts, append=len(values))


def pooled(passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Soft maximum of each run of passage logits."""
    top = np.maximum.reduceat(passages, starts)
    runs = np.diff(starts, append=len(passages))
    shifted = np.exp(SHARPNESS * (passages - np.repeat(top, runs)))
    return top + np.log(np.add.reduceat(shifted, starts)) / SHARPNESS


@dataclass(frozen=True)
class ToxicityModel:
    """One number for each n-gram bucket, and the bias of the softmax."""

    ngrams: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        return means(self.ngrams[(grams := ngram_buckets(words))[0]], grams[1])

    def scorer(self):
        """A function from lists of texts to probabilities, with a cache of word scores."""
        known: dict[str, float] = {}

        def score(texts: list[str | None]) -> np.ndarray:
            words = [WORD.findall((text or "").lower()) for text in texts]
            new = list({w for row in words for w in row if w not in known})
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = list({w for row in words for w in row})
            if new:
                known.update(zip(new, self.word_scores(new).tolist(), strict=True))
            out = np.full(len(texts), -np.inf)
            rows = [i for i, row in enumerate(words) if row]
            if rows:
                flat = np.array([known[w] for i in rows for w in words[i]])
                starts, first = passage_starts([len(words[i]) for i in rows])
                out[rows] = pooled(means(flat, starts), first) + self.bias
            return 1 / (1 + np.exp(-np.clip(out, -50, 50)))

        return score


def passage_starts(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all passages among the words of texts laid end to end, and the first
    passage of each text."""
    size = np.array(lengths)
    count = -(-size // PASSAGE_WORDS)
    first = np.cumsum(count) - count
    inside = np.arange(int(count.sum())) - np.repeat(first, count)
    return np.repeat(np.cumsum(size) - size, count) + inside * PASSAGE_WORDS, first


def train(texts: list[str], toxic: list[int], epochs: int = 40, seed: int = 0) -> ToxicityModel:
    """Fit embeddings and softmax to labelled texts by full-batch Adam.

    Texts without a word that several texts have are ignored. If labels of one class only
    remain, the model gives every text about that class's share.
    """
    words = [WORD.findall((text or "").lower()) for text in texts]
    seen = Counter(w for row in words for w in set(row))
    words = [[w for w in row if seen[w] >= LEAST_TEXTS] for row in words]
    labelled = [(w, t) for w, t in zip(words, toxic, strict=True) if w]
    target = np.array([t for _, t in labelled], dtype=float)
    if not len(target) or target.min() == target.max():
        share = (float(np.mean(toxic)) if toxic else 0.0) * 0.98 + 0.01
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    number: dict[str, int] = {}
    flat = np.array([number.setdefault(w, len(number)) for row, _ in labelled for w in row])
    starts, first = passage_starts([len(row) for row, _ in labelled])
    buckets, word_starts = ngram_buckets(list(number))
    used, grams = np.unique(buckets, return_inverse=True)
    gram_counts = np.diff(word_starts, append=len(grams))
    passage_sizes = np.diff(starts, append=len(flat))
    passage_counts = np.diff(first, append=len(starts))

    random = np.random.RandomState(seed)
    table = random.normal(0, 0.01, (len(used), DIMENSIONS))
    u = random.normal(0, 1, DIMENSIONS)
    # Not trained: words that the labelled texts lack then say nothing about a text.
    bias = float(np.log(target.mean() / (1 - target.mean())))
    weight = 1 / len(target)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (table, u)]
    for step in range(1, epochs + 1):
        passages = means(means((table @ u)[grams], word_starts)[flat], starts)
        logit = pooled(passages, first)
        error = (1 / (1 + np.exp(-(logit + bias))) - target) * weight
        # Back through the soft maximum, the two averages and the product with u.
        share = np.exp(SHARPNESS * (passages - np.repeat(logit, passage_counts)))
        back = np.repeat(error, passage_counts) * share / passage_sizes
        back = np.bincount(flat, np.repeat(back, passage_sizes), len(number)) / gram_counts
        back = np.bincount(grams, np.repeat(back, gram_counts), len(used))
        gradients = (back[:, None] * u + DECAY * table, table.T @ back)
        for value, gradient, (mean, square) in zip((table, u), gradients, state, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    ngrams = np.zeros(BUCKETS)
    ngrams[used] = table @ u
    return ToxicityModel(ngrams, bias)


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, text: str = "text",
        doc_id: str = "doc_id", toxic: str = "toxic") -> ToxicityModel:
    """Train on at most ``most_rows`` labelled documents, half of them toxic if there are
    as many, chosen by a hash of their id. Rows without id or label don't count.

    The bias is then set back from the classes' shares in the sample to those among all
    labels, so that scores stay probabilities.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")) \
        .where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    chosen = [known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(most_rows // 2) for value in (0, 1)]
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .join(chosen[0].unionAll(chosen[1]), "doc_id").select("text", "toxic").toArrow())
    texts, marks = rows["text"].to_pylist(), rows["toxic"].to_pylist()
    # An order that doesn't depend on how Spark returned the rows.
    order = sorted(range(len(texts)), key=lambda i: (crc32((texts[i] or "").encode()), marks[i]))
    model = train([texts[i] for i in order], [marks[i] for i in order])
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2 or len(set(marks)) < 2:
        return model
    shift = np.log(counts[1] / counts[0]) - np.log(sum(marks) / (len(marks) - sum(marks)))
    return replace(model, bias=model.bias + float(shift))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text",
          column: str = "score") -> DataFrame:
    """Add ``column``: the probability that the whole ``text`` is toxic.

    Null and empty texts, and those without words, have nothing toxic and get 0. Other
    columns pass through; one already named ``column`` is replaced. Nothing is shuffled.
    """
    document_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            values = np.concatenate([scorer(texts.slice(i, 200).to_pylist())
                                     for i in range(0, len(texts), 200)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())],
                                             names=[*batch.schema.names, column])

    return docs.mapInArrow(giving_back(add), docs.withColumn(column, F.lit(None).cast("double")).schema)
