"""Toxic documents and the sentences that make them so, learned from document labels.

A document is toxic if any of its sentences is (multiple-instance learning): a
sentence has a probability from its words, and the document's is the noisy-or of
them. Only documents are labelled, so training tells by itself which sentences
and words matter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from outreach.llm.frames import map_texts
from outreach.llm.words import LOWER, hash_ranges, hash_words, mix, text_bytes
from outreach.session import ship_package

#: Labelled documents that training uses at most.
SAMPLE_DOCUMENTS = 5_000
#: Documents of the sample in which a word must occur to get a weight.
LEAST_DOCUMENTS = 4
#: Bytes that separate words: everything in ASCII but letters and the apostrophe.
SEPARATORS = np.array([b < 128 and not chr(b).isalpha() and b != 39 for b in range(256)])
#: Lengths in bytes of word beginnings, which catch the inflected forms of a word.
BEGINNINGS = (6, 8)
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features and the sentence of each, the text of each sentence, and where each sentence starts.

    The features of a word are its hash and the hashes of its longer beginnings.
    """
    raw, _ = text_bytes(texts)
    words = hash_words(texts, SEPARATORS)
    owner = words.text_of()
    ended = np.cumsum(_ENDS[raw])
    before = ended[words.starts] if len(words.starts) else words.starts
    new = np.ones(len(owner), bool)
    new[1:] = (before[1:] != before[:-1]) | (owner[1:] != owner[:-1])
    sentence, features, places = np.cumsum(new) - 1, [words.hashes], [np.arange(len(owner))]
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts >= size)
        starts = words.starts[longer]
        features.append(mix(hash_ranges(raw, starts, starts + size, LOWER) + np.uint64(size)))
        places.append(longer)
    return np.concatenate(features), sentence[np.concatenate(places)], owner[new], words.starts[new]


@dataclass
class SentenceModel:
    """Weights of known words (ascending hashes) and what a sentence without them scores."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each word's weight; unknown words share the last, which is zero."""
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at, len(self.words))

    def sentence_odds(self, keys: np.ndarray, sentence: np.ndarray, sentences: int) -> np.ndarray:
        """Log-odds of each sentence."""
        places, sentence = self.distinct_places(keys, sentence)
        return self.bias + np.bincount(sentence, weights=self.weights[places], minlength=sentences)

    def distinct_places(self, keys: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weights that each sentence has, and their sentences; a repeated word counts once."""
        size = len(self.words) + 1
        places = self.places(keys)
        known = places < len(self.words)
        sentence, places = np.divmod(np.unique(sentence[known] * np.int64(size) + places[known]), size)
        return places, sentence


def noisy_or(odds: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The probability that at least one sentence of each text is toxic."""
    clean = -np.logaddexp(0, odds)
    return -np.expm1(np.bincount(owner, weights=clean, minlength=texts))


def frequent_words(runs: list[tuple[np.ndarray, ...]], parts: int = 16) -> np.ndarray:
    """Ascending hashes of the words in at least ``LEAST_DOCUMENTS`` texts, found one range of hashes after another."""
    words = [np.zeros(0, np.uint64)]
    for part in range(parts):
        keys, texts, first = [words[0]], [np.zeros(0, np.int64)], 0
        for run, sentence, owner, labels in runs:
            here = np.flatnonzero(run // np.uint64((1 << 64) // parts) == part)
            keys.append(run[here])
            texts.append(owner[sentence[here]] + first)
            first += len(labels)
        keys, texts = np.concatenate(keys), np.concatenate(texts)
        order = np.lexsort((texts, keys))
        keys, texts = keys[order], texts[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
        found, counts = np.unique(keys[new], return_counts=True)
        words.append(found[counts >= LEAST_DOCUMENTS])
    return np.concatenate(words)


def train(runs: list[tuple[np.ndarray, ...]], steps: int = 300, rate: float = 0.1, decay: float = 2e-4) -> SentenceModel:
    """Fit word weights by gradient descent (Adam) on the likelihood of the document labels.

    Each run of texts has its features, the sentence of each, the text of each sentence, and
    the labels. Runs are reduced to known words one by one and dropped from the list, which
    keeps memory small.
    """
    words = frequent_words(runs)
    model = SentenceModel(words, np.zeros(len(words) + 1), -6.0)
    none = np.zeros(0, np.int64)
    places, sentences, owners, marks = [none], [none], [none], [none]
    sentence_count = text_count = 0
    while runs:
        keys, sentence, owner, labels = runs.pop()
        known, inside = model.distinct_places(keys, sentence)
        places.append(known)
        sentences.append(inside + sentence_count)
        owners.append(owner + np.int64(text_count))
        marks.append(labels)
        sentence_count, text_count = sentence_count + len(owner), text_count + len(labels)
    keys = sentence = owner = None
    # One after another, so that only one of them exists twice at a time.
    places = np.concatenate(places)
    sentence, sentences = np.concatenate(sentences), None
    owner, labels = np.concatenate(owners), np.concatenate(marks)
    first_moment, second_moment = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        odds = model.bias + np.bincount(sentence, weights=model.weights[places], minlength=len(owner))
        toxic = np.clip(noisy_or(odds, owner, len(labels)), 1e-9, 1 - 1e-9)
        pull = np.where(labels == 1, -(1 - toxic) / toxic, 1.0)
        slope = pull[owner] * np.exp(-np.logaddexp(0, -odds))
        slopes = np.append(np.bincount(places, weights=slope[sentence], minlength=len(words) + 1)[:-1], slope.sum())
        slopes = slopes / max(len(labels), 1) + decay * np.append(np.sign(model.weights[:-1]), 0)
        first_moment += 0.1 * (slopes - first_moment)
        second_moment += 0.01 * (slopes ** 2 - second_moment)
        change = rate * first_moment / (1 - 0.9 ** step) / (np.sqrt(second_moment / (1 - 0.99 ** step)) + 1e-8)
        model.weights[:-1] -= change[:-1]
        model.bias -= change[-1]
    return model


def learn(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> SentenceModel:
    """Train on at most ``SAMPLE_DOCUMENTS`` of the labelled documents, chosen by a hash of their key."""
    ship_package(documents.sparkSession)
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64(key, F.lit(3)), key).limit(SAMPLE_DOCUMENTS))
    rows = (documents.select(key, text).join(F.broadcast(chosen), key)
            .select(F.coalesce(F.col(text), F.lit("")).alias("_text"), F.col("_label").cast("int").alias("_label")))

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, sentence, owner, _ = sentence_words(batch.column("_text"))
            label = batch.column("_label").to_numpy()
            return pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in (
                keys, sentence.astype(np.int32), owner.astype(np.int32), label.astype(np.int32))],
                names=["keys", "sentence", "owner", "label"])
        return collect

    found = map_texts(rows, "_text", "keys binary, sentence binary, owner binary, label binary", make).toArrow()
    kinds = {"keys": np.uint64, "sentence": np.int32, "owner": np.int32, "label": np.int32}
    runs = [tuple(np.frombuffer(found.column(name)[i].as_buffer(), kind) for name, kind in kinds.items())
            for i in range(len(found))]
    del found
    model = train(runs)
    pa.default_memory_pool().release_unused()
    return model


def score_texts(df: DataFrame, text: str, model: SentenceModel) -> DataFrame:
    """Add ``score`` (probability of being toxic) and ``offending`` to every row.

    ``offending`` lists the starts, in characters, of sentences that are toxic by
    themselves. A null text or one without words scores 0. All other columns stay,
    except earlier ones of those two names.
    """
    kept = [c for c in df.columns if c not in ("score", "offending")]
    # Plain arrays, so that workers need not import this package to read them.
    shared = df.sparkSession.sparkContext.broadcast((model.words, model.weights, model.bias))

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        model = SentenceModel(*shared.value)

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            raw, cuts = text_bytes(batch.column(text))
            keys, sentence, owner, starts = sentence_words(batch.column(text))
            odds = model.sentence_odds(keys, sentence, len(owner))
            offending: list[list[int]] = [[] for _ in range(len(batch))]
            for i in np.flatnonzero(odds > 0):
                begin = raw[cuts[owner[i]]:starts[i]]
                offending[owner[i]].append(int(((begin & 0xC0) != 0x80).sum()))
            return pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(noisy_or(odds, owner, len(batch))),
                 pa.array(offending, pa.list_(pa.int64()))], names=[*kept, "score", "offending"])
        return score

    schema = StructType([df.schema[c] for c in kept]).add("score", DoubleType()).add("offending", ArrayType(LongType()))
    return map_texts(df.select(*kept), text, schema, make)
