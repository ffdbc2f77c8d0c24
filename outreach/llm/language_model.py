"""Log-probabilities of whole documents under a recurrent language model.

Frequent words are symbols of a gated recurrent network that reads a document
from start to end. All other words share one symbol; which of them it is has a
probability by their counts in the whole training part of the corpus. The network
learns from all training texts: tasks train side by side, each on its share, and
their weights are averaged several times on the way.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.frames import map_texts
from outreach.llm.recurrent_model import END, RecurrentModel
from outreach.llm.term_exchange import exchange, pack_batch
from outreach.llm.words import Words, hash_words
from outreach.session import checkpoint_root

#: Symbols that are worth a training task of their own.
TASK_SYMBOLS = 3_000_000
#: Up to this many tasks, each has few symbols. More text then makes them longer, up to the symbols below,
#: and beyond that there are more tasks.
SHORT_TASKS, LONG_TASK_SYMBOLS = 256, 200_000_000
#: Parts of the training text after each of which the weights are averaged.
ROUNDS = 4
#: Words with a symbol of their own.
FREQUENT_WORDS = 990
#: The hash that stands for the end of a document.
END_KEY = np.uint64(0x5EED_0F_E4D)


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the offsets of the texts."""
    cuts = words.bounds + np.arange(len(words.bounds))
    keys = np.full(cuts[-1], END_KEY, np.uint64)
    inside = np.ones(len(keys), bool)
    inside[cuts[1:] - 1] = False
    keys[inside] = words.hashes
    return keys, cuts


def symbols_of(keys: np.ndarray, frequent: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The symbol of each word: ``names`` of the ascending ``frequent`` hashes, 0 for all others."""
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return np.where(frequent[at] == keys, names[at], 0)


def frequent_words(training: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The end and the ``FREQUENT_WORDS`` most frequent words of all training texts, with their exact counts."""

    def make():
        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            found, counts = np.unique(with_ends(hash_words(batch.column(text)))[0], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "n"])
        return count

    ends = F.col("word") == int(END_KEY)
    top = (map_texts(training.select(text), text, "word long, n long", make, most_bytes=16 << 20)
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc(ends), F.desc("n"), "word")
           .limit(FREQUENT_WORDS + 1).collect()) or [(int(END_KEY), 0)]
    words, counts = np.array([tuple(r) for r in top], np.int64).T
    return words.astype(np.uint64), counts


def symbol_runs(training: DataFrame, text: str, frequent: np.ndarray, names: np.ndarray) -> DataFrame:
    """All training texts as ``symbols``, 16-bit numbers laid end to end in runs; each run has a ``round``."""

    def make():
        def name(batch: pa.RecordBatch) -> pa.RecordBatch:
            symbols = symbols_of(with_ends(hash_words(batch.column(text)))[0], frequent, names)
            return pa.RecordBatch.from_arrays([pa.array([symbols.astype(np.int16).tobytes()], pa.binary())],
                                              names=["symbols"])
        return name

    runs = map_texts(training.select(text), text, "symbols binary", make)
    return runs.withColumn("round", F.pmod(F.xxhash64("symbols"), F.lit(ROUNDS))).checkpoint()


def learn(model: RecurrentModel, runs: DataFrame, total: int) -> None:
    """Train on all runs: each task learns from its share, and the weights are averaged after every round.

    A corpus that is small enough for one task is learned there, in several passes.
    """
    tasks = int(max(1, min(SHORT_TASKS, total // TASK_SYMBOLS), total // LONG_TASK_SYMBOLS))
    groups = math.isqrt(tasks)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, seen = [], 0, 0

        def fit() -> None:
            stream = np.concatenate([[END], *waiting]).astype(np.int16)
            if tasks == 1:
                model.fit(stream)
            else:
                model.fit(stream, windows=1, streams=256, rate=speed)

        for batch in batches:
            for run in batch.column("symbols"):
                waiting.append(np.frombuffer(run.as_buffer(), np.int16))
                size += len(waiting[-1])
                if size >= 2 * TASK_SYMBOLS:
                    fit()
                    waiting, size, seen = [], 0, seen + size
        if size:
            fit()
        if seen + size:
            weights = np.concatenate([w.ravel() for w in model.weights.values()])
            yield pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId() % groups]), pa.array([weights.tobytes()], pa.binary()),
                pa.array([seen + size])], names=["part", "weights", "size"])

    def average(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        mean = np.average([np.frombuffer(w, np.float32) for w in table.column("weights").to_pylist()], 0, sizes)
        return pa.table({"weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary()), "size": [sum(sizes)]})

    for i in range(ROUNDS if tasks > 1 else 1):
        speed = 0.012 * (1 - i / ROUNDS)
        part = runs.where(F.col("round") == i) if tasks > 1 else runs
        learned = (part.select("symbols").repartition(tasks).mapInArrow(train, "part long, weights binary, size long")
                   .groupBy("part").applyInArrow(average, "weights binary, size long").collect())
        if learned:
            mean = np.average([np.frombuffer(r["weights"], np.float32) for r in learned], 0, [r["size"] for r in learned])
            cuts = np.cumsum([w.size for w in model.weights.values()])[:-1]
            model.weights = {k: flat.reshape(w.shape).astype(np.float32)
                             for (k, w), flat in zip(model.weights.items(), np.split(mean, cuts))}


def score_documents(df: DataFrame, key: str, text: str, held_out: Column) -> DataFrame:
    """Score every whole text, learning only from rows that are not ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in training texts), ``train_tokens``, ``base_score`` (log10 probability
    by word counts with one added) and ``score`` (log10 probability by the model).
    Null texts and those without words are just an end. With no training rows all
    words are unknown. Other columns are ignored.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
                     F.coalesce(held_out, F.lit(False)).alias("_held"))
    training = rows.where("not _held")
    words, counts = frequent_words(training, "_text")
    order = np.argsort(words)
    frequent, names, exact = words[order], order + END, counts[order]
    runs = symbol_runs(training, "_text", frequent, names)
    total = int(runs.agg(F.sum(F.length("symbols"))).first()[0] or 0) // 2
    model = RecurrentModel(np.concatenate([[total - counts.sum()], counts]))
    learn(model, runs, total)
    worth = np.zeros(len(words) + 1)
    worth[names] = np.log10(exact + 1.0)
    seen = np.zeros(len(words) + 1)
    seen[names] = exact > 0
    # Plain values, so that workers need not import this package to read them.
    shared = spark.sparkContext.broadcast((vars(model), frequent, names, worth, seen))

    def ask(batch: pa.RecordBatch):
        state, frequent, names, worth, seen = shared.value
        model = RecurrentModel.restored(state)
        keys, cuts = with_ends(hash_words(batch.column("_text")))
        symbols, sizes = symbols_of(keys, frequent, names), np.diff(cuts)
        owner = np.repeat(np.arange(len(sizes)), sizes)

        def total(values):
            return np.bincount(owner, weights=values[symbols], minlength=len(sizes))

        kept = pa.RecordBatch.from_arrays(
            [batch.column("_id"), batch.column("_held"), pa.array(sizes), pa.array(total(seen)), pa.array(total(worth)),
             pa.array(model.score(symbols, cuts[:-1], sizes) / np.log(10)),
             pa.array(np.bincount(owner, weights=symbols == 0, minlength=len(sizes)))],
            names=["id", "held", "size", "known", "worth", "score", "rare"])
        keys, owner = keys[symbols == 0], owner[symbols == 0]
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        counts = np.diff(np.append(np.flatnonzero(first), len(keys)))
        keys, owner = keys[first], owner[first]
        held = batch.column("_held").to_numpy(zero_copy_only=False)
        # Counts of held-out texts ask for the corpus's counts without adding to them.
        return pack_batch(kept), keys, np.stack([owner, np.where(held[owner], -counts, counts)], 1).astype(np.int32)

    def answer(which: np.ndarray, payloads: list[np.ndarray]) -> list[np.ndarray]:
        payloads = [p.reshape(-1, 2) for p in payloads]
        added = np.concatenate(payloads)[:, 1]
        corpus = np.bincount(which, weights=np.maximum(added, 0))
        # The first block is told how many distinct words this bucket adds to the vocabulary.
        out, at, distinct = [], 0, int((corpus > 0).sum())
        for payload in payloads:
            owner, times = payload[:, 0], np.abs(payload[:, 1])
            count = corpus[which[at:at + len(payload)]]
            at += len(payload)
            owners = np.unique(owner)
            sums = [np.bincount(owner, weights=v, minlength=1)[owners] if len(owners) else owners
                    for v in (times * np.log10(count + 1), times * (count > 0))]
            out.append(np.concatenate([[distinct], owners, *sums]).astype(np.float64))
            distinct = 0
        return out

    def finish(kept: pa.RecordBatch, answers: list[tuple[int, np.ndarray]], _: int) -> pa.RecordBatch:
        rare, known = np.zeros(kept.num_rows), kept.column("known").to_numpy().copy()
        distinct = np.zeros(kept.num_rows, np.int64)
        for _, values in sorted(answers, key=lambda a: a[0]):
            owners, worth, seen = values[1:].reshape(3, -1)
            distinct[0] += int(values[0])
            rare[owners.astype(np.int64)] += worth
            known[owners.astype(np.int64)] += seen
        return pa.RecordBatch.from_arrays(
            [kept.column("id"), kept.column("held"), kept.column("size"), pa.array(known.astype(np.int64)),
             kept.column("worth"), kept.column("score"), kept.column("rare"), pa.array(rare), pa.array(distinct)],
            names=[key, "held_out", "n_tokens", "n_known", "worth", "model", "n_rare", "rare", "new_words"])

    scored = exchange(rows, "_text", ask, answer, finish,
                      f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, worth double, model double, "
                      "n_rare double, rare double, new_words long", most_bytes=16 << 20).checkpoint()
    rare_words = scored.agg(F.sum("new_words")).first()[0] or 0
    vocabulary = rare_words + int((exact > 0).sum())
    rare_mass = total - int(exact.sum()) + rare_words + 1
    return scored.select(
        key, "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("worth") + F.col("rare") - F.col("n_tokens") * F.lit(float(np.log10(total + vocabulary + 1)))).alias("base_score"),
        (F.col("model") + F.col("rare") - F.col("n_rare") * F.lit(float(np.log10(rare_mass)))).alias("score"))
