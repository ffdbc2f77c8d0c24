"""Exact similarity join of documents on the Jaccard index of their word shingles.

Two documents link when their shingle sets overlap enough. The search is a
T-occurrence problem: among inverted lists of shingles, find the documents that
occur on at least T lists of a query document. Four steps keep it small without
losing a link:

1. Equal sets become one node, and only sets most of whose shingles occur
   elsewhere can have a link at all.
2. Shingles are ranked from rare to common. Two linked sets share a shingle near
   the front of both, at places that leave room for the required overlap.
3. Every node is first searched against one leader for each of its front
   shingles. That joins large families of copies with a few links per member.
4. Only nodes of different components that still share a front shingle are left,
   and all of those are searched too: a few as pairs, large families as a whole.

Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.components import connected_components
from outreach.llm.frames import map_texts, rows_with, shuffle_width
from outreach.llm.term_exchange import exchange, pack_batch
from outreach.llm.words import hash_words, mix, shingles
from outreach.session import checkpoint_root, ship_package

#: Query documents that are searched against one copy of an indexed one.
QUERIES_PER_COPY = 500
#: Documents with a common front shingle up to which they are paired; larger families are searched as a whole.
PAIRED_MOST = 48
#: Cost of a binary probe against merging one entry, in the choice of long lists.
PROBE_COST = 0.02


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingle hashes of each text, one text after another, and their offsets."""
    keys, owner = shingles(hash_words(texts), width)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_names(keys: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One hash for each set of keys, whatever their order; 0 for an empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys), dtype=np.uint64)])
    return mix(sums[cuts[1:]] - sums[cuts[:-1]]).view(np.int64)


def needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap that a set of this size can link with."""
    return -(-size * percent // 100)


def document_sets(df: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """One row per document: its set's name and size, and whether it may have a link.

    It may if enough of its shingles occur in another document too. Hashes that meet by
    chance can only let more documents through.
    """
    kind = df.schema[key].dataType.simpleString()

    def ask(batch: pa.RecordBatch):
        keys, cuts = distinct_shingles(batch.column("_text"), width)
        sizes = np.diff(cuts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        shared = np.zeros(len(keys), bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        # A shingle that two texts of this block share is sent once, and needs no answer.
        once = shared.copy()
        once[order[1:][same]] = False
        known = np.bincount(owner[shared], minlength=len(sizes))
        kept = pa.RecordBatch.from_arrays(
            [batch.column("_id"), batch.column("_version"), pa.array(sizes, pa.int64()),
             pa.array(set_names(keys, cuts), pa.int64()), pa.array(known, pa.int64())],
            names=[key, "version", "size", "node", "shared"])
        asked = ~shared | once
        return pack_batch(kept), keys[asked], np.where(shared, -1, owner)[asked].astype(np.int32)

    def answer(which: np.ndarray, owners: list[np.ndarray]) -> list[np.ndarray]:
        every = np.concatenate(owners)
        held = np.bincount(which, weights=np.where(every < 0, 2, 1)) >= 2
        found, at = held[which], 0
        out = []
        for owner in owners:
            hit = owner[found[at:at + len(owner)] & (owner >= 0)]
            out.append(np.stack(np.unique(hit, return_counts=True)).astype(np.int32).ravel())
            at += len(owner)
        return out

    def finish(kept: pa.RecordBatch, answers: list[tuple[int, np.ndarray]], _: int) -> pa.RecordBatch:
        shared = kept.column("shared").to_numpy().copy()
        for _, pairs in answers:
            owner, count = pairs.reshape(2, -1)
            shared[owner] += count
        sizes = kept.column("size").to_numpy()
        return pa.RecordBatch.from_arrays(
            [*kept.columns[:4], pa.array((sizes > 0) & (shared >= needed(sizes, percent)))],
            names=[key, "version", "size", "node", "candidate"])

    rows = df.select(F.col(key).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
                     F.xxhash64(key, text).alias("_version"))
    return exchange(rows, "_text", ask, answer, finish,
                    f"`{key}` {kind}, version long, size long, node long, candidate boolean", exact=False)


def ranked_sets(df: DataFrame, key: str, text: str, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The shingles of each node that may have a link, from rare to common among such nodes."""
    ship_package(df.sparkSession)
    chosen = sets.where("candidate").groupBy("node").agg(F.min("version").alias("version")).select("version")
    rows = df.select(F.col(text).alias("_text"), F.xxhash64(key, text).alias("version"))

    def make():
        def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, cuts = distinct_shingles(batch.column("_text"), width)
            return pa.RecordBatch.from_arrays(
                [pa.array(set_names(keys, cuts), pa.int64()),
                 pa.array([keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                names=["node", "keys"])
        return collect

    nodes = map_texts(rows_with(rows, chosen, "version").select("_text"), "_text", "node long, keys binary", make)
    nodes = nodes.dropDuplicates(["node"]).checkpoint()

    def ask(batch: pa.RecordBatch):
        keys = np.frombuffer(b"".join(batch.column("keys").to_pylist()), np.uint64)
        return pack_batch(batch), keys, np.zeros(len(keys), np.int8)

    def answer(which: np.ndarray, payloads: list[np.ndarray]) -> list[np.ndarray]:
        held = np.bincount(which)[which].astype(np.int32)
        return np.split(held, np.cumsum([len(p) for p in payloads])[:-1])

    def finish(kept: pa.RecordBatch, answers: list[tuple[int, np.ndarray]], buckets: int) -> pa.RecordBatch:
        sets_ = kept.column("keys").to_pylist()
        keys = np.frombuffer(b"".join(sets_), np.uint64)
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        held = np.zeros(len(keys), np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b, counts in answers:
            held[order[cuts[b]:cuts[b + 1]]] = counts
        sizes = np.array([len(s) // 8 for s in sets_], np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((keys, held, owner))
        shared = np.bincount(owner, weights=held > 1, minlength=len(sizes))
        keep = shared >= needed(sizes, percent)
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        ranked = keys[order]
        return pa.RecordBatch.from_arrays(
            [kept.column("node").filter(pa.array(keep)), pa.array(sizes[keep]),
             pa.array([ranked[cuts[i]:cuts[i + 1]].tobytes() for i in np.flatnonzero(keep)], pa.binary())],
            names=["node", "size", "keys"])

    return exchange(nodes, "keys", ask, answer, finish, "node long, size long, keys binary", exact=False)


def front_shingles(nodes: DataFrame, percent: int) -> DataFrame:
    """The shingles of each node that a link must share one of, with their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, size, keys in zip(*(c.to_pylist() for c in batch.columns)):
                front = np.frombuffer(keys, np.int64)[:size - needed(size, percent) + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(front), pa.array(np.full(len(front), node)), pa.array(np.full(len(front), size)),
                     pa.array(np.arange(len(front)))], names=["shingle", "node", "size", "place"])

    return nodes.select("node", "size", "keys").mapInArrow(run, "shingle long, node long, size long, place long")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets whose first common shingle stands at these places can overlap enough."""
    room = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return room * (100 + percent) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * percent


def search_lists(index: list[np.ndarray], queries: list[np.ndarray], percent: int) -> list[tuple[int, int, int]]:
    """All (query, indexed set, overlap) that link, by merging short inverted lists and probing long ones.

    With L long lists set aside, a set on T lists is on at least T - L short ones;
    the short lists are merged in order, and only sets found often enough there are
    looked up in the long lists by binary search.
    """
    sizes = np.array([len(s) for s in index], np.int64)
    keys = np.concatenate(index)
    order = np.argsort(keys, kind="stable")
    ids = np.repeat(np.arange(len(index)), sizes)[order]
    terms, starts = np.unique(keys[order], return_index=True)
    ends = np.append(starts[1:], len(keys))
    found = []
    for q, query in enumerate(queries):
        at = np.minimum(np.searchsorted(terms, query), len(terms) - 1)
        at = at[terms[at] == query]
        least = needed(len(query), percent)
        if len(at) < least:
            continue
        at = at[np.argsort(ends[at] - starts[at], kind="stable")]
        longest = int(ends[at[-1]] - starts[at[-1]])
        long = min(least - 1, int(least / (PROBE_COST * np.log2(longest + 1) * longest + 1)) if longest > 8 else 0)
        short = at[:len(at) - long]
        merged = np.sort(np.concatenate([ids[starts[t]:ends[t]] for t in short]), kind="stable")
        candidates, count = np.unique(merged, return_counts=True)
        enough = count >= least - long
        candidates, count = candidates[enough], count[enough]
        for t in at[len(at) - long:]:
            members = ids[starts[t]:ends[t]]
            place = np.minimum(np.searchsorted(members, candidates), len(members) - 1)
            count = count + (members[place] == candidates)
        linked = 100 * count >= percent * (len(query) + sizes[candidates] - count)
        found += [(q, int(c), int(n)) for c, n in zip(candidates[linked], count[linked])]
    return found


def joined_by_links(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """One link from every linked node to the first of those it is joined with."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        above[high] = low
    return [(node, first) for node in above if (first := top(node)) != node]


def search_pairs(nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Links among the candidate pairs (a, b): each ``a`` is searched in an index of its ``b``s.

    Indexed sets are dealt to slots; one with very many queries is copied into
    several, each taking a share of them.
    """
    slots = 4 * shuffle_width(nodes.sparkSession)
    leaders = pairs.groupBy("b").agg(F.ceil(F.count("*") / QUERIES_PER_COPY).alias("copies"))
    slot = F.pmod(F.xxhash64("b", "copy"), F.lit(slots)).alias("slot")
    indexed = leaders.select("b", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    asked = pairs.join(leaders, "b").withColumn("copy", F.pmod(F.xxhash64("a"), F.col("copies")))
    roles = (indexed.select(F.col("b").alias("node"), slot, F.lit(True).alias("indexed"))
             .unionByName(asked.select(F.col("a").alias("node"), slot, F.lit(False).alias("indexed")).distinct()))

    return search_slots(nodes, roles, percent)


def search_families(nodes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links inside large families of nodes that share a front shingle.

    ``members`` has ``shingle``, ``node`` and ``small``, whether the node can be the smaller
    set of a link there. Such nodes are indexed and all members are searched in them,
    both in parts, so that every two of them meet in one slot without being paired.
    """
    def part(count):
        return F.ceil(count / QUERIES_PER_COPY)

    sizes = (members.groupBy("shingle").agg(part(F.count_if("small")).alias("rows"), part(F.count("*")).alias("columns"))
             .where("rows > 0"))
    sized = members.join(sizes, "shingle")

    def every(name):
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    def own(name):
        return F.pmod(F.xxhash64("node"), F.col(name))

    roles = (sized.where("small").select("shingle", "node", own("rows").alias("row"), every("columns").alias("column"),
                                         F.lit(True).alias("indexed"))
             .unionByName(sized.select("shingle", "node", every("rows").alias("row"), own("columns").alias("column"),
                                       F.lit(False).alias("indexed"))))
    return search_slots(nodes, roles.select("node", F.xxhash64("shingle", "row", "column").alias("slot"), "indexed"),
                        percent)


def search_slots(nodes: DataFrame, roles: DataFrame, percent: int) -> DataFrame:
    """Search the queries of every slot in an index of its other nodes.

    Every slot returns just enough links to join what its links join, one per node.
    """

    def search(table: pa.Table) -> pa.Table:
        names = table.column("node").to_numpy()
        role = table.column("indexed").to_numpy()
        sets = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        index, queries = np.flatnonzero(role), np.flatnonzero(~role)
        found = search_lists([sets[i] for i in index], [sets[i] for i in queries], percent) \
            if len(index) and len(queries) else []
        joined = joined_by_links([(int(names[queries[q]]), int(names[index[i]])) for q, i, _ in found])
        return pa.table({"a": pa.array([a for a, _ in joined], pa.int64()),
                         "b": pa.array([b for _, b in joined], pa.int64())})

    return roles.join(nodes, "node").select("slot", "node", "indexed", "keys") \
        .groupBy("slot").applyInArrow(search, "a long, b long")


def similar_groups(df: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard index of ``percent`` or more.

    Returns one row per document: ``key``, ``n_shingles``, ``component_id`` (the smallest
    key that links lead to, its own included) and ``version``, a hash of key and text. A text with fewer words is
    one shingle; a null text or one without words has none and links with nothing.
    Null keys count as larger than any other. Other columns are ignored.
    """
    checkpoint_root(df.sparkSession)
    sets = document_sets(df, key, text, width, percent).checkpoint()
    nodes = ranked_sets(df, key, text, sets, width, percent).checkpoint()
    front = front_shingles(nodes, percent).checkpoint()
    leaders = (front.groupBy("shingle").agg(F.min(F.struct("node", "size", "place")).alias("lead"), F.count("*").alias("n"))
               .where("n > 1").select("shingle", "lead.*"))
    pairs = (front.alias("a").join(leaders.alias("b"), "shingle")
             .where(F.expr("a.node != b.node") & may_link("a", "b", percent))
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    links = search_pairs(nodes, pairs, percent).checkpoint()
    labels = connected_components(links)
    marked = front.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # The smaller set of a pair has less room before the first common shingle.
    small = F.expr("size - place") * (100 + percent) >= F.col("size") * 2 * percent
    mixed = (marked.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.count("*").alias("members"))
             .where("low != high").select("shingle", "members"))
    marked = marked.join(mixed, "shingle").withColumn("small", small).checkpoint()
    paired = marked.where(F.col("members") <= PAIRED_MOST)
    rest = (paired.where("small").alias("a").join(paired.alias("b"), "shingle")
            .where(F.expr("a.component != b.component and (a.size < b.size or a.size = b.size and a.node < b.node)")
                   & may_link("a", "b", percent))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    families = marked.where(F.col("members") > PAIRED_MOST)
    links = (links.unionByName(search_pairs(nodes, rest, percent))
             .unionByName(search_families(nodes, families, percent)))
    labels = connected_components(links)
    named = (sets.select("node", key).join(labels, "node", "left")
             .withColumn("component", F.coalesce("component", "node"))
             .groupBy("component").agg(F.min(key).alias("component_id")))
    names = labels.join(named, "component").select("node", "component_id")
    alone = sets.groupBy("node").agg(F.min(key).alias("_own"))
    classes = (alone.join(names, "node", "left")
               .select("node", F.coalesce("component_id", "_own").alias("component_id")))
    return (sets.join(classes, "node")
            .select(key, F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"),
                    "version"))


def one_of_each_group(df: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the row with the smallest key of every group of similar documents, with all its columns.

    Documents that are similar to no other stay, as do those without words. Of rows
    with equal keys and texts one stays.
    """
    mark = "_".join([*df.columns, "version"])  # longer than the name of any column
    chosen = (similar_groups(df, key, text, width, percent).where(F.col(key).eqNullSafe(F.col("component_id")))
              .groupBy(F.col("version").alias(mark)).count().checkpoint())
    rows = df.withColumn(mark, F.xxhash64(key, text))
    # Only rows that occur more than once have to meet to be told apart.
    once = rows_with(rows, chosen.where("count = 1").select(mark), mark)
    more = rows_with(rows, chosen.where("count > 1").select(mark), mark)
    return once.unionByName(more.dropDuplicates([mark])).drop(mark)
