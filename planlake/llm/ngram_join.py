"""Exact Jaccard join of documents on word n-grams, by token-combination prefixes.

Documents link when their sets of shingles overlap by at least THRESHOLD percent
of their union.  The steps:

1. Every text is hashed to its shingle set.  Texts with equal sets are one node.
2. Shingles that only one node has cannot be in an overlap.  They are found by
   dealing the hashes, packed in blocks, out to parts of a fixed size; shingles
   of very many documents are known from a first count and skip that exchange.
3. Nodes of which too few shingles are shared drop out.  The others sort theirs
   from rare to frequent and index a prefix: a rare shingle alone, frequent ones
   as combinations of two neighbours, over a prefix extended so far that two
   linked nodes always have an index entry in common.
4. Nodes with common entries are candidates.  Each candidate group is searched
   for links with exact overlaps.  A search drops nodes as soon as they are
   linked, so that a large group of copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.llm.components import connected_components
from planlake.llm.words import free_name, shingle_set, utf8_texts, window_hashes, word_hashes

SHINGLE = 5
THRESHOLD = 75
#: Shingles of at least this share of documents (and FREQUENT_DOCS of them) are
#: kept apart; there are at most a few average documents / FREQUENT_SHARE of them.
FREQUENT_SHARE = 1e-3
FREQUENT_DOCS = 1000
#: Shingles per part, and per task in the search for links.
PART_SIZE = 1_500_000
#: Shingles that a task gathers before it counts or packs them.
GATHERED = 500_000
#: Shingles of more nodes than 2 ** RARE_RANK are indexed as combinations.
RARE_RANK = 4

_SETS = "part int, frequent boolean, nodes binary, sizes binary, counts binary, tokens binary"
_SHARED = "part int, nodes binary, sizes binary, counts binary, tokens binary, ranks binary"
_WHOLE = "node long, size int, tokens binary, ranks binary"


def _shingles(text: bytes) -> np.ndarray:
    return shingle_set(word_hashes(text.lower()), SHINGLE)


def set_key(tokens: np.ndarray) -> int:
    """One id for equal sets."""
    if not len(tokens):
        return 0
    mixed = (tokens ^ (tokens >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    total = np.array([np.bitwise_xor.reduce(mixed), np.add.reduce(tokens), len(tokens)], dtype=np.uint64)
    return int(window_hashes(total, 3).view(np.int64)[0])


def _summaries(share: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, size, node) per document, then (token, count) of what is frequent among those of this task."""
    docs, waiting, held, total = 0, [], 0, {}

    def count() -> None:
        tokens, counts = np.unique(np.concatenate(waiting), return_counts=True)
        often = counts >= max(2, share * docs)
        for token, n in zip(tokens[often].view(np.int64).tolist(), counts[often].tolist(), strict=True):
            total[token] = total.get(token, 0) + n
        waiting.clear()

    for batch in batches:
        sizes, nodes = [], []
        for text in utf8_texts(batch.column(1)):
            tokens = _shingles(text)
            sizes.append(len(tokens))
            nodes.append(set_key(tokens))
            waiting.append(tokens)
            docs, held = docs + 1, held + len(tokens)
            if held > GATHERED:
                count()
                docs, held = 0, 0
        none = pa.nulls(len(sizes), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int32()), pa.array(nodes, pa.int64()), none, none],
            ["id", "size", "node", "token", "count"],
        )
    if waiting:
        count()
    none = pa.nulls(len(total), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [none, none.cast(pa.int32()), none, pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())],
        ["id", "size", "node", "token", "count"],
    )


def _packed(parts: int, frequent: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of a task's documents, cut by part and packed."""
    nodes, sizes, sets = [], [], []

    def pack() -> Iterator[pa.RecordBatch]:
        owner = np.repeat(np.arange(len(sets)), sizes)
        tokens = np.concatenate(sets)
        often = np.isin(tokens, frequent) if len(frequent) else np.zeros(len(tokens), dtype=bool)
        ids, n = np.array(nodes, dtype=np.int64), np.array(sizes, dtype=np.int32)
        # A frequent shingle needs no counting; it goes where copies of its node meet.
        part = np.where(often, (ids[owner] % parts) + parts, (tokens % np.uint64(parts)).astype(np.int64))
        order = np.argsort(part, kind="stable")
        rows = []
        for a, b in _runs(part[order]):
            at, p = order[a:b], int(part[order[a]])
            who, counts = np.unique(owner[at], return_counts=True)
            packed = (ids[who], n[who], counts.astype(np.int32), tokens[at])
            rows.append((p % parts, p >= parts, *[x.tobytes() for x in packed]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _set_types(), strict=True)],
            ["part", "frequent", "nodes", "sizes", "counts", "tokens"],
        )
        for kept in (nodes, sizes, sets):
            kept.clear()

    held = 0
    for batch in batches:
        for text in utf8_texts(batch.column(0)):
            tokens = _shingles(text)
            if len(tokens):
                nodes.append(set_key(tokens))
                sizes.append(len(tokens))
                sets.append(tokens)
                held += len(tokens)
            if held > GATHERED:
                yield from pack()
                held = 0
    if sets:
        yield from pack()


def _set_types() -> list[pa.DataType]:
    return [pa.int32(), pa.bool_(), *[pa.binary()] * 4]


def _shared(parts: int, frequent: np.ndarray, ranks: np.ndarray, table: pa.Table) -> pa.Table:
    """Of one part: the shingles that several nodes have, with the log2 of how many, packed by where nodes meet."""
    read = {}
    for often in (False, True):
        rows = table.filter(pc.equal(table["frequent"], often))
        columns = [
            np.concatenate([np.frombuffer(x.as_py(), dtype=t) for x in rows[c]] or [np.zeros(0, dtype=t)])
            for c, t in (("nodes", np.int64), ("sizes", np.int32), ("counts", np.int32), ("tokens", np.uint64))
        ]
        node, size = np.repeat(columns[0], columns[2]), np.repeat(columns[1], columns[2])
        read[often] = columns[3], node, size
    tokens, node, size = read[False]
    order = np.argsort(tokens)
    tokens, node, size = tokens[order], node[order], size[order]
    same = tokens[1:] == tokens[:-1]
    twice = np.append(same, False) | np.insert(same, 0, False) if len(tokens) else np.zeros(0, dtype=bool)
    tokens, node, size = tokens[twice], node[twice], size[twice]
    order = np.lexsort((node, tokens))  # copies of a node count once
    tokens, node, size = tokens[order], node[order], size[order]
    if len(tokens):
        first = np.insert((tokens[1:] != tokens[:-1]) | (node[1:] != node[:-1]), 0, True)
        tokens, node, size = tokens[first], node[first], size[first]
    _, kind, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count[kind] > 1
    rank = np.log2(count[kind][shared]).astype(np.uint8)
    tokens, node, size = tokens[shared], node[shared], size[shared]

    often, owner, sizes = read[True]
    if len(often):
        order = np.lexsort((often, owner))
        often, owner, sizes = often[order], owner[order], sizes[order]
        first = np.insert((often[1:] != often[:-1]) | (owner[1:] != owner[:-1]), 0, True)
        often, owner, sizes = often[first], owner[first], sizes[first]
        tokens, node, size = np.append(tokens, often), np.append(node, owner), np.append(size, sizes)
        rank = np.append(rank, ranks[np.searchsorted(frequent, often)])

    goal = node % parts
    order = np.lexsort((node, goal))
    tokens, node, size, rank, goal = tokens[order], node[order], size[order], rank[order], goal[order]
    rows = []
    for a, b in _runs(goal):
        ids, first, counts = np.unique(node[a:b], return_index=True, return_counts=True)
        packed = (ids, size[a:b][first], counts.astype(np.int32), tokens[a:b], rank[a:b])
        rows.append((int(goal[a]), *[x.tobytes() for x in packed]))
    columns = list(zip(*rows, strict=True)) or [()] * 6
    names = ["part", "nodes", "sizes", "counts", "tokens", "ranks"]
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.binary()] * 5], strict=True)], names)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)], strict=True) if len(values) else iter(())


def _whole(threshold: int, table: pa.Table) -> pa.Table:
    """(node, size, tokens, ranks) of the nodes that share enough shingles to link with another."""
    types = {"nodes": np.int64, "sizes": np.int32, "counts": np.int32, "tokens": np.uint64, "ranks": np.uint8}
    nodes, sizes, counts, tokens, ranks = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in types.items())
    node, size = np.repeat(nodes, counts), np.repeat(sizes, counts)
    order = np.argsort(node, kind="stable")
    node, size, tokens, ranks = node[order], size[order], tokens[order], ranks[order]
    rows = [
        (int(node[a]), int(size[a]), tokens[a:b].tobytes(), ranks[a:b].tobytes())
        for a, b in _runs(node)
        if 100 * (b - a) >= threshold * size[a]
    ]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["node", "size", "tokens", "ranks"])


def _prefix_entries(size: int, tokens: np.ndarray, ranks: np.ndarray, threshold: int) -> np.ndarray:
    """Index entries of one node; any two linked nodes have one in common.

    A linked partner has at least threshold percent of this set, so it lacks at
    most `spare` of its shingles; the unshared ones are lacking for certain.  Of
    spare + 1 rare shingles one is common.  Where rare ones do not suffice, the
    frequent ones follow: in a long enough run of them, two that are common
    stand side by side in both sets, as each shingle that only one side has can
    part only one such pair.
    """
    order = np.lexsort((tokens, ranks))
    tokens, rare = tokens[order], int(np.count_nonzero(ranks < RARE_RANK))
    least = -(-threshold * size // 100)
    spare = size - least - (size - len(tokens))
    if rare > spare:
        return tokens[: spare + 1]
    added = least * 100 // threshold - size + 1
    run = 2 * (spare - rare) + added + 3
    return np.append(tokens[:rare], window_hashes(tokens[rare : rare + run], 2))


def _index(threshold: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            nodes, entries = [], []
            for row in batch.slice(start, 1000).to_pylist():
                tokens, ranks = np.frombuffer(row["tokens"], np.uint64), np.frombuffer(row["ranks"], np.uint8)
                entries.append(_prefix_entries(row["size"], tokens, ranks, threshold))
                nodes.append(np.full(len(entries[-1]), row["node"], dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.concatenate(nodes))], ["entry", "node"]
            )


def _link(threshold: int, table: pa.Table) -> pa.Table:
    """(a, b) edges that join every two linked nodes of a group, directly or over others.

    Starting from a node, all that link to it are taken out of the search, then
    those that link to them, until nothing more is reached.
    """
    node, size = table["node"].to_numpy(), table["size"].to_numpy().astype(np.int64)
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["tokens"]]
    lengths = np.array([len(x) for x in sets])
    kind = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(lengths)
    sets = [kind[end - n : end] for end, n in zip(ends, lengths, strict=True)]
    kinds = int(kind.max()) + 1

    free = np.ones(len(node), dtype=bool)
    edges: list[tuple[int, int]] = []

    def build() -> tuple[np.ndarray, np.ndarray, int]:
        keep = np.repeat(free, lengths)
        owner, held = np.repeat(np.arange(len(node)), lengths)[keep], kind[keep]
        order = np.argsort(held, kind="stable")
        return owner[order], np.searchsorted(held[order], np.arange(kinds + 1)), int(free.sum())

    owner, starts, indexed = build()
    for seed in np.argsort(-size):
        if not free[seed]:
            continue
        free[seed], queue = False, [int(seed)]
        while queue and indexed:
            at = queue.pop()
            tokens = sets[at]
            n = starts[tokens + 1] - starts[tokens]
            offsets = np.repeat(starts[tokens] - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(owner[offsets], minlength=len(node))
            hits = np.flatnonzero(free & (100 * common >= threshold * (size + size[at] - common)))
            free[hits] = False
            queue += hits.tolist()
            edges += [(int(node[at]), int(node[hit])) for hit in hits]
            if (left := int(free.sum())) < indexed // 2 or not left:
                owner, starts, indexed = build()
    return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})


def search_links(sets: DataFrame, groups: DataFrame, threshold: int, group_size: int) -> DataFrame:
    """Links (a, b) inside each candidate group (node, root).

    A group beyond group_size shingles is cut into blocks.  Each block is first
    searched together with the group's block 0.  What is then not in the
    group's largest class visits every block, so no two nodes of different
    classes go without comparison.
    """
    members = sets.join(groups, "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum(F.length("tokens") / 8) / group_size).alias("blocks"))
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    link = lambda table: _link(threshold, table)

    def searched(rows: DataFrame) -> DataFrame:
        columns = rows.select("root", "block", "visit", "node", "size", "tokens")
        return columns.groupBy("root", "block", "visit").applyInArrow(link, "a long, b long")

    def visiting(visitors: DataFrame) -> DataFrame:
        return visitors.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    once = members.withColumn("visit", F.lit(0))
    first = visiting(once.filter("blocks > 1 and block = 0")).filter("block > 0")
    links = searched(once.unionByName(first)).checkpoint()
    split = members.filter("blocks > 1")
    if split.isEmpty():
        return links

    classes = split.join(connected_components(links).withColumnRenamed("root", "class"), "node", "left")
    classes = classes.withColumn("class", F.coalesce("class", "node")).drop("tokens")
    largest = classes.groupBy("root", "class").count().groupBy("root").agg(F.max_by("class", "count").alias("largest"))
    rest = split.join(classes.join(largest, "root").filter("class != largest").select("node"), "node", "left_semi")
    turns = rest.groupBy("root").agg(F.ceil(F.sum(F.length("tokens") / 8) / group_size).alias("turns"))
    rest = rest.join(turns, "root").withColumn("visit", F.pmod(F.xxhash64("node", F.lit(1)), "turns"))
    hosts = split.join(turns, "root").withColumn("visit", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    met = hosts.unionByName(visiting(rest)).dropDuplicates(["root", "block", "visit", "node"])
    return links.union(searched(met))


def similar_documents(
    docs: DataFrame, key: str = "doc_id", threshold: int = THRESHOLD, part_size: int = PART_SIZE, group_size: int = PART_SIZE
) -> DataFrame:
    """(id, size, component) per row of docs: its number of shingles and the smallest id that links reach.

    docs needs an orderable integer column key, and text; other columns are not
    read.  Words are split at ASCII white space, A-Z count as a-z.  Null and
    empty texts have size 0 and link with nothing.  Rows with equal texts are
    linked, repeated ids included; a null id takes the smallest id of its
    component, if there is one.  An empty table gives an empty result.
    """
    n_docs = docs.count()
    frequent_from = max(FREQUENT_DOCS, FREQUENT_SHARE * n_docs)
    share = frequent_from / max(1, n_docs)
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")
    seen = texts.mapInArrow(
        lambda batches: _summaries(share, batches), "id long, size int, node long, token long, count long"
    ).checkpoint()

    # Bounded by average set size / FREQUENT_SHARE, whatever the number of documents.
    often = seen.filter("token is not null").groupBy("token").agg(F.sum("count").alias("n"))
    often = often.filter(F.col("n") >= frequent_from / 2).toPandas()
    frequent = often["token"].to_numpy(dtype=np.int64).view(np.uint64)
    ranks = np.log2(often["n"].to_numpy(dtype=np.float64)).astype(np.uint8)
    frequent, ranks = frequent[order := np.argsort(frequent)], ranks[order]

    nodes = seen.filter("token is null").select("id", "size", "node")
    shingles = nodes.agg(F.sum(F.col("size").cast("long"))).first()[0] or 0
    parts = -(-shingles // part_size) or 1
    packed = texts.select("text").mapInArrow(lambda batches: _packed(parts, frequent, batches), _SETS)
    shared = packed.groupBy("part").applyInArrow(lambda table: _shared(parts, frequent, ranks, table), _SHARED)
    sets = shared.groupBy("part").applyInArrow(lambda table: _whole(threshold, table), _WHOLE).checkpoint()

    entries = sets.mapInArrow(lambda batches: _index(threshold, batches), "entry long, node long").distinct()
    first = entries.groupBy("entry").agg(F.min("node").alias("a"), F.max("node").alias("z")).filter("a != z").drop("z")
    candidates = entries.join(first, "entry").select("a", F.col("node").alias("b")).distinct()
    links = search_links(sets, connected_components(candidates), threshold, group_size)

    classes = connected_components(links)
    nodes = nodes.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = nodes.filter("size > 0").groupBy("root").agg(F.min("id").alias("component"))
    linked = nodes.filter("size > 0").join(least, "root").select("id", "size", "component")
    return linked.union(nodes.filter("size = 0").select("id", "size", F.col("id").alias("component")))


def keep_one_each(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents with the smallest id of each group of linked ones, once each, and those without id."""
    found = similar_documents(docs, key)
    k = free_name(docs, "linked_id")
    gone = found.filter("id != component").select(F.col("id").alias(k)).distinct()
    return docs.join(gone, F.col(key) == F.col(k), "left_anti")
