"""Documents that share most of their word n-grams, found by a prefix-tree join.

A document is the set of its distinct n-grams, kept in one global order (that of
their hashes).  Where sets are compared, those of one side form a prefix tree; the
other side's set walks down the tree, the overlap with a shared beginning is counted
once, and a subtree is left as soon as the n-grams that remain can't reach the
required overlap.

So that only likely partners meet, and in many tasks, the tops of such trees are
keys: for each of several global orders, a document's first n-grams name its
branch.  Sets that are similar enough share a branch in one order at least, but
for a chance of about one in 10**8 per pair; small sets use the exact rule that
similar sets share one of their first few n-grams.

A large group of similar documents would make a pair of every two.  Each branch
therefore tries its documents against one of them first.  Only branches whose documents
are not all connected after that, by whatever path, bring their sets together, in blocks
of bounded size, and compare them there without making pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.batches import ROW_KEY, binary_column, ids_and_texts, text_slices, with_row_keys
from windvane.llm.components import components
from windvane.llm.words import mixed, shingle_hashes, word_hashes
from windvane.session import work_path

WORDS = 5
#: Least similarity in hundredths: 100 * shared >= SIMILARITY * united.
SIMILARITY = 80
#: Global orders, and n-grams that name a branch: 40 orders miss a pair at 0.8 with (1 - 0.8**4)**40.
ORDERS, BRANCH_DEPTH = 40, 4
#: Sets up to this size also use the exact rule; it holds for pairs in which one set has 24 or fewer.
SMALL_SET = 30
#: Levels of the prefix tree; each holds the n-grams of one range of the global order.
LEVELS = 8
#: Partners of one document that are compared in one group, and documents of a branch in one block.
GROUP_PARTNERS, BLOCK_DOCUMENTS = 256, 2_048

_ORDER_FACTORS = mixed(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)
#: N-grams of one set that are put in order at a time, over all orders.
_ORDERED_AT_ONCE = 2_000_000
_LEVEL_SHIFT = np.uint64(64 - LEVELS.bit_length() + 1)


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams in the global order."""
    words, counts = word_hashes(texts)
    for end, count in zip(np.cumsum(counts).tolist(), counts.tolist()):
        hashes = np.sort(shingle_hashes(words[end - count : end], WORDS))
        yield hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if count else hashes


def branches(ngrams: np.ndarray) -> np.ndarray:
    """The keys under which a set meets sets that may be similar."""
    if not len(ngrams):
        return ngrams
    depth = min(BRANCH_DEPTH, len(ngrams))
    parts = np.array_split(_ORDER_FACTORS[:, None], min(ORDERS, 1 + ORDERS * len(ngrams) // _ORDERED_AT_ONCE))
    first = np.sort(np.concatenate([np.partition(ngrams * part, depth - 1, axis=1)[:, :depth] for part in parts]), axis=1)
    keys = np.arange(ORDERS, dtype=np.uint64)
    for place in range(depth):
        keys = mixed(keys + first[:, place])
    if len(ngrams) <= SMALL_SET:
        least = -(-SIMILARITY * len(ngrams) // 100)
        keys = np.concatenate([keys, ngrams[: len(ngrams) - least + 1]])
    return keys


def _described(docs: DataFrame) -> DataFrame:
    """Each document's set size, a 128-bit digest of its set, and its branches."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, digests, keys = [], [], []
            for ngrams in ngram_sets(batch.column("text")):
                sizes.append(len(ngrams))
                digests.append(ngrams.sum(dtype=np.uint64).tobytes() + mixed(ngrams).sum(dtype=np.uint64).tobytes())
                keys.append(branches(ngrams).view(np.int64))
            ends = np.concatenate([[0], np.cumsum(list(map(len, keys)))])
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), column], ["doc_id", "n_shingles", "digest", "keys"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _with_sets(docs: DataFrame) -> DataFrame:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = list(ngram_sets(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), binary_column(np.concatenate(found), np.cumsum(list(map(len, found))))], ["doc_id", "ngrams"])

    return docs.mapInArrow(sets, "doc_id long, ngrams binary")


class PrefixTree:
    """Sets in the global order; equal beginnings share their nodes, which are stored level by level."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)), np.int64)
        ngrams = np.concatenate(sets)
        self.known, tokens = np.unique(ngrams, return_inverse=True)
        part = np.repeat(np.arange(len(sets)) * LEVELS, self.sizes) + (ngrams >> _LEVEL_SHIFT).astype(np.int64)
        ends = np.cumsum(np.bincount(part, minlength=len(sets) * LEVELS)).reshape(-1, LEVELS)
        starts = np.concatenate([[0], ends.ravel()[:-1]]).reshape(-1, LEVELS)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(ngrams))])
        path, self.levels = np.zeros(len(sets), np.uint64), []
        above = np.zeros(len(sets), np.int64)
        for level in range(LEVELS):
            path = mixed(path + np.uint64(level + 1)) + sums[ends[:, level]] - sums[starts[:, level]]
            _, first, node = np.unique(path, return_index=True, return_inverse=True)
            lengths = ends[first, level] - starts[first, level]
            places = np.repeat(starts[first, level] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            smallest, rest = np.full(len(first), 1 << 62), np.zeros(len(first), np.int64)
            np.minimum.at(smallest, node, self.sizes)
            np.maximum.at(rest, node, ends[:, -1] - ends[:, level])
            self.levels.append((above[first], tokens[places], np.cumsum(lengths), smallest, rest))
            above = node
        self.leaf = above

    def similar(self, ngrams: np.ndarray) -> np.ndarray:
        """The places of the sets that are similar to ``ngrams``."""
        near = np.minimum(np.searchsorted(self.known, ngrams), len(self.known) - 1)
        present = np.zeros(len(self.known), np.int32)
        present[near[self.known[near] == ngrams]] = 1
        left = len(ngrams) - np.cumsum(np.bincount((ngrams >> _LEVEL_SHIFT).astype(np.int64), minlength=LEVELS))
        shared, reachable = np.zeros(1, np.int64), np.ones(1, bool)
        for level, (above, tokens, ends, smallest, rest) in enumerate(self.levels):
            if not reachable.any():
                return np.zeros(0, np.int64)
            counts = np.concatenate([[0], np.cumsum(present[tokens])])[np.concatenate([[0], ends])]
            shared = shared[above] + np.diff(counts)
            most = shared + np.minimum(left[level], rest)
            reachable = reachable[above] & (100 * most >= SIMILARITY * (len(ngrams) + smallest - most))
        shared = shared[self.leaf]
        return np.flatnonzero(reachable[self.leaf] & (100 * shared >= SIMILARITY * (len(ngrams) + self.sizes - shared)))


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """The rows of each group in turn; rows of a group follow each other and agree in their first ``keys`` columns."""
    group: list[tuple] = []
    for batch in text_slices(batches, "ngrams"):
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if group and group[0][:keys] != row[:keys]:
                yield group
                group = []
            group.append((*row[:-1], np.frombuffer(row[-1], np.uint64)))
    if group:
        yield group


def _similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar.

    The partners ``b`` of a document come to it in groups of bounded size, each set
    once for each pair, and ``a``'s own set once for each group.
    """
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_PARTNERS).alias("groups"))
    partners = pairs.join(groups, "a").select("a", F.pmod(F.xxhash64("b"), "groups").alias("part"), F.col("b").alias("doc_id"), F.lit(1).alias("turn"))
    own = groups.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"), F.col("a").alias("doc_id"), F.lit(0).alias("turn"))
    rows = own.union(partners).join(sets, "doc_id").select("a", "part", "turn", "doc_id", "ngrams")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for (a, _, _, _, ngrams), *others in _groups(batches, 2):
            if others:
                links += [(a, others[place][3]) for place in PrefixTree([row[4] for row in others]).similar(ngrams).tolist()]
        yield _link_batch(links)

    together = rows.repartition("a", "part").sortWithinPartitions("a", "part", "turn")
    return together.mapInArrow(compare, "a long, b long")


def _links_between_components(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents of one branch and different components.

    ``members`` has key, doc_id and component.  A branch is cut into blocks by a hash of
    the document, and every two blocks meet in a group of their own.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    placed = members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "component")
    rows = met.join(sets, "doc_id").select("key", "low", "high", "doc_id", "component", "ngrams")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            components = np.array([row[4] for row in group])
            if (components == components[0]).all():
                continue
            tree, links = PrefixTree([row[5] for row in group]), []
            for place, (_, _, _, doc_id, component, ngrams) in enumerate(group):
                found = tree.similar(ngrams)
                found = found[(found > place) & (components[found] != component)]
                links += [(doc_id, group[other][3]) for other in found[np.unique(components[found], return_index=True)[1]].tolist()]
            yield _link_batch(links)

    together = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return together.mapInArrow(compare, "a long, b long")


def _written(frame: DataFrame, label: str) -> DataFrame:
    path = work_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def similar_rows(keyed: DataFrame) -> DataFrame:
    """Each row's set size and component: (ROW_KEY, n_shingles, component_id).

    ``keyed`` is a written table with a ROW_KEY and a text; other columns are ignored.  Two
    rows are linked if their sets of five-word runs reach the similarity; a component is
    named by its smallest key.  Equal sets form one class, of which only the first
    row is compared.  A text that is null or without words is linked with nothing.
    """
    docs = keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")
    described = _written(_described(docs), "ngram-branches")
    with_words = described.where("n_shingles > 0")
    classes = with_words.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = with_words.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = firsts.select("doc_id", F.col("n_shingles").alias("size"), F.explode(F.array_distinct("keys")).alias("key"))
    chosen = members.groupBy("key").agg(F.min_by(F.struct("doc_id", "size"), F.xxhash64("key", "doc_id")).alias("chosen"), F.count("*").alias("n")).where("n > 1")
    members = _written(members.join(chosen, "key").drop("n"), "branch-members")
    close_sizes = f"100 * least(size, other_size) >= {SIMILARITY} * greatest(size, other_size)"

    tried = members.selectExpr("chosen.doc_id a", "doc_id b", "size", "chosen.size other_size")
    tried = _written(tried.where("a <> b").where(close_sizes).select("a", "b").distinct(), "pairs")
    sets = _written(_with_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")), "ngram-sets")
    links = _written(_similar_pairs(tried, sets), "similar-pairs")

    found = components(links)
    labelled = members.join(found, members["doc_id"] == found["node"], "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    labelled = _written(labelled.join(split, "key"), "open-branches")
    links = links.union(_written(_links_between_components(labelled, sets), "similar-pairs"))

    found = components(links)
    named = classes.join(found, classes["first_id"] == found["node"], "left").select("digest", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return described.drop("keys").join(named, ["digest", "n_shingles"], "left").select(F.col("doc_id").alias(ROW_KEY), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Each document's set size and component: (doc_id, n_shingles, component_id).

    ``docs`` has a doc_id and a text.  Every row is compared, also where ids are repeated or null.
    Components are those of ``similar_rows``, named by their smallest doc_id, or null if no
    member has one.
    """
    keyed = with_row_keys(ids_and_texts(docs))
    found = _written(similar_rows(keyed).join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY), "row-components")
    names = found.groupBy("component_id").agg(F.min("doc_id").alias("name"))
    return found.join(names, "component_id").select("doc_id", "n_shingles", F.col("name").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document of the table."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
