"""Near-duplicate documents by an exact Jaccard join with partition signatures.

A document is the set of its five-word shingles. Two documents are linked when
the sets' intersection is at least 75 % of their union, and linked documents
form components.

Sets of similar size cut the domain of shingle hashes into the same partitions.
A signature is what a set holds of one partition. Linked sets differ in at most
a third of the smaller set's size, so they differ in no more partitions than
that, and agree on all others. Each set has more filled partitions than may
differ; one that doesn't, by chance, also uses partitions of single hashes.

Signatures are counted over the whole corpus. A set with more signatures of its
own than may differ has no partner at all, which settles most documents,
including those that only share a common passage. Of the others' signatures
the rarest suffice: by the prefix principle linked sets share one of them.

What remains is counted once more by shingle. A set can share no more than the
shingles that others hold too, which rules out pairs without comparing them. A
short sketch of those shingles tells how far two sets differ at least.

Candidates are then checked exactly, in two rounds. First every set of a
signature is compared with the one that has the fewest shingles of its own, the
likely original, which joins most groups at the cost of one comparison per set.
Then only sets of one signature that are still in different components are
compared, unless their own shingles and sketches already differ too much. Equal
sets are a single node throughout, so copies cost nothing, and a group of near
copies isn't expanded into all pairs.

Defined results: a null or blank text has an empty set and is linked with
nothing; a text of fewer than five words is one shingle; copies share a
component; a null id never names a component that has another; an empty table
stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.components import connected_components
from ordersight.llm.tables import join_grouped, read_table, stored
from ordersight.llm.words import SPACES, alphabet, chunks, find_words, mix, stretch_hashes

SHINGLE = 5
LETTERS = alphabet(SPACES, fold=True)
# Sizes from one power of `BAND` to the next share their partitions.
BAND = 4
# A sketch has this many 64-bit numbers, a power of two. Each bit tells whether an odd number of hashes fall on it.
SKETCH = 8
# Signatures are compared in buckets of about this many, one bucket at a time.
BUCKET_SIGNATURES = 1 << 20
# Signatures of a bucket that wait to be counted, and holders beyond which a signature no longer waits.
HELD_SIGNATURES = 1 << 22
FREQUENT = 1 << 16
# Names of sets that a task remembers to recognise copies.
SEEN_SETS = 1 << 20
# Whether two sets can be similar enough, by their sizes and what each can share at most, and by how far they differ:
# in all hashes that only one set has, and among the others in at least as many as the sketches of these do in bits.
POSSIBLE = "7 * least(most, most_a) >= 3 * (n + n_a) AND n + n_a >= 7 * (n - most + n_a - most_a + {})".format(
    " + ".join(f"bit_count(sketch[{i}] ^ sketch_a[{i}])" for i in range(SKETCH))
)
# What travels with a set's signatures. In a large corpus nearly each of them travels alone, so this is kept short.
# A set that shares no more than `spare` signatures has no partner; a smaller number only lets more sets pass.
VIEW = np.dtype([("node", "<i8"), ("band", "i1"), ("spare", "<u2")])
_U = np.uint64


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and for each text its first one."""
    words = find_words(texts, LETTERS)
    n_words = np.diff(words.first)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    hashes = stretch_hashes(words.codes, starts, np.minimum(starts + SHINGLE, words.first[text + 1]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def set_names(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    sums = np.append(_U(0), np.cumsum(mix(hashes)))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(_U)).view(np.int64)


def signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Signatures of all sets as (view, signature), and the views as (set, band, filled partitions).

    A view is one way to cut one set: by the partitions of its own band, by
    those of the next band if a partner may be in it, or into single hashes.
    """
    sizes = np.diff(first)
    band = np.zeros(len(sizes), dtype=np.int64)
    while (larger := sizes >= BAND ** (band + 1)).any():
        band += larger
    filled = np.flatnonzero(sizes)
    near_next = filled[4 * sizes[filled] >= 3 * BAND ** (band[filled] + 1)]
    parts: list[tuple[np.ndarray, ...]] = []

    def cut(sets: np.ndarray, bands: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Adds the signatures of these sets, each cut into n partitions; returns how many each has."""
        size = sizes[sets]
        row = np.repeat(np.arange(len(sets)), size)
        values = hashes[np.repeat(first[sets] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        # Partitions are ranges of the hash, and a set's hashes are sorted.
        partition = ((values >> _U(32)) * n[row].astype(_U)) >> _U(32)
        starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (partition[1:] != partition[:-1])))
        content = np.add.reduceat(mix(values), starts) if len(starts) else values
        owner = row[starts]
        parts.append((sets, bands, np.bincount(owner, minlength=len(sets)), owner, mix(content ^ mix(bands[owner].astype(_U)))))
        return parts[-1][2]

    if len(filled):
        for sets, bands in ((filled, band[filled]), (near_next, band[near_next] + 1)):
            if len(sets):
                count = cut(sets, bands, (BAND ** (bands + 1)) * 5 // 8 + 16)
                if len(short := sets[count <= sizes[sets] // 3]):
                    cut(short, np.full(len(short), -1), np.full(len(short), 1 << 32))
    if not parts:
        return (np.zeros(0, np.int64),) * 5
    offsets = np.cumsum([0, *(len(p[0]) for p in parts)])
    views = [np.concatenate([p[i] for p in parts]) for i in range(3)]
    return np.concatenate([p[3] + o for p, o in zip(parts, offsets)]), np.concatenate([p[4] for p in parts]), *views


def name_documents(docs: DataFrame) -> DataFrame:
    """`key, doc_id, node, n_shingles` for each document; node names its set and is null for an empty one."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                hashes, first = shingle_sets(part.column("text"))
                nodes = pa.array(set_names(hashes, first), mask=np.diff(first) == 0)
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("doc_id"), nodes, pa.array(np.diff(first))], ["key", "doc_id", "node", "n_shingles"])

    return docs.mapInArrow(name, "key bigint, doc_id bigint, node bigint, n_shingles bigint")


def without_copies(hashes: np.ndarray, first: np.ndarray, seen: set[int]) -> tuple[np.ndarray, ...]:
    """Names, hashes and first places of the sets whose names aren't `seen` yet, and adds them."""
    names = set_names(hashes, first)
    sizes, new = np.diff(first), np.zeros(len(names), dtype=bool)
    for i, name in enumerate(names.tolist()):
        if name not in seen:
            seen.add(name)
            new[i] = True
    if len(seen) > SEEN_SETS:
        seen.clear()
    return names[new], hashes[np.repeat(new, sizes)], np.append(0, np.cumsum(sizes[new]))


def count_holders(signature: np.ndarray, views: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs of signature and view, sorted, and how many views have each one's signature."""
    order = np.lexsort((views["band"], views["node"], signature))
    signature, views = signature[order], views[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (signature[1:] != signature[:-1]) | (views["node"][1:] != views["node"][:-1]) | (views["band"][1:] != views["band"][:-1])
    signature, views = signature[new], views[new]
    starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])[: len(signature)])
    sizes = np.diff(np.append(starts, len(signature)))
    return signature, views, np.repeat(sizes, sizes)


def shared_in_bucket(bucket: int, packed: Iterator[tuple[int, bytes, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    """The signatures of one bucket that several sets have, with each of those sets.

    Signatures with more than `FREQUENT` holders leave as soon as they are noticed, all counted alike, so a
    signature that a large share of all sets have doesn't fill the memory. Those of one set that come late are given again.
    """
    signature, views, frequent = np.zeros(0, _U), np.zeros(0, VIEW), np.zeros(0, _U)

    def settle(waiting: list[tuple[np.ndarray, np.ndarray]], last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal signature, views, frequent
        found, owners = (np.concatenate(c) for c in zip((signature, views), *waiting))
        found, owners, holders = count_holders(found, owners)
        often = (holders > FREQUENT) | np.isin(found, frequent)
        frequent = np.union1d(frequent, found[often])
        signature, views = found[~often], owners[~often]
        leave = np.flatnonzero(often | (holders > 1) if last else often)
        holders = np.where(often, FREQUENT + 1, holders)
        names = mix(found ^ mix(np.array([bucket], dtype=_U))).view(np.int64)
        for part in (leave[i : i + 100_000] for i in range(0, len(leave), 100_000)):
            columns = [*(owners[c][part] for c in VIEW.names), holders[part], names[part]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], [*VIEW.names, "holders", "signature"])

    waiting, n = [], 0
    for _, about, owner, high in packed:
        own = np.frombuffer(about, VIEW)
        wide = np.zeros((len(high) // 6, 4), "<u2")
        wide[:, :3] = np.frombuffer(high, "<u2").reshape(-1, 3)
        # The rest of a signature follows from its bucket.
        waiting.append((wide.view("<u8")[:, 0], own[np.frombuffer(owner, "<u2" if len(own) <= 1 << 16 else "<u4")]))
        n += len(wide)
        if n >= max(HELD_SIGNATURES, len(signature)):
            yield from settle(waiting, False)
            waiting, n = [], 0
    yield from settle(waiting, True)


def shared_signatures(docs: DataFrame, buckets: int) -> DataFrame:
    """`node, band, spare, shared, wanted`: the views that may have a partner, with the signatures others have too.

    Signatures travel in packed arrays, one per chunk of texts and bucket. A task
    sends those of equal sets once, so a text with very many copies is as good as a single one.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in chunks(batch):
                names, hashes, first = without_copies(*shingle_sets(part.column("text")), seen)
                view, signature, sets, bands, filled = signatures(hashes, first)
                if not len(view):
                    continue
                about = np.zeros(len(sets), VIEW)
                about["node"], about["band"] = names[sets], bands
                about["spare"] = np.clip(filled - np.diff(first)[sets] // 3 - 1, 0, np.iinfo("<u2").max)
                bucket = (signature % _U(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = []
                for b in np.flatnonzero(np.diff(edges)):
                    own, local = np.unique(view[order[edges[b] : edges[b + 1]]], return_inverse=True)
                    high = (signature[order[edges[b] : edges[b + 1]]] >> _U(16)).astype("<u8").view("<u2").reshape(-1, 4)[:, :3]
                    rows.append((int(b), about[own].tobytes(), local.astype("<u2" if len(own) <= 1 << 16 else "<u4").tobytes(), high.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 3])], ["bucket", "views", "owner", "signature"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(column[i].as_py() for column in batch.columns) for batch in batches for i in range(batch.num_rows))
        for bucket, packed in groupby(rows, key=itemgetter(0)):
            yield from shared_in_bucket(bucket, packed)

    packed = docs.select("text").mapInArrow(pack, "bucket bigint, views binary, owner binary, signature binary")
    packed = packed.repartition("bucket").sortWithinPartitions("bucket")
    rows = packed.mapInArrow(meet, "node bigint, band bigint, spare bigint, holders bigint, signature bigint")
    shared = F.sort_array(F.collect_set(F.struct("holders", "signature")))
    views = rows.groupBy(*VIEW.names).agg(shared.alias("shared"))
    # Signatures of its own count first, and find no partner.
    return views.withColumn("wanted", F.expr("size(shared) - spare")).where("wanted > 0")


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs `a, b` whose sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= 75 * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    named = lambda node, content: sets.select(F.col("node").alias(node), F.col("hashes").alias(content))
    return pairs.join(named("a", "x"), "a").join(named("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint")


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The parity of the number of hashes on each of a few hundred bits."""
    odd = np.bincount((hashes % _U(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view("<i8")


def hashed_sets(docs: DataFrame, named: DataFrame, nodes: DataFrame) -> DataFrame:
    """`node, hashes, sketch` for the given nodes, each taken from one of its documents."""
    chosen = named.join(nodes, "node").groupBy("node").agg(F.min("key").alias("key"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                hashes, first = shingle_sets(part.column("text"))
                sets = [hashes[a:b] for a, b in zip(first, first[1:])]
                content, sketches = pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(map(sketch, sets), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("node"), content, sketches], ["node", "hashes", "sketch"])

    # The chosen rows grow with the corpus, so they are never sent to every task as a whole.
    texts = docs.join(chosen.hint("merge"), "key")
    return texts.select("node", "text").mapInArrow(collect, "node bigint, hashes binary, sketch array<bigint>")


def shareable(sets: DataFrame) -> DataFrame:
    """`node, n, most, sketch`: each set's size, how many of its shingles other sets hold too, and the sketch of these."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, content in zip(*batch.columns):
                hashes = np.frombuffer(content.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), node.as_py())), pa.array(hashes)], ["node", "hash"])

    rows = sets.select("node", "hashes").mapInArrow(spell, "node bigint, hash bigint")
    own = rows.groupBy("hash").agg(F.count("*").alias("holders"), F.min("node").alias("node")).where("holders = 1")
    own = own.groupBy("node", F.expr(f"int((hash >> 6) & {SKETCH - 1})").alias("i")).agg(F.count("*").alias("own"), F.expr("bit_xor(shiftleft(1L, int(hash & 63)))").alias("odd"))
    own = own.groupBy("node").agg(F.sum("own").alias("own"), F.map_from_entries(F.collect_list(F.struct("i", "odd"))).alias("odd"))
    sizes = sets.select("node", "sketch", F.expr("octet_length(hashes) div 8").cast("bigint").alias("n"))
    rest = F.expr("transform(sketch, (x, i) -> x ^ coalesce(odd[i], 0L))")
    return sizes.join(own, "node", "left").select("node", "n", F.expr("n - coalesce(own, 0)").alias("most"), rest.alias("sketch"))


def group_documents(docs: DataFrame) -> DataFrame:
    """`key, doc_id, n_shingles, component, component_id` for every document of `key, doc_id, text`.

    `component` names the group whatever its ids are; it is null for an empty set.
    """
    named = stored(name_documents(docs), "named-documents")
    # A set has about as many signatures as shingles.
    buckets = named.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0] // BUCKET_SIGNATURES + 1
    views = stored(shared_signatures(docs, buckets), "shared-signatures")
    members = views.select("node", F.explode(F.slice("shared.signature", F.lit(1), F.col("wanted").cast("int"))).alias("signature")).distinct()
    sets = stored(hashed_sets(docs, named, views.select("node").distinct()), "shingle-sets")

    # The partner of a set has at least 3/4 of its size.
    profiles = stored(shareable(sets).where("4 * most >= 3 * n"), "set-profiles")
    other = profiles.select(*(F.col(c).alias(c + "_a") for c in profiles.columns))
    members = stored(members.join(profiles.select("node", F.expr("n - most").alias("own")), "node"), "signature-members")

    # Sets have many signatures in common, so pairs are made distinct before sizes and sketches join them.
    central = members.groupBy("signature").agg(F.min(F.struct("own", "node"))["node"].alias("node_a"))
    pairs = join_grouped(members, central, "signature").where("node_a <> node")
    pairs = pairs.select(F.least("node_a", "node").alias("node_a"), F.greatest("node_a", "node").alias("node")).distinct()
    pairs = pairs.join(profiles, "node").join(other, "node_a").where(POSSIBLE)
    tested = stored(pairs.select(F.col("node_a").alias("a"), F.col("node").alias("b")), "first-pairs")
    links = stored(linked_pairs(tested, sets), "first-links")
    components = connected_components(links)

    placed = members.join(components, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    # Of sets in different components, at least one is outside the signature's largest component.
    present = placed.groupBy("signature", "component").agg(F.count("*").alias("sets"))
    largest = present.groupBy("signature").agg(F.max(F.struct("sets", "component"))["component"].alias("main"), F.count("*").alias("components"))
    placed = join_grouped(placed, largest.where("components > 1").drop("components"), "signature")
    placed = stored(placed.join(profiles, "node"), "open-signatures")
    outside = placed.where("component <> main").select("signature", *(F.col(c).alias(c + "_a") for c in ("node", "n", "most", "sketch", "component")))
    pairs = outside.join(placed, "signature").where(f"component_a <> component AND (component = main OR node_a < node) AND {POSSIBLE}")
    pairs = pairs.select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).distinct().join(tested, ["a", "b"], "left_anti")
    components = connected_components(links.unionByName(linked_pairs(pairs, sets)))

    joined = named.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = joined.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return join_grouped(joined, names, "component", "left").select(
        "key", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def with_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the lowest id, with all its columns.

    Documents without words are no duplicates of each other, and all stay.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("input"))
    groups = stored(group_documents(with_key(docs)), "document-groups")
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key"))["key"]
    chosen = groups.where("component IS NOT NULL").groupBy("component").agg(lowest.alias("key")).select("key")
    # Of rows with equal id and text one stays. Others that only share the key aren't merged.
    kept = keyed.join(chosen.hint("merge"), "key").groupBy("key", "input.doc_id").agg(F.first("input").alias("input")).select("input.*")
    blank = keyed.join(groups.where("component IS NULL").select("key").distinct(), "key").select("input.*")
    return kept.unionByName(blank)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return group_documents(with_key(read_table(spark, folder, "documents"))).drop("key", "component")
