"""Near duplicates: documents whose sets of word shingles overlap strongly, joined into components.

1. Every document gets its set of shingle hashes and, from it, a one-permutation MinHash signature:
   the smallest hash in each of 128 bins. An empty bin borrows from the first filled one in an order
   that all documents share (optimal densification). Documents with equal sets become one row.
2. Documents that agree on a band of the signature share a bucket. In each bucket the most central
   member is the hub, and the others are compared with it: a star. A document is central if its
   buckets are large, as those of a text are that many edited copies stem from. All buckets of such a
   group then share one hub, so the number of candidates grows with the documents, not with the
   square of a group.
3. Candidates are confirmed on their full sets, and confirmed links form components.
4. A bucket whose other members still span several components gets their full sets, and they are
   compared until all are in one component or every pair across components was compared. So each
   link between two documents of a bucket counts, however few links its group has. A bucket with very
   many shingles is split into blocks, and each two blocks meet in one task.

Words are runs of characters other than white space in ASCII, with A-Z in lower case. A text of
fewer words than a shingle is one shingle; a text without words has an empty set, is linked with
nothing and stays. A null text counts as an empty one. Rows that repeat an id count as one document,
whose set is that of the row with the smallest set hash; rows without an id are their own component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemrec.llm import text as tx
from gemrec.llm.components import connected_components
from gemrec.session import checkpoint_dir

BINS = 128
#: Bands that find candidates: each bin is in one band of four.
FIRST = np.arange(BINS).reshape(-1, 4)
#: Longer bands, of bins drawn once for all, tell apart the members of large buckets.
LONGER = [np.argsort(tx.mix(np.arange(i * BINS, (i + 1) * BINS, dtype=np.uint64)))[:size] for i, size in enumerate([8, 16] * 16)]

#: Shingles of a bucket that one task compares at most, unless a single pair of documents has more.
TASK_SHINGLES = 1 << 21


def donor_order(bins: int = BINS, tries: int = 64) -> np.ndarray:
    """For each try and bin the bin to borrow from."""
    at = np.arange(tries * bins, dtype=np.uint64).reshape(tries, bins)
    return (tx.mix(at + np.uint64(0x5851F42D4C957F2D)) % np.uint64(bins)).astype(np.int64)


DONORS = donor_order()


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash signature of a sorted, non-empty set of 64-bit hashes."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.concatenate([[True], bins[1:] != bins[:-1]])
    out, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        usable = filled[DONORS[:, empty]]
        choice = np.where(usable.any(0), DONORS[usable.argmax(0), empty], bins[0])
        out[empty] = out[choice]
    return out


def bucket_keys(signs: np.ndarray) -> np.ndarray:
    """The buckets of each signature: one for each of the first bands, then one for each longer band."""
    keys = []
    for number, band in enumerate([*FIRST, *LONGER]):
        key = np.full(len(signs), number, np.uint64)
        for column in band:
            key = tx.mix(key * np.uint64(31) + signs[:, column])
        keys.append(key)
    return np.column_stack(keys)


def shingle_sets(block: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text of a block."""
    found = tx.words(block.column("text"))
    hashes = tx.word_hashes(found, tx.lower_ascii(found.data))
    starts = tx.window_starts(found.first, words)
    shingles = tx.stretch_hashes(hashes, starts, starts + words)
    cuts = np.searchsorted(starts, found.first)
    for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
        if b - a >= words:
            yield np.unique(shingles[cuts[i] : cuts[i + 1]])
        else:
            yield tx.stretch_hashes(hashes, np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)


def summarise(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, n_shingles, low, high, buckets): set size, 128-bit hash of the set, its buckets."""
    for block in tx.blocks(batches, "text"):
        size, sums, signs = [], [], []
        for shingles in shingle_sets(block, words):
            size.append(len(shingles))
            ends = (np.array([0]), np.array([len(shingles)]))
            sums.append([int(tx.stretch_hashes(shingles, *ends, base)[0].view(np.int64)) for base in tx.BASES])
            signs.append(signature(shingles) if len(shingles) else np.zeros(BINS, np.uint64))
        low, high = zip(*sums)
        keys = bucket_keys(np.array(signs)).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), pa.array(size, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), lists],
            names=["id", "n_shingles", "low", "high", "buckets"],
        )


def full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, shingles) with the full set of shingles, each as half of its hash.

    Only the two sets of a pair are compared, for which 32 bits tell shingles apart.
    """
    for block in tx.blocks(batches, "text"):
        sets = list(shingle_sets(block, words))
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).astype(np.uint32).view(np.int32)))
        yield pa.RecordBatch.from_arrays([block.column("id"), lists], names=["id", "shingles"])


def crowded(places: DataFrame) -> DataFrame:
    """The places in buckets of several documents, with the number of these as ``members``."""
    return places.join(places.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"), "bucket")


def stars(places: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs from rows (id, n_shingles, bucket, hub): each member of a bucket with its hub, once.

    Members with too many or too few shingles for a link are left out.
    """
    sizes = (F.col("hub.n_shingles"), F.col("n_shingles"))
    pairs = places.filter((F.col("hub.id") != F.col("id")) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes)))
    return pairs.select(F.greatest("hub.id", "id").alias("id"), F.least("hub.id", "id").alias("hub")).distinct()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have a Jaccard similarity of at least ``percent`` hundredths."""
    both = pairs.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("others")), "hub")
    common = F.size(F.array_intersect("shingles", "others"))
    counted = both.select("id", "hub", common.alias("common"), (F.size("shingles") + F.size("others")).alias("sizes"))
    return counted.filter(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("id", "hub")


def missing_links(sets: list[np.ndarray], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the components of some sets as far as any link between two of the sets does.

    A set outside the largest component is compared with all sets of other components that were not
    compared with all yet; so pairs within the largest component cost nothing.
    """
    sizes = np.array([len(s) for s in sets])
    codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = counts[codes] > 1
    owners, codes = np.repeat(np.arange(len(sets)), sizes)[shared], codes[shared]
    ends = np.searchsorted(owners, np.arange(len(sets) + 1))
    group, open_, links = np.unique(components, return_inverse=True)[1], np.ones(len(sets), bool), []
    marked = np.zeros(len(counts), bool)
    while True:
        members = np.bincount(group[open_])
        if np.count_nonzero(members) < 2:
            return links
        hub = int(np.flatnonzero(open_ & (group != members.argmax()))[0])
        open_[hub] = False
        own = codes[ends[hub] : ends[hub + 1]]
        marked[own] = True
        sums = np.concatenate([[0], np.cumsum(marked[codes])])
        marked[own] = False
        common = sums[ends[1:]] - sums[ends[:-1]]
        linked = open_ & (group != group[hub]) & (100 * common >= percent * (sizes + sizes[hub] - common))
        for other in np.flatnonzero(linked):
            if group[other] != group[hub]:
                links.append((hub, int(other)))
                group[group == group[other]] = group[hub]


def compare_all(table: pa.Table, percent: int) -> pa.Table:
    """Rows (id, hub): the missing links between the members of one bucket, or of two of its blocks."""
    lists = table.column("shingles").combine_chunks()
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    components = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
    links = missing_links([values[a:b] for a, b in zip(ends[:-1], ends[1:])], components, percent)
    ids = table.column("id")
    return pa.table({name: ids.take(pa.array([link[side] for link in links], pa.int64())) for side, name in enumerate(("id", "hub"))})


def rest_of_buckets(places: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (id, hub) that the stars of ``places`` left out, found on the full sets of all members.

    The hub of a bucket was compared with each member, so only the others count.
    """
    others = places.filter(F.col("hub.id") != F.col("id")).select("id", "n_shingles", "bucket").join(joined, "id", "left")
    others = others.withColumn("component", F.coalesce("component", "id"))
    total = F.sum("n_shingles")
    blocks = F.when(total <= TASK_SHINGLES, 1).otherwise(F.ceil(2 * total / TASK_SHINGLES)).cast("int")
    unsettled = others.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"), blocks.alias("blocks")).filter("a < b")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, block).alias("x"), F.greatest(i, block).alias("y")))
    cells = F.filter(pairs, lambda c: (c.x < c.y) | (F.col("blocks") == 1))
    members = others.join(unsettled.select("bucket", "blocks"), "bucket").select("id", "component", "bucket", F.explode(cells).alias("cell"))
    members = members.groupBy("id", "component").agg(F.collect_list(F.struct("bucket", "cell")).alias("cells"))
    members = members.join(sets, "id").select("id", "component", "shingles", F.explode("cells").alias("at"))
    kind = places.schema["id"].dataType.simpleString()
    return members.groupBy("at").applyInArrow(lambda table: compare_all(table.drop(["at"]), percent), f"id {kind}, hub {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join documents whose shingle sets have a similarity of at least ``percent`` hundredths.

    One row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether the id is its component's).
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    summary = rows.mapInArrow(lambda b: summarise(b, words), f"id {kind}, n_shingles long, low long, high long, buckets array<long>")
    same = summary.filter("id is not null and n_shingles > 0").groupBy("low", "high", "n_shingles")
    same = same.agg(F.min_by("buckets", "id").alias("buckets"), F.min("id").alias("id")).checkpoint()

    placed = crowded(same.select("id", F.explode(F.slice("buckets", 1, len(FIRST))).alias("bucket")))
    central = placed.groupBy("id").agg(F.sum(F.log2("members")).alias("weight")).checkpoint()
    places = crowded(same.join(central, "id").select("id", "n_shingles", "weight", F.explode("buckets").alias("bucket"))).drop("members")
    hubs = places.groupBy("bucket").agg(F.min_by(F.struct("id", "n_shingles"), F.struct(-F.col("weight"), "id")).alias("hub"))
    places = places.drop("weight").join(hubs, "bucket").checkpoint()
    sets = rows.join(central.select("id"), "id").mapInArrow(lambda b: full_sets(b, words), f"id {kind}, shingles array<int>").dropDuplicates(["id"]).checkpoint()

    links = confirm(stars(places, percent), sets, percent).checkpoint()
    rest = rest_of_buckets(places, connected_components(links), sets, percent)
    joined = connected_components(links.unionByName(rest))

    by_set = same.select("low", "high", F.col("id").alias("first")).join(joined.withColumnRenamed("id", "first"), "first", "left")
    by_set = by_set.select("low", "high", F.coalesce("component", "first").alias("component"))
    out = summary.drop("buckets").join(by_set, ["low", "high"], "left")
    own = F.when(F.col("id").isNull() | (F.col("n_shingles") == 0), F.col("id")).otherwise(F.col("component"))
    return out.select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, with all columns; documents without words or id stay."""
    gone = near_duplicates(docs, words, percent, id_col, text_col).filter("not kept").select(F.col(id_col).alias("__gone_id"))
    return docs.join(gone, docs[id_col] == gone["__gone_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by 85 hundredths or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)
