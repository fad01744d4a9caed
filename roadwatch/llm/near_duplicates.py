"""Group documents whose sets of word shingles are nearly equal.

1. Every document gets MinHash samples of its shingle set, band hashes of the
   samples, and an odd sketch: a small bitmap in which each sample flips a bit.
   Two sketches differ in few bits only if few samples differ.
2. Documents with equal sets are folded into one, so groups of exact copies,
   however large, cost nothing further.
3. Documents that share a band hash meet in a bucket. The odd sketches rule out
   most of them; what is left are small sets of candidates, often the same in
   many buckets. Each is compared once, on full sets, and returns only the links
   that hold its groups together, fewer than it has documents.
4. Connected components of these links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.components import components
from roadwatch.llm.tables import passes, prepare_workers, ragged, sieve_of, stored, table
from roadwatch.llm.words import NOT_BLANK, grams, mix, words_of

#: Documents are linked from this similarity on, in percent (intersection over union).
SIMILAR = 80
#: Two documents at that similarity miss all buckets with a chance of 5 in 100 million.
BANDS, SAMPLES_PER_BAND = 32, 4
SAMPLES = BANDS * SAMPLES_PER_BAND
SKETCH_BITS = 512
#: Sketches of similar documents differ in about 46 bits; beyond this many, a pair is ruled out.
MOST_DIFFERING_BITS = 110
#: Buckets with more shingles or documents than this are crowded, and compared block by block.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 2_000
#: Members of a crowded bucket that all others meet first, on average.
HUBS = 50

_HASH_BITS = 52  # the 12 bits above hold a text's place among those handled together
_DRAW = np.random.default_rng(11)
_FACTORS = _DRAW.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _DRAW.integers(0, 2**32, SAMPLES, dtype=np.uint32)

SIGNATURE = "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, sketch array<long>"


def near_duplicates(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Group the documents whose shingle sets are ``SIMILAR`` percent equal or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are separated by ASCII white space, A-Z counts as a-z. A text of fewer words
    than a shingle is one shingle; a null or empty one has none and is linked
    with nothing, and so is a row without a ``doc_id``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    that links lead to) and ``kept`` (true for that document) for each row.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = stored(slim.mapInArrow(lambda b: _signatures(b, shingle_words), SIGNATURE), "signatures")
    some = signatures.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        some.groupBy("key1", "key2", "n_shingles").agg(
            F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
        ),
        "equal-sets",
    )
    labels = components(_links(slim, classes, shingle_words))
    grouped = (
        signatures.select("doc_id", "n_shingles", "key1", "key2")
        .join(classes.select("key1", "key2", "n_shingles", "first_id"), ["key1", "key2", "n_shingles"], "left")
        .join(labels, F.col("first_id") == F.col("node"), "left")
    )
    first = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "first_id", "doc_id"))
    return grouped.select(
        "doc_id", "n_shingles", first.alias("component_id"), F.col("doc_id").eqNullSafe(first).alias("kept")
    )


def _signatures(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_text, sizes, hashes in _shingle_sets(batch.column(1), shingle_words):
            ids = batch.column(0).slice(first_text, len(sizes))
            full = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[full]
            keys = np.zeros((2, len(sizes)), np.uint64)
            samples = np.zeros((SAMPLES, len(full)), np.uint32)
            if len(full):
                keys[0, full] = np.add.reduceat(mix(hashes), starts)
                keys[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0x5DEECE66D)), starts)
                short = mix(hashes).astype(np.uint32)
                for i in range(SAMPLES):
                    samples[i] = np.minimum.reduceat(short * _FACTORS[i] + _SHIFTS[i], starts)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for i in range(SAMPLES):
                bands[:, i // SAMPLES_PER_BAND] = mix(bands[:, i // SAMPLES_PER_BAND] + samples[i] + np.uint64(i << 32))
            sketch = np.zeros((len(sizes), SKETCH_BITS // 64), np.uint64)
            for i in range(SAMPLES):
                bit = mix(samples[i] + np.uint64(i << 32)) % np.uint64(SKETCH_BITS)
                sketch[full, bit >> np.uint64(6)] ^= np.uint64(1) << (bit & np.uint64(63))
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(sizes),
                    *(pa.array(k.view(np.int64)) for k in keys),
                    ragged(bands.ravel().view(np.int64), np.where(sizes > 0, BANDS, 0)),
                    ragged(sketch.ravel().view(np.int64), np.full(len(sizes), SKETCH_BITS // 64)),
                ],
                names=[field.split()[0] for field in SIGNATURE.split(", ")],
            )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first text of a few, the sizes of their shingle sets, and the sets' sorted hashes in a row."""
    for t in words_of(texts, NOT_BLANK):
        n_words = np.diff(t.first)
        where = t.text_of_word().astype(np.uint64)
        keys = []
        for k in range(1, shingle_words + 1):
            if k < shingle_words:
                at = t.first[:-1][n_words == k]
            else:
                at = np.flatnonzero(where[: max(len(where) - k + 1, 0)] == where[k - 1 :])
            if len(at):
                hashes = mix(grams(t.hashes, k)[at] + np.uint64(k))
                keys.append((where[at] << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS)))
        keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        keys = keys[new]
        sizes = np.bincount((keys >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=len(n_words))
        yield t.rows.start, sizes, keys & np.uint64(2**_HASH_BITS - 1)


def _links(documents: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar documents of every bucket.

    In most buckets all documents meet. In a crowded one, documents first meet a
    few of its members, its hubs, which joins most of a group of near copies at a
    cost that grows with its size. The largest group of the bucket needs no
    comparison within itself then; what is left meets it and one another.
    """
    members = classes.select("first_id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.sum("n_shingles").alias("shingles"),
            F.bit_xor(F.xxhash64("first_id")).alias("who"),
        )
        .where("members > 1")
        # Similar documents meet in many buckets; one of those with the same members is enough.
        .groupBy("members", "who")
        .agg(F.min("bucket").alias("bucket"), F.first("shingles").alias("shingles"))
        .select("bucket", "members", _blocks("members", "shingles").alias("blocks"))
    )
    buckets = stored(buckets, "buckets")
    placed = members.join(buckets, "bucket")
    own_label = F.col("first_id").alias("label")
    cells = placed.where("blocks = 1").select(F.col("bucket").alias("cell"), "first_id", own_label)
    if buckets.where("blocks > 1").isEmpty():
        return _confirmed(documents, classes, cells, shingle_words)
    crowded = stored(placed.where("blocks > 1"), "crowded-buckets")
    largest = crowded.groupBy("first_id").agg(F.max(F.struct("members", "bucket", "blocks")).alias("b")).select("first_id", "b.*")
    hubs = crowded.where(F.pmod(F.xxhash64("first_id", F.lit(2)), F.col("members")) < HUBS)
    around_hubs = largest.select("bucket", _block("blocks").alias("block"), "first_id").union(
        hubs.select("bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "first_id")
    )
    cells = cells.union(around_hubs.distinct().select(F.xxhash64("bucket", "block"), "first_id", own_label))
    links = stored(_confirmed(documents, classes, cells, shingle_words), "first-links")
    apart = _cells_of_unlinked(crowded, components(links))
    return links.union(_confirmed(documents, classes, apart, shingle_words))


def _blocks(members: str, shingles: str) -> Column:
    """Blocks that so many documents with so many shingles are split into."""
    return F.ceil(F.greatest(F.col(shingles) / BLOCK_SHINGLES, F.col(members) / BLOCK_DOCUMENTS)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("first_id", F.lit(1)), F.col(blocks)).cast("int")


def _cells_of_unlinked(crowded: DataFrame, labels: DataFrame) -> DataFrame:
    """Cells in which documents meet those that they are not linked with yet, but for the largest group of each bucket."""
    named = crowded.join(labels, F.col("first_id") == F.col("node"), "left").withColumn("label", F.coalesce("label", "first_id"))
    named = stored(named.drop("node"), "labelled-buckets")
    groups = named.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    main = F.max(F.struct("n", "shingles", "label"))
    others = groups.groupBy("bucket").agg(
        main.getField("label").alias("main"),
        (F.sum("n") - main.getField("n")).alias("others"),
        (F.sum("shingles") - main.getField("shingles")).alias("their_shingles"),
    )
    others = others.where("others > 0").select("bucket", "main", _blocks("others", "their_shingles").alias("other_blocks"))
    met = named.join(others, "bucket")
    main_blocks, other_blocks = (F.sequence(F.lit(0), F.col(n) - 1) for n in ("blocks", "other_blocks"))
    own, other = _block("blocks"), _block("other_blocks")
    # Every two blocks of the others meet in a cell of their own, where the documents of each block also meet one another.
    among = F.transform(
        F.filter(other_blocks, lambda b: (b != other) | (F.col("other_blocks") == 1)),
        lambda b: F.xxhash64("bucket", F.lit("others"), F.least(b, other), F.greatest(b, other)),
    )
    with_main = F.transform(main_blocks, lambda b: F.xxhash64("bucket", F.lit("main"), other, b))
    from_main = F.transform(other_blocks, lambda b: F.xxhash64("bucket", F.lit("main"), b, own))
    cells = F.when(F.col("label") == F.col("main"), from_main).otherwise(F.concat(among, with_main))
    return met.select(F.explode(cells).alias("cell"), "first_id", "label")


def _confirmed(documents: DataFrame, classes: DataFrame, cells: DataFrame, shingle_words: int) -> DataFrame:
    """Links between the documents of each ``cell`` whose ``label`` differs, found by sketches and confirmed on full sets."""
    spark = documents.sparkSession
    sketched = cells.join(classes.select("first_id", "sketch"), "first_id")
    candidates = stored(
        sketched.select("cell", "first_id", "sketch", "label").repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(lambda batches: _by_first_column(batches, _likely), "candidates long, first_id long")
        .distinct(),
        "candidates",
    )
    if candidates.isEmpty():
        return spark.createDataFrame([], "a long, b long")
    wanted = spark.sparkContext.broadcast(sieve_of(candidates.select(F.xxhash64("first_id").alias("hash")), "hash"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(wanted.value, batch.column(2).to_numpy())))
            for first_text, sizes, hashes in _shingle_sets(batch.column(1), shingle_words):
                lists = ragged(hashes.view(np.int64), sizes)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first_text, len(sizes)), lists], names=["first_id", "shingles"])

    hashed = documents.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("hash"))
    full = hashed.mapInArrow(sets, "first_id long, shingles array<long>").dropDuplicates(["first_id"])
    rows = candidates.join(full, "first_id").select("candidates", "first_id", "shingles")
    rows = rows.repartition("candidates").sortWithinPartitions("candidates", "first_id")
    return rows.mapInArrow(lambda batches: _by_first_column(batches, _linked), "a long, b long")


def _by_first_column(batches: Iterator[pa.RecordBatch], handle) -> Iterator[pa.RecordBatch]:
    """Go through rows sorted by their first column and handle the rows of each value together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        if waiting and len(keys) and waiting[-1].column(0)[-1].as_py() != keys[0]:
            yield handle(waiting)
            waiting = []
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        for begin, end in zip(edges, edges[1:]):
            yield handle([*waiting, batch.slice(begin, end - begin)])
            waiting = []
        if len(keys):
            waiting.append(batch.slice(edges[-1]))
    if waiting:
        yield handle(waiting)


def _likely(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Documents of one cell that their sketches hold together, numbered by who they are.

    The same documents get the same number in every cell, so that they are
    compared once.
    """
    rows = pa.Table.from_batches(parts).combine_chunks()
    ids = rows["first_id"].to_numpy()
    sketches = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
    differing = np.zeros((len(ids), len(ids)), np.uint16)
    for word in sketches.T:
        differing += np.bitwise_count(word[:, None] ^ word[None, :])
    linked_with = rows["label"].to_numpy()
    likely = (differing <= MOST_DIFFERING_BITS) & (linked_with[:, None] != linked_with[None, :])
    label = _labels(likely)
    who = np.zeros(len(ids), np.uint64)
    np.add.at(who, label, mix(ids.view(np.uint64) + np.uint64(1)))
    near = likely.any(1)
    return pa.RecordBatch.from_arrays([pa.array(who[label][near].view(np.int64)), pa.array(ids[near])], names=["candidates", "first_id"])


def _linked(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Links that connect the similar documents among some candidates, by their full sets."""
    rows = pa.Table.from_batches(parts).combine_chunks()
    ids = rows["first_id"].to_numpy()
    common, sizes = common_elements(rows["shingles"].combine_chunks())
    linked = 100 * common >= SIMILAR * (sizes[:, None] + sizes[None, :] - common)
    label = _labels(linked)
    joined = label != np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[label[joined]])], names=["a", "b"])


def _labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that can be reached from it."""
    label = np.arange(len(linked))
    while True:
        nearest = np.minimum(label, np.where(linked, label, len(label)).min(1))
        nearest = nearest[nearest]
        if (nearest == label).all():
            return label
        label = nearest


def common_elements(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """How many elements each two of the sets share, and their sizes."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    new = np.ones(len(elements), bool)
    new[1:] = elements[1:] != elements[:-1]
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1  # an element of a single set adds nothing
    number, owner = (np.cumsum(new & shared) - 1)[shared], owner[shared]
    common = np.zeros((len(sizes), len(sizes)))
    for begin in range(0, int(number[-1]) + 1 if len(number) else 0, 2048):
        low, high = np.searchsorted(number, [begin, begin + 2048])
        has = np.zeros((len(sizes), 2048), np.float32)
        has[owner[low:high], number[low:high] - begin] = 1
        common += has @ has.T
    return common, sizes


def one_of_each(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """One document of each group of near-duplicates, the one of least ``doc_id``, with all columns.

    Each row is judged by its own text, whatever other rows have its ``doc_id``; of
    rows with the same id and text one stays. Rows without an id or without a word
    all stay.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    # Equal texts have one hash, so each group of them is a row here.
    groups = near_duplicates(texts, shingle_words).where("n_shingles > 0").groupBy("doc_id").agg(F.min("component_id").alias("group"))
    rows = documents.where("doc_id is not null").groupBy("doc_id", F.xxhash64("text").alias("text_hash")).agg(F.count("*").alias("rows"))
    placed = rows.join(groups.withColumnRenamed("doc_id", "text_hash"), "text_hash")
    placed = stored(placed, "placed-documents")
    first = placed.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    extra = placed.join(first, "group").where("struct(doc_id, text_hash) <> first")
    extra = extra.select(F.col("doc_id").alias("id"), "text_hash").alias("extra")
    one = (F.col("d.doc_id") == F.col("extra.id")) & (F.xxhash64("d.text") == F.col("extra.text_hash"))
    kept = documents.alias("d").join(extra, one, "left_anti")
    repeated = placed.where("rows > 1").select(F.col("doc_id").alias("id"), "text_hash").alias("extra")
    if repeated.isEmpty():
        return kept
    once = kept.alias("d").join(repeated, one, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.alias("d").join(repeated, one, "left_anti").unionByName(once)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents, on shingles of four words."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4)
