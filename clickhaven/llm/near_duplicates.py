"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

A text is the set of its five-word shingles. Texts link when their sets share at least
75 of 100 elements of the union; linked texts, directly or through others, form a
group. Equal sets are one class from the start, so copies are never compared.

1. Every class keeps its SKETCH smallest shingle hashes and its count vector. Linked
   sets share most of their sketches, so they also share one of each other's rarest
   hashes. Those rare hashes put classes into blocks; passages that many texts quote
   are common and open no block unless they make up most of a text.
2. In each block an R-tree over the count vectors finds classes that may link. Those whose
   sketches share enough, too, are joined to clusters, so texts that only quote the same
   passage stay apart. A cluster holds every possible partner of its members.
3. Only clustered classes have their full sets sent, once each. In each cluster the same
   search confirms pairs on the sets themselves. A pair within one component is never
   looked at again, so a group of n near copies costs about n comparisons.

Blocks and clusters above a page's size are dealt over pages. Every page also gets the
same few heads, which connect what is alike across pages. Members that stay outside
their block's largest component are dealt to pages of their own, and each of these is
compared with each page of the block, so no task holds more than two pages.

For sets of up to 30 shingles no link can be missed. For larger ones the chance that a
link's sketches share too little is below 1e-11.

Null and empty texts belong to no group but their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickhaven.llm import words
from clickhaven.llm.components import components
from clickhaven.llm.count_tree import CountTree, may_link
from clickhaven.llm.memory import released
from clickhaven.llm.stored import stored

SHINGLE = 5
PERCENT = 75
GROUPS = 64
SKETCH = 40
#: Least overlap of two linked sets' sketches, but for a chance below 1e-11 (binomial, SKETCH draws of PERCENT).
SKETCH_OVERLAP = 10
#: A page's members together have at most about this weight: one each in blocks, and one for each shingle in clusters.
BLOCK_PAGE, CLUSTER_PAGE = 4_096, 4_000_000
HEADS = 32
#: 64-bit words of a bitmap of texts, 2 MB together.
MARKS = 1 << 18

#: Fills the short form of a sketch that has fewer hashes.
_NONE = (1 << 16) - 1

_FACTORS = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(SHINGLE)], np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Of each text: the sorted distinct hashes of its shingles; of fewer words than a shingle has, one hash for all of them."""
    for part in words.split(texts, words.NOT_BLANK):
        h = part.hashes
        every = np.zeros(max(0, len(h) - SHINGLE + 1), np.uint64)
        for k in range(SHINGLE):
            every += h[k : k + len(every)] * _FACTORS[k]
        every = words.mix(every)
        for begin, end in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True):
            if end - begin >= SHINGLE:
                found = np.sort(every[begin : end - SHINGLE + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif end > begin:
                yield words.mix((h[begin:end] * _FACTORS[: end - begin]).sum(keepdims=True) + np.uint64(end - begin))
            else:
                yield h[:0]


def _counts(found: np.ndarray) -> np.ndarray:
    return np.bincount((found >> np.uint64(20) & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)


def _brief(found: np.ndarray) -> bytes:
    """The sketch in 16 bits a hash; unlike hashes may look alike, but never the reverse."""
    out = np.full(SKETCH, _NONE, "<u2")
    out[: len(found[:SKETCH])] = found[:SKETCH] % np.uint64(_NONE)
    return out.tobytes()


def _least_overlap(n: np.ndarray) -> np.ndarray:
    """Hashes that a set's sketch shares with that of any linked set. Partners of the smaller sets fit their sketches whole, so their overlap is certain."""
    return np.where(n * 100 <= SKETCH * PERCENT, -(-n * PERCENT // 100), SKETCH_OVERLAP)


def _likely(briefs: np.ndarray, least: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Which of the others share enough of one set's sketch."""
    held = np.zeros(_NONE + 1, bool)
    held[briefs[one]] = True
    held[_NONE] = False
    return held[briefs[others]].sum(1) >= np.maximum(least[others], least[one])


def _class(found: np.ndarray) -> bytes:
    """128 bits that only equal sets share."""
    return np.array([found.sum(), words.mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes()


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, name, sketch, brief, counts = [], [], [], [], []
        for found in shingle_sets(batch.column(2)):
            size.append(len(found))
            name.append(_class(found))
            sketch.append(found[:SKETCH].view(np.int64))
            brief.append(_brief(found))
            counts.append(_counts(found).astype("<u4").tobytes())
        arrays = [pa.array(size, pa.int64()), pa.array(name, pa.binary()), pa.array(sketch, pa.list_(pa.int64())), pa.array(brief, pa.binary()), pa.array(counts, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], ["id", "text_hash", "n", "class", "sketch", "brief", "counts"])


def _place(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(MARKS - 1))


def _bit(hashed: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 58).cast("int"))


def _bitmap(rows: DataFrame, hashed: Column) -> DataFrame:
    """``place`` and ``bits`` of a bitmap of fixed size with a bit for each hash. It may let others pass, the more the fuller it is, but loses none."""
    return rows.groupBy(_place(hashed).alias("place")).agg(F.bit_or(_bit(hashed)).alias("bits"))


def _marks(hashed: DataFrame) -> np.ndarray:
    """The bitmap of every text_hash as one array."""
    rows = _bitmap(hashed, F.col("text_hash")).toArrow()
    out = np.zeros(MARKS, np.int64)
    out[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return out


def _sets(marks, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column(0).to_numpy()
        marked = marks.value[hashes & (MARKS - 1)].view(np.uint64) >> (hashes.view(np.uint64) >> np.uint64(58)) & np.uint64(1)
        texts = batch.column(1).filter(pa.array(marked.astype(bool)))
        rows = [(_class(f), len(f), _counts(f).astype("<u4").tobytes(), f.tobytes()) for f in shingle_sets(texts)]
        kinds = (pa.binary(), pa.int64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["class", "n", "counts", "elements"])


def rare_keys(classes: DataFrame) -> DataFrame:
    """``block`` and class for every hash of a class's sketch under which a linked class may be found."""
    each = classes.select("class", F.explode("sketch").alias("block"))
    shared = each.groupBy("block").count().where("count > 1")
    held = each.join(shared, "block").groupBy("class").agg(F.sort_array(F.collect_list(F.struct("count", "block"))).alias("shared"))
    kept = F.least("n", F.lit(SKETCH))
    # Partners of the smaller sets fit their sketches whole, so the overlap is certain.
    overlap = F.when(F.col("n") * 100 <= SKETCH * PERCENT, F.ceil(F.col("n") * PERCENT / 100)).otherwise(SKETCH_OVERLAP)
    # Hashes of no other class are the rarest, and the first to be counted.
    wanted = F.size("shared") - overlap + 1
    rare = classes.select("class", "n", "brief", "counts").join(held, "class").where((kept >= overlap) & (wanted > 0))
    return rare.select(F.explode(F.slice("shared", F.lit(1), wanted.cast("int"))).alias("s"), "class", "n", "brief", "counts").select(F.col("s.block").alias("block"), "class", "n", "brief", "counts")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of block and page, cut into tables of whole pages."""
    left = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
        if not table.num_rows:
            continue
        blocks, pages = table["block"].to_numpy(), table["page"].to_numpy()
        cut = np.flatnonzero((blocks != blocks[-1]) | (pages != pages[-1]))
        cut = int(cut[-1]) + 1 if len(cut) else 0
        if cut:
            yield table.slice(0, cut)
        left = table.slice(cut)
    if left is not None and left.num_rows:
        yield left


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that join the members of each page into components. Members with their elements are compared on them, others on their sketches. With ``asks``, only those that ask are compared with those that don't."""
    for table in _groups(batches):
        blocks, pages, sizes = (table[c].to_numpy() for c in ("block", "page", "n"))
        names = table["class"].combine_chunks()
        points = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4").reshape(-1, GROUPS).astype(np.int64)
        elements = table["elements"] if "elements" in table.column_names else None
        briefs = None if elements is not None else np.frombuffer(b"".join(table["brief"].to_pylist()), "<u2").reshape(-1, SKETCH)
        least = _least_overlap(sizes)
        asks = table["asks"].to_numpy() if "asks" in table.column_names else None
        starts = np.flatnonzero(np.concatenate([[True], (blocks[1:] != blocks[:-1]) | (pages[1:] != pages[:-1])]))
        ends = np.append(starts[1:], len(blocks))
        pairs: list[tuple[int, int]] = []
        two = starts[ends - starts == 2]
        if elements is None and asks is None and len(two):
            two = two[may_link(np.minimum(points[two], points[two + 1]).sum(1), sizes[two] + sizes[two + 1], PERCENT)]
            shared = ((briefs[two][:, :, None] == briefs[two + 1][:, None, :]).any(2) & (briefs[two] != _NONE)).sum(1)
            pairs += [(k, k + 1) for k in two[shared >= np.maximum(least[two], least[two + 1])].tolist()]
        for begin, end in zip(starts.tolist(), ends.tolist(), strict=True):
            if end - begin < (3 if elements is None and asks is None else 2):
                continue
            sets = None if elements is None else [np.frombuffer(e, np.uint64) for e in elements.slice(begin, end - begin).to_pylist()]
            roots = None if asks is None else np.unique(np.array(table["root"].slice(begin, end - begin).to_pylist(), object), return_inverse=True)[1]
            tree = CountTree(points[begin:end], sizes[begin:end], PERCENT, roots, None if asks is None else asks[begin:end])
            likely = None if briefs is None else partial(_likely, briefs[begin:end], least[begin:end])
            pairs += [(begin + a, begin + b) for a, b in tree.links(sets and partial(_similar, sets), likely)]
        a, b = (pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([names.take(a), names.take(b)], ["a", "b"])


def _similar(sets: list[np.ndarray], one: int, other: int) -> bool:
    a, b = sets[one], sets[other]
    if len(a) > len(b):
        a, b = b, a
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return bool(may_link(int((b[at] == a).sum()), len(a) + len(b), PERCENT))


def _search(dealt: DataFrame) -> DataFrame:
    return dealt.repartition("block", "page").sortWithinPartitions("block", "page").mapInArrow(released(_linked), "a binary, b binary")


def linked_components(members: DataFrame, weight: Column, page_weight: int) -> DataFrame:
    """``node`` and ``root`` of all classes linked within some block. members: block, class, n, counts and either brief or, to compare sets, elements."""
    pages = members.groupBy("block").agg(F.count("*").alias("members"), F.ceil(F.sum(weight) / page_weight).cast("int").alias("pages")).where("members > 1")
    large = stored(pages.where("pages > 1").select("block", "pages"), "large-blocks")
    # Members alone in their block go along: the search passes over them, while a join to leave them out would shuffle all members once more.
    if large.isEmpty():
        return components(stored(_search(members.withColumn("page", F.lit(0))), "links"))
    small = members.join(large, "block", "left_anti").withColumn("page", F.lit(0))
    crowd = members.join(large, "block")
    own = F.pmod(F.xxhash64("class", "block"), F.col("pages")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
    heads = crowd.withColumn("k", F.row_number().over(Window.partitionBy("block").orderBy("class"))).where(F.col("k") <= HEADS)
    heads = heads.withColumn("page", every).where(F.col("page") != own)
    paged = crowd.withColumn("page", own)
    first = stored(_search(small.unionByName(paged.drop("pages")).unionByName(heads.drop("k", "pages"))), "links")
    roots = components(first)
    known = crowd.select("block", "class", weight.alias("weight")).join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    known = stored(known, "known-roots")
    main = known.groupBy("block", "root").count().groupBy("block").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    outside = known.join(main, "block").where("root != main").select("block", "class")
    asking_pages = outside.join(known, ["block", "class"]).groupBy("block").agg(F.ceil(F.sum("weight") / page_weight).cast("int").alias("asking_pages"))
    asking_pages = stored(asking_pages, "asking-pages")
    # Every page of those that ask meets every page of the block; the pair's number is the page of the search.
    rooted = paged.join(known.drop("weight"), ["block", "class"]).join(asking_pages, "block")
    asked = rooted.withColumn("asks", F.lit(0)).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("asking_pages") - 1)))
    asking = rooted.join(outside, ["block", "class"], "left_semi").withColumn("asks", F.lit(1)).withColumn("own", F.col("page")).withColumn("page", every)
    asking = asking.where(F.col("page") != F.col("own")).drop("own").withColumn("other", F.pmod(F.xxhash64("block", "class"), F.col("asking_pages")).cast("int"))
    again = asked.unionByName(asking).withColumn("page", F.col("page") * F.col("asking_pages") + F.col("other")).drop("pages", "asking_pages", "other")
    return components(first.unionByName(stored(_search(again), "links")))


def near_duplicate_groups(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id``, n_shingles and component_id, the smallest id in the text's group, for every row of docs.

    Also text_hash, and ``group``, which tells groups apart even if ids repeat or are
    null; it is null for texts without words.
    """
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    points = stored(rows.mapInArrow(released(_points), f"id {kind}, text_hash long, n long, class binary, sketch array<long>, brief binary, counts binary"), "shingle-points")
    same = points.where("n > 0").groupBy("class")
    classes = same.agg(F.min("id").alias("least"), *(F.first(c).alias(c) for c in ("n", "sketch", "brief", "counts")))
    classes = stored(classes, "shingle-classes")
    clusters = linked_components(stored(rare_keys(classes), "blocks"), F.lit(1), BLOCK_PAGE)

    # One text of each clustered class gives its full set; a bitmap of their hashes keeps most others from being sent.
    one = points.join(clusters.select(F.col("node").alias("class")), "class", "left_semi").groupBy("class").agg(F.min("text_hash").alias("text_hash"))
    marks = docs.sparkSession.sparkContext.broadcast(_marks(one))
    sets = rows.select("text_hash", "text").mapInArrow(released(partial(_sets, marks)), "class binary, n long, counts binary, elements binary")
    sets = sets.groupBy("class").agg(*(F.first(c).alias(c) for c in ("n", "counts", "elements")))
    members = sets.join(clusters.select(F.col("node").alias("class"), F.xxhash64("root").alias("block")), "class")
    linked = linked_components(stored(members, "clusters"), F.col("n"), CLUSTER_PAGE)

    joined = classes.select("class", "least").join(linked.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = joined.join(smallest, "root").select("class", "component_id", F.col("root").alias("group"))
    found = points.select("id", "n", "class", "text_hash").join(groups, "class", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"), "text_hash", "group")


def _of_keys(docs: DataFrame, id: str, text: str, keys: DataFrame, how: str) -> DataFrame:
    same = F.col(f"d.{id}").eqNullSafe(F.col("k.id")) & (F.xxhash64(f"d.{text}") == F.col("k.text_hash"))
    return docs.alias("d").join(keys.alias("k"), same, how)


def without_near_duplicates(docs: DataFrame, id: str, text: str) -> DataFrame:
    """One row of each group of ``docs``, the one of the smallest id, and every row without words.

    Only rows that a bitmap of the duplicates marks are joined with them, so most texts are never shuffled.
    """
    groups = stored(near_duplicate_groups(docs, id, text).where("group is not null").select(F.col(id).alias("id"), "text_hash", "group"), "groups")
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    best = groups.groupBy("group").agg(F.min(rank).alias("best"))
    gone = stored(groups.join(best, "group").where(rank != F.col("best")).select("id", "text_hash").distinct(), "duplicates")
    again = stored(groups.groupBy("id", "text_hash").count().where("count > 1").select("id", "text_hash"), "repeated-rows")

    marks = F.broadcast(stored(_bitmap(gone.union(again), F.xxhash64("id", "text_hash")), "marks").alias("m"))
    row = F.xxhash64(F.col(f"d.{id}"), F.xxhash64(f"d.{text}"))
    marked = (_place(row) == F.col("m.place")) & (F.col("m.bits").bitwiseAND(_bit(row)) != 0)
    left = _of_keys(docs.alias("d").join(marks, marked, "left_semi"), id, text, gone, "left_anti")
    repeated = _of_keys(left, id, text, again, "left_semi").dropDuplicates([id, text])
    return docs.alias("d").join(marks, marked, "left_anti").unionByName(_of_keys(left, id, text, again, "left_anti")).unionByName(repeated)
