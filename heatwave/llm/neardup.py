"""Near-duplicate documents by min-max hashing.

Each document's set of word shingles is hashed under several permutations; of
each, both the smallest and the largest value are kept.  Bands of these values
propose pairs, and a pair is linked only after its full sets are compared.

Documents with equal sets are folded into one first.  In a band's bucket one
member is compared with all others, so a large group of copies takes about
one comparison for each member.  Members of buckets that this leaves apart are
then proposed by their rarest shingles instead, which finds every link between
them and few other pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwave.llm.components import components
from heatwave.llm.marks import bitmap, marked
from heatwave.llm.text import gram_hashes, map_text, mixed, word_hashes
from heatwave.session import checkpointed, short_lived_shuffles, stored

BANDS, ROWS = 46, 7
GROWTH = 4
# Shingles that are hashed at a time.
_BLOCK = 4096
#: Bytes of arrays on each side of a tile of pairs.
TILE_BYTES = 8_000_000
#: About the most pairs in a tile.
TILE_PAIRS = 30_000
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 32, BANDS * ROWS // 2, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS // 2, dtype=np.uint32)


def shingle_sets(part: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    hashes, at = word_hashes(part.column("text"))
    return [np.unique(gram_hashes(hashes[a:b], words)) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each band of the min-max signature, and a sketch of four
    bits from each of its values."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    ends = []
    for i in range(0, len(folded), _BLOCK):
        values = folded[None, i:i + _BLOCK] * _FACTORS[:, None] + _SHIFTS[:, None]
        ends.append((values.min(axis=1), values.max(axis=1)))
    least, most = zip(*ends)
    values = np.concatenate([np.min(least, axis=0), np.max(most, axis=0)]).astype(np.uint64)
    nibbles = np.zeros(-(-len(values) // 16) * 16, np.uint64)
    nibbles[:len(values)] = mixed(values) & np.uint64(15)
    sketch = np.bitwise_or.reduce(nibbles.reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=1)
    values = values.reshape(BANDS, ROWS)
    h = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
    return h.astype(np.int64), sketch.astype(np.int64)


def fingerprints(docs: DataFrame, words: int, signed: bool) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id``, which is equal for equal sets and
    null for a text without words.  With ``signed``, also ``bands`` and
    ``sketch``; texts without words are then left out."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(part, words)
        if signed:
            part = part.filter(pa.array([len(s) > 0 for s in sets], pa.bool_()))
            sets = [s for s in sets if len(s)]
        ids = [[int(np.bitwise_xor.reduce(mixed(s + np.uint64(k))).astype(np.int64)) for k in (1, 2)]
               if len(s) else None for s in sets]
        columns = {"doc_id": part.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                   "set_id": pa.array(ids, pa.list_(pa.int64()))}
        if signed:
            made = [signature(s) for s in sets]
            columns["bands"] = pa.array([b for b, _ in made], pa.list_(pa.int64()))
            columns["sketch"] = pa.array([k for _, k in made], pa.list_(pa.int64()))
        return pa.record_batch(columns)

    schema = "doc_id bigint, n_shingles bigint, set_id array<bigint>"
    return map_text(docs, run, schema + ", bands array<bigint>, sketch array<bigint>" if signed else schema)


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents in ``ids``, and of few others."""
    bits = bitmap(ids.select(F.xxhash64("id")))

    def run(part: pa.RecordBatch) -> pa.RecordBatch | None:
        part = part.filter(pa.array(marked(bits, part.column("hash").to_numpy())))
        if part.num_rows:
            sets = shingle_sets(part, words)
            return pa.record_batch({"id": part.column("doc_id"), "shingles": pa.array(
                [s.astype(np.int64) for s in sets], pa.list_(pa.int64()))})
        return None

    rows = docs.where("doc_id is not null").withColumn("hash", F.xxhash64("doc_id"))
    return map_text(rows, run, "id bigint, shingles array<bigint>").join(ids, "id", "left_semi")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have ``100 * intersection >= percent *
    union``, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``.  Returns for each row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of its group.  A
    text with fewer than ``words`` words is one shingle; one without words is
    in a group of its own.  Rows that share a ``doc_id`` should not occur; if
    they do, each is grouped by its own text.  A row without a ``doc_id`` gets
    the group of its text.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = fingerprints(docs.where("doc_id is not null"), words, signed=True)
    sets = checkpointed(signed.groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")))
    order = Window.partitionBy("bucket").orderBy("n", "id")
    members = checkpointed(
        sets.select(F.explode("bands").alias("bucket"), "id", "n")
        .select("*", (F.row_number().over(order) - 1).alias("place"), F.lead("id").over(order).alias("next"))
        .where("place > 0 or next is not null").drop("next"))
    shingles = stored(_sets_of(docs, members.select("id").distinct(), words), "shingles")
    sketches = sets.select("id", "sketch").join(members.select("id").distinct(), "id", "left_semi")
    with short_lived_shuffles(docs.sparkSession):
        group = components_of_members(members, sketches, shingles, percent)
    found = sets.join(group, F.col("id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "id").alias("component_id"))
    return fingerprints(docs, words, signed=False).join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _compared(pairs: DataFrame, values: DataFrame, size: int, keep: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The ``pairs`` (``a``, ``b`` and more) whose ``values`` (``id`` and an array) pass ``keep``.

    Pairs are laid out in tiles: documents are dealt to blocks, and a tile has the
    pairs between two blocks.  An array moves once for each tile that needs it and
    not with every pair, however many partners it has.  ``size`` is that of all
    arrays in bytes; blocks are small enough for a task to hold two of them.
    ``keep`` gets all arrays of a tile end to end, their offsets, and the places of
    each pair's two arrays.
    """
    blocks = F.lit(max(1, -(-size // TILE_BYTES), round((pairs.count() / TILE_PAIRS) ** 0.5)))
    tile, value, columns = ["tile_a", "tile_b"], values.columns[1], pairs.columns
    tiles = pairs.withColumns({f"tile_{x}": F.pmod(F.xxhash64(x), blocks) for x in ("a", "b")})
    needed = tiles.select(*(F.col(t).alias(t) for t in tile), F.explode(F.array("a", "b")).alias("id")).distinct()
    arrays = needed.join(values, "id")

    def compare(pairs: pa.Table, arrays: pa.Table) -> pa.Table:
        lists = arrays.column(value).combine_chunks()
        ids = arrays.column("id").to_numpy()
        order = np.argsort(ids)
        at = [order[np.searchsorted(ids, pairs.column(x).to_numpy(), sorter=order)] for x in ("a", "b")]
        return pairs.select(columns).filter(pa.array(keep(lists.values.to_numpy(), np.asarray(lists.offsets), *at)))

    return tiles.groupBy(*tile).cogroup(arrays.groupBy(*tile)).applyInArrow(compare, pairs.schema)


def linked(pairs: DataFrame, sketches: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a`` and ``b``, with set sizes ``na`` and ``nb``) whose full sets are alike enough.

    Sketches tell first which pairs can be.  Of the 322 signature values a pair at
    the limit shares ``percent`` on average; the bound lies over five standard
    deviations lower.  ``pairs`` is read more than once; pass a table.
    """
    values, share = BANDS * ROWS, percent / 100
    most_apart = 2 * values * (1 - share + 7 * (share * (1 - share) / values) ** 0.5)

    def sketches_alike(flat: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        rows = flat.view(np.uint64)[offsets[0]:offsets[-1]].reshape(len(offsets) - 1, -1)
        found = np.zeros(len(a), bool)
        for i in range(0, len(a), _BLOCK):
            apart = np.bitwise_count(rows[a[i:i + _BLOCK]] ^ rows[b[i:i + _BLOCK]]).sum(axis=1, dtype=np.int64)
            found[i:i + _BLOCK] = apart <= most_apart
        return found

    def sets_alike(flat: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(a, b)):
            both = np.sort(np.concatenate([flat[offsets[x]:offsets[x + 1]], flat[offsets[y]:offsets[y + 1]]]), kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            found[i] = common * 100 >= (len(both) - common) * percent
        return found

    def sizes(pairs: DataFrame) -> tuple[int, int]:
        sets = pairs.select(F.inline(F.array(*(
            F.struct(F.col(x).alias("id"), F.col(f"n{x}").alias("n")) for x in ("a", "b"))))).distinct()
        n, total = sets.agg(F.count("*"), F.sum("n")).first()
        return 8 * -(-values // 16) * n, 8 * (total or 0)

    likely = stored(_compared(pairs, sketches, sizes(pairs)[0], sketches_alike), "pairs")
    return _compared(likely, shingles, sizes(likely)[1], sets_alike).select("a", "b")


def rare_shingles(ids: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Members of buckets named by shingle: each of ``ids`` with its rarest shingles.

    Two sets that are alike enough have ``percent`` of either in common, so they
    share one of the few rarest shingles of both.  ``rarer`` counts those of a
    member that come before the bucket's.  In the bucket of the first shingle
    that two sets share they have none of these in common, which bounds how alike
    they are.  A member whose bound is too low even for the smallest set of the
    bucket is left out, such as an edited copy beside a large group of closer ones.
    """
    sets = shingles.join(ids, "id", "left_semi").withColumn("n", F.size("shingles").cast("bigint"))
    counted = sets.select("id", "n", F.explode("shingles").alias("bucket")).withColumn(
        "texts", F.count("*").over(Window.partitionBy("bucket")))
    rarity = F.row_number().over(Window.partitionBy("id").orderBy("texts", "bucket"))
    rare = counted.withColumn("rarity", rarity).where(F.col("rarity") <= F.floor(F.col("n") * (100 - percent) / 100) + 1)
    bucket = Window.partitionBy("bucket")
    near = (rare.where("texts > 1").select("bucket", "id", "n", (F.col("rarity") - 1).alias("rarer"))
            .withColumn("least", F.min("n").over(bucket))
            .where((F.col("n") - F.col("rarer")) * (100 + percent) >= (F.col("n") + F.col("least")) * percent).drop("least"))
    return near.withColumn("place", F.row_number().over(bucket.orderBy("n", "id")) - 1)


def _apart(members: DataFrame, group: DataFrame) -> DataFrame:
    """The ``members`` of buckets that are not one group yet, with their group as ``comp``."""
    members = (members.drop("comp").join(group, F.col("id") == F.col("node"), "left")
               .withColumn("comp", F.coalesce("component", "id")).drop("node", "component"))
    split = members.groupBy("bucket").agg(F.min("comp").alias("x"), F.max("comp").alias("y")).where("x < y")
    return checkpointed(members.join(split.select("bucket"), "bucket"))


def _pairs(members: DataFrame, first: int, last: int, percent: int) -> DataFrame:
    """The members at the places from ``first`` to before ``last``, each with the
    later ones of its buckets that are in other groups and can be alike enough."""
    centre = members.where((F.col("place") >= first) & (F.col("place") < last)).select(
        "bucket", F.col("id").alias("a"), F.col("n").alias("na"), F.col("rarer").alias("ra"),
        F.col("comp").alias("ca"), F.col("place").alias("pa"))
    common = F.least(F.col("n") - F.col("rarer"), F.col("na") - F.col("ra"))
    pairs = (members.join(centre, "bucket").where("place > pa and comp <> ca")
             .where(common * (100 + percent) >= (F.col("n") + F.col("na")) * percent)
             .select("a", "na", F.col("id").alias("b"), F.col("n").alias("nb")).distinct())
    return stored(pairs, "pairs")


def components_of_members(members: DataFrame, sketches: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Compare the ``members`` (``bucket``, ``id``, ``n`` and their ``place`` in the
    bucket) until all of a bucket are connected or cannot be; returns ``node``
    and ``component``.

    The first round compares one member of each bucket with the others.  Buckets
    that are still apart go on as buckets of rare shingles, where each round
    compares ``GROWTH`` times as many members with the others."""
    pairs = _pairs(members.withColumns({"comp": F.col("id"), "rarer": F.lit(0)}), 0, 1, percent)
    group = components(linked(pairs, sketches, shingles, percent))
    left = _apart(members, group).select("id").distinct()
    live = _apart(checkpointed(rare_shingles(left, shingles, percent)), group)
    first, last = 0, 1
    while not live.where(F.col("place") > first).isEmpty():
        pairs = _pairs(live, first, last, percent)
        if not pairs.isEmpty():
            found = linked(pairs, sketches, shingles, percent)
            group = components(checkpointed(found.union(group.select(F.col("node").alias("a"), F.col("component").alias("b")))))
            live = _apart(live, group)
        first, last = last, last + GROWTH * (last - first)
    return group
