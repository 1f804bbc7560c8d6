"""Near-duplicate documents: SuperMinHash signatures, banding, exact links, components.

Steps, each a Spark job over all documents:

1. A document becomes the set of its distinct five-word shingles, and the set a
   signature of SIGNATURE numbers (Ertl, "SuperMinHash", 2017). Documents with equal
   sets are one class from here on, so exact copies cost nothing more.
2. Classes that agree in all rows of a band are candidates. Each hangs on the
   least class of its bucket only, so a bucket of any size gives one row per member.
3. The components of these hints are clusters; all links lie within them.
   A cluster's shingle sets are compared in full, in tiles of bounded size.
4. The components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.sources.tables import read_table
from llm.components import connected_components, stored
from llm.keyed_joins import join_counted, with_hash_near
from llm.words import chunks, mix, text_chunks, word_hashes

SHINGLE_WORDS = 5
BAND_ROWS = 6
BANDS = 21
SIGNATURE = BAND_ROWS * BANDS
#: Shingles of one side of a tile, which bounds the memory of a comparing task.
TILE_SHINGLES = 1_000_000

_WEIGHTS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles, which have ``width`` words (at most five).

    A text of fewer words has one shingle, the whole sequence; a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    size = max(0, len(hashes) - width + 1)
    rolled = np.zeros(size, np.uint64)
    for k, weight in enumerate(_WEIGHTS[:width]):
        rolled += hashes[k:k + size] * weight
    rolled = mix(rolled)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= width:
            sets.append(np.unique(rolled[end - count:end - width + 1]))
        elif count:
            words = hashes[end - count:end]
            sets.append(mix((words * _WEIGHTS[:count]).sum(keepdims=True) + np.uint64(count)))
        else:
            sets.append(hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of each set, one row per set; an empty set's row is all ones.

    Every element walks through a random permutation of the signature's places
    and offers ``step + random fraction`` at each. A set is finished as soon as
    its largest entry is below the next step, which large sets reach at once.
    """
    result = np.full((len(sets), SIGNATURE), np.iinfo(np.uint64).max, np.uint64)
    flat = result.reshape(-1)
    element = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = None
    for step in range(SIGNATURE):
        if step:
            open_sets = result.max(axis=1) >= np.uint64(step) << _HALF
            keep = open_sets[owner]
            if not keep.any():
                break
            if places is None:
                element, owner = element[keep], owner[keep]
                places = np.tile(np.arange(SIGNATURE, dtype=np.uint8), (len(element), 1))
                chosen = _choices(element, 0)[0]
                rows = np.arange(len(element))
                places[rows, chosen], places[:, 0] = 0, chosen
            elif keep.mean() < 0.7:
                element, owner, places = element[keep], owner[keep], places[keep]
        chosen, fraction = _choices(element, step)
        if places is not None:
            rows = np.arange(len(element))
            taken = places[rows, chosen]
            places[rows, chosen] = places[:, step]
            places[:, step] = taken
            chosen = taken.astype(np.int64)
        np.minimum.at(flat, owner * SIGNATURE + chosen, fraction + (np.uint64(step) << _HALF))
    return result


def _choices(element: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """For each element, a random place from ``step`` on and a random 32-bit fraction."""
    draw = mix(element + np.uint64(_STEP * (step + 1) % 2**64))
    place = ((draw >> _HALF) * np.uint64(SIGNATURE - step)) >> _HALF
    return place.astype(np.int64) + step, draw & _LOW


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_weights = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part, texts in text_chunks(batch, 1):
            sets = shingle_sets(texts)
            bands = (mix(signatures(sets)) * band_weights).reshape(len(sets), BANDS, BAND_ROWS)
            bands = mix(bands.sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            yield pa.record_batch({
                "doc_id": part.column(0),
                "text_hash": part.column(2),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                                    if len(s) else None for s in sets], pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1, dtype=np.int32) * BANDS,
                    pa.array(bands.view(np.int64).ravel())),
            })


def _links(first: list[np.ndarray], second: list[np.ndarray] | None,
           percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs that share enough shingles, as index pairs.

    With ``second``, pairs have one set from either list, and its indexes go on
    after those of ``first``. Postings count the shared shingles of one set with all others.
    """
    sets = first + (second or [])
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    terms = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(terms, kind="stable")
    posted = owner[order]
    starts = np.concatenate(([0], np.cumsum(np.bincount(terms))))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in range(len(first)):
        own = terms[bounds[i]:bounds[i + 1]]
        lengths = starts[own + 1] - starts[own]
        at = np.repeat(starts[own] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        shared = np.bincount(posted[at + np.arange(len(at))], minlength=len(sets))
        near = 100 * shared >= percent * (sizes[i] + sizes - shared)
        near[:len(first) if second is not None else i + 1] = False
        for j in np.flatnonzero(near).tolist():
            if (a := root(i)) != (b := root(j)):
                parent[b] = a
                yield i, j


def _tile_links(percent: int):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        ids, texts = tile["set_id"].tolist(), [t.encode() for t in tile["text"]]
        sets = [s for part in chunks([len(t) for t in texts]) for s in shingle_sets(texts[part])]
        left = (tile["block"] == tile["row_block"]).tolist()
        if tile["row_block"].iloc[0] == tile["col_block"].iloc[0]:
            found = _links(sets, None, percent)
        else:
            order = [i for i, x in enumerate(left) if x] + [i for i, x in enumerate(left) if not x]
            ids, n = [ids[i] for i in order], sum(left)
            sets = [sets[i] for i in order]
            found = _links(sets[:n], sets[n:], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"])

    return compare


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets overlap by at least ``percent`` of their union.

    Takes columns ``doc_id`` and ``text`` (others are ignored) and returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id of the
    group, itself included) and ``kept`` (whether the row has that id).

    Null or wordless texts have no shingles and stay alone with their own id. Rows
    with equal texts are in one group, also under one doc_id. A null doc_id never
    becomes a group's id; such a row is kept only if its group has no other id.
    """
    return (_grouped(documents, percent)
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of ``near_duplicate_groups``, the one with the least doc_id.

    All columns stay. Rows that repeat an id and text are one document; wordless ones stay.
    """
    rows = _grouped(documents, percent)
    # A null id comes last, and of several texts under one id, the one with the least hash stays.
    alone = F.when(F.isnull("group_id"), F.struct("doc_id", "text_hash"))
    survivors = (rows.groupBy("group_id", alone)
                 .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias("least"))
                 .select("least.doc_id", "least.text_hash"))
    keyed = documents.withColumn("_text_hash", F.xxhash64("text"))
    return keyed.join(survivors, keyed["doc_id"].eqNullSafe(survivors["doc_id"])
                      & keyed["_text_hash"].eqNullSafe(survivors["text_hash"]), "left_semi"
                      ).dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def _grouped(documents: DataFrame, percent: int) -> DataFrame:
    """Each row's ids, shingle count, group (null without words) and the group's least doc_id."""
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = stored(documents.mapInArrow(
        _sketch, "doc_id long, text_hash long, n_shingles long, set_id binary, bands array<long>"),
        "sketches")
    classes = rows.where("set_id is not null").groupBy("set_id").agg(F.first("bands").alias("bands"))
    members = classes.select("set_id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("set_id").alias("least"), F.count("*").alias("n"))
    hints = members.join(buckets.where("n > 1"), "band").select("set_id", "least")
    clusters = connected_components(hints).toDF("set_id", "cluster")

    # Copies are combined before they are shuffled, so a set of any number of documents is one row from here on.
    sets = stored(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("text_key"),
        F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n_copies")), "sets")
    links = _confirmed(documents, sets.join(clusters, "set_id"), percent)
    groups = connected_components(links).toDF("set_id", "group_id")
    linked = stored(sets.select("set_id", "first_id").join(groups, "set_id"), "groups")
    least = linked.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(least, "group_id").select("set_id", "group_id", "component_id")
    found = stored(sets.join(linked, "set_id", "left").select(
        "set_id", F.coalesce("group_id", "set_id").alias("group_id"),
        F.coalesce("component_id", "first_id").alias("component_id"), "n_copies"), "found")
    return (join_counted(rows.drop("bands"), found, "set_id", "n_copies")
            .select("doc_id", "text_hash", "n_shingles", "group_id",
                    F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def _confirmed(documents: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes of one cluster that reach the similarity."""
    # One document stands for each class. Its text is fetched by id and hash, since an
    # id may be null or occur with different texts.
    stand_ins = stored(members.select("set_id", "cluster", "text_key", "n_shingles"), "members")
    blocks = stand_ins.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("n_blocks"))
    placed = (stand_ins.join(blocks, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("n_blocks"))))
    # Most documents are in no cluster, and their texts stay where they are.
    near = with_hash_near(documents, stand_ins.select("text_key.text_hash"), "text_hash")
    texts = near.join(
        placed, F.col("text_key").eqNullSafe(F.struct("doc_id", "text_hash"))
    ).dropDuplicates(["set_id"])
    tiles = (texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
             .withColumn("row_block", F.least("block", "other"))
             .withColumn("col_block", F.greatest("block", "other")))
    return (tiles.select("set_id", "text", "block", "cluster", "row_block", "col_block")
            .groupBy("cluster", "row_block", "col_block")
            .applyInPandas(_tile_links(percent), "a binary, b binary"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 distinct shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85)


def near_duplicate_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, how many documents go if one of each group of near duplicates stays.

    Groups reach across sources. Case, punctuation and white space don't matter: words are runs of
    letters, combining marks and digits.
    """
    documents = read_table(spark, tables_dir, "documents")
    words = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{Nd}]+", " ")
    groups = near_duplicate_groups(documents.select("doc_id", words.alias("text")), percent=80)
    return (documents.select("doc_id", "source").join(groups, "doc_id").groupBy("source")
            .agg(F.count("*").alias("n_documents"), F.count_if(~F.col("kept")).alias("n_dropped"))
            .withColumn("drop_rate", F.col("n_dropped") / F.col("n_documents")))
