"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts into one shingle set each. Prune sets that have too many unique
   shingles to reach the threshold.
2. Sort each remaining set by ascending shingle frequency. Equally sized sets that differ only in
   their unique shingles match the same sets, so collapse them into one equivalence class.
3. Apply prefix filtering: similar classes must share a shingle in their prefixes. Group those
   shingles' posting lists by smallest class id, so a class is shuffled per group, not per shingle.
4. Split large groups into tiles of bounded size and join each with ``set_relations``. A tile emits
   one row per class, with a match count and a local root, so pairs are never shuffled.
5. Merge the local roots into connected components.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.llm.set_relations import TokenSets, find_similar_pairs
from quillprint.llm.support.arrays import (
    extend_hash,
    flatten_list_array,
    factorize_rows,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from quillprint.llm.support.components import connected_components
from quillprint.llm.support.copies import (
    join_to_documents,
    distinct_texts,
    id_sort_key,
    text_digest,
)
from quillprint.llm.support.frames import temp_column_name, salted_join, total
from quillprint.llm.support.scratch import ScratchSpace, keep
from quillprint.llm.support.sieve import SharedKeyFinder
from quillprint.llm.support.texts import as_bytes, slice_batches, split_words
from quillprint.runtime.sizing import broadcast_if_small

# A tile joins two shards of a group. These are the approximate class and shingle limits per shard.
SHARE_CLASSES = 1_500
SHINGLES_PER_GROUP = 500_000

_BYTES_PER_WORD = 6


def jaccard_join(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Match documents whose ``n``-word shingle sets have a similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n`` words is a
    single shingle. Adds ``n_shingles``, ``n_links`` (the number of other matching rows, including
    identical texts and duplicate rows) and ``component_id`` (the smallest ``doc_id`` in the
    connected component). Null or blank texts never match. Rows with a null id are matched as usual,
    but ``component_id`` is null only if the component has no other id.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        has_words = match["size"] > 0
        return {
            "n_shingles": match["size"],
            "component_id": F.when(has_words, match["component_id"]).otherwise(
                F.col("doc_id")
            ),
            "n_links": F.when(has_words, match["n_links"]).otherwise(0),
        }

    return join_to_documents(docs, _cluster_texts(docs, n, threshold), build_columns)


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_join`` component.

    Ties on the id, including duplicate rows, are broken by a hash of the row's content.
    """
    matched = _cluster_texts(docs, n, threshold).filter(
        (F.col("size") > 0) & (F.col("n_links") > 0)
    )
    flag_col = temp_column_name("leads")

    def flag_representative(match: Column) -> dict[str, Column]:
        is_representative = match["leads"] & match["first_id"].eqNullSafe(
            F.col("doc_id")
        )
        return {flag_col: F.when(match.isNotNull(), is_representative)}

    flagged = join_to_documents(docs, matched, flag_representative)
    unmatched = flagged.filter(F.col(flag_col).isNull()).drop(flag_col)
    candidates = (
        flagged.filter(flag_col)
        .drop(flag_col)
        .select(text_digest(), F.struct("*"))
        .toDF("key", "row")
    )
    deduplicated = candidates.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unmatched.union(deduplicated.select("row.*"))


def shingle_hashes(texts: pa.StringArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text index and hash, for each distinct shingle of each text."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.distinct)), np.uint64
    )
    n_words = np.bincount(words.owners, minlength=len(texts))

    # Zero-pad each text so that one with fewer than n words still yields a full shingle.
    starts = lengths_to_offsets(n_words + n)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[words.ids]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - n + 1, 1), 0)
    shingle_starts = concat_ranges(starts[:-1], n_shingles)
    hashes = padded[shingle_starts]
    for offset in range(1, n):
        hashes = extend_hash(hashes, padded[shingle_starts + offset])

    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    _, unique_indices = factorize_rows(text_indices, hashes.view(np.int64))
    return text_indices[unique_indices], hashes[unique_indices]


def _cluster_texts(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """Cluster the distinct texts and return ``size, n_links, component_id, leads`` for each.

    ``leads`` is true for the representative text of each component.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1.")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = scratch.write(distinct_texts(docs))
        text_stats = scratch.write(_count_shingles(texts, n, ratio))
        shared_sets = scratch.write(
            _build_shared_shingles(texts, text_stats, n, ratio, scratch)
        )
        scratch.drop(texts)
        classes = scratch.write(_group_equivalence_classes(shared_sets))
        tile_matches = scratch.write(
            _join_tiles(_assign_tiles(classes, ratio, scratch), ratio)
        )
        matched = _resolve_linked_texts(
            shared_sets, classes, tile_matches, ratio, scratch
        )
        return keep(
            text_stats.join(matched.hint("merge"), "text_id", "left").select(
                "digest",
                "n_copies",
                "first_id",
                "size",
                (F.col("n_copies") - 1 + F.coalesce("n_links", F.lit(0))).alias(
                    "n_links"
                ),
                F.coalesce("leader.first_id", "first_id").alias("component_id"),
                (F.coalesce("leader.digest", "digest") == F.col("digest")).alias(
                    "leads"
                ),
            )
        )


def _meets_threshold(common: Column, union: Column, ratio: Fraction) -> Column:
    return (
        common.cast("long") * ratio.denominator >= union.cast("long") * ratio.numerator
    )


def _count_shingles(texts: DataFrame, n: int, ratio: Fraction) -> DataFrame:
    """Count each text's shingles, and flag texts that share enough of them to possibly match."""
    finder = SharedKeyFinder.sized_for(
        texts.sparkSession, total(texts, "n_bytes") / _BYTES_PER_WORD
    )
    shared = finder.shared_keys(
        texts, lambda batch: shingle_hashes(batch, n), listed=False
    )
    size = F.col("n_keys").cast("long")
    is_candidate = (size > 0) & _meets_threshold(F.col("n_shared"), size, ratio)
    sizes = shared.select("text_id", size.alias("size"), is_candidate.alias("may_link"))
    return texts.drop("text", "n_bytes").join(sizes.hint("merge"), "text_id")


def _build_shared_shingles(
    texts: DataFrame,
    text_stats: DataFrame,
    n: int,
    ratio: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Collect the shingles each candidate text shares with other candidates, rarest first."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            text_indices, hashes = shingle_hashes(batch["text"], n)
            shingles = to_list_array(
                hashes.view(np.int64), np.bincount(text_indices, minlength=len(batch))
            )
            yield pa.record_batch({"text_id": batch["text_id"], "shingles": shingles})

    candidate_ids = broadcast_if_small(text_stats.filter("may_link").select("text_id"))
    candidates = texts.select("text_id", "text").join(candidate_ids, "text_id", "semi")
    sets = scratch.write(
        candidates.mapInArrow(shingle_batches, "text_id long, shingles array<long>")
    )
    exploded = sets.select("text_id", F.explode("shingles").alias("shingle"))
    frequencies = scratch.write(
        exploded.groupBy("shingle").count().filter(F.col("count") > 1)
    )

    shared = salted_join(exploded, frequencies, "shingle", "count", F.col("text_id"))
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    shared_sets = (
        shared.repartition("text_id")
        .groupBy("text_id")
        .agg(sorted_shingles.alias("core"))
    )
    shared_sets = shared_sets.join(text_stats.hint("merge"), "text_id")
    signature = F.concat_ws(" ", "size", F.col("core").cast("array<string>"))
    return shared_sets.filter(
        _meets_threshold(F.size("core"), F.col("size"), ratio)
    ).withColumn("class_key", F.unhex(F.sha2(signature, 256)))


def _group_equivalence_classes(shared_sets: DataFrame) -> DataFrame:
    return shared_sets.groupBy("class_key").agg(
        F.min("text_id").alias("class_id"),
        F.first("size").alias("size"),
        F.first("core").alias("core"),
        F.first(F.size("core")).alias("core_size"),
        F.count("*").alias("n_texts"),
        F.sum("n_copies").alias("n_rows"),
    )


def _assign_tiles(
    classes: DataFrame, ratio: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Replicate each class to its groups' tiles. ``places`` indexes the group's shingles."""
    size, class_id = F.col("size"), F.col("class_id")
    exploded = classes.select("*", F.posexplode("core").alias("at", "token"))
    suffix_size = F.col("core_size") - F.col("at")
    prefixes = exploded.filter(_meets_threshold(suffix_size, size, ratio))
    posting_lists = prefixes.groupBy("token").agg(
        F.min(class_id).alias("group"),
        F.count("*").alias("length"),
        F.bool_or(_meets_threshold(suffix_size, 2 * size - suffix_size, ratio)).alias(
            "is_indexed"
        ),
    )
    posting_lists = scratch.write(
        posting_lists.filter(F.col("is_indexed") & (F.col("length") > 1))
    )

    postings = salted_join(prefixes, posting_lists, "token", "length", class_id)
    members = postings.groupBy("group", "class_id", "core_size")
    members = scratch.write(members.agg(F.collect_list("at").alias("places")))
    load = F.greatest(
        F.count("*") / SHARE_CLASSES, F.sum("core_size") / SHINGLES_PER_GROUP
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("length"), F.ceil(load).alias("shares")
    )

    assigned = salted_join(members, scratch.write(groups), "group", "length", class_id)
    assigned = assigned.join(classes.drop("core_size").hint("merge"), "class_id")
    assigned = assigned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    shard = F.pmod(F.xxhash64(class_id, "group"), F.col("shares"))
    return assigned.select(
        "group",
        F.least(shard, "other").alias("low"),
        F.greatest(shard, "other").alias("high"),
        shard.alias("share"),
        *("class_id", "size", "core", "places", "n_rows"),
    )


def _join_tiles(tiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the number of matching rows and the local root for each matched class in each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("class_id", "ascending")])
        ids, sizes, n_rows, shards, low, high = (
            tile[name].to_numpy()
            for name in ("class_id", "size", "n_rows", "share", "low", "high")
        )
        sets = TokenSets(sizes, *flatten_list_array(tile["core"]))
        sides = None if low[0] == high[0] else shards == high
        n_links = np.zeros(len(ids), np.int64)
        roots = ids.copy()
        for probe, matches in find_similar_pairs(
            sets, sides, tile["places"].to_pylist(), ratio
        ):
            n_links[probe] += n_rows[matches].sum()
            n_links[matches] += n_rows[probe]
            roots_to_merge = np.unique(np.append(roots[matches], roots[probe]))
            roots[np.isin(roots, roots_to_merge[1:])] = roots_to_merge[0]
        return pa.table({"class_id": ids, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    keys = ("group", "low", "high")
    return tiles.groupBy(*keys).applyInArrow(
        join_tile, "class_id long, n_links long, root long"
    )


def _resolve_linked_texts(
    shared_sets: DataFrame,
    classes: DataFrame,
    tile_matches: DataFrame,
    ratio: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``text_id, n_links, leader`` for the texts that match a different text."""
    roots = connected_components(tile_matches.select("class_id", "root"), scratch).toDF(
        "class_id", "root"
    )
    inter_class = tile_matches.groupBy("class_id").agg(
        F.sum("n_links").alias("n_outward")
    )
    inter_class = inter_class.join(roots.hint("merge"), "class_id")
    is_clique = _meets_threshold(
        F.col("core_size"), 2 * F.col("size") - F.col("core_size"), ratio
    )
    matched = classes.join(inter_class.hint("merge"), "class_id", "left")
    matched = matched.filter(is_clique | F.col("root").isNotNull()).select(
        "class_key",
        "n_texts",
        F.coalesce("root", "class_id").alias("root"),
        F.coalesce("n_outward", F.lit(0)).alias("n_outward"),
        F.when(is_clique, F.col("n_rows")).alias("clique_rows"),
    )

    text_id = F.col("text_id")
    texts = salted_join(
        shared_sets, scratch.write(matched), "class_key", "n_texts", text_id
    )
    n_intra_class = F.coalesce(F.col("clique_rows") - F.col("n_copies"), F.lit(0))
    texts = scratch.write(
        texts.select(
            "text_id",
            "root",
            (F.col("n_outward") + n_intra_class).alias("n_links"),
            F.struct(
                id_sort_key("first_id").alias("order"), "digest", "first_id"
            ).alias("name"),
        )
    )
    representatives = texts.groupBy("root").agg(
        F.min("name").alias("leader"), F.count("*").alias("length")
    )
    resolved = salted_join(
        texts, scratch.write(representatives), "root", "length", text_id
    )
    return resolved.select("text_id", "n_links", "leader")
