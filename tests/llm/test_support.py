import itertools
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from quillprint.llm.support.components import connected_components
from quillprint.llm.support.frames import with_running_totals, salted_join
from quillprint.llm.support.scratch import ScratchSpace, keep
from quillprint.llm.support.sieve import SharedKeyFinder
from quillprint.sources.literal import literal_table


def test_scratch_tables_are_deleted_on_exit_and_persisted_results_remain(spark):
    with ScratchSpace(spark) as scratch:
        temp_df = scratch.write(spark.range(10))
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        result_df = keep(temp_df.filter("id > 4"))
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert result_df.count() == 5


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    lookup_df = keep(skewed_df.filter("key != 7").groupBy("key").count())
    joined_df = salted_join(skewed_df, lookup_df, "key", "count", F.col("id"), "left")

    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    key_counts = Counter(row.key for row in actual)
    assert len(actual) == 30_000
    assert all(
        row["count"] == (None if row.key == 7 else key_counts[row.key])
        for row in actual
    )
    assert max(Counter(row.task for row in actual).values()) < 4_000


def test_running_totals_carry_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with ScratchSpace(spark) as scratch:
        totals_df = with_running_totals(
            spark.range(500), [F.desc("id")], {"sum": F.col("id")}, scratch
        )
        actual = [row.sum for row in totals_df.orderBy(F.desc("id")).collect()]
    assert actual == list(itertools.accumulate(range(499, -1, -1)))


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    with ScratchSpace(spark) as scratch:
        edges_df = literal_table(spark, edges, "a long, b long")
        roots = dict(connected_components(edges_df, scratch).collect())
    assert roots == dict.fromkeys(chain, 0) | dict.fromkeys(
        [500, *range(100, 400)], 100
    )


def test_finds_shared_keys_within_and_across_partitions(spark):
    rng = random.Random(2)
    keys_per_text = [
        [rng.randrange(3_000) * 7_000_003 for _ in range(i % 25)] for i in range(120)
    ]
    rows = [(i, " ".join(map(str, keys))) for i, keys in enumerate(keys_per_text)]
    texts_df = literal_table(spark, rows, "text_id long, text string").repartition(
        4, "text_id"
    )

    def parse_keys(batch):
        key_lists = [text.split() for text in batch.to_pylist()]
        text_indices = np.repeat(np.arange(len(key_lists)), [*map(len, key_lists)])
        return text_indices, np.array(
            [int(key) for keys in key_lists for key in keys], np.uint64
        )

    actual = {}
    for row in SharedKeyFinder(5).shared_keys(texts_df, parse_keys).collect():
        assert row.n_keys == len(keys_per_text[row.text_id])
        actual.setdefault(row.text_id, []).extend(row.shared)
    doc_frequencies = Counter(key for keys in keys_per_text for key in set(keys))
    for i, keys in enumerate(keys_per_text):
        assert sorted(actual[i]) == sorted(
            key for key in keys if doc_frequencies[key] > 1
        )
