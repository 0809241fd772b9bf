"""Tests that shards are balanced, sorted and have contiguous slots for any key distribution."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from fairband.llm import queries
from fairband.llm.corpus import read_table
from fairband.llm.sharding import SamplingConfig, assign_shards, write_shards
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support.landing import collect_sorted_rows


def records(spark, rows):
    schema = pa.schema({"id": pa.int64(), "key": pa.string(), "size": pa.int64()})
    return spark.createDataFrame(pa.table([*zip(*rows)] or [[]] * 3, schema=schema))


def run_assign_shards(df, n_shards, **options):
    return assign_shards(df, n_shards, col("key"), col("size"), col("id"), **options)


def assert_contiguous_slots(sharded_pdf):
    for _, slots in sharded_pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


@pytest.fixture(scope="module")
def skewed():
    """Skewed rows: a third share one hot key, a tenth have a null key, and keys that sort last have larger records."""
    rng = random.Random(3)
    keys = [f"{rng.choice('aZé😀')}{rng.random()}" for _ in range(5700)]
    keys += ["hot"] * 3300 + [None] * 1000
    sizes = [rng.randint(1, 400 if key and key > "z" else 20) for key in keys]
    return list(zip(range(len(keys)), keys, sizes))


def test_shards_are_balanced_key_ranges(spark, skewed):
    sharded_pdf = run_assign_shards(
        records(spark, skewed), 8, sampling=SamplingConfig(ranges_per_shard=32)
    ).toPandas()
    sharded_pdf = sharded_pdf.sort_values(["shard", "slot"])
    assert sorted(sharded_pdf["id"]) == list(range(len(skewed)))
    assert_contiguous_slots(sharded_pdf)
    sort_keys = [(key is not None, (key or "").encode()) for key in sharded_pdf["key"]]
    assert sort_keys == sorted(sort_keys)
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.tolist() == pytest.approx([shard_sizes.mean()] * 8, rel=0.06)


def test_splits_hot_key_across_shards_and_keeps_small_groups_together(spark):
    rows = [(n, "hot" if n % 2 else f"pair{n // 4}", 10) for n in range(8000)]
    sharded_pdf = run_assign_shards(
        records(spark, rows), 6, sampling=SamplingConfig(16, samples_per_range=32)
    ).toPandas()
    shards_per_key = sharded_pdf.groupby("key")["shard"].nunique()
    assert shards_per_key.pop("hot") >= 3
    assert shards_per_key.max() == 1
    assert sharded_pdf.groupby("shard").size().tolist() == pytest.approx(
        [8000 / 6] * 6, rel=0.1
    )


@pytest.mark.parametrize("shards", [3, 12])
def test_heavily_duplicated_record_does_not_skew_shards(spark, shards):
    nullable_id = when(col("id") % 3 > 0, col("id"))
    df = spark.range(300_000).withColumns(
        {"id": nullable_id, "key": nullable_id, "size": lit(1)}
    )
    sharded_pdf = (
        run_assign_shards(df, shards, sampling=SamplingConfig(ranges_per_shard=16))
        .toArrow()
        .to_pandas()
    )
    assert (len(sharded_pdf), sharded_pdf["id"].nunique()) == (300_000, 200_000)
    assert_contiguous_slots(sharded_pdf)
    row_counts = sharded_pdf.groupby("shard").size().tolist()
    assert row_counts == pytest.approx([300_000 / shards] * shards, rel=0.1)


def test_shard_assignment_is_independent_of_partitioning(
    spark, skewed, many_partitions
):
    df = records(spark, [*skewed[::10], *skewed[:1] * 400])
    assert collect_sorted_rows(
        run_assign_shards(df.coalesce(1), 5)
    ) == collect_sorted_rows(run_assign_shards(df.repartition(7), 5))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, "", 0),
        (2, "b", 10**12),
        *[(3, "c" * 70_000, 5)] * 3,
    ]
    edge_case_df = with_conflicting_columns(
        records(spark, rows), "Shard", "range", "tie"
    )
    sharded_df = run_assign_shards(edge_case_df, 40)
    assert sharded_df.columns == [
        *(name for name in edge_case_df.columns if name != "Shard"),
        "shard",
        "slot",
    ]
    sharded_pdf = sharded_df.select("id", "shard", "slot", "range").toPandas()
    assert_contiguous_slots(sharded_pdf)
    assert (len(sharded_pdf), set(sharded_pdf["range"])) == (6, {"mine"})
    assert sharded_pdf[sharded_pdf["id"] == 3]["shard"].nunique() == 1
    assert run_assign_shards(records(spark, []), 40).isEmpty()


def test_shards_round_trip_through_parquet(spark, skewed, tmp_path):
    sharded_df = run_assign_shards(records(spark, skewed[::20]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)


def test_large_shard_is_split_into_files_with_contiguous_slots(spark, tmp_path, capsys):
    df = records(spark, [(n, str(n), 1) for n in range(3000)])
    sharded_df = run_assign_shards(
        df, 2, sampling=SamplingConfig(ranges_per_shard=64, range_size=600)
    )
    assert get_physical_plan(sharded_df, capsys).count(" Exchange ") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert (len(files), slots) == (3, list(range(len(slots))))


def test_shards_sample_corpus(spark, sample_dir):
    sharded_pdf = queries.document_shards(spark, sample_dir).toPandas()
    doc_rows = (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        i: [len(text.encode()) + 16, zlib.crc32(text.encode())] for i, text in doc_rows
    }
    assert (
        dict(
            zip(
                sharded_pdf["doc_id"],
                sharded_pdf[["size", "text_crc32"]].values.tolist(),
            )
        )
        == expected
    )
    assert_contiguous_slots(sharded_pdf)
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= sharded_pdf["size"].max()
