"""Tests for CSV I/O, output directories, the shared scratch directory and synthetic payments."""

from __future__ import annotations

import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ledgerhound.sources import csv_files, folders, scratch, sinks, synthetic
from ledgerhound.sources.tables import PAYMENTS
from tests.building import column, table, collect_tuples
from tests.comparing import assert_same_rows
from tests.odd_tables import EDGE_CASE_TEXTS


@pytest.fixture
def small_file_splits(spark):
    """Force Spark to split even small files into many input partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    # Synthetic strings designed to stress CSV quoting and escaping.
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        " ",
        "é",
        "a",
    ]
    texts = [None, *EDGE_CASE_TEXTS, "text", "x" * 2_000_000]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3_000)]
    numbers = [None, 5e-324, 0.1 + 0.2, -1.7976931348623157e308, 2e23]
    timestamps = [
        None,
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(2024, 3, 31, 2, 30),
    ]
    rows = [
        (i, text, rng.choice(numbers), rng.choice(timestamps), text)
        for i, text in enumerate(texts)
    ]
    source_df = table(
        spark, rows, "id int, text string, x double, ts timestamp_ntz, last string"
    )
    source_df = source_df.select("text", "id", "x", "ts", "last")
    result_df = sinks.JobOutputDirectory(spark, str(tmp_path)).csv("export", source_df)
    assert (
        result_df.orderBy("id").toArrow().to_pylist()
        == source_df.orderBy("id").toArrow().to_pylist()
    )


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,name\n1,2.5,a\n2,,b\n")
    assert sinks.read_csv(spark, str(tmp_path)).dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("name", "string"),
    ]


def test_rerun_replaces_output_and_archives_previous_version(spark, tmp_path):
    output = sinks.JobOutputDirectory(spark, str(tmp_path / "absent"))
    output.csv("report", spark.range(5))
    assert column(output.csv("report", spark.range(2)), "id") == [0, 1]
    [archived_path] = (tmp_path / "absent" / sinks.REPLACED / "report").iterdir()
    assert sinks.read_csv(spark, str(archived_path)).count() == 5


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    output = sinks.JobOutputDirectory(spark, str(tmp_path))
    output.table("model", spark.range(3))
    with pytest.raises(Exception, match="made up for the test"):
        output.table(
            "model",
            spark.range(3).filter("raise_error('made up for the test') IS NULL"),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["model"]
    assert column(spark.read.parquet(str(tmp_path / "model")), "id") == [0, 1, 2]


def test_read_omits_columns_missing_from_files(spark, tmp_path):
    spark.range(1).selectExpr("1.5D AS amount", "id AS tx_id").write.parquet(
        f"{tmp_path}/few"
    )
    assert PAYMENTS.read(spark, f"{tmp_path}/few").columns == ["tx_id", "amount"]


def test_line_with_wrong_field_count_is_read_as_nulls(spark, tmp_path, caplog):
    lines = ["Time,Note,Amount", '1,"a,b",2', "3,4", "5,x,6,7", "", "8,,9"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    cards_df = csv_files.read_card_csv(spark, str(tmp_path)).drop("Note")
    assert collect_tuples(cards_df) == [
        (1, 1, 2),
        (2, None, None),
        (3, None, None),
        (4, 8, 9),
    ]
    assert "Refused 2 lines" in caplog.text

    (tmp_path / "b.csv").write_text("Amount,Note,Time\n1,,2\n")
    with pytest.raises(ValueError, match="does not start with the header"):
        csv_files.read_card_csv(spark, str(tmp_path))


def test_workspace_deletes_tables_on_exit(spark):
    with scratch.workspace(spark) as materialize:
        [path] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert folders.exists(spark, path)
    assert not folders.exists(spark, path)


@pytest.mark.usefixtures("small_file_splits", "tiny_slices")
def test_rows_and_lines_are_numbered_in_file_order_without_a_shuffle(
    spark, tmp_path, capsys
):
    for name, start in (("a.csv", 1), ("b.csv", 201)):
        lines = [f'{second},1.5,"0"\n' for second in range(start, start + 200)]
        (tmp_path / name).write_text('"Time",Amount,Class\n' + "".join(lines))
    cards_df = csv_files.read_card_csv(spark, str(tmp_path))
    assert cards_df.columns == ["row_id", "elapsed_s", "amount", "is_fraud"]
    assert collect_tuples(cards_df) == [
        (row_id, row_id, 1.5, 0) for row_id in range(1, 401)
    ]
    cards_df.explain()
    assert " Exchange" not in capsys.readouterr().out
    assert (
        collect_tuples(csv_files.read_card_csv(spark, str(tmp_path), head=203))
        == collect_tuples(cards_df)[:203]
    )

    lines = csv_files.read_card_lines(spark, str(tmp_path / "b.csv"))
    assert (
        column(lines, "line_text", "line_no")
        == (tmp_path / "b.csv").read_text().splitlines()
    )


def test_scratch_uses_configured_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_directory_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_generated_payments_match_population_statistics(spark):
    payments_df = synthetic.generate_payments(spark, 100_000)
    assert payments_df.dtypes == table(spark, [], PAYMENTS.schema).dtypes
    stats = payments_df.selectExpr(
        "min(user_id)",
        "max(user_id)",
        "count(DISTINCT device, country)",
        "max(ts)",
        "avg(amount)",
        "avg(is_fraud)",
        "stddev(f9)",
    ).first()
    assert stats[:4] == (1, 7_999, 27, datetime(2024, 1, 12, 13, 46, 30))
    assert stats[4:] == pytest.approx((80, 0.0055, 1), rel=0.1)


def test_generated_rows_depend_only_on_row_number_and_seed(spark):
    population = synthetic.POPULATIONS["reporting"]
    small_df, large_df = (
        synthetic.generate_payments(spark, num_rows, population)
        for num_rows in (50, 5_000)
    )
    assert_same_rows(small_df, large_df.filter(col("tx_id") < 50))
    assert collect_tuples(small_df) != collect_tuples(
        synthetic.generate_payments(spark, 50, population, seed=7)
    )
