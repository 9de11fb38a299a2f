import csv
import random
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.plans import (
    brands,
    brands_sql,
    files,
    members,
    members_sql,
    merchants,
    merchants_sql,
    postings,
)
from patronage.sources import extracts, lines, quoted_csv, tables
from patronage.sources.extracts import ExtractReader
from patronage.sources.file_order import number_within_files
from patronage.sources.tables import (
    read_csv,
    read_stored_parquet,
    store_csv,
    store_parquet,
)
from patronage.sources.versions import current_version_path
from tests.awkward import make_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_extract_table,
    session_settings,
)

TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """Write the edge-case extracts as CSV with PyArrow to simulate an external tool.

    Locations have no row_order column, so their order comes from their position in the file.
    """
    extracts_dir = tmp_path_factory.mktemp("csv")
    for name, rows in make_edge_case_rows().items():
        table = make_extract_table(name, rows)
        if name == "partner_locations":
            table = table.sort_by("row_order").drop_columns("row_order")
        pyarrow.csv.write_csv(
            table.select(table.column_names[::-1]), extracts_dir / f"{name}.csv"
        )
    return str(extracts_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (brands.brand_ratings, brands_sql.BRAND_RATINGS),
        (merchants.merchant_ratings, merchants_sql.MERCHANT_RATINGS),
        (
            members.universal_dataset,
            f"FROM ({members_sql.UNIVERSAL_DATASET})"
            " SELECT * REPLACE (row_order // 3 + 1 AS row_order)",
        ),
    ],
    ids=["brands", "merchants", "wide"],
)
def test_csv_and_parquet_extracts_produce_same_results(
    spark, csv_dir, awkward_dir, job, statement
):
    assert_matches_sql(job(spark, csv_dir), statement, awkward_dir)


def test_row_order_follows_files_and_lines_across_splits(spark, tmp_path):
    locations_dir = tmp_path / "partner_locations.csv"
    locations_dir.mkdir()
    for name, codes in ("b.csv", range(41, 161)), ("a.csv", range(1, 41)):
        records = "".join(f"{code},A,,NA\n" for code in codes)
        (locations_dir / name).write_text(
            f"location_code,brand_code,location_name,city\n{records}"
        )
    with session_settings(spark, TINY_SPLIT_SETTINGS):
        locations_df = ExtractReader(spark, str(tmp_path))["partner_locations"]
    assert_same_rows(
        locations_df, [(code, code, "A", None, "NA") for code in range(1, 161)]
    )
    na_as_null_df = ExtractReader(spark, str(tmp_path), text_na=True)[
        "partner_locations"
    ]
    assert_same_rows(na_as_null_df.select("city").distinct(), [(None,)])


def test_typed_columns_parse_na_as_null_and_reject_invalid_values(spark, tmp_path):
    (tmp_path / "account_balance.csv").write_text(
        "member_id,points_balance\n1,NA\n2,many\n"
    )
    balances_df = ExtractReader(spark, str(tmp_path))["account_balance"]
    assert_same_rows(balances_df.filter("member_id = 1"), [(1, None)])
    with pytest.raises(
        Exception, match="points_balance must be of type bigint, not: many"
    ):
        balances_df.collect()


def test_missing_extract_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="enrollment.csv"):
        ExtractReader(spark, str(tmp_path))["enrollment"]


def test_exceeding_max_rules_raises_instead_of_truncating(spark, awkward_dir):
    spark.conf.set(extracts.MAX_RULES_SETTING, "3")
    try:
        with pytest.raises(ValueError, match="more than 3"):
            ExtractReader(spark, awkward_dir).merchant_rules()
    finally:
        spark.conf.unset(extracts.MAX_RULES_SETTING)


def test_multiline_and_plain_csv_files_are_split_across_partitions(spark, tmp_path):
    (tmp_path / "plain [1].csv").write_text("a,b\n" + "1,2\n" * 200)
    (tmp_path / "100% broken.csv").write_text("a,b\n" + '1,"x\ny"\n' * 200)
    with session_settings(spark, TINY_SPLIT_SETTINGS):
        df = read_csv(spark, str(tmp_path), with_position=True)
        df = df.withColumn("task", F.spark_partition_id())
        counts_df = df.groupBy("b").agg(F.count("*"), F.count_distinct("task") > 3)
        assert_same_rows(counts_df, [("2", 200, True), ("x\ny", 200, True)])


def test_record_text_and_order_are_preserved_across_split_boundaries(spark, tmp_path):
    """Some fields look like records themselves, and one is longer than several splits."""
    rng = random.Random(0)
    fragments = ["\n", "\r\n", '"', "|", "7|x\n", "é"]
    texts = [
        "\n" + "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(80)
    ]
    texts[40] = "1|2\n" * 150
    (tmp_path / "day=3").mkdir()
    with (tmp_path / "day=3" / "notes.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file, delimiter="|").writerows(
            [("no", "note"), *enumerate(texts, 1), ()]
        )
    with session_settings(
        spark, TINY_SPLIT_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    ):
        df = read_csv(spark, str(tmp_path), with_position=True, delimiter="|")
        numbered_df = number_within_files(df, "place").drop("file_path")
    assert_same_rows(
        numbered_df,
        [(str(row_no), text, 3, row_no) for row_no, text in enumerate(texts, 1)],
    )


@pytest.mark.parametrize(
    ("other", "message"),
    [
        ('a,b\n1,"open\n' + "1,2\n" * 200, "not closed"),
        ('a,b\n1,"x\ny",3\n', "malformed record"),
        ("b,a\n1,2\n", "does not have the header"),
    ],
)
def test_malformed_multiline_csv_raises_descriptive_error(
    spark, tmp_path, monkeypatch, other, message
):
    monkeypatch.setattr(quoted_csv, "MAX_RECORD_BYTES", 100)
    (tmp_path / "sound.csv").write_text('a,b\n1,"x\ny"\n')
    (tmp_path / "other.csv").write_text(other)
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path)).collect()


def test_delimiter_is_configurable_per_extract(spark, tmp_path, monkeypatch):
    (tmp_path / "account_balance.tsv").write_text("member_id\tpoints_balance\n1\t20\n")
    header = "member_id;member_name;segment;city;service_note\n"
    (tmp_path / "customer_detail.csv").write_text(header + '1;Lee, "Jo";"";;"a;\nb"\n')
    delimiters = {"account_balance": "\t", "customer_detail": ";"}
    reader = ExtractReader(spark, str(tmp_path), delimiters=delimiters)
    assert_same_rows(reader["customer_detail"], [(1, 'Lee, "Jo"', "", None, "a;\nb")])
    # An extract without text columns is never scanned for quotes.
    monkeypatch.delattr(tables, "has_open_quote")
    assert_same_rows(reader["account_balance"], [(1, 20)])
    with pytest.raises(ValueError, match="balances"):
        ExtractReader(spark, str(tmp_path), delimiters={"balances": ";"})


def test_csv_export_round_trips_text(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*'"",\\\n\r\t #\'a\x00\x85 ﻿🙂', "\r\n", "NA"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3000)),
    ]
    rows = list(zip(texts, texts[::-1])) + [(None, None), ("x" * 100_000, "")]
    stored_df = store_csv(
        spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out")
    )
    assert_same_rows(stored_df, rows)

    stdlib_rows = []
    for part_file in Path(current_version_path(spark, str(tmp_path / "out"))).glob(
        "*.csv"
    ):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["a", "b"]
        stdlib_rows += records
    assert_same_rows(stdlib_rows, [(a or "", b or "") for a, b in rows])


def test_rerun_overwrites_only_its_own_output(spark, data_dir, awkward_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    files.csv_sink(spark, data_dir, str(tmp_path))
    rerun_df = files.csv_sink(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
    assert_same_rows(
        ExtractReader(spark, f"{tmp_path}/csv_sink")["customer_detail"], rerun_df
    )

    table_dir = tmp_path / "csv_sink" / "customer_detail.csv"
    part_files = (table_dir / (table_dir / "_CURRENT").read_text().strip()).glob(
        "*.csv"
    )
    records = [
        record
        for part_file in part_files
        for record in csv.DictReader(part_file.open(newline=""))
    ]
    assert len(records) == len(make_edge_case_rows()["customer_detail"])


def test_failed_rerun_preserves_previous_version(spark, tmp_path):
    table_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_stored_parquet(spark, table_dir)
    store_parquet(spark.range(2), table_dir)
    with pytest.raises(Exception, match="broken"):
        store_parquet(
            spark.range(9).filter("id < 8 OR raise_error('broken')"), table_dir
        )
    assert_same_rows(read_stored_parquet(spark, table_dir), [(0,), (1,)])
    store_parquet(read_stored_parquet(spark, table_dir).filter("id > 0"), table_dir)
    assert_same_rows(read_stored_parquet(spark, table_dir), [(1,)])


@pytest.mark.usefixtures("as_if_large")
def test_long_files_are_restored_in_parts_and_read_back_in_order(spark, tmp_path):
    rows = [
        ("long/1 %.csv", line_no, "a=b", f"line\r{line_no}" * (line_no % 4))
        for line_no in range(1, 251)
    ]
    archive_df = spark.createDataFrame(
        make_extract_table("extract_lines", [*rows, ("short", 1, "c", "")])
    )
    lines.restore_files(archive_df, str(tmp_path / "files"), lines_per_part=100)
    assert len(list(tmp_path.rglob("*.txt"))) == 4
    with session_settings(spark, TINY_SPLIT_SETTINGS):
        restored_df = lines.number_lines(
            lines.scan_extracts(spark, str(tmp_path / "files"))
        )
    assert_same_rows(restored_df.select(archive_df.columns), archive_df)


def test_catalog_load_registers_typed_views(spark, awkward_dir):
    files.catalog_load(spark, awkward_dir)
    assert spark.table("locations").dtypes == [
        ("location, code", "string"),
        ("brand_code", "string"),
        ("earn_rate", "double"),
        ("opened", "timestamp_ntz"),
        ("unused", "string"),
    ]
    assert spark.table("balance").columns == ["member_id", "member_id_2", "_3"]
    assert_same_rows(spark.table("notes"), [(None,), ("text",)])


def test_invalid_lines_in_text_files_are_quarantined(spark, empty_dir, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "t.txt").write_text("1 2 3.5\n\n1 x 2\n")
    valid_df = files.triplet_scan(spark, empty_dir, str(tmp_path), str(tmp_path / "in"))
    assert_same_rows(valid_df, [("t.txt", 1, 2, 3.5)])
    assert_same_rows(
        read_stored_parquet(spark, f"{tmp_path}/triplet_scan/quarantine"),
        [("t.txt", 2, "", "blank", None), ("t.txt", 3, "1 x 2", "value", "item_id")],
    )


@pytest.mark.usefixtures("as_if_large")
def test_sorted_export_is_globally_ordered_across_part_files(
    spark, awkward_dir, tmp_path
):
    exported_df = postings.sorted_postings_export(spark, awkward_dir, str(tmp_path))
    part_files = sorted(
        Path(current_version_path(spark, f"{tmp_path}/sorted_postings")).rglob(
            "*.parquet"
        )
    )
    row_numbers = [
        row_no
        for part_file in part_files
        for row_no in pq.read_table(part_file)["row_no"].to_pylist()
    ]
    assert len(part_files) > 1 and row_numbers == list(
        range(1, exported_df.count() + 1)
    )
