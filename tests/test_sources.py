"""Tests for readers, writers and table storage. All malformed records and credentials are synthetic."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import greatest, spark_partition_id
from pyspark.sql.types import StructType

from tests.support import (
    create_df,
    make_release_lines,
    collect_sorted_rows,
    settings,
    write_rows,
)
from zoneflow.operators.tables import summary_table
from zoneflow.schemas import (
    SOURCE_LISTINGS,
    INCOME_SERIES,
    PRICE_MEASURES,
    RELEASE_LINES,
)
from zoneflow.session import build_session
from zoneflow.sources import lines, scratch
from zoneflow.sources.csv import (
    read_csv_and_cast,
    read_csv_inferred,
    read_raw_csv,
    replace_csv,
)
from zoneflow.sources.files import IncompleteInputError
from zoneflow.sources.jdbc import JDBC_URL_KEY, Database
from zoneflow.sources.keyed import KeyedTable
from zoneflow.sources.parquet import append_rows, replace_table
from zoneflow.sources.snapshots import UndatedSnapshotError, read_snapshots
from zoneflow.sources.zone import Zone

EDGE_CASE_TEXTS = [
    *[None, "", " a ", "a,b", '"', '""', 'a"b', "\\", '\\"'],
    *["a\nb", "a\r\nb", "\r", "#", "name", "é🏠", "\\N"],
]


def create_lines_df(spark, raw_lines):
    return summary_table(spark, make_release_lines(raw_lines), RELEASE_LINES)


def test_read_snapshots_handles_schema_drift(spark, tmp_path):
    root = tmp_path / "1999_01_01 [old] + more"
    snapshot_files = {
        "2021_01_04_a b/part.parquet": ("propertyCode string, floor int", [("A", 3)]),
        "2021_01_04_a+[2]/2030_01_01/part.parquet": (
            "floor string, property_code string",
            [("ground", "B")],
        ),
        "2021_02_01/part.parquet": (
            "property_code bigint, neighborhood string, extra int",
            [(7, "El Port", 1)],
        ),
    }
    for name, (ddl, rows) in snapshot_files.items():
        write_rows(root / name, StructType.fromDDL(ddl), rows)
    (root / "2021_03_01_empty").mkdir()
    (root / "_SUCCESS").touch()

    snapshots = read_snapshots(spark, str(root))
    assert snapshots.columns == [*SOURCE_LISTINGS.names, "snapshot_folder"]
    assert collect_sorted_rows(
        snapshots, "property_code", "snapshot_folder", "floor", "neighborhood"
    ) == [
        ("7", "2021_02_01", None, "El Port"),
        ("A", "2021_01_04_a b", "3", None),
        ("B", "2021_01_04_a+[2]", "ground", None),
    ]


@pytest.mark.parametrize(
    "name", ["latest", "2021_02_30_portal", "2021-01-04", "x2021_01_04"]
)
def test_read_snapshots_raises_on_undated_directory(spark, tmp_path, name):
    (tmp_path / name).mkdir()
    with pytest.raises(UndatedSnapshotError, match=name):
        read_snapshots(spark, str(tmp_path))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (text, f"00{n}", date(2021, 1, n), 1e21 / 3**n, 2**62 + n, None)
        for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    df = create_df(
        spark,
        "name string, code string, day date, price double, rooms bigint, lift boolean",
        rows * 2,
    )
    replace_csv(df.limit(1), str(tmp_path))
    replace_csv(df.repartition(3), str(tmp_path))

    assert collect_sorted_rows(
        read_csv_and_cast(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)
    assert dict(read_csv_inferred(spark, str(tmp_path)).dtypes)["price"] == "double"
    headers = [
        part.read_text(encoding="utf-8").splitlines()[0]
        for part in tmp_path.glob("*.csv")
    ]
    assert headers == ["name,code,day,price,rooms,lift"] * 3


def test_json_line_must_be_single_object_matching_schema(spark):
    valid = [
        "{}",
        ' {"_id": null, "info": [null]} ',
        '{"neigh_name": 5, "ID": "x"}',
        '{"info": [{"RFD": 1}]}',
    ]
    invalid = [
        *[
            "null",
            "7",
            "[{}]",
            "{} x",
            "{}{}",
            "{},{}",
            '{}],"x":[{}',
            '{"_id": 1',
            "{'_id': 1}",
            "\t",
        ],
        *[
            '{"_id": "1"}',
            '{"_id": 1.5}',
            '{"neigh_name ": 5}',
            '{"district_name": {}}',
            '{"district_name": true}',
        ],
        *[
            '{"info": {}}',
            '{"info": [1]}',
            '{"info": [{"RFD": "NA"}]}',
            '{"info": [{"RFD": "NaN"}]}',
        ],
    ]
    parsed = lines.parse_income_documents(
        create_lines_df(spark, [*valid, *invalid, "", "  "])
    )
    assert dict(collect_sorted_rows(parsed, "raw_line", "is_valid")) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)
    assert set(
        collect_sorted_rows(parsed.filter("NOT is_valid"), *INCOME_SERIES.names)
    ) == {(None,) * 5}


def test_json_entries_are_numbered_and_unescaped(spark, tmp_path):
    document = '{"neigh_name ": "Gr\\u00e0cia \\"x\\"", "info": [{"year": 2020, "RFD": 9.5}, null]}'
    parsed = lines.parse_income_documents(
        create_lines_df(spark, [document, '{"info": []}', "oops"])
    )
    assert collect_sorted_rows(
        lines.explode_income_entries(parsed),
        "line_id",
        "entry_no",
        "neigh_name",
        "year",
        "rfd",
    ) == [
        (1, 1, 'Gràcia "x"', 2020, 9.5),
        (1, 2, 'Gràcia "x"', None, None),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]
    lines.quarantine_invalid(parsed, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (3, "release_1", "oops")
    ]


def test_csv_lines_require_seven_properly_quoted_fields(spark):
    malformed = [
        ",,,,,",
        ",,,,,,,",
        'a"b,,,,,,',
        '"a"b,,,,,,',
        '"a,,,,,,',
        ' "a",,,,,,',
    ]
    many_quotes = '"' + '""' * 20_000 + '",,,,,,'
    expected = {
        '2020,"a,b","say ""hi""", c ,"",\\,NA': (
            True,
            "2020",
            "a,b",
            'say "hi"',
            " c ",
            None,
            "\\",
            "NA",
        ),
        ",,,,,,": (True, *[None] * 7),
        many_quotes: (True, '"' * 20_000, *[None] * 6),
        **dict.fromkeys(malformed, (False, *[None] * 7)),
    }
    lines_df = create_lines_df(spark, [*expected, "", " ", lines.PRICE_HEADER])
    parsed = collect_sorted_rows(
        lines.parse_price_rows(lines_df), "raw_line", "is_valid", *PRICE_MEASURES.names
    )
    assert {row[0]: row[1:] for row in parsed} == expected


def test_zone_table_is_overwritten_and_requires_success_marker(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    with pytest.raises(IncompleteInputError):
        zone.read("district")
    with pytest.raises(KeyError):
        zone.read("districts")
    for name in ("old", None):
        zone.replace(
            "district",
            create_df(spark, "name string, id_district string", [(name, "D1")]),
        )
    assert collect_sorted_rows(zone.read("district")) == [("D1", None)]
    (tmp_path / "district" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteInputError):
        zone.read("district")


@pytest.mark.parametrize("replace", [replace_table, replace_csv])
def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path, replace):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        replace(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_append_excludes_uncommitted_files_from_killed_job(spark, tmp_path):
    append_rows(create_df(spark, "id int", [(1,)]), str(tmp_path))
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_202101010000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        next(tmp_path.glob("*.parquet")), stale_task_dir / "part-leftover.parquet"
    )
    append_rows(create_df(spark, "id int", [(2,)]), str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(1,), (2,)]


def test_jdbc_table_is_overwritten_and_read_in_parallel(spark):
    database = Database.of_session(spark)
    rows = [
        (2000 + i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, "x" * 40_000])
    ] + [(None, "no year")]
    df = create_df(spark, "Year int, Name string", rows)
    database.replace("awkward", df.limit(2))
    database.replace("awkward", df)
    stored_df = database.read(spark, "awkward", split_on="Year")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
    assert (
        stored_df.select(spark_partition_id()).distinct().count()
        == database.connections
    )


def test_jdbc_task_retry_leaves_no_duplicates(spark, monkeypatch):
    df = create_df(spark, "Year int", [(2020,), (2021,)])
    overwrite = Database._overwrite
    attempt_dfs = iter([df.union(df.limit(1)), df])
    monkeypatch.setattr(
        Database,
        "_overwrite",
        lambda self, name, _df: overwrite(self, name, next(attempt_dfs)),
    )
    database = Database.of_session(spark)
    database.replace("years", df)
    assert collect_sorted_rows(database.read(spark, "years", split_on="Year")) == [
        (2020,),
        (2021,),
    ]


def test_failed_load_or_swap_leaves_target_table_unchanged(spark, monkeypatch):
    database = Database.of_session(spark)
    overwrite = Database._overwrite
    old_df = create_df(spark, "Year int", [(2020,)])
    new_df = create_df(spark, "Year int", [(2021,), (2022,)])
    database.replace("reports.live", old_df)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="instead of 2"
    ):
        patch.setattr(
            Database,
            "_overwrite",
            lambda self, name, df: overwrite(self, name, df.limit(1)),
        )
        database.replace("reports.live", new_df)
    with pytest.raises(Py4JJavaError, match="does not exist"):
        database._swap(spark, "reports.never_loaded", "reports.live")
    assert collect_sorted_rows(
        database.read(spark, "reports.live", split_on="Year")
    ) == [(2020,)]
    database.replace("reports.live", new_df)
    assert collect_sorted_rows(
        database.read(spark, "reports.live", split_on="Year")
    ) == [(2021,), (2022,)]


def test_jdbc_options_are_configurable_and_hidden_from_repr(spark):
    database = Database(
        "jdbc:postgresql://db.example/reports",
        {"password": "made-up", "batchsize": "5"},
    )
    assert (
        database.options().items()
        >= {"reWriteBatchedInserts": "true", "batchsize": "5"}.items()
    )
    assert "made-up" not in repr(database)
    with settings(spark, {JDBC_URL_KEY: database.url}):
        assert Database.of_session(spark).url == database.url


@pytest.fixture
def counters(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("value int, key string"),
        ["key"],
        max_folders=3,
    )


def test_compaction_preserves_upserted_values(spark, counters):
    assert collect_sorted_rows(counters.read()) == []
    for i in range(5):
        counters.upsert(
            create_df(
                spark, "key string, value int", [("latest", i), (f"key {i}", None)]
            )
        )
    assert collect_sorted_rows(counters.read()) == [
        *[(None, f"key {i}") for i in range(5)],
        (4, "latest"),
    ]
    assert (
        len({Path(path).parent for path in counters.read().inputFiles()})
        <= counters.max_folders
    )


def test_uncommitted_upsert_is_not_visible(spark, counters, tmp_path):
    counters.upsert(create_df(spark, "key string, value int", [("a", 1)]))
    write_rows(tmp_path / "00000002" / "part.parquet", counters.schema, [(99, "a")])
    counters.upsert(create_df(spark, "key string, value int", [("b", 2)]))
    assert collect_sorted_rows(counters.read()) == [(1, "a"), (2, "b")]


def test_merge_writes_only_changed_rows(spark, counters, tmp_path):
    counters.merge(
        create_df(spark, "key string, value int", [("a", 5), ("b", 5)]), greatest
    )
    counters.merge(
        create_df(spark, "key string, value int", [("a", 1), ("b", 9), ("c", None)]),
        greatest,
    )
    assert collect_sorted_rows(counters.read()) == [(None, "c"), (5, "a"), (9, "b")]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "00000002"))) == [
        (None, "c"),
        (9, "b"),
    ]


def test_deployment_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_materialize_writes_to_shared_scratch_directory(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        scratch.shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_root(cluster_session)
    with pytest.raises(RuntimeError, match=JDBC_URL_KEY):
        Database.of_session(cluster_session)


def test_large_csv_is_split_unless_it_has_multiline_values(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "number,name\n" + "".join(f'{number},"a, ""b"""\n' for number in range(5000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert (
            read_raw_csv(spark, str(tmp_path))
            .select(spark_partition_id())
            .distinct()
            .count()
            > 5
        )
        (tmp_path / "with breaks.csv").write_text(
            "number,name\n" + 'x,"two\nlines"\n' * 2000
        )
        counts = read_raw_csv(spark, str(tmp_path)).groupBy("name").count()
        assert collect_sorted_rows(counts) == [('a, "b"', 5000), ("two\nlines", 2000)]


def test_materialize_result_cleans_up_its_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _spark: str(tmp_path))
    (tmp_path / "someone else's").mkdir()
    result = scratch.materialize_result(
        spark, lambda: scratch.materialize(spark.range(3), "step"), "result"
    )
    assert result.count() == 3
    assert sorted(path.name[:15] for path in tmp_path.iterdir()) == [
        "someone else's",
        "zoneflow-result",
    ]


def test_read_snapshots_logs_cast_failure_counts(spark, tmp_path, caplog):
    schema = StructType.fromDDL(
        "price string, floor int, parkingSpace struct<parkingPrice: string>"
    )
    rows = [
        ("1e3", 1, {"parkingPrice": "free"}),
        ("on request", 2, None),
        ("?", 3, None),
        (None, None, None),
    ]
    write_rows(tmp_path / "2021_01_04" / "part.parquet", schema, rows)
    assert collect_sorted_rows(read_snapshots(spark, str(tmp_path)), "price") == [
        (None,)
    ] * 3 + [(1000.0,)]
    assert "{'`price`': 2, '`parkingSpace`.`parkingPrice`': 1}" in caplog.text
