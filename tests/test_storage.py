"""Tests for settings, the shared folder, versioned datasets, documents, releases and the catalog."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import at, local_path, create_df, collect_sorted_tuples
from wattshed.config import CitySettings, Settings, SplitDates
from wattshed.runtime import shared_folder
from wattshed.sources.documents import (
    UserIdLeakError,
    read_outline,
    read_section,
    validate_no_user_ids,
    write_document,
)
from wattshed.sources.lake import Lake, MissingDatasetError


def store(lake, row_count):
    with lake.new_version("numbers") as version:
        version.write(
            "days",
            lake.spark.range(row_count).selectExpr(
                "id", "date_add(date'2026-07-04', int(id % 3)) as day"
            ),
            by_date="day",
        )
    return version


def test_example_settings_match_defaults():
    example = Settings.from_toml(
        str(Path(__file__).parents[1] / "examples" / "nightly.toml")
    )
    assert example == replace(
        Settings(),
        root=example.root,
        map_centres=example.map_centres,
        city=CitySettings(months=list(CitySettings().months)),
    )


def test_invalid_settings_are_rejected(tmp_path):
    (tmp_path / "typo.toml").write_text("[load_model]\ntress = 3\n")
    with pytest.raises(TypeError):
        Settings.from_toml(str(tmp_path / "typo.toml"))
    for create_settings in (
        lambda: Settings(run_id="../up"),
        lambda: Settings(forecast_origin=at("2026-09-11 23:30")),
        lambda: Settings(forecast_origin=at("2026-08-31 22:00")),
        lambda: SplitDates(date(2027, 1, 1)),
        lambda: CitySettings(months=["2025-13"]),
    ):
        with pytest.raises(ValueError):
            create_settings()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_rerun_replaces_dataset_and_can_be_rolled_back(spark, lake):
    with pytest.raises(MissingDatasetError):
        lake.current("numbers")
    first_version, _ = store(lake, 5), store(lake, 0)
    assert Lake(spark, lake.settings).current("numbers").read("days").count() == 0
    lake.make_current("numbers", first_version.name)
    assert Lake(spark, lake.settings).current("numbers").read("days").count() == 5
    assert len(list(local_path(first_version.path("days")).glob("dt=*/*.parquet"))) == 3


def test_failed_write_is_not_committed_and_is_cleaned_up(spark, lake):
    committed_version = store(lake, 5)
    with pytest.raises(OSError), lake.new_version("numbers") as failed_version:
        failed_version.write("days", spark.range(9))
        raise OSError("stopped midway")
    assert (
        [lake.current("numbers").name]
        == [version.name for version in lake.history("numbers")]
        == [committed_version.name]
    )
    assert list(local_path(committed_version.folder).parent.iterdir()) == [
        local_path(committed_version.folder)
    ]


def test_unchanged_table_is_reused_across_versions(spark, lake):
    def write_and_read_back(run_id, value):
        run_lake = Lake(spark, replace(lake.settings, run_id=run_id))
        with run_lake.new_version("sums", share_unchanged=True) as version:
            version.write(
                "kwh",
                run_lake.stamp(create_df(spark, "kwh double", (value,)).coalesce(1)),
            )
        stored_df = Lake(spark, lake.settings).current("sums").read("kwh")
        return *stored_df.select("kwh", "run_id").first(), len(
            list(local_path(lake.root).rglob("*.parquet"))
        )

    assert [
        write_and_read_back("a", 0.3),
        write_and_read_back("b", 0.1 + 0.2),
        write_and_read_back("c", 0.3),
    ] == [(0.3, "a", 1)] * 3
    assert write_and_read_back("d", 0.30001) == (0.30001, "d", 2)


@pytest.mark.parametrize("stations", [0, 3, 10_001])
def test_document_is_single_file_with_same_structure_at_any_size(spark, lake, stations):
    stations_df = spark.range(0, stations, 1, 12).selectExpr(
        "id", "'é\\n\\t,{' as name"
    )
    with lake.new_version("report") as version:
        sections = {
            "gaps": spark.range(2).selectExpr("null as gap"),
            "note": "é",
            "stations": stations_df,
        }
        write_document(version, "report", sections, date(2026, 9, 11))
    document = version.read_json("report")
    assert (document["run_id"], document["data_time"]) == (lake.run_id, "2026-09-11")
    assert document["data"] == {
        "gaps": {"count": 2, "rows": [{"gap": None}] * 2},
        "note": "é",
        "stations": {
            "count": stations,
            "rows": [{"id": n, "name": "é\n\t,{"} for n in range(stations)],
        },
    }
    assert sorted(path.name for path in local_path(version.folder).iterdir()) == [
        "manifest.json",
        "report.json",
    ]
    assert read_outline(version, "report")["data"]["stations"] == {
        "count": stations,
        "rows": [],
    }
    assert collect_sorted_tuples(
        read_section(version, "report", "stations", stations_df.schema)
    ) == collect_sorted_tuples(stations_df)


def test_user_ids_are_detected_at_any_nesting_depth(spark):
    validate_no_user_ids({"users": spark.range(1)})
    for content in (
        {"a": [{"user_id": 1}]},
        {"a": spark.range(1).selectExpr("array(struct(id as user_id)) as people")},
    ):
        with pytest.raises(UserIdLeakError):
            validate_no_user_ids(content)
