"""Tests for ingesting landing files. The malformed files here are corrupted on purpose."""

from __future__ import annotations

import codecs
import random
import re
import zipfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pedalcover.jobs import ingest
from pedalcover.sources import file_tasks
from pedalcover.sources.csv_records import parse_records
from pedalcover.sources.folders import Folder
from pedalcover.sources.landing import SPLIT_BYTES_SETTING, CsvLoader, list_files
from pedalcover.sources.schemas import (
    CRASH_COLUMNS,
    CRASH_FIELDS,
    VEHICLE_COLUMNS,
    VEHICLE_FIELDS,
    Field,
)
from pedalcover.sources.store import TableStore
from tests.building import csv_bytes, make_df, write_landing_files, zip_bytes
from tests.comparing import assert_same_rows
from tests.plain_reading import read_landed_files, read_archives, read_csv, read_exports

VEHICLE_HEADER = b"COLLISION_ID,VEHICLE_TYPE\n"


def make_rides_csv(*ride_ids: str) -> bytes:
    return csv_bytes(
        ["start_station_id", "ride_id", "start_lat"],
        [("5000.10", r, "40.7") for r in ride_ids],
    )


def make_corrupt_archive(members: dict[str, bytes], marker: bytes) -> bytes:
    """Build a ZIP archive with a valid central directory and one member that fails its checksum."""
    return zip_bytes(members, zipfile.ZIP_STORED).replace(marker, marker.swapcase())


@pytest.fixture(params=[1 << 20, 3000], ids=["whole files", "split files"])
def piece_bytes(request, configure):
    configure(SPLIT_BYTES_SETTING, request.param)


def test_archive_ingestion_matches_reference_reader(
    spark, data_root, tmp_path, piece_bytes
):
    files = read_landed_files(data_root / "sf0.01", "trip_archives")
    landing = write_landing_files(tmp_path / "landing", files)
    trips, manifest = read_archives(files)
    snapshot = ingest.ingest_trips(spark, landing, str(tmp_path / "out"))
    assert_same_rows(snapshot.read("trips"), trips)
    assert snapshot.figures["rejected_records"] == sum(row[4] for row in manifest) > 0
    assert_same_rows(
        ingest.build_archive_manifest(spark, landing),
        [(*row, len(trips), len(manifest)) for row in manifest],
    )


def test_export_ingestion_matches_reference_reader(
    spark, data_root, tmp_path, piece_bytes
):
    files = read_landed_files(data_root / "sf0.01", "collision_exports")
    folders = write_landing_files(tmp_path / "landing", files), str(tmp_path / "out")
    crashes = (
        ingest.ingest_crashes(spark, *folders).read("crashes").select(*CRASH_COLUMNS)
    )
    vehicles = (
        ingest.ingest_vehicles(spark, *folders)
        .read("vehicles")
        .select(*VEHICLE_COLUMNS)
    )
    assert_same_rows(crashes, read_exports(files, "crashes.csv", CRASH_FIELDS))
    assert_same_rows(vehicles, read_exports(files, "vehicles.csv", VEHICLE_FIELDS))


@pytest.mark.parametrize("size", [1 << 20, 23, 5])
def test_csv_parsing_is_independent_of_split_size(spark, tmp_path, configure, size):
    """Fuzz the loader with random sequences of quotes, commas and line endings, most of them malformed."""
    configure(SPLIT_BYTES_SETTING, size)
    rng = random.Random(6)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        " ",
        'x,"y\nz"\n',
        "1,2\n",
    ]
    headers = [
        "a,b\n",
        "\ufeffa,b\r\n",
        '\ufeff"a",b\n',
        '\n\r\n\n\n\n\nb,"a"\n',
        '"c\nc",a\n',
    ]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=40)) for _ in range(150)
    ]
    files = {
        f"{i}.csv": text.encode()
        for i, text in enumerate([*texts, "", "\ufeff", "\n", "a,b"])
    }
    fields = [Field("a", "string", "a"), Field("b", "string", "b")]
    loader = CsvLoader(
        list_files(spark, write_landing_files(tmp_path, files), "*.csv"),
        fields,
        archives=False,
    )

    expected = {path: read_csv(content, fields) for path, content in files.items()}
    assert_same_rows(
        loader.manifest().select(
            "file_path", "readable", "accepted_rows", "rejected_rows"
        ),
        [
            (path, True, len(rows), rejected)
            for path, (rows, rejected) in expected.items()
        ],
    )
    assert_same_rows(
        loader.records.rows,
        [(*row, path, None) for path, (rows, _) in expected.items() for row in rows],
    )


@pytest.mark.parametrize("size", [1 << 20, 16])
def test_archive_edge_cases(spark, tmp_path, configure, size):
    configure(SPLIT_BYTES_SETTING, size)
    edge_case_csv = (
        codecs.BOM_UTF8
        + b'fleet,ride_id,start_lat\r\nx," a ""b"", c",NaN\r\n\r\nshort,row\r\nx,"",N/A'
    )
    files = {
        "202501-tripdata.zip": zip_bytes(
            {"1.csv": make_rides_csv("a", "b"), "2.csv": make_rides_csv("a", "c", "d")}
        ),
        "ü 50%/_deep/202502-tripdata.zip": zip_bytes(
            {"notes.txt": b"\xff", "dir/odd.csv": edge_case_csv}
        ),
        "202503-tripdata.zip": zip_bytes({}),
        "202504-tripdata.zip": b"",
        "202505-tripdata.zip": zip_bytes({"1.csv": make_rides_csv("cut")})[:-30],
        "202506-tripdata.zip": make_corrupt_archive(
            {"1.csv": make_rides_csv("fine"), "2.csv": make_rides_csv("flip")}, b"flip"
        ),
        "202507-tripdata.zip": make_corrupt_archive(
            {"1.csv": make_rides_csv("fine"), "notes.txt": b"flip"}, b"flip"
        ),
        "202508-tripdata.zip": zip_bytes(
            {"1.csv": make_rides_csv("fine") + b"\xff,not,utf8\n"}
        ),
        "202401-tripdata.zip": zip_bytes({"1.csv": make_rides_csv("other year")}),
        "XR-202501-tripdata.zip": zip_bytes({"1.csv": make_rides_csv("other network")}),
    }
    landing = write_landing_files(tmp_path / "landing zone", files)
    snapshot = ingest.ingest_trips(spark, landing, str(tmp_path / "out"))

    assert_same_rows(
        snapshot.read("trips").select(
            "ride_id", "start_station_id", "start_lat", "member_name"
        ),
        [
            *((ride, "5000.10", 40.7, "1.csv") for ride in "ab"),
            *((ride, "5000.10", 40.7, "2.csv") for ride in "acd"),
            (' a "b", c', None, None, "dir/odd.csv"),
            (None, None, None, "dir/odd.csv"),
        ],
    )
    assert snapshot.read("rejected_records").collect() == [
        ("ü 50%/_deep/202502-tripdata.zip", "dir/odd.csv", "short,row")
    ]
    corrupt_months = sorted(
        row.file_path[:6] for row in snapshot.read("damaged_files").collect()
    )
    assert corrupt_months == ["202504", "202505", "202506", "202507", "202508"]
    assert_same_rows(
        ingest.build_archive_manifest(spark, landing).drop("file_path"),
        [(True, 2, 5, 0, 2, 7, 8), (True, 1, 2, 1, 0, 7, 8), (True, 0, 0, 0, 0, 7, 8)]
        + 5 * [(False, 0, 0, 0, 0, 7, 8)],
    )


def test_large_archive_is_streamed_and_split_across_tasks(spark, tmp_path, configure):
    configure(SPLIT_BYTES_SETTING, 200_000)
    archive = zip_bytes(
        {"big.csv": make_rides_csv(*map(str, range(100_000)))}, zipfile.ZIP_STORED
    )
    files = list_files(
        spark, write_landing_files(tmp_path, {"big.zip": archive}), "*.zip"
    )
    records = CsvLoader(
        files, [Field("ride", "bigint", "ride_id")], archives=True
    ).records.rows
    task_totals = (
        records.selectExpr("input_file_name() AS task", "ride")
        .groupBy("task")
        .sum("ride")
        .collect()
    )
    assert sum(total for _, total in task_totals) == sum(range(100_000))
    assert len(task_totals) > 1


def test_partial_load_overwrites_existing_table(spark, tmp_path):
    files = {
        "202501-tripdata.zip": zip_bytes(
            {"1.csv": make_rides_csv("a", "b"), "2.csv": make_rides_csv("c")}
        ),
        "202502-tripdata.zip": zip_bytes(
            {"notes.txt": b"", "1.csv": make_rides_csv("d")}
        ),
    }
    folders = write_landing_files(tmp_path / "landing", files), str(tmp_path / "out")
    assert ingest.ingest_trips(spark, *folders).figures["trips"] == 4
    trips = ingest.ingest_trips(
        spark, *folders, columns=["ride_id"], first_member_only=True
    ).read("trips")
    assert_same_rows(trips, [(ride, "202501-tripdata.zip", "1.csv") for ride in "ab"])
    with pytest.raises(ValueError, match="only part"):
        ingest.load_new_trips(spark, *folders)
    with pytest.raises(ValueError, match="fleet"):
        ingest.ingest_trips(spark, *folders, columns=["fleet"])


@pytest.mark.parametrize(
    "job", [ingest.ingest_trips, ingest.ingest_crashes, ingest.ingest_vehicles]
)
def test_load_fails_without_matching_files(spark, tmp_path, job):
    landing = write_landing_files(
        tmp_path / "landing",
        {"202401-tripdata.zip": zip_bytes({}), "old_crashes.csv": b""},
    )
    for folder in (landing, str(tmp_path / "absent")):
        with pytest.raises(FileNotFoundError):
            job(spark, folder, str(tmp_path / "out"))


@pytest.mark.parametrize("job", [ingest.ingest_trips, ingest.ingest_vehicles])
def test_load_fails_without_readable_files_and_preserves_table(spark, tmp_path, job):
    landing = tmp_path / "landing"
    output = str(tmp_path / "out")
    valid_files = {
        "202501-tripdata.zip": zip_bytes({"1.csv": make_rides_csv("a")}),
        "vehicles.csv": VEHICLE_HEADER + b"1,Bike\n",
    }
    snapshot = job(spark, write_landing_files(landing, valid_files), output)
    write_landing_files(
        landing,
        {
            "202501-tripdata.zip": b"PK",
            "vehicles.csv": valid_files["vehicles.csv"].decode().encode("utf-16"),
        },
    )
    with pytest.raises(ingest.UnreadableInputError):
        job(spark, str(landing), output)
    assert TableStore(spark, snapshot.folder).latest().figures == snapshot.figures


def test_export_ingestion_is_independent_of_split_size(spark, tmp_path, configure):
    records = b"".join(b"%d,Bike\n" % i for i in range(30_000))
    files = {
        "late header/vehicles.csv": codecs.BOM_UTF8
        + b"\r\n" * 600_000
        + VEHICLE_HEADER
        + records,
        "open quote/vehicles.csv": VEHICLE_HEADER
        + records
        + b'"never closed\n'
        + records,
        "bad byte/vehicles.csv": VEHICLE_HEADER + b'1,"V\xe9lo\nde ville"\n' + records,
        "bad header byte/vehicles.csv": b"COLLISION_ID,VEHICLE_TYPE,N\xb0\n"
        + records.replace(b"\n", b",\n"),
    }
    landing = write_landing_files(tmp_path / "landing", files)
    for split_bytes in (1 << 25, 200_000):
        configure(SPLIT_BYTES_SETTING, split_bytes)
        snapshot = ingest.ingest_vehicles(spark, landing, str(tmp_path / "out"))
        file_totals = (
            snapshot.read("vehicles")
            .groupBy("file_path")
            .agg(F.count("*"), F.sum("collision_id"))
        )
        assert_same_rows(
            file_totals, [(path, 30_000, sum(range(30_000))) for path in files]
        )
        assert_same_rows(
            snapshot.read("rejected_records").select("file_path", "record"),
            [
                ("bad byte/vehicles.csv", '1,"V\\xe9lo\nde ville"'),
                *(
                    ("open quote/vehicles.csv", line)
                    for line in ['"never closed', *records.decode().splitlines()]
                ),
            ],
        )


@pytest.mark.parametrize("size", [1 << 25, 50_000])
def test_unclosed_quote_in_last_field_quarantines_remaining_lines(
    spark, tmp_path, configure, size
):
    configure(SPLIT_BYTES_SETTING, size)
    unclosed_record = '2,"Bike\n' + "\n".join(f"{i},Sedan" for i in range(20_000))
    landing = write_landing_files(
        tmp_path / "landing",
        {"vehicles.csv": VEHICLE_HEADER + f"1,Taxi\n{unclosed_record}\n".encode()},
    )
    snapshot = ingest.ingest_vehicles(spark, landing, str(tmp_path / "out"))
    assert snapshot.read("vehicles").collect() == [(1, "Taxi", "vehicles.csv")]
    assert_same_rows(
        snapshot.read("rejected_records"),
        [("vehicles.csv", None, line) for line in unclosed_record.splitlines()],
    )
    assert snapshot.figures["rejected_records"] == 20_001


def test_task_input_size_is_bounded_after_unclosed_quote(
    spark, tmp_path, configure, monkeypatch
):
    configure(SPLIT_BYTES_SETTING, 10_000)
    original_parse = file_tasks._records

    def parse_with_size_limit(body, *args):
        if len(body) > 11_000:
            raise MemoryError(len(body))
        return original_parse(body, *args)

    monkeypatch.setattr(file_tasks, "_records", parse_with_size_limit)
    content = (
        VEHICLE_HEADER
        + b"1,Taxi\r\n" * 2000
        + b'2,"Bike\r\n'
        + b'3,""\r\n\r\n4,Van\r\n' * 10_000
        + b"5,Bus"
    )
    loader = CsvLoader(
        list_files(spark, write_landing_files(tmp_path, {"vehicles.csv": content})),
        VEHICLE_FIELDS,
        archives=False,
    )
    assert loader.manifest().select("accepted_rows", "rejected_rows").collect() == [
        (2000, 20_002)
    ]


def test_parser_handles_special_characters_and_arbitrary_headers(spark, tmp_path):
    rng = random.Random(7)
    characters = '"",,\n\r \t\\#\x00\x1a\x85\ufeff\uffff\U0001f6b2ab'

    def make_random_text():
        return "".join(rng.choices(characters, k=rng.randrange(6)))

    files = {}
    for i in range(60):
        header = rng.sample(["a", "b", "c", " a", "d,d", ""], rng.randint(1, 6))
        files[f"tidy {i}"] = csv_bytes(
            header, [[make_random_text() for _ in header] for _ in range(100)], "\r\n"
        )
        files[f"sloppy {i}"] = (
            csv_bytes(header, [])
            + "".join(make_random_text() for _ in range(400)).encode()
        )
    files["wide"] = csv_bytes(["a", "b"], [["x"] * 50_000, ["y", "z"]])
    fields = [Field(name, "string", name) for name in "abc"]
    loader = CsvLoader(
        list_files(spark, write_landing_files(tmp_path, files)), fields, archives=False
    )
    expected = {path: read_csv(content, fields) for path, content in files.items()}
    assert_same_rows(
        loader.records.rows,
        [(*row, path, None) for path, (rows, _) in expected.items() for row in rows],
    )
    assert loader.rejected_records().count() == sum(
        rejected for _, rejected in expected.values()
    )


def test_fields_are_parsed_natively_and_mapped_by_header(spark, capsys):
    batches = [("a,b", ["1,x", "2"]), ("b,c,a", ['"y,y",,3']), (None, ["4,z"])]
    fields = [Field("number", "bigint", "a"), Field("text", "string", "b")]
    parsed_df = parse_records(
        make_df(spark, "header string, records array<string>", batches), fields, {2, 3}
    )
    assert_same_rows(
        parsed_df.drop("record"),
        [(1, "x", True), (3, "y,y", True), *[(None, None, False)] * 2],
    )
    parsed_df.explain()
    plan = capsys.readouterr().out
    assert "from_csv" in plan and not re.search("Python|InArrow|Exchange", plan)


def test_quoted_and_unquoted_records_parse_identically(spark):
    values = [
        "",
        " ",
        " a ",
        "#a",
        "\\",
        "\x00",
        "\x01",
        "\x01a",
        "\x01b",
        "\uffff",
        "null",
        "\U0001f6b2",
    ]
    templates = ["{},x", '"{}",x', '{},"x"', "{},", "{},x,", '{},"x",', "{}"]
    records = [template.format(value) for template in templates for value in values]
    batches_df = make_df(
        spark, "header string, records array<string>", [("a,b", records)]
    )
    parsed_df = parse_records(batches_df, [Field("a", "string", "a")], {2}).drop(
        "record"
    )
    assert_same_rows(
        parsed_df,
        4 * [(value or None, True) for value in values]
        + 3 * len(values) * [(None, False)],
    )


def test_non_decimal_literals_parse_as_null(spark, tmp_path):
    cases = {
        "12f": None,
        "40.7D": None,
        "0x1p3": None,
        "NaN": None,
        " -7.5e1 ": -75.0,
        ".5": 0.5,
        "+3.": 3.0,
    }
    files = list_files(
        spark,
        write_landing_files(
            tmp_path, {"a.csv": csv_bytes(["t", "n"], zip(cases, cases, strict=True))}
        ),
    )
    loader = CsvLoader(
        files,
        [Field("text", "string", "t"), Field("number", "double", "n")],
        archives=False,
    )
    assert_same_rows(loader.records.rows.select("text", "number"), cases.items())


def test_corrupt_member_rejects_only_its_archive_for_any_compression(
    spark, tmp_path, piece_bytes
):
    files = {}
    content = make_rides_csv(*map(str, range(500)))
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_archive = zip_bytes(
            {"1.csv": content, "2.csv": make_rides_csv("after")}, method
        )
        files[f"sound/2025{method:02d}-tripdata.zip"] = valid_archive
        files[f"corrupt/2025{method:02d}-tripdata.zip"] = (
            valid_archive[:50] + b"\x7f" * 30 + valid_archive[80:]
        )
    snapshot = ingest.ingest_trips(
        spark, write_landing_files(tmp_path / "landing", files), str(tmp_path / "out")
    )
    assert_same_rows(
        snapshot.read("trips").groupBy("file_path").count(),
        [(p, 501) for p in files if "sound" in p],
    )
    assert_same_rows(
        snapshot.read("damaged_files").select("file_path"),
        [(p,) for p in files if "corrupt" in p],
    )


def test_storage_error_is_not_treated_as_corruption(tmp_path):
    with pytest.raises(OSError):
        list(
            file_tasks.plan_archive(
                file_tasks.Storage(), {"uri": (tmp_path / "vanished.zip").as_uri()}, 1
            )
        )

    archive = zip_bytes({"1.csv": b"x" * (2 << 20)}, zipfile.ZIP_STORED)

    def read_at(size, offset):
        if size > 1 << 17:
            raise OSError("connection reset")
        return archive[offset : offset + size]

    storage = file_tasks.Storage()
    storage.open = lambda uri: SimpleNamespace(
        size=lambda: len(archive), read_at=read_at
    )
    (member,) = file_tasks.plan_archive(storage, {"uri": "remote"}, 1)
    with pytest.raises(file_tasks.StorageError):
        list(file_tasks.unpack_member(storage, member, tmp_path.as_uri()))


def test_archive_member_is_parsed_and_written_once(spark, tmp_path, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = file_tasks._records

    def parse_spy(*args):
        parse_count.add(1)
        return original_parse(*args)

    monkeypatch.setattr(file_tasks, "_records", parse_spy)
    files = {
        "202501-tripdata.zip": zip_bytes(
            {"1.csv": make_rides_csv("a") + b"rejected\n", "2.csv": make_rides_csv("b")}
        )
    }
    snapshot = ingest.ingest_trips(
        spark, write_landing_files(tmp_path / "landing", files), str(tmp_path / "out")
    )
    assert (
        parse_count.value,
        snapshot.figures["trips"],
        snapshot.figures["rejected_records"],
    ) == (2, 2, 1)
    assert len(list((tmp_path / "out" / "trips" / "trips").iterdir())) == 1


def test_nested_directory_is_listed_in_parallel(spark, tmp_path):
    files = {f"2025/deliveries/{i}/a.csv": b"" for i in range(64)}
    files_df = list_files(
        spark, write_landing_files(tmp_path, {**files, "a.txt": b""}), "?.csv"
    )
    assert_same_rows(files_df.select("file_path"), [(path,) for path in files])
    assert files_df.select(F.spark_partition_id()).distinct().count() > 1


def test_incremental_load_resumes_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    january = zip_bytes({"1.csv": make_rides_csv("a", "a", "b")})
    february = zip_bytes({"1.csv": make_rides_csv("c")})
    landing = tmp_path / "landing"
    output = str(tmp_path / "out")
    write_landing_files(
        landing,
        {"1/202501-tripdata.zip": january, "1/202502-tripdata.zip": february[:40]},
    )
    assert (
        ingest.load_new_trips(spark, str(landing), output).figures["damaged_files"] == 1
    )

    write_landing_files(
        landing, {"2/202501-tripdata.zip": january, "1/202502-tripdata.zip": february}
    )
    write_landing_files(landing, {"2/202503-tripdata.zip": zip_bytes({})})

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", raise_interrupted)
        ingest.load_new_trips(spark, str(landing), output)
    ingest.load_new_trips(spark, str(landing), output)
    snapshot = ingest.load_new_trips(spark, str(landing), output)

    assert snapshot.figures["damaged_files"] == 0
    assert ingest.count_loaded_months(snapshot) == 3
    assert_same_rows(
        ingest.summarize_loaded_archives(snapshot),
        [
            ("1/202501-tripdata.zip", 1, 3, 2),
            ("1/202502-tripdata.zip", 2, 1, 1),
            ("2/202501-tripdata.zip", 2, 3, 2),
            ("2/202503-tripdata.zip", 2, 0, 0),
        ],
    )
    full_load = ingest.ingest_trips(spark, str(landing), str(tmp_path / "whole"))
    assert_same_rows(snapshot.read("trips"), full_load.read("trips"))


def test_modified_file_is_reloaded_and_replaces_its_old_records(spark, tmp_path):
    for files, expected in [
        ({"1.csv": b"1,a\n"}, [1]),
        ({"2.csv": b"2,b\n"}, [1, 2]),
        ({"1.csv": b"30,c\n"}, [2, 30]),
    ]:
        landing = write_landing_files(
            tmp_path / "landing",
            {name: VEHICLE_HEADER + content for name, content in files.items()},
        )
        snapshot = ingest.synchronise(
            ingest.VEHICLE_FEED, list_files(spark, landing), str(tmp_path / "out")
        )
        assert (
            sorted(row.collision_id for row in snapshot.read("vehicles").collect())
            == expected
        )
