"""Test loading directories of CSV files with mixed headers, line endings and null markers."""

import csv
import gzip
import io
import random
import zlib

import pandas as pd
import pytest

from segmentry import cli
from segmentry.plans.properties.imports import import_extracts
from segmentry.sources.csv_headers import read_file_headers
from segmentry.sources.parquet import read_table
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes files from a name-to-text dict and returns their directory."""

    def write_files(files):
        (tmp_path / "in").mkdir()
        for name, content in files.items():
            path = tmp_path / "in" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            compress = {".gz": gzip.compress, ".deflate": zlib.compress}.get(
                path.suffix, bytes
            )
            path.write_bytes(compress(content.encode()))
        return str(tmp_path / "in")

    return write_files


def test_reads_headers_without_sorting(spark, folder):
    headers_df = read_file_headers(
        spark, folder({"large.csv": "x,note\n" + f"1,{'a' * 200}\n" * 60_000})
    )
    assert "Sort" not in get_physical_plan(headers_df)
    assert [row.header for row in headers_df.collect()] == ["x,note"]


def test_reads_header_without_scanning_entire_file(spark, tmp_path):
    lines = "".join(f"{i},{random.Random(i).random()}\n" for i in range(50_000))
    # Truncate the gzip file so that a full scan would fail.
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(f"x,y\n{lines}".encode())[:-1000]
    )
    assert [
        row.header for row in read_file_headers(spark, str(tmp_path)).collect()
    ] == ["x,y"]


def test_reads_long_and_deflate_compressed_headers(spark, folder):
    long_header = ",".join(f"column{i}" for i in range(3000))
    input_dir = folder(
        {
            "wide.csv": "\n" * 5000 + long_header + "\r\n",
            "a.csv.deflate": "\ny,x\n1,2\n",
        }
    )
    assert {row.header for row in read_file_headers(spark, input_dir).collect()} == {
        long_header + "\r",
        "y,x",
    }


def test_cli_quarantines_malformed_rows_with_raw_text(spark, folder, tmp_path):
    input_dir = folder(
        {"a.csv": "x,y\n1,NA\n2,two\nthree,3.5\n", "b.csv": "y,x\n5,4\n6\n7,8,9"}
    )
    args = ["--files", input_dir, "--schema", "x int, y int", "--output", str(tmp_path)]
    cli.main(["load", "csv", "points", *args, "--set-aside"])
    assert_rows_equal(
        read_table(spark, str(tmp_path), "points"), [(1, None, "x,y"), (4, 5, "y,x")]
    )
    rejected_df = read_table(spark, str(tmp_path), "points_rejected_rows")
    assert_rows_equal(
        rejected_df.selectExpr(
            "x", "y", "right(fault.file, 5)", "fault.bad_line", "fault.bad_values"
        ),
        [
            (2, None, "a.csv", None, {"y": "two"}),
            (None, None, "a.csv", None, {"x": "three", "y": "3.5"}),
            (None, None, "b.csv", "6", {}),
            (None, None, "b.csv", "7,8,9", {}),
        ],
    )


def test_import_extracts_round_trips_csv_writer_output(spark, folder, tmp_path):
    rng, files, expected = random.Random(0), {}, []
    for file_index in range(12):
        header = [
            "id",
            *rng.sample(["bedroomcnt", "bathroomcnt", "propertyzoningdesc", "junk"], 3),
        ]
        rng.shuffle(header)
        buffer = io.StringIO()
        buffer.write(",".join(header) + "\n")
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(buffer, lineterminator="\n", quoting=quoting)
        for row_index in range(60):
            row = {
                "id": 100 * file_index + row_index,
                "bedroomcnt": rng.random(),
                "bathroomcnt": None,
            }
            row["propertyzoningdesc"] = "".join(
                rng.choices('aÉ ,"\\\r\n#\t', k=rng.randint(1, 5))
            )
            row = {name: row.get(name) for name in header}
            null_marker = rng.choice(["", "NA", "NaN", "N/A", "null"])
            writer.writerow(
                [null_marker if value is None else value for value in row.values()]
            )
            columns = [
                "id",
                "bedroomcnt",
                "bathroomcnt",
                "yearbuilt",
                "propertyzoningdesc",
            ]
            expected.append((*map(row.get, columns), ",".join(header)))
        files[f"{file_index}.csv"] = buffer.getvalue()
    assert_rows_equal(
        import_extracts(spark, folder(files), str(tmp_path)), expected, tolerance=0
    )


def test_cli_loads_csv(spark, folder, tmp_path):
    input_dir = folder({"a.csv": "y,x\n1,?\n"})
    args = ["--files", input_dir, "--schema", "x int, y int", "--output", str(tmp_path)]
    cli.main(["load", "csv", "points", *args, "--null", "?"])
    assert read_table(spark, str(tmp_path), "points").collect() == [(None, 1, "y,x")]
