import csv
import io
import random
from pathlib import Path

import pytest

from tagtide.plans.exports import INVALID_RECORDS, read_title_exports
from tagtide.schemas import TITLE_EXPORTS
from tagtide.sources.exports import parse_exports, read_export_files
from tagtide.sources.inputs import read_table
from tests.compare import rows
from tests.tables import write_tables


@pytest.fixture(scope="module")
def written(tmp_path_factory) -> tuple[str, list[tuple]]:
    """Export synthetic edge-case titles with csv.writer; return the directory and expected rows."""
    rng = random.Random(1)
    fragments = [
        '"',
        '"',
        ",",
        "\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "𐐀",
        "null",
    ]
    exports, records = [], []
    for export_id in range(8):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if export_id % 4 == 3 else csv.QUOTE_MINIMAL
        line_end = "\r\n" if export_id % 2 else "\n"
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        buffer.write(f"doc_id,title{line_end}")
        for doc_id in range(400):
            title = "".join(rng.choices(fragments, k=rng.randrange(6)))
            writer.writerow([doc_id, title])
            records.append((export_id, doc_id, title or None))
        content = buffer.getvalue().removesuffix(line_end if export_id < 4 else "")
        exports.append({"export_id": export_id, "csv_text": content})
    return (
        write_tables(tmp_path_factory.mktemp("exports"), title_exports=exports),
        records,
    )


def test_titles_round_trip_through_files(spark, written):
    data_dir, records = written
    assert rows(read_title_exports(spark, data_dir)) == records


def test_titles_round_trip_through_table(spark, written):
    data_dir, records = written
    parsed_df = parse_exports(read_table(spark, data_dir, TITLE_EXPORTS))
    assert rows(parsed_df, "export_id", "doc_id", "title") == records


def test_invalid_records_are_quarantined_with_reason(spark, tmp_path, out):
    export = {"export_id": 1, "csv_text": "doc_id,title\n1,fine\n2\n3,a,b\nn/a,text\n"}
    data_dir = write_tables(tmp_path / "in", title_exports=[export])
    for _ in range(2):
        assert rows(read_title_exports(spark, data_dir, out)) == [(1, 1, "fine")]
    assert rows(read_table(spark, out, INVALID_RECORDS), "record", "problem") == [
        ("2", "not exactly two fields"),
        ("3,a,b", "not exactly two fields"),
        ("n/a,text", "doc_id is not a 64-bit whole number"),
    ]


def test_landed_files_share_a_directory_and_partitioned_files_are_readable(
    spark, written, tmp_path, out
):
    read_title_exports(spark, written[0], out)
    assert len(list(Path(out).glob("title_export_files/*/*.txt"))) == 8
    (tmp_path / "kept" / "export_id=4").mkdir(parents=True)
    (tmp_path / "kept" / "export_id=4" / "titles.csv").write_text(
        'doc_id,title\n1,"a, b"\n'
    )
    exports_df = read_export_files(spark, str(tmp_path / "kept"))
    assert rows(exports_df.drop("record")) == [(4, 1, "a, b", None)]
