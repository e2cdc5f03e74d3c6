"""Tests for CSV reading against Python's parser, using synthetic edge-case and malformed files."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest
from lapsewise.plans.drop_files import check_csv_headers, infer_csv_types
from lapsewise.sources.csv_profile import profile_csv_files
from lapsewise.sources.drop_folders import (
    DROP_FILES,
    check_drop_folders,
    ingest_drop_files,
)
from lapsewise.sources.parquet import ParquetFolder
from tests.helpers import assert_rows, write_files

CONTENT_SCHEMA = "folder string, file_name string, content string"


def random_file(seed: int) -> str:
    """Generate well-formed CSV text whose fields are mostly quotes, commas and line breaks."""
    rng, buffer = random.Random(seed), io.StringIO()
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        " ",
        "é🙂",
        "NA",
        "word " * 9,
    ]
    buffer.write("a,b,c\n")
    for _ in range(120):
        fields = [
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in range(rng.randint(1, 4))
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_terminator = rng.choice(["\n", "\r\n", "\n\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerow(
            fields
        )
    return buffer.getvalue()


EDGE_CASE_FILES = {
    "empty.csv": "",
    "blank.csv": "\ufeff\r\n\n",
    "header only.csv": "a,b",
    "late+header%20.csv": '\ufeff\n\r\n"a\n1",NA,\r\n1,2,3\r\n\r\n4\r\n5,6,7,\r\n',
    "markers.csv": 'a,b,c\nNA,"NULL", NA\n#N/A N/A,"",nan\n \n""\n,,\n',
    "numbers.csv": f"i,big,d,s,none\n 1 ,{2**63 - 1},1,1,\n-2,{2**63},.5e3,one,NA\n",
    "inches.csv": 'a,b\n5" nail,"x\ny"\n"p,""q""",7" and 8"\n2",last\n',
    "long.csv": 'a,b\n"' + 'say ""hi"",\n' * 3000 + '",1\n',
    "random.csv": random_file(1),
}


def test_profiles_files_with_arbitrary_schemas(spark, tmp_path):
    files = {
        "a/things.csv": "n,x,name,none\n1,0.0,a,\n01,-0,a,NA\n2,1,b\n3,,a ,\n99,1,,\n1,2,3,4,5\n",
        "a/big.csv": f"id\n{2**62}\n{2**62 + 1}\n",
        "a/bare.csv": "only\n",
        "a/empty.csv": "",
        "b/notes.txt": "x\n1\n",
    }
    profile_df = profile_csv_files(
        spark, write_files(tmp_path / "in", files), tmp_path / "report"
    )
    assert_rows(
        profile_df.drop("folder"),
        [
            ("things.csv", 1, "n", "bigint", 5, 0, "0.00%", 2, 4, -2.0, 6.0, 1),
            ("things.csv", 2, "x", "double", 5, 1, "20.00%", 2, 4, -1.5, 2.5, 0),
            ("things.csv", 3, "name", "string", 5, 1, "20.00%", 2, 4, None, None, None),
            ("things.csv", 4, "none", "double", 5, 5, "100.00%", 2, 4, None, None, 0),
            ("big.csv", 1, "id", "bigint", 2, 0, "0.00%", 0, 2, 2.0**62, 2.0**62, 0),
            ("bare.csv", 1, "only", "string", 0, 0, None, 0, 0, None, None, None),
        ],
    )
    reports = ParquetFolder(spark, tmp_path / "report")
    assert_rows(reports["folders_without_csv"], [("b",)])
    assert_rows(
        reports["rejected_records"].select("file_name", "record_no"),
        [("things.csv", 6)],
    )


def test_headers_are_checked_per_folder(spark, tmp_path):
    payments_header = ",".join(reversed(DROP_FILES["payments.csv"]))
    files = {
        "a/payments.csv": f"z,{payments_header},B,z\n",
        "a/orders.csv": "\n",
        "b/payments.csv": payments_header.upper(),
    }
    results = {
        (row.folder, row.file_name): row
        for row in check_drop_folders(spark, write_files(tmp_path, files)).collect()
    }
    assert len(results) == 6
    assert results["a", "payments.csv"][2:] == ("ok", "", "B,z")
    assert results["a", "orders.csv"][2:] == (
        "no_header",
        ",".join(sorted(DROP_FILES["orders.csv"])),
        "",
    )
    assert results["a", "reviews.csv"].status == "missing_file"
    assert results["b", "payments.csv"].status == "missing_columns"


@pytest.mark.parametrize(
    ("strict", "second"), [(True, ("bad_number", None)), (False, ("ok", "o2"))]
)
def test_resolves_columns_by_name_and_quarantines_bad_records(
    spark, tmp_path, strict, second
):
    content = "payment_value,channel,order_id\n 1e2 ,web,o1\nten,web,o2\n3,web,o3,\n4\n"
    root = write_files(
        tmp_path / "drops", {"a/payments.csv": content, "a/payments.csv.bak": content}
    )
    ingested = ingest_drop_files(spark, root, "payments.csv", tmp_path / "out", strict)
    assert_rows(
        ingested.verdicts().select(
            "record_no", "verdict", "order_id", "payment_type", "payment_value"
        ),
        [
            (1, "ok", "o1", None, 100.0),
            (2, *second, None, None),
            (3, "too_many_fields", None, None, None),
            (4, "ok", None, None, 4.0),
        ],
    )
    assert ingested.quarantine.where("record_no = 3").first().text == "3,web,o3,"
