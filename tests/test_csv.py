"""Test CSV reading and writing. The values are synthetic and target CSV dialect edge cases."""

import csv
import io
import random
from datetime import datetime

import pytest
from hirelens.operators.cleaning import standardise_columns
from hirelens.sources import csv_io, external
from hirelens.sources.tables import RAW_POSTINGS
from hirelens.vocabulary import MISSING_MARKERS
from tests.awkward import BOM
from tests.support import assert_rows_equal, read_csv_rows, create_df


def unmarked(cells):
    return [None if cell in MISSING_MARKERS else cell for cell in cells]


def generate_adversarial_rows(num_rows: int = 3000) -> list[tuple]:
    rng = random.Random(3)
    fragments = [*"a,\"\\\n\r\t #'\0é\N{ROCKET}", '""', "\r\n", BOM]
    return [
        tuple("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3))
        for _ in range(num_rows)
    ]


def write_file(path, content: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content.encode())
    return str(path)


def test_adversarial_values_round_trip(spark, tmp_path):
    rows = [*generate_adversarial_rows(), ("x" * 100_000, "many\n\nlines\n" * 1000, "")]
    csv_io.export_csv(
        create_df(spark, rows, "a string, b string, c string"), tmp_path / "out"
    )
    assert_rows_equal(
        csv_io.read_text_csv(spark, tmp_path / "out"), map(unmarked, rows)
    )
    assert sorted(
        tuple(row.values()) for row in read_csv_rows(tmp_path / "out")
    ) == sorted(rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("start", ["", BOM])
def test_reads_files_from_other_tools(spark, tmp_path, ending, start):
    lines = ['"Role",a.b', '" x, ""y"" ",N/A', "", "short", '"one\ntwo\r\nthree",\\']
    df = csv_io.read_text_csv(
        spark, write_file(tmp_path / "in.csv", start + ending.join(lines))
    )
    assert df.columns == ["Role", "a.b"]
    assert_rows_equal(
        df, [(' x, "y" ', None), ("short", None), ("one\ntwo\r\nthree", "\\")]
    )


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    content = 'a,b\n27" monitor tester,5\nnext,6"\r\n'
    df = csv_io.read_text_csv(spark, write_file(tmp_path / "in.csv", content))
    assert_rows_equal(df, [('27" monitor tester', "5"), ("next", '6"')])


def test_reads_mixed_line_endings_within_and_across_files(spark, tmp_path):
    write_file(
        tmp_path / "in" / "1.csv", 'a,b\n1,N/A\r\n2,6 \r\n\r\n3,"kept\r"\n4\r\na,b\n'
    )
    write_file(tmp_path / "in" / "2.csv", 'a,b\r\n5,x\n6,\r\n7,"y\r\n"\r\n8,z')
    expected = [("1", None), ("2", "6 "), ("3", "kept\r"), ("4", None), ("a", "b")]
    expected += [("5", "x"), ("6", None), ("7", "y\r\n"), ("8", "z")]
    assert_rows_equal(csv_io.read_text_csv(spark, tmp_path / "in"), expected)


@pytest.mark.parametrize("blanks", ["\n" * 99, "\n" * 100, "\r\n" * 5000], ids=len)
def test_skips_blank_lines_before_header(spark, tmp_path, blanks):
    df = csv_io.read_text_csv(
        spark, write_file(tmp_path / "in.csv", f'{blanks}a,"b\nc"\n1,2\n')
    )
    assert df.columns == ["a", "b\nc"]
    assert_rows_equal(df, [("1", "2")])


def test_headers_that_differ_only_in_case(spark, tmp_path):
    content = "Location,location,location,SALARY,\nPune,,Delhi,5,x\nPune,Goa,,5,x\n"
    raw_df = standardise_columns(
        csv_io.read_text_csv(spark, write_file(tmp_path / "in.csv", content))
    )
    assert_rows_equal(
        raw_df.select("location", "salary"), [("Pune", None), ("Goa", None)]
    )


def test_read_fails_on_record_with_extra_fields(spark, tmp_path):
    df = csv_io.read_text_csv(
        spark, write_file(tmp_path / "in.csv", "a,b\n1,2\n1,2,3\n")
    )
    with pytest.raises(Exception, match="more cells than the header"):
        df.select("a").collect()


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "in" / "1.csv", "a,b\n1,2\n")
    write_file(tmp_path / "in" / "2.csv", "b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        csv_io.read_text_csv(spark, tmp_path / "in").collect()


def test_empty_file_returns_no_rows(spark, tmp_path):
    assert csv_io.read_text_csv(spark, write_file(tmp_path / "in.csv", "")).isEmpty()


def test_cleaned_csv_columns_are_resolved_by_name(spark, tmp_path):
    content = "skill_count,job_title,salary_usd\n2,007,1e3\nx,NA,inf\n"
    path = write_file(tmp_path / "in.csv", content)
    assert_rows_equal(
        csv_io.read_cleaned_csv(spark, path), [(2, "007", 1000.0), (None, None, None)]
    )


def test_reads_external_postings_from_csv(spark, tmp_path):
    content = "job_skills,other,salary_year_avg,job_posted_date,job_work_from_home\n"
    content += "\"['r', 'go']\",x,9e4,2023-01-02 03:04:05,True\n,x,nan,soon,\n"
    postings = external.read_external(spark, write_file(tmp_path / "copy.csv", content))
    first_row = (["r", "go"], 90000.0, datetime(2023, 1, 2, 3, 4, 5), True)
    assert_rows_equal(postings, [first_row, ([], None, None, None)])


def test_export_overwrites_previous_export(spark, tmp_path):
    csv_io.export_csv(spark.range(100), tmp_path / "out")
    csv_io.export_csv(spark.range(3), tmp_path / "out", single_file=True)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    assert read_csv_rows(tmp_path / "out") == [{"id": "0"}, {"id": "1"}, {"id": "2"}]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_file(tmp_path / "notes.txt", "keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            csv_io.export_csv(spark.range(3), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_fails_on_partially_written_directory(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="half written"):
        csv_io.read_text_csv(spark, tmp_path)


def test_write_raw_csv_skips_empty_dataframe(spark, tmp_path):
    assert (
        csv_io.write_raw_csv(
            create_df(spark, [], RAW_POSTINGS.schema), tmp_path / "out"
        )
        == 0
    )
    assert not (tmp_path / "out").exists()
