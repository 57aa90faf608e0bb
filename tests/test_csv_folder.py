"""Reading real CSV files: file choice, quoting, header binding, wide and short lines."""

import pytest

from curbside.plans.pipelines import clean_ticket_export
from curbside.schemas import TICKET_FOLDER, TICKET_RAW_COLUMNS
from curbside.sources.csv_folder import read_csv_lines

COLS = ["objectid", "issue_date", "issue_time", "violation_process_desc", "fine_amount", "accident_indicator", "disposition_date"]


@pytest.fixture()
def folder(scratch):
    # Invented ticket exports: two header spellings and orders, a quoted comma, a doubled quote,
    # a quoted line break, a short line, a wide line and files a load must skip.
    (scratch / "a.csv").write_text(
        "OBJECTID,Issue Date,ISSUE_TIME,violation_process_desc,fine_amount,ACCIDENT_INDICATOR,DISPOSITION_DATE\n"
        '1,2024-07-03,930,"SPEED, ""FAST""\nOVER",100,Y,\n'
        "2,2024-07-04,1015\n"
        "3,2024-07-05,1100,RED LIGHT,50,N,,extra\n"
        "5,2024-07-07,1200,RED LIGHT,50,N,,\n"
    )
    (scratch / "b.csv").write_text(
        "fine_amount,objectid,issue_time,issue_date,accident_indicator,disposition_date\n"
        "75,4,0800,07/06/2024,1,\n"
    )
    (scratch / "c.CSV").write_text("objectid\n11\n")
    (scratch / "notes.txt").write_text("objectid\n12\n")
    (scratch / "sub").mkdir()
    (scratch / "sub" / "d.csv").write_text("objectid\n13\n")
    return scratch


def test_only_lower_case_csv_files_directly_in_the_folder_are_read(spark, folder):
    lines, listing = read_csv_lines(spark, str(folder), COLS, TICKET_FOLDER)
    assert sorted(r.file_name for r in listing.collect()) == ["a.csv", "b.csv"]
    assert sorted(r.objectid for r in lines.collect()) == ["1", "2", "3", "4", "5"]


def test_each_file_is_bound_by_its_own_header(spark, folder):
    lines, _ = read_csv_lines(spark, str(folder), COLS, TICKET_FOLDER)
    got = {r.objectid: r for r in lines.collect()}
    assert got["1"].violation_process_desc == 'SPEED, "FAST"\nOVER'
    assert (got["1"].source_file, got["1"].line_no) == ("a.csv", 2)
    assert got["2"].fine_amount is None and got["2"].extra_fields is None      # short line padded
    assert got["3"].extra_fields == ["extra"]                                   # wide line flagged
    assert got["5"].extra_fields == [""]                                        # a trailing empty field counts too
    assert (got["4"].fine_amount, got["4"].issue_date, got["4"].violation_process_desc) == ("75", "07/06/2024", None)
    assert (got["3"].line_no, got["4"].line_no) == (4, 2)


def test_pipeline_runs_on_a_folder_of_files(spark, folder):
    lines, listing = read_csv_lines(spark, str(folder), TICKET_RAW_COLUMNS, TICKET_FOLDER)
    got = {r.ticket_id: r for r in clean_ticket_export(lines, listing).collect()}
    assert sorted(got) == [1, 2, 4]
    assert got[1].accident is True and got[1].issue_time == 34200 and got[1].fine_amount == 100.0
    assert got[4].issue_date.isoformat() == "2024-07-06" and got[4].accident is True


def test_empty_folder_reads_no_lines(spark, scratch):
    lines, listing = read_csv_lines(spark, str(scratch), COLS, TICKET_FOLDER)
    assert lines.count() == 0 and listing.count() == 0
