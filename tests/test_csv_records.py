"""CSV files read the same in one piece and in many, wherever quoted line breaks fall."""

import csv
import random

import pytest

from curbside.sources import csv_records
from curbside.sources.csv_folder import read_csv_lines


@pytest.fixture()
def small_blocks(spark):
    def use(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)

    yield use
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def made_up_rows(n, seed):
    """Random fields of commas, quotes, line breaks and letters, some far longer than a block."""
    draw = random.Random(seed)
    pieces = [",", '"', "\n", "\r\n", "a", "é", " ", '","', '""', "\n\n"]
    return [
        [str(i)] + ["".join(draw.choices(pieces, k=draw.choice([0, 1, 4, 9, 200]))) for _ in range(2)] for i in range(n)
    ]


def read(spark, folder):
    lines, _ = read_csv_lines(spark, str(folder), ["id", "a", "b"])
    found = sorted(lines.collect(), key=lambda r: (r.source_file, r.line_no))
    assert all(r.extra_fields is None for r in found)
    return [(r.source_file, r.line_no, r.id, r.a or "", r.b or "") for r in found]


@pytest.mark.parametrize("block, ending", [("400b", "\n"), ("700b", "\r\n"), ("128m", "\n")])
def test_quoted_line_breaks_survive_any_split(spark, scratch, small_blocks, block, ending):
    want = []
    for name, seed in (("one.csv", 1), ("two.csv", 2)):
        rows = made_up_rows(16, seed)
        with open(scratch / name, "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator=ending).writerows([["ID", "A", "B"], *rows])
        want += [(name, i + 2, *row) for i, row in enumerate(rows)]
    small_blocks(block)
    assert read(spark, scratch) == want


def test_many_open_blocks_are_joined_by_a_shuffle(spark, scratch, small_blocks, monkeypatch):
    rows = made_up_rows(12, 3)
    with open(scratch / "one.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows([["id", "a", "b"], *rows])
    small_blocks("200b")
    monkeypatch.setattr(csv_records, "BROADCAST_ROW_LIMIT", 0)
    assert read(spark, scratch) == [("one.csv", i + 2, *row) for i, row in enumerate(rows)]


def test_blank_lines_stray_quotes_and_a_byte_order_mark(spark, scratch, small_blocks):
    text = '﻿id,a,b\n\n1,5" pipe,"x"\n\r\n2,"never closed,\n3,y,z\n'
    (scratch / "one.csv").write_text(text, encoding="utf-8", newline="")
    for block in ("16b", "128m"):
        small_blocks(block)
        lines, _ = read_csv_lines(spark, str(scratch), ["id", "a", "b"])
        first, second = sorted(lines.collect(), key=lambda r: r.line_no)
        assert (first.line_no, first.id, first.a, first.b, first.extra_fields) == (2, "1", '5" pipe', "x", None)
        # The open field takes the rest of the file; its four commas make five fields, too wide to load.
        assert (second.line_no, second.id, len(second.extra_fields)) == (3, "2", 2)
