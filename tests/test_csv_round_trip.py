"""Round trip: the raw ticket lines written back as CSV files load to the same tickets.

Each source file of the raw export is written as a real CSV file in a fresh folder, with its own
header line (original case, spacing and column order), its lines in order, values quoted where
needed and any extra fields appended. Files a load must skip (other suffixes, a sub-folder) are
written too. Reading the folder with the CSV reader and cleaning it must give the same ticket
rows as cleaning the landed table.
"""

import csv

import pytest

from curbside.plans.pipelines import clean_ticket_export, clean_weather_export
from curbside.schemas import TICKET_FOLDER, TICKET_RAW_COLUMNS, WEATHER_FOLDER, WEATHER_RAW_COLUMNS
from curbside.sources.csv_folder import read_csv_lines
from curbside.sources.headers import normalize_name
from tests.compare import rows_of, same_bag


def write_folder(spark, table_folder, target, folder=TICKET_FOLDER, table="ticket_rows"):
    listing = spark.read.parquet(f"{table_folder}/source_files.parquet").where(f"folder = '{folder}'")
    lines = spark.read.parquet(f"{table_folder}/{table}.parquet").toPandas()
    for f in listing.collect():
        names = f.header.split(",")
        mine = lines[lines.source_file == f.file_name].sort_values("line_no")
        path = target / f.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write(f.header + "\n")
            writer = csv.writer(out, lineterminator="\n")
            for _, row in mine.iterrows():
                values = []
                for n in names:
                    v = row.get(normalize_name(n))
                    values.append("" if v is None else v)
                extra = row.get("extra_fields")
                if extra is not None:
                    values.extend("" if e is None else e for e in extra)
                writer.writerow(values)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_csv_files_load_like_the_landed_lines(spark, data_root, scratch, scale):
    folder = data_root / scale
    write_folder(spark, folder, scratch)
    lines, listing = read_csv_lines(spark, str(scratch), TICKET_RAW_COLUMNS, TICKET_FOLDER)
    from_files = clean_ticket_export(lines, listing)
    from_table = clean_ticket_export(
        spark.read.parquet(f"{folder}/ticket_rows.parquet"), spark.read.parquet(f"{folder}/source_files.parquet")
    )
    got = sorted(tuple(r) for r in from_files.collect())
    want = sorted(tuple(r) for r in from_table.collect())
    assert len(got) == len(want)
    assert got == want


def test_weather_csv_files_load_like_the_landed_lines(spark, data_root, scratch):
    folder = data_root / "sf0.01"
    write_folder(spark, folder, scratch, WEATHER_FOLDER, "weather_rows")
    lines, listing = read_csv_lines(spark, str(scratch), WEATHER_RAW_COLUMNS, WEATHER_FOLDER)
    from_files = clean_weather_export(lines, listing)
    from_table = clean_weather_export(
        spark.read.parquet(f"{folder}/weather_rows.parquet"), spark.read.parquet(f"{folder}/source_files.parquet")
    )
    ok, detail = same_bag(rows_of(from_files.collect()), rows_of(from_table.collect()))
    assert ok, detail
