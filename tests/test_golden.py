"""A six-row, two-file example carried through two scheduled runs.

The CSV rows are made up for this test.  The second file renames two
members, adds a branch that sorts before the existing ones, has a zero-unit
row, and ends with a late row dated at the watermark, which never reaches
bronze.
"""

from __future__ import annotations
from starload.sources.files import csv_scan

HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name"
FIRST = [
    'B1,D1,Ash-M1,300,3,DT001,1,1,2020,North,"Ames, Inc",Ash',
    'B2,D1,Birch-M2,500,2,DT002,2,1,2020,South,"Ames, Inc",Birch',
    "B1,D2,Ash-M3,100,1,DT003,1,1,2021,North,,Ash",
]
SECOND = [
    "B1,D2,Ash-M1,700,2,DT004,2,1,2021,North II,Bell,Ash",
    "B0,D3,Cedar,50,0,DT005,3,1,2021,East,Cole,Cedar",
    'B2,D1,Birch-M2,900,9,DT003,1,1,2021,South,"Ames, Inc",Birch',
]


def _write(folder, name, lines):
    path = folder / name
    path.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return str(path)


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Branch_ID,Dealer_ID\nB1,D1\n")
    (tmp_path / "b.csv").write_text("Dealer_ID,Extra,Branch_ID\nD2,x,B2\n")
    got = csv_scan(spark, str(tmp_path)).select("source_file", "branch_id", "dealer_id", "extra")
    assert _rows(got, ["source_file"]) == [("a.csv", "B1", "D1", None), ("b.csv", "B2", "D2", "x")]
