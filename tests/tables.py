"""Small raw tables built inside tests.

All rows here are made up for the tests: invented municipalities, amounts
and notes that exercise edge cases (ties, NULLs, repeats, blank text).
"""

from __future__ import annotations

import os

from cohortlens.schema import CONTRACT_COLUMNS

RAW_COLUMNS = ["workbook", "sheet_row", "file_modified_at", *CONTRACT_COLUMNS, "unnamed_18"]

# Made-up edge rows: (row_id, country, municipality, state_province,
# population, capex_local, capex_per_capita, tier, fiscal_year, capex_score,
# vision_score_norm).  Empty strings stand for missing cells.
EDGE_ROWS = [
    (1, "Canada", "Alder", "Ontario", "100000", "200000000", "2000.0", "Leaders", "2025", "4", "4.0"),
    (2, "Canada", "Birch", "Ontario", "300000", "150000000", "500.0", "Visionaries", "2026", "1", "2.0"),
    (3, "Canada", "Érable / Maple", "Quebec", "100000", "5000600", "50.006", "Visionaries", "2025", "0", ""),
    (4, "US", "Dover", "Texas", "200000", "400000000", "2000.0", "Leaders", "2022", "4", ""),
    (5, "US", "Dover", "Texas", "100000", "200000000", "2000.0", "Leaders", "2022", "4", ""),
    (6, "US", "Elm", "Ohio", "80000", "", "", "Niche Players", "2022", "", ""),
    (7, "US", "Fir", "", "120000", "60000000", "500.0", "Challengers", "2022", "1", ""),
    (8, "US", "Gum", "Guam", "0", "0", "0.0", "", "2022", "0", ""),
]


def raw_record(**cells) -> dict:
    rec = {c: None for c in RAW_COLUMNS}
    rec.update(cells)
    return rec


def edge_records() -> list[dict]:
    out = []
    for row_id, country, muni, region, pop, capex, cpc, tier, fy, score, vnorm in EDGE_ROWS:
        out.append(
            raw_record(
                workbook="edge.xlsx",
                sheet_row=row_id + 1,
                country=country,
                municipality=muni,
                state_province=region or None,
                population=pop or None,
                capex_local=capex or None,
                capex_per_capita=cpc or None,
                tier=tier or None,
                fiscal_year=fy or None,
                capex_score=score or None,
                vision_score_norm=vnorm or None,
                currency="CAD" if country == "Canada" else "USD",
            )
        )
    return out


def raw_frame(spark, records: list[dict]):
    import datetime

    from pyspark.sql import types as T

    fields = []
    for c in RAW_COLUMNS:
        if c == "sheet_row":
            fields.append(T.StructField(c, T.LongType(), True))
        elif c == "file_modified_at":
            fields.append(T.StructField(c, T.TimestampType(), True))
        else:
            fields.append(T.StructField(c, T.StringType(), True))
    rows = []
    for r in records:
        r = dict(r)
        if r.get("file_modified_at") is None:
            r["file_modified_at"] = datetime.datetime(2025, 1, 1)
        rows.append(tuple(r[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, T.StructType(fields))


def write_tables(spark, folder: str, records: list[dict], source_dir: str | None = None) -> str:
    """Write a raw ``capex_rows`` table to ``folder``; copy the other tables
    from ``source_dir`` when given."""
    raw_frame(spark, records).coalesce(1).write.parquet(os.path.join(folder, "capex_rows.parquet"))
    if source_dir:
        for name in ("region_codes", "coord_cache", "coord_overrides", "places", "saved_views", "view_changes", "workbook_files"):
            spark.read.parquet(os.path.join(source_dir, f"{name}.parquet")).write.parquet(
                os.path.join(folder, f"{name}.parquet")
            )
    return folder
