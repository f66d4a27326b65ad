"""Round trips through the landed-file readers and the partitioned result store."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from orbit_analytics.plans.store import Store
from orbit_analytics.sources import store_io as IO
from orbit_analytics.sources.tables import read_table

from .compare import rows_of_spark


def test_history_csv_round_trip(spark, small_dir):
    raw = read_table(spark, small_dir, "element_sets").drop("file", "landed_at")
    folder = tempfile.mkdtemp(prefix="csv-")
    (raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, "history")))
    back = IO.read_history_csv(spark, os.path.join(folder, "history")).drop("file")
    cols, a = rows_of_spark(raw)
    _, b = rows_of_spark(back.select(*cols))
    assert a == b


def test_history_csv_columns_are_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up downloads for the test: other orders, upper case, an unknown column and a value of the wrong type.
    for name, text in (("a.csv", "EXTRA,NORAD_CAT_ID,GP_ID\nx,43000,7\n"), ("b.csv", "gp_id,norad_cat_id\n8,none\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    rows = IO.read_history_csv(spark, [os.path.join(folder, n) for n in ("a.csv", "b.csv")]).orderBy("gp_id").collect()
    assert [(r.gp_id, r.norad_cat_id) for r in rows] == [(7, 43000), (8, None)]


def test_catalogue_json_pages(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # A made-up catalogue page for the test.
    page = {"data": [{"id": "1", "type": "object", "attributes": {
        "satno": 43000, "cosparId": "2018-001A", "objectClass": "Payload", "name": "TESTSAT",
        "shape": "Box + 2 Pan", "mass": 4.0, "width": 0.1, "height": 0.3, "depth": 0.1}}],
        "meta": {"pagination": {"currentPage": 1, "totalPages": 1}}}
    with open(os.path.join(folder, "2018-001_page1.json"), "w") as fh:
        json.dump(page, fh, indent=2)
    pages = IO.read_catalogue_json(spark, folder)
    r = pages.collect()[0]
    changed = os.path.getmtime(os.path.join(folder, "2018-001_page1.json"))
    assert abs(pages.select(F.unix_timestamp(F.col("fetched_at").cast("timestamp"))).first()[0] - changed) < 2
    assert r.launch_id == "2018-001" and r.page_number == 1 and r.data[0].attributes.satno == 43000


def test_downloads_keep_text_and_name_empty_files(spark, tmp_path):
    # Made-up downloads for the test.
    text = ' a, "b"\r\nc\nü '
    files = {
        "a.csv": "NORAD_CAT_ID,GP_ID,OBJECT_NAME,EPOCH,BSTAR,TLE_LINE1\n" + f'5,1,"{text.replace(chr(34), chr(34) * 2)}",2022-01-01T00:00:00,NaN,1 00005U \n5,2,"",soon,0.5,\n',
        "b.csv": "﻿gp_id,Launch_Date,EPOCH\r\n3,2020-02-29,2022-01-01T00:00:00.25\r\n3,2020-02-29,2022-01-01T00:00:00.25\r\n",
        "empty.csv": "", "header only.csv": "GP_ID,EPOCH\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    found = IO.import_downloads(spark, str(tmp_path))
    rows = {r.gp_id: r for r in found.history.collect()}
    assert sorted(rows) == [1, 2, 3] and found.history.count() == 3
    assert (rows[1].object_name, rows[1].bstar, rows[1].tle_line1, rows[1].norad_id) == (text, None, "1 00005U ", 5)
    assert (rows[2].object_name, rows[2].epoch, rows[2].bstar, rows[2].tle_line1) == (None, None, 0.5, None)
    assert str(rows[3].launch_date) == "2020-02-29" and rows[3].epoch.microsecond == 250000 and rows[3].norad_id is None
    assert {os.path.basename(r.file).replace("%20", " ") for r in found.empty_files.collect()} == {"empty.csv", "header only.csv"}


def test_many_rows_keep_their_header(spark, tmp_path):
    """Files that span several Arrow batches, read by one task."""
    for i in range(3):
        names = ["gp_id", "element_set_no", "x"]
        order = names[i:] + names[:i]
        rows = [",".join({"gp_id": str(i * 30000 + n), "element_set_no": str(n), "x": "-"}[c] for c in order) for n in range(25000)]
        (tmp_path / f"{i}.csv").write_text("\n".join([",".join(order), *rows]))
    back = IO.read_history_csv(spark, str(tmp_path))
    assert back.count() == 75000 and back.where("gp_id % 30000 != element_set_no or gp_id is null").count() == 0
