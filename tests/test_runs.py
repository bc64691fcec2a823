"""Merges, stopped-and-restarted runs, report export and the raw-file readers."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from immunage.plans import build, cells, panel, reports
from immunage.plans.surveillance import merge_latest
from immunage.plans.ve import tidy_estimates
from immunage.sources.files import read_delimited, read_expression_matrix, read_ordered_report, write_table
from immunage.sources.schemas import FLU_REPORTS, SURVEILLANCE_COUNTS
from immunage.sources.stages import StageStore
from immunage.sources.tables import read_table
from immunage.streaming import surveillance as surveillance_stream
from tests.compare import assert_same_rows


def report(country, week, site, ts, ah3):
    counts = {c: None for c in SURVEILLANCE_COUNTS}
    counts["ah3"] = ah3
    return ("EUR", country, "X", "NH", week, 2020, 1, site, *counts.values(), ts)


def test_merge_keeps_latest_version_whatever_the_arrival_order(spark):
    w = dt.date(2020, 1, 6)
    new = report("AAA", w, "SENTINEL", dt.datetime(2020, 2, 1), 7)
    old = report("AAA", w, "SENTINEL", dt.datetime(2020, 1, 10), 3)
    other = report("AAA", w, "NONSENTINEL", dt.datetime(2020, 1, 10), 1)
    first = merge_latest(None, spark.createDataFrame([new, other], FLU_REPORTS))
    again = merge_latest(first, spark.createDataFrame([old, new, other], FLU_REPORTS))
    got = {(r["origin_source"], r["ah3"]) for r in again.collect()}
    assert got == {("SENTINEL", 7), ("NONSENTINEL", 1)}


def test_a_batch_stopped_anywhere_is_put_right_by_its_replay(spark, monkeypatch):
    root, w = tempfile.mkdtemp(prefix="immunage-stream-"), dt.date(2020, 1, 6)

    def batch(*rows):
        return spark.createDataFrame([report(c, w, site, dt.datetime(2020, 2, day), n) for c, site, day, n in rows], FLU_REPORTS)

    first = batch(("001", "SENTINEL", 1, 5), ("001", "NONSENTINEL", 1, 1), ("BBB", "SENTINEL", 9, 3))
    surveillance_stream.merge_batch(spark, first, root)
    untouched = sorted(os.listdir(f"{root}/latest/country_code=BBB"))
    second = batch(("001", "SENTINEL", 2, 7), ("CCC", "SENTINEL", 1, 4))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(surveillance_stream, "weekly_totals", lambda rows: (_ for _ in ()).throw(RuntimeError("stopped")))
        surveillance_stream.merge_batch(spark, second, root)  # between its two tables
    for _ in range(2):
        surveillance_stream.merge_batch(spark, second, root)
    surveillance_stream.merge_batch(spark, first, root)  # older rows change nothing
    got = {r["country_code"]: (r["ah3"], r["n_sources"]) for r in surveillance_stream.read_totals(spark, root).collect()}
    assert got == {"001": (8, 2), "BBB": (3, 1), "CCC": (4, 1)}
    surveillance_stream.merge_batch(spark, second, root)
    assert len(untouched) == len(os.listdir(f"{root}/latest/country_code=BBB"))
    assert surveillance_stream.read_latest(spark, root).count() == 4


def test_stopped_build_resumes_to_the_same_panel(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    name = f"resume-{os.getpid()}"
    stopped = StageStore.named(spark, "panel_build_run", name, data_dir)
    cells.weekly_immune_index(spark, data_dir, stopped)
    # an unfinished stage of the stopped run: files without a completion marker
    spark.range(3).write.mode("overwrite").parquet(stopped.path("ve_report_tidy"))
    os.remove(stopped.path("ve_report_tidy").replace("file:", "") + "/_SUCCESS")
    resumed_store = StageStore.named(spark, "panel_build_run", name, data_dir)
    resumed = build.panel_build_run(spark, data_dir, resumed_store)
    assert "weekly_immune_index" in resumed_store.reused and "ve_report_tidy" in resumed_store.written
    fresh = panel.weekly_panel(spark, data_dir).select(*resumed.columns)
    assert_same_rows(resumed.collect(), resumed.columns, fresh.collect(), fresh.columns,
                     keys=["country_code", "week_date"])


def test_report_tables_are_written_with_rows(spark, data_root):
    out = {r["table"]: r for r in reports.report_tables_export(spark, f"{data_root}/sf0.001").collect()}
    assert set(out) == set(reports.REPORT_TABLES)
    assert out["descriptives"]["n_rows"] == 1 and out["regimes"]["n_rows"] == 3


def test_delimited_round_trip_with_na_tokens(spark):
    folder = tempfile.mkdtemp(prefix="immunage-csv-")
    df = spark.createDataFrame([(1, "a", 1.5), (2, "b", None), (3, "c", 2.0)], "col1 int, col2 string, x double")
    write_table(df, f"{folder}/t")
    back = read_delimited(spark, f"{folder}/t", df.schema).orderBy("col1").collect()
    assert [tuple(r) for r in back] == [(1, "a", 1.5), (2, "b", None), (3, "c", 2.0)]
    with open(f"{folder}/raw.tsv", "w") as fh:
        fh.write("col1\tx\n7\tNA\n8\tnan\n9\t2.5\nbad\t1\n")
    got = [tuple(r) for r in read_delimited(spark, f"{folder}/raw.tsv", df.schema, sep="\t").collect()]
    assert got == [(7, None, None), (8, None, None), (9, None, 2.5), (None, None, 1.0)]


def test_report_files_read_by_position_in_line_order(spark, data_root):
    folder = tempfile.mkdtemp(prefix="immunage-reports-")
    lines = read_table(spark, f"{data_root}/sf0.001", "ve_report_lines")
    for rid in [r[0] for r in lines.select("report_id").distinct().limit(3).collect()]:
        rows = lines.filter(F.col("report_id") == rid).orderBy("line_no").collect()
        with open(f"{folder}/{rid}.csv", "w", encoding="utf-8") as fh:
            for r in rows:
                cells_ = [r["network_setting"], r["positive_text"], r["negative_text"], r["estimate_text"],
                          r["age_group"]]
                fh.write(",".join("" if c is None else '"' + c.replace('"', '""') + '"' for c in cells_) + "\n")
    from_files = tidy_estimates(read_ordered_report(spark, folder))
    ids = [os.path.splitext(f)[0] for f in os.listdir(folder)]
    from_table = tidy_estimates(lines.filter(F.col("report_id").isin(ids)))
    assert_same_rows(from_files.collect(), from_files.columns, from_table.collect(), from_table.columns,
                     keys=["report_id", "line_no"])


def test_expression_text_matrix_matches_block_layout(spark):
    folder = tempfile.mkdtemp(prefix="immunage-gct-")
    with open(f"{folder}/block-a.gct", "w") as fh:
        fh.write("#1.2\n2\t3\nName\tDescription\tS1\tS2\tS3\nG1.1\tAAA\t1.5\tNA\t2\nG2.4\tBBB\t0\t3\n")
    rows, header = read_expression_matrix(spark, folder)
    assert [(r["position"], r["sample_id"]) for r in header.orderBy("position").collect()] == \
        [(0, "S1"), (1, "S2"), (2, "S3")]
    got = [(r["line_no"], r["gene_id"], list(r["tpm"])) for r in rows.orderBy("line_no").collect()]
    assert got == [(3, "G1.1", ["1.5", "NA", "2"]), (4, "G2.4", ["0", "3"])]
