"""Files that land together are taken together by the streaming intake."""

import datetime as dt

from immunage.sources.schemas import CELL_OBS, FLU_REPORTS
from immunage.streaming import cells, surveillance


def rows_of(spark, schema, rows):
    """A table of ``schema`` in which only the given columns are filled."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_cells_of_many_files_are_one_batch(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    rows = [{"obs_pos": i % 30, "donor_id": f"d{i % 3}", "l1_label": "B cell", "ingested_at": at} for i in range(60)]
    rows_of(spark, CELL_OBS, rows).repartition(6).write.parquet(f"{tmp_path}/in")
    cells.start_donor_count_stream(spark, f"{tmp_path}/in", f"{tmp_path}/donors", f"{tmp_path}/state").awaitTermination()
    assert cells.donor_table(spark, f"{tmp_path}/donors").versions() == [1]
    assert {r["donor_id"]: r["n_cells"] for r in cells.read_donor_table(spark, f"{tmp_path}/donors").collect()} == {
        "d0": 10, "d1": 10, "d2": 10}


def test_reports_of_many_countries_are_merged(spark, tmp_path):
    def reports(count, value, day):
        return rows_of(spark, FLU_REPORTS, [{
            "country_code": f"C{i}", "iso_weekstartdate": dt.date(2024, 1, 1), "origin_source": "SENTINEL", "ah3": value,
            "report_ts": dt.datetime(2024, 2, day)} for i in range(count)])

    for count, value, day in ((100, 1, 1), (3, 5, 2), (2, 9, 1)):  # the last ones are not newer
        surveillance.merge_batch(spark, reports(count, value, day), str(tmp_path))
    found = {r["country_code"]: r["ah3"] for r in surveillance.read_latest(spark, str(tmp_path)).collect()}
    totals = {r["country_code"]: r["ah3"] for r in surveillance.read_totals(spark, str(tmp_path)).collect()}
    assert len(found) == 100 and found == totals
    assert [found[f"C{i}"] for i in (0, 2, 3)] == [5, 5, 1]
