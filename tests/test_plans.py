"""Shape of the physical plans over the growing tables: the passes over whole tables aggregate
with hash aggregates (no sort of the table), and their scans read only the needed columns."""

import datetime as dt
import io
import math
import re
from contextlib import redirect_stdout

from immunage.operators.batch import combat
from immunage.plans.cells import donor_attributes, donor_cell_counts, donor_profile, typed_cells
from immunage.plans.expression import matched_lines
from immunage.plans.repertoire import sample_entropy_raw
from immunage.sources.schemas import CELL_OBS, CLONOTYPES
from immunage.sources.tables import read_table

TS = dt.datetime(2024, 1, 1)


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def operators(text):
    return re.findall(r"^\(\d+\) (\w+)", text, re.M)


def read_schemas(text):
    return re.findall(r"ReadSchema: struct<(.*)>", text)


def test_cell_counts_shuffle_narrow_rows_with_hash_aggregates(spark, data_root):
    text = plan_text(donor_cell_counts(read_table(spark, f"{data_root}/sf0.001", "cell_obs")))
    ops = operators(text)
    assert "SortAggregate" not in ops and "Window" not in ops
    assert read_schemas(text) == ["obs_pos:bigint,donor_id:string,l1_label:string"]


def test_typed_cells_deduplicate_without_sorting(spark, data_root):
    ops = operators(plan_text(typed_cells(read_table(spark, f"{data_root}/sf0.001", "cell_obs"))))
    assert "SortAggregate" not in ops and ops.count("Exchange") == 1


def test_donor_pass_sorts_only_the_reduced_attribute_table(spark, data_root):
    text = plan_text(donor_attributes(read_table(spark, f"{data_root}/sf0.001", "cell_obs")))
    # each sort aggregate sits above a hash aggregate that already reduced the rows
    ops = operators(text)
    first_sort = ops.index("SortAggregate")
    assert "HashAggregate" in ops[:first_sort]
    assert "IsNotNull(donor_id)" not in text


def test_contig_pass_uses_hash_aggregates_on_whole_rows(spark, data_root):
    text = plan_text(sample_entropy_raw(read_table(spark, f"{data_root}/sf0.001", "clonotypes")))
    ops = operators(text)
    assert ops.index("HashAggregate") < ops.index("SortAggregate")
    assert read_schemas(text) == ["line_no:bigint,sample:string,clone_id_size:double,receptor_type:string"]


def test_gene_line_match_reads_no_expression_values(spark, data_root):
    d = f"{data_root}/sf0.001"
    text = plan_text(matched_lines(read_table(spark, d, "tpm_rows"), read_table(spark, d, "gene_panel")))
    assert all("tpm:" not in s for s in read_schemas(text))
    assert "SortAggregate" not in operators(text)


def test_batch_correction_persists_reused_tables(spark):
    rows = [(f"s{i}", "f", "b1" if i < 4 else "b2", float(i)) for i in range(8)]
    df = spark.createDataFrame(rows, "sample string, feature string, batch string, value double")
    seen = []

    def persist(name, table):
        seen.append(name)
        return table.cache()

    combat(df, "sample", "feature", "value", "batch", persist=persist).collect()
    assert seen == ["combat_standardised", "combat_estimates"]


def cell(pos, donor, label, project=None, date=None, age=None, sex=None, disease=None):
    return (f"c{pos}", pos, donor, project, label, date, age, sex, disease, "b1", 100, TS)


def test_first_attributes_are_chosen_per_column_across_value_combinations(spark):
    # each attribute's first non-null value comes from a different row
    rows = [cell(1, "d1", "B cell", project=None, date="2021-05-01"),
            cell(2, "d1", "T cell", project="P2", date=None, age="61"),
            cell(3, "d1", "T cell", project="P1", date="2020-01-01", age="70", sex="Female"),
            cell(3, "d1", "T cell", project="P1", date="2020-01-01", age="70", sex="Female"),
            cell(4, None, "B cell", project="P3", date="01/02/2020"),
            cell(5, None, "T cell", project="P3")]
    got = {r["donor_id"]: r for r in donor_profile(spark.createDataFrame(rows, CELL_OBS)).collect()}
    d1 = got["d1"]
    assert (d1["project"], d1["create_date"], d1["age_num"], d1["sex_code"]) == ("P2", dt.date(2021, 5, 1), 61.0, 1.0)
    assert (d1["n_b_cells"], d1["n_t_cells"]) == (1, 2)
    anon = got[None]
    assert (anon["project"], anon["create_date"], anon["n_b_cells"], anon["n_t_cells"]) == (
        "P3", dt.date(2020, 2, 1), 1, 1)


def test_contig_copies_count_once_and_first_receptor_type_wins(spark):
    cols = CLONOTYPES.fieldNames()

    def contig(line, sample, size, rtype):
        values = {"contig_id": f"x{line}", "line_no": line, "sample": sample, "clone_id": "c",
                  "clone_id_size": size, "receptor_type": rtype, "chain": "TRA", "v_gene": "V",
                  "j_gene": "J", "cdr3_aa": "CA", "productive": True}
        return tuple(values[c] for c in cols)

    rows = [contig(5, "s1", 2.0, "BCR"), contig(5, "s1", 2.0, "BCR"), contig(3, "s1", 2.0, None),
            contig(7, "s1", 4.0, "TCR")]
    r = sample_entropy_raw(spark.createDataFrame(rows, CLONOTYPES)).collect()[0]
    assert (r["receptor_type"], r["n_rows"]) == ("BCR", 3)
    p = [0.25, 0.25, 0.5]
    assert math.isclose(r["entropy"], -sum(x * math.log(x) for x in p), rel_tol=1e-12)


def test_column_pick_keeps_only_wanted_positions_inside_each_line(spark):
    from immunage.plans.expression import pick_columns

    rows = spark.createDataFrame(
        [("b1", 3, "G1", "S1", ["1.5", None, "bad", "4"]), ("b1", 4, "G2", "S2", ["2"]),
         ("b2", 3, "G1", "S1", ["7", "8"])],
        "block_id string, line_no long, gene_id string, gene_symbol string, tpm array<string>")
    header = spark.createDataFrame([("b1", 0, "x"), ("b1", 1, "y"), ("b1", 2, "z"), ("b2", 1, "w")],
                                   "block_id string, position int, sample_id string")
    got = sorted((r["block_id"], r["line_no"], r["sample_id"], r["tpm"])
                 for r in pick_columns(rows, header).collect())
    assert got == [("b1", 3, "x", 1.5), ("b1", 3, "y", None), ("b1", 3, "z", None), ("b1", 4, "x", 2.0),
                   ("b2", 3, "w", 8.0)]
