"""Text files keep odd texts, and matrix files keep the place of every gene."""

import gzip
import random
import tempfile

import pytest
from pyspark.sql.types import StructType

from immunage.plans.expression import raw_sample_scores
from immunage.plans.raw_files import scores_from_matrix_files
from immunage.sources.files import read_delimited, read_expression_matrix, read_ordered_report, write_table

# made up for the test: texts that a careless reader or writer changes
ODD = [None, "", " ", " a ", 'say "x", y', "two\nlines", "cr\rhere", "back\\slash", '"', ",", "NA", "nan", "é–你", "\\"]


def test_odd_texts_survive_writing_and_reading(spark):
    folder = tempfile.mkdtemp(prefix="immunage-csv-")
    table = spark.createDataFrame([(i, t, t) for i, t in enumerate(ODD)], "n int, a string, b string")
    write_table(table, f"{folder}/t")
    back = read_delimited(spark, f"{folder}/t", table.schema, na_tokens=(), multiline=True).orderBy("n")
    assert [tuple(r) for r in back.collect()] == [(i, t, t) for i, t in enumerate(ODD)]


@pytest.mark.parametrize("split", ["97", "700", "128m"])
def test_files_with_quoted_line_breaks_are_read_alike_however_they_are_split(spark, split):
    folder, rng = tempfile.mkdtemp(prefix="immunage-csv-"), random.Random(1)
    texts = [*ODD, "\n\n", '"\n"', "a\r\nb", "long " * 50]
    rows = [(i, rng.choice(texts), rng.choice(texts)) for i in range(300)]
    table = spark.createDataFrame(rows, "n int, a string, b string").coalesce(2)
    write_table(table, f"{folder}/t")
    old = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name, value in zip(old, (split, "1")):
        spark.conf.set(name, value)
    try:
        back = read_delimited(spark, f"{folder}/t", table.schema, na_tokens=(), multiline=True)
        assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
        assert split == "128m" or spark.read.text(f"{folder}/t").rdd.getNumPartitions() > 5
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def test_lines_may_end_with_carriage_returns_and_quotes_may_stay_open(spark):
    folder = tempfile.mkdtemp(prefix="immunage-csv-")
    with open(f"{folder}/a.csv", "w", newline="") as file:
        file.write('n,"a\r\nb"\r\n1,"x\r\ny"\r\n\r\n2,plain\r\n3,"never closed\r\n4,z\r\n')
    schema = StructType.fromDDL("n int, `a\nb` string")
    got = read_delimited(spark, folder, schema, multiline=True).orderBy("n").collect()
    assert [tuple(r) for r in got] == [(1, "x\ny"), (2, "plain"), (3, "never closed\n4,z")]


def test_report_rows_may_hold_line_breaks_and_lack_the_last_column(spark):
    folder = tempfile.mkdtemp(prefix="immunage-reports-")
    with open(f"{folder}/r1.csv", "w", encoding="utf-8") as file:
        file.write('"Network","Pos","Neg","VE"\n"two\nlines",,""," x "\nlast,1,2,3\n')
    got = [tuple(r) for r in read_ordered_report(spark, folder).orderBy("line_no").collect()]
    assert got == [("r1", 0, "Network", "Pos", "Neg", "VE", None), ("r1", 1, "two\nlines", None, "", " x ", None),
                   ("r1", 2, "last", "1", "2", "3", None)]


def test_matrix_lines_are_numbered_across_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="immunage-gct-")
    genes = [f"G{i}\tS{i}\t{i}" for i in range(3, 4000)]
    for name in ("a", "b"):
        with open(f"{folder}/{name}.gct", "w") as file:
            file.write("\n".join(["#1.2", "3997\t1", "Name\tDescription\tX", *genes]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows, _ = read_expression_matrix(spark, folder)
        assert rows.rdd.getNumPartitions() > 2
        got = rows.select("line_no", "gene_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 2 * len(genes) and all(r["gene_id"] == f"G{r['line_no']}" for r in got)


def test_scores_from_a_gzipped_matrix_with_short_lines_and_escaped_names(spark):
    folder = tempfile.mkdtemp(prefix="immunage-gct-")
    with gzip.open(f"{folder}/a.gct.gz", "wt") as file:
        # line 4 is blank, line 5 lacks the second sample's value, line 6 has one value too many
        file.write("#1.2\n3\t2\nName\tDescription\tS1\tS2\nG\\t1\tA\t3\t1e999\n\nG2\tB\\\\n\t1\nG3\tC\t2\t6\t99\n")
    attrs = spark.createDataFrame([("S1", "Blood", 7.0, "X"), ("S2", "Blood", 8.0, None)],
                                  "sampid string, smts string, smrin double, smcenter string")
    panel = spark.createDataFrame([("G\t1", True), ("B\\n", True), ("C", True)], "gene_symbols string, highly_variable boolean")
    got = {r["sample_id"]: r for r in scores_from_matrix_files(spark, folder, attrs, panel).collect()}
    assert {s: (r["n_genes"], round(2 ** r["gene_score"], 6), r["batch"]) for s, r in got.items()} == {
        "S1": (3, 3.0, "X"), "S2": (3, 3.0, "unknown")}


def test_a_sample_in_two_blocks_counts_each_line_once(spark):
    rows = spark.createDataFrame([(b, n, f"G{n}", f"S{n}", [str(v), "9"]) for b, v in (("a", 1), ("b", 2)) for n in (3, 4, 5)],
                                 "block_id string, line_no bigint, gene_id string, gene_symbol string, tpm array<string>")
    header = spark.createDataFrame([("a", 0, "S"), ("b", 0, "S"), ("a", 1, "T")], "block_id string, position int, sample_id string")
    samples = spark.createDataFrame([("S", "x"), ("T", "x")], "sampid string, batch string")
    genes = spark.createDataFrame([(3, 1), (5, 64)], "line_no bigint, gene_rank int")
    got = {r["sample_id"]: (r["n_genes"], 2 ** r["gene_score"]) for r in raw_sample_scores(rows, header, samples, genes).collect()}
    assert got == {"S": (2, pytest.approx(6 / 2 + 1)), "T": (2, pytest.approx(18 / 2 + 1))}
