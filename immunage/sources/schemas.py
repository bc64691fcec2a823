"""Declared schemas of the raw input tables.

Reading with a declared schema avoids inference passes over large inputs and fails fast when a
producer changes a column type.
"""

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_DT, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


CELL_OBS = _schema(
    ("cell_id", _S), ("obs_pos", _L), ("donor_id", _S), ("project", _S), ("l1_label", _S),
    ("create_date", _S), ("age", _S), ("sex", _S), ("disease", _S), ("batch", _S),
    ("total_counts", _I), ("ingested_at", _TS),
)

CLONOTYPES = _schema(
    ("contig_id", _S), ("line_no", _L), ("sample", _S), ("clone_id", _S), ("clone_id_size", _D),
    ("receptor_type", _S), ("chain", _S), ("v_gene", _S), ("j_gene", _S), ("cdr3_aa", _S),
    ("productive", _B),
)

TPM_ROWS = _schema(
    ("block_id", _S), ("line_no", _L), ("gene_id", _S), ("gene_symbol", _S),
    ("tpm", T.ArrayType(_S, True)),
)

TPM_HEADER = _schema(("block_id", _S), ("position", _I), ("sample_id", _S))

SAMPLE_ATTRS = _schema(("sampid", _S), ("smts", _S), ("smrin", _D), ("smcenter", _S))

GENE_PANEL = _schema(("gene_symbols", _S), ("highly_variable", _B), ("means", _D), ("dispersions", _D))

SURVEILLANCE_COUNTS = (
    "spec_received_nb", "spec_processed_nb", "ah1n12009", "ah3", "ah5", "anotsubtyped", "inf_a",
    "bvic", "byam", "bnotdetermined", "inf_b", "inf_all", "inf_negative",
)

FLU_REPORTS = _schema(
    ("whoregion", _S), ("country_code", _S), ("country_area_territory", _S), ("hemisphere", _S),
    ("iso_weekstartdate", _DT), ("iso_year", _I), ("iso_week", _I), ("origin_source", _S),
    *[(c, _L) for c in SURVEILLANCE_COUNTS],
    ("report_ts", _TS),
)

VE_REPORT_LINES = _schema(
    ("report_id", _S), ("line_no", _L), ("network_setting", _S), ("positive_text", _S),
    ("negative_text", _S), ("estimate_text", _S), ("age_group", _S),
)

VE_WEEKLY = _schema(("week_ending", _DT), ("nd_weekly_estimate", _D))

SCHEMAS = {
    "cell_obs": CELL_OBS,
    "clonotypes": CLONOTYPES,
    "tpm_rows": TPM_ROWS,
    "tpm_header": TPM_HEADER,
    "sample_attrs": SAMPLE_ATTRS,
    "gene_panel": GENE_PANEL,
    "flu_reports": FLU_REPORTS,
    "ve_report_lines": VE_REPORT_LINES,
    "ve_weekly": VE_WEEKLY,
}
