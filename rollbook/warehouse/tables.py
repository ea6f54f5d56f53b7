"""Declared warehouse tables: columns and types, key, partitioning, write mode.

Three dimensions (SCD type 1, overwritten in place by key), thirteen facts
(upserted by a composite key, or replaced one school year at a time), raw
snapshots, the load audit and the quarantine of unreadable rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

#: Holds a row's bucket; it exists in the stored files only.
BUCKET_COLUMN = "key_bucket"
WRITE_MODES = ("upsert", "replace", "append", "overwrite")


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: columns and types, key, partition column and write mode.

    A large table without a natural partition column is split into `buckets`
    by a hash of `bucket_by` (the key, if not given), so that an upsert
    rewrites only the buckets that its rows fall in.
    """
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    mode: str = "upsert"
    buckets: int = 0
    bucket_by: tuple[str, ...] = ()

    def __post_init__(self):
        if self.buckets and (self.partition_by or not self.key):
            raise ValueError(f"{self.name}: buckets need a key and no partition column")
        if self.mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {self.mode}")
        missing = [c for c in (*self.key, *(p for p in [self.partition_by] if p)) if c not in self.column_names]
        if missing:
            raise ValueError(f"{self.name}: key or partition columns not declared: {missing}")

    @property
    def column_names(self) -> list[str]:
        """Column names in declared order."""
        return [f.name for f in self.schema.fields]

    @property
    def folder_column(self) -> str | None:
        """The column by which the table's files lie in folders."""
        return BUCKET_COLUMN if self.buckets else self.partition_by

    @property
    def ddl(self) -> str:
        """The columns as `name type, ...` text."""
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _type_of(name: str) -> T.DataType:
    name = name.strip().lower()
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    m = re.fullmatch(r"array<(.+)>", name)
    if m:
        return T.ArrayType(_type_of(m.group(1)), True)
    raise ValueError(f"unsupported column type {name!r}")


def schema_of(ddl: str) -> T.StructType:
    """StructType from `name type, ...` text, without needing a session.

    Only the column types the warehouse declares are understood.
    """
    fields = []
    for part in re.split(r",\s*(?![^(<]*[)>])", ddl.strip()):
        name, typ = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type_of(typ), True))
    return T.StructType(fields)


def _spec(name: str, ddl: str, **kw) -> TableSpec:
    return TableSpec(name=name, schema=schema_of(ddl), **kw)


def _rank(prefix: str) -> str:
    return f"{prefix}class_rank int, {prefix}quartile int"


DIM_SCHOOLS = _spec("dim_schools", "school_id int, school_name string", key=("school_id",))

DIM_STUDENTS = _spec(
    "dim_students",
    "local_id bigint, ssid bigint, ferpa_opt_out string, preferred_first string, "
    "preferred_last string, legal_first string, legal_last string, display_first string, "
    "display_last string, gender string, date_of_birth date, grade int, ethnicity string, "
    "race string, home_city string, school_id int, entry_date date, exit_date date, "
    "exit_code string, is_active boolean, economically_disadvantaged string, "
    "iep_disability string, tribal_affiliation string, yic string, ell string, homeless int, "
    "migrant string, email string, contact1_last string, contact1_first string, "
    "contact1_email string",
    key=("local_id",),
    buckets=8,
)

DIM_HOMEROOM = _spec(
    "dim_homeroom",
    "local_id bigint, school_year int, ssid bigint, school_id int, school_abbrev string, "
    "homeroom_course string, homeroom_teacher string",
    key=("local_id", "school_year"),
    partition_by="school_year",
)

ATTENDANCE_COLUMNS = (
    "local_id bigint, date date, school_year int, school_id bigint, term int, periods int, "
    "absences int, excused_absences int, unexcused_absences int, tardies int"
)

FACT_ATTENDANCE_DAILY = _spec(
    "fact_attendance_daily",
    ATTENDANCE_COLUMNS,
    key=("local_id", "date"),
    partition_by="school_year",
    mode="replace",
)

FACT_ENROLLMENT = _spec(
    "fact_enrollment",
    "local_id bigint, school_year int, track_id bigint, ssid bigint, aspire_student_id bigint, "
    "school_code string, school_abbrev string, grade int, entry_date date, exit_date date, "
    "entry_code string, exit_code string, student_status string, is_part_time boolean, "
    "residency_code int, membership_multiplier decimal(18,6), is_projected boolean, "
    "day_count int, membership decimal(18,6), enrolled_160_days boolean, "
    "row_student_year int, row_student_track int",
    partition_by="school_year",
    mode="replace",
)

READING_MEASURES = (
    "fsf_score double, fsf_status string, fsf_national_percentile double, fsf_date date, "
    "lnf_score double, lnf_national_percentile double, lnf_date date, "
    "psf_score double, psf_status string, psf_national_percentile double, psf_date date, "
    "nwf_cls_score double, nwf_cls_status string, nwf_cls_national_percentile double, "
    "nwf_wwr_score double, nwf_wwr_status string, nwf_wwr_national_percentile double, "
    "nwf_date date, orf_wc_score double, orf_wc_status string, "
    "orf_wc_national_percentile double, orf_accuracy_score double, orf_accuracy_status string, "
    "orf_accuracy_national_percentile double, orf_date date, retell_score double, "
    "retell_status string, retell_national_percentile double, retell_quality_score double, "
    "retell_quality_status string, maze_adjusted_score double, maze_status string, "
    "maze_national_percentile double, maze_date date, reading_composite_score double, "
    "reading_composite_status string, reading_composite_pathway string, "
    "reading_composite_national_percentile double, reading_composite_date date, "
    "lexile_reading string"
)

MATH_MEASURES = ", ".join(
    f"{m}_score double, {m}_status string, {m}_national_percentile double, {m}_date date"
    for m in ("bqd", "nif", "nnf", "aqd", "mnf", "comp", "ca")
) + (
    ", math_composite_score double, math_composite_status string, "
    "math_composite_pathway string, math_composite_national_percentile double, "
    "math_composite_date date"
)

BENCHMARK_CONTEXT = "ssid bigint, school_year string, benchmark_period string, school_name string, grade string"

FACT_ACADIENCE_READING = _spec(
    "fact_acadience_reading",
    f"{BENCHMARK_CONTEXT}, {READING_MEASURES}, {_rank('reading_composite_')}",
    key=("ssid", "school_year", "benchmark_period"),
    partition_by="school_year",
)

FACT_ACADIENCE_MATH = _spec(
    "fact_acadience_math",
    f"{BENCHMARK_CONTEXT}, {MATH_MEASURES}, {_rank('math_composite_')}",
    key=("ssid", "school_year", "benchmark_period"),
    partition_by="school_year",
)

FACT_ACADIENCE_PM = _spec(
    "fact_acadience_pm",
    "ssid bigint, school_year string, assessment_date date, measure string, "
    "school_name string, grade string, subject string, monitor_level double, score int",
    key=("ssid", "school_year", "assessment_date", "measure"),
    partition_by="school_year",
)

RISE_CONTEXT = "ssid bigint, school_year string, grade int, school_name string"

# Strand columns of each state-test subject, as the headers name them.
RISE_STRANDS = {
    "ela": (
        "reading_literature", "reading_informational_text", "language", "listening",
    ),
    "math": (
        "operations_and_algebraic_thinking", "number_and_operations_in_base_ten",
        "number_and_operations_fractions", "measurement_and_data", "geometry",
        "ratios_and_proportional_relationships", "the_number_system",
        "expressions_and_equations", "functions", "statistics_and_probability",
        "modeling", "reasoning",
    ),
    "science": tuple(f"strand_{s}{n}" for s in "abcde" for n in range(1, 5)),
}


def _rise_spec(subject: str) -> TableSpec:
    strands = ", ".join(f"{s}_performance int" for s in RISE_STRANDS[subject])
    return _spec(
        f"fact_rise_{subject}",
        f"{RISE_CONTEXT}, scale_score double, class_rank int, quartile int, "
        f"performance int, {strands}",
        key=("ssid", "school_year", "grade"),
        partition_by="school_year",
    )


FACT_RISE_ELA = _rise_spec("ela")
FACT_RISE_MATH = _rise_spec("math")
FACT_RISE_SCIENCE = _rise_spec("science")

WRITING_RUBRIC_TYPES = ("informative", "opinion", "argumentative")
WRITING_RUBRIC_TRAITS = ("conventions", "evidence_elaboration", "purpose_focus_organization")

FACT_RISE_WRITING = _spec(
    "fact_rise_writing",
    f"{RISE_CONTEXT}, writing_score double, "
    + ", ".join(f"{t}_{r} double" for t in WRITING_RUBRIC_TYPES for r in WRITING_RUBRIC_TRAITS)
    + ", composition_score double, conventions_score double, writing_prompt_type string",
    key=("ssid", "school_year", "grade"),
    partition_by="school_year",
)

ASPIRE_AREAS = ("composite", "ela", "stem", "english", "reading", "math", "science")
ASPIRE_PROFICIENCY = ("ela", "stem", "english", "reading", "math", "science")
ASPIRE_PREDICTED = ("composite", "english", "reading", "math", "science")


def _aspire_columns() -> str:
    cols = ["local_id bigint, school_year string, ssid bigint, grade int, school_number int"]
    for a in ASPIRE_AREAS:
        cols.append(f"{a}_scale_score double, {_rank(a + '_')}")
        if a in ASPIRE_PROFICIENCY:
            cols.append(f"{a}_proficiency double")
        if a in ASPIRE_PREDICTED:
            cols.append(
                f"{a}_predicted_act double, {a}_predicted_act_low double, "
                f"{a}_predicted_act_high double"
            )
    return ", ".join(cols)


FACT_ASPIRE_PLUS = _spec(
    "fact_aspire_plus",
    _aspire_columns(),
    key=("local_id", "school_year"),
    partition_by="school_year",
)

FACT_TOSCRF = _spec(
    "fact_toscrf",
    "local_id bigint, school_year string, assessment_window string, school_name string, "
    "grade string, form string, test_date string, raw_score double, age string, "
    "age_equivalent string, grade_equivalent string, percentile_rank double, "
    "index_score double, descriptive_term string, class_rank int, quartile int",
    key=("local_id", "school_year", "assessment_window"),
    partition_by="school_year",
)

WIDA_DOMAINS = (
    "Overall", "Listening", "Speaking", "Reading", "Writing", "Comprehension", "Literacy", "Oral",
)

FACT_WIDA = _spec(
    "fact_wida",
    "local_id bigint, school_year string, "
    + ", ".join(f"{d.lower()} double" for d in WIDA_DOMAINS),
    key=("local_id", "school_year"),
    partition_by="school_year",
)

ACT_SCORES = ("composite", "english", "math", "reading", "science", "stem")

FACT_ACT = _spec(
    "fact_act",
    "act_id string, ssid bigint, test_date string, school_year string, school_org_number int, "
    + ", ".join(f"{s}_score int, {_rank(s + '_')}" for s in ACT_SCORES),
    key=("act_id", "test_date"),
)

ETL_RUNS = _spec(
    "etl_runs",
    "id string, source string, row_count bigint, status string, error_message string, "
    "started_at timestamp, finished_at timestamp",
    mode="append",
)

ACT_QUARANTINE = _spec(
    "quarantine_act",
    "src_file string, src_line bigint, act_id string, test_date string, reason string, "
    "quarantined_at timestamp",
    mode="append",
)

BATCH_PROFILES = _spec(
    "batch_profiles",
    "feed string, rows bigint, distinct_students bigint, distinct_years bigint, "
    "grades array<int>, flagged bigint, profiled_at timestamp",
    mode="append",
)

ALL_TABLES = {
    t.name: t
    for t in (
        DIM_SCHOOLS, DIM_STUDENTS, DIM_HOMEROOM, FACT_ATTENDANCE_DAILY, FACT_ENROLLMENT,
        FACT_ACADIENCE_READING, FACT_ACADIENCE_MATH, FACT_ACADIENCE_PM, FACT_RISE_ELA,
        FACT_RISE_MATH, FACT_RISE_SCIENCE, FACT_RISE_WRITING, FACT_ASPIRE_PLUS, FACT_TOSCRF,
        FACT_WIDA, FACT_ACT, ETL_RUNS, ACT_QUARANTINE, BATCH_PROFILES,
    )
}


def snapshot_spec(name: str, raw_schema: T.StructType, keep_all: bool) -> TableSpec:
    """Spec of a raw snapshot: the raw columns plus `snapshot_at`.

    `keep_all` appends every run; otherwise each run replaces the snapshot.
    """
    fields = [*raw_schema.fields, T.StructField("snapshot_at", T.TimestampType(), True)]
    return TableSpec(
        name=name,
        schema=T.StructType(fields),
        mode="append" if keep_all else "overwrite",
    )
