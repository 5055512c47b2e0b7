"""Test parsing, validation and loading of export files. All invalid files here are synthetic."""

import itertools
from datetime import datetime

import pytest
from pyspark.sql.functions import isnotnull

from gagespark.jobs import export_loads, exports
from gagespark.sources.exports import explode_file_cells, scan_files
from gagespark.sources.store import Store
from gagespark.sources.tables import read_input_table
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    get_expected_table,
)
from tests.plant import DEFAULT_LOG_ROW, make_csv_text, table
from tests.stopping import stopped_before_commit

FILES = {
    "ok": make_csv_text([{}, {"test_id": "2", "param_value_float": " 6.714 "}]),
    "malformed": make_csv_text([{}]) + "too,few\n",
    "no_rows": make_csv_text([]),
    "missing_column": make_csv_text([{}], list(DEFAULT_LOG_ROW)[1:]),
    "inconsistent_limits": make_csv_text([{}, {"upper_limit": "11"}]),
    "no_valid_rows": make_csv_text([{"result": "fail"}]),
    "no_tester": make_csv_text([{"tester_name": ""}]),
}


@pytest.fixture
def files(spark):
    return table(
        spark,
        "export_files",
        [{"file_name": name, "content": text} for name, text in FILES.items()],
    )


def parse_by_character(text):
    """Parse CSV text one character at a time and return its records, or None if it is malformed."""
    records, cells, state = [], [""], "line start"
    for character in text.replace("\r\n", "\n") + "\n":
        if state == "quoted":
            state = "closed" if character == '"' else state
            cells[-1] += character.replace('"', "")
        elif character == '"':
            if state == "bare":
                return None
            cells[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == ",":
            cells, state = [*cells, ""], "cell start"
        elif character == "\n":
            records += [cells] * (state != "line start")
            cells, state = [""], "line start"
        elif state == "closed":
            return None
        else:
            cells[-1], state = cells[-1] + character, "bare"
    return None if state == "quoted" or len(set(map(len, records))) > 1 else records


def test_csv_parsing_matches_reference_parser_for_all_short_inputs(spark):
    bodies = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\n\r', repeat=length)
    ]
    texts = (
        bodies
        + [f"x,y\n{body}" for body in bodies]
        + ["x\n" + "\\\n" * 7 + '"' + 'a""\n' * 100_000 + '"']
    )
    files_df = table(spark, "export_files", [{"content": text} for text in texts])
    scanned = scan_files(files_df, ["cells"], block_records=2)
    expected_records = dict(enumerate(map(parse_by_character, texts)))

    malformed_ids = {
        row.file_id
        for row in scanned.files.where(isnotnull("fault")).select("file_id").collect()
    }
    assert malformed_ids == {
        file_id for file_id, records in expected_records.items() if records is None
    }
    expected_cells = [
        (file_id, record_no, column_no, header, cell)
        for file_id, records in expected_records.items()
        for record_no, record in enumerate((records or [])[1:], 1)
        for column_no, (header, cell) in enumerate(zip(records[0], record), 1)
    ]
    assert_same_rows(explode_file_cells(*scanned), expected_cells)


def test_malformed_files_are_fully_quarantined_with_first_parse_error(spark, output):
    expected_errors = {
        'a,b\n1,2\n3\n"': "record 2: 1 cells instead of 2",
        'a,b\n1,"2\n3,4\n': "record 1: a quote is never closed",
        'a,"b"c\n1,2\n': "header: a quote is out of place",
    }
    cells_df = exports.scan_exports(
        table(spark, "export_files", [{"content": text} for text in expected_errors]),
        output,
    )
    assert cells_df.isEmpty()
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("content", "detail"),
        expected_errors.items(),
    )


def test_files_with_unresolved_columns_are_reported_with_available_columns(
    spark, files, output
):
    exports.resolve_export_columns(files, output)
    report_df = spark.read.parquet(f"{output}/unbound_files")
    assert_same_rows(
        report_df, [(3, "missing_column", "serial", list(DEFAULT_LOG_ROW)[1:])]
    )


def test_validation_reports_details_for_each_failed_file(spark, files, output):
    assert_same_rows(
        exports.validate_exports(files, output).select("file_id", "verdict"),
        enumerate(FILES),
    )
    details = dict(
        spark.read.parquet(f"{output}/failed_files")
        .select("file_name", "detail")
        .collect()
    )
    assert set(details) == set(FILES) - {"ok"}
    assert details["inconsistent_limits"] == "limits of volt differ"
    assert details["missing_column"].startswith(
        "missing columns: serial; available: test_id, test_start_time"
    )


def test_failed_file_keeps_filtered_rows_and_does_not_block_other_files(
    spark, files, output
):
    def read_file_ids(name):
        return {row.file_id for row in spark.read.parquet(f"{output}/{name}").collect()}

    assert_same_rows(
        exports.run_export_studies(files, output),
        [(0, "volt", 2, 0.0, 10.0, 1.0, 10.0, 1)],
    )
    assert read_file_ids("quarantine") == {1, 2, 3, 4, 5, 6}
    assert (
        read_file_ids("chart_catalog")
        == read_file_ids("scatter_points")
        == read_file_ids("histogram")
        == {0}
    )
    filtered_df = spark.read.parquet(f"{output}/filtered").where("file_id IN (0, 4)")
    values = [
        row.cells[8] for row in filtered_df.orderBy("file_id", "record_no").collect()
    ]
    assert values == [
        "param_value_float",
        "5",
        " 6.714 ",
        "param_value_float",
        "5",
        "5",
    ]


def test_newer_export_replaces_all_rows_for_its_tester(spark, output):
    store = Store(spark, output)
    loads = [
        (2, make_csv_text([{"parameter_name": "old"}, {}])),
        (3, make_csv_text([{}])),
        (1, make_csv_text([{"parameter_name": "older"}])),
        (4, FILES["inconsistent_limits"]),
    ]
    for day, content in loads:
        file = {
            "file_id": day,
            "exported_at": datetime(2025, 1, day),
            "content": content,
        }
        export_loads.load_tester_summaries(store, table(spark, "export_files", [file]))
    assert_same_rows(
        store.read(export_loads.TESTER_SUMMARIES).select("file_id", "parameter_name"),
        [(3, "volt")],
    )


@pytest.mark.parametrize(
    "load, stored, definition",
    [
        (
            export_loads.load_tester_summaries,
            export_loads.TESTER_SUMMARIES,
            "upsert_tester_bundles",
        ),
        (
            export_loads.merge_measurements,
            export_loads.MERGED_MEASUREMENTS,
            "merge_export_files",
        ),
    ],
)
def test_loads_tolerate_overlapping_input_and_interruption(
    spark, odd_dir, output, load, stored, definition
):
    files_df = read_input_table(spark, odd_dir, "export_files")
    store = Store(spark, output)
    load(store, files_df.where("file_id >= 40"))
    with stopped_before_commit():
        load(store, files_df.where("file_id < 20"))
    assert store.read(export_loads.LOADED_FILES).count() == 30
    load(store, files_df)
    columns = get_expected_table(definition, odd_dir).schema.names
    assert_matches_definition(store.read(stored).select(*columns), definition, odd_dir)
    assert_same_rows(
        store.read(export_loads.LOADED_FILES).select("file_id"),
        files_df.select("file_id"),
    )


def test_merge_quarantines_skipped_files_and_records(spark, output):
    store = Store(spark, output)
    contents = [
        make_csv_text([{}, {"test_id": " "}, {"param_value_float": "last"}]),
        FILES["malformed"],
    ]
    export_loads.merge_measurements(
        store, table(spark, "export_files", [{"content": text} for text in contents])
    )
    assert_same_rows(
        store.read(export_loads.MERGED_MEASUREMENTS).select("value_raw"), [("last",)]
    )
    assert_same_rows(
        store.read(export_loads.QUARANTINED_RECORDS).select("record_no", "reason"),
        [(2, "empty_test_id")],
    )
    quarantined_df = store.read(export_loads.QUARANTINED_FILES)
    assert_same_rows(
        quarantined_df.select("verdict", "content"), [("malformed", contents[1])]
    )
