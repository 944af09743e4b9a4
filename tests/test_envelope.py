import datetime as dt

import pytest

import brute
from tidemark.operators import envelope as E
from tidemark.schemas import CATEGORIES
from tidemark.sources import tables

P = "gs://b/cdc-staging/cdc-staging/public_products/2026/03/02/f.jsonl"


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


# Hand-made lines covering each rule; all values are made up for the test.
CASES = [
    ('{"source_metadata":{"change_type":"INSERT","seq":1},"payload":{"id":5000,"name":"Verify","price":"55.55","updated_at":"2026-02-19T03:15:23Z"}}', None),
    ('{"source_metadata":{"change_type":"UPDATE","seq":2},"payload":{"id":"6000","price":55.55,"updated_at":"2026-02-19T12:15:23+09:00"}}', None),
    ('{"source_metadata":{"change_type":"DELETE","seq":3},"payload":{"id":7,"price":"abc"}}', None),
    ('{"source_metadata":{"change_type":"INSERT","seq":4},"payload":{"id":0}}', None),
    ('{bad', "malformed_json"),
    ("", "malformed_json"),
    ("   ", "malformed_json"),
    ("null", "malformed_json"),
    ("[1]", "malformed_json"),
    ('"text"', "malformed_json"),
    ('{"payload":{"id":1}} trailing', "malformed_json"),
    ('{"source_metadata":{"change_type":"INSERT"},"payload":{"id":1,"na', "malformed_json"),
    ('{"source_metadata":{"change_type":"INSERT"},"payload":"x"}', "missing_key"),
    ('{"source_metadata":{"change_type":"INSERT"},"payload":{"id":null}}', "missing_key"),
    ('{"source_metadata":{"change_type":"INSERT"}}', "missing_key"),
    ('{"source_metadata":{"change_type":"insert"},"payload":{"id":1}}', "unknown_op"),
    ('{"source_metadata":{"change_type":"TRUNCATE"},"payload":{"id":1}}', "unknown_op"),
    ('{"_metadata_change_type":"UPDATE","source_metadata":{"seq":5},"payload":{"id":1}}', "unknown_op"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":"x123"}}', "bad_key"),
    ('{"source_metadata":{"change_type":"DELETE"},"payload":{"id":"5 or id > 0"}}', "bad_key"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1.5}}', "bad_key"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":99999999999999999999}}', "bad_key"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1,"price":"12,50"}}', "bad_value"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1,"price":""}}', "bad_value"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1,"price":true}}', "bad_value"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1,"updated_at":"yesterday"}}', "bad_value"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1,"updated_at":"03:15:23"}}', "bad_value"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1,"updated_at":"2026-13-45T99:00:00Z"}}', "bad_value"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1,"updated_at":"2026-02-30T00:00:00Z"}}', "bad_value"),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1,"updated_at":20260219}}', "bad_value"),
    ('{"source_metadata":{"change_type":"UPDATE","seq":"9"},"payload":{"id":1,"name":"\\u00e9t\\u00e9 ","extra":"x"}}', None),
    ('{"source_metadata":{"change_type":"UPDATE"},"payload":{"id":1,"updated_at":"2026-02-19 03:15:23.5"}}', None),
]


def test_classify_hand_made_cases(spark):
    rows = [(P, i + 1, line) for i, (line, _) in enumerate(CASES)]
    got = {r["line_no"]: r["reject_reason"] for r in E.classify(lines_frame(spark, rows)).collect()}
    for i, (line, reason) in enumerate(CASES):
        assert got[i + 1] == reason, line
        assert brute.classify(line)[0] == reason, line


def test_conversions_give_the_same_instants_and_values(spark):
    rows = [(P, i + 1, line) for i, (line, _) in enumerate(CASES)]
    valid = {r["line_no"]: r for r in E.valid_changes(E.classify(lines_frame(spark, rows))).collect()}
    assert valid[1]["price"] == 55.55 and valid[2]["price"] == 55.55
    assert valid[1]["updated_at"] == valid[2]["updated_at"] == dt.datetime(2026, 2, 19, 3, 15, 23)
    assert valid[2]["id"] == 6000 and valid[2]["name"] is None
    assert valid[3]["op"] == "DELETE" and valid[3]["price"] is None
    assert valid[4]["id"] == 0
    assert valid[31]["name"] == "été " and valid[31]["seq"] is None
    assert valid[32]["updated_at"] == dt.datetime(2026, 2, 19, 3, 15, 23, 500000)


def _collect_lines(spark, tables_dir):
    return [tuple(r) for r in tables.change_lines(spark, tables_dir).collect()]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_parse_matches_brute_force(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    lines = tables.change_lines(spark, d)
    classified = E.classify(E.feed_lines(lines)).collect()
    valid_expected, rejected_expected = brute.parse(_collect_lines(spark, d))
    got_rejected = {(r["file_path"], r["line_no"]): r["reject_reason"] for r in classified if r["reject_reason"]}
    assert got_rejected == {(p, n): reason for p, n, _, reason in rejected_expected}
    cols = ("file_path", "line_no", "seq", "op", "id", "name", "price", "updated_at")
    got_valid = brute.bag(tuple(r[c] for c in cols) for r in classified if not r["reject_reason"])
    assert got_valid == brute.bag(tuple(c[k] for k in cols) for c in valid_expected)


def test_every_product_line_is_parsed_or_rejected(spark, data_root):
    lines = tables.change_lines(spark, f"{data_root}/odd")
    n_product = E.feed_lines(lines).count()
    assert E.parse_changes(lines).count() + E.reject_changes(lines).count() == n_product


def test_categories_feed_matches_brute_force(spark, data_root):
    d = f"{data_root}/sf0.001"
    lines = tables.change_lines(spark, d)
    got = E.classify(E.feed_lines(lines, CATEGORIES), CATEGORIES).collect()
    valid, rejected = brute.parse(
        _collect_lines(spark, d), folder="/public_categories/", fields=(("label", "text"), ("parent_id", "int"))
    )
    assert sum(1 for r in got if r["reject_reason"]) == len(rejected)
    assert brute.bag((r["id"], r["label"], r["parent_id"]) for r in got if not r["reject_reason"]) == brute.bag(
        (c["id"], c["label"], c["parent_id"]) for c in valid
    )


def test_json_extract_renders_numbers_as_written(spark):
    rows = [
        (P, 1, '{"source_metadata":{"change_type":"UPDATE","seq":7},"payload":{"id":10,"price":12.0}}'),
        (P, 2, '{"source_metadata":{"change_type":5,"seq":"7"},"payload":{"id":"010","price":"1.50","updated_at":null}}'),
        (P, 3, "[1]"),
    ]
    got = {r["line_no"]: r for r in E.extract_fields(lines_frame(spark, rows)).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["seq"], got[1]["id_raw"], got[1]["price_raw"]) == (7, "10", "12.0")
    assert (got[2]["change_type"], got[2]["seq"], got[2]["id_raw"], got[2]["price_raw"]) == ("5", None, "010", "1.50")
    assert got[2]["updated_at_raw"] is None


@pytest.mark.parametrize("number", ["12345678.5", "1.50", "12.0", "1e2", "-0.10", "1.5E+3", "99999999999999999999", "7"])
def test_numbers_keep_their_text(spark, number):
    # Made-up line: the same field names and values also stand outside the payload and inside a string.
    line = f'{{"price": 1.5, "payload": {{"name": "\\"price\\": 1.5", "id": {number}, "price" : {number} , "updated_at": {number}}}}}'
    lines = lines_frame(spark, [(P, 1, line)])
    row = E.extract_fields(lines).first()
    assert (row["id_raw"], row["price_raw"], row["updated_at_raw"]) == (number, number, number)
    assert E.keyed_lines(lines).first()["id_raw"] == number
    price = E.converted_field(lines, "price").first()
    assert (price["price_raw"], price["price"]) == (number, float(number))


def test_keyed_lines_literal_drops_number_zero_only(spark):
    rows = [
        (P, 1, '{"payload":{"id":0}}'),
        (P, 2, '{"payload":{"id":"0"}}'),
        (P, 3, '{"payload":{"id":null}}'),
        (P, 4, '{"payload":{}}'),
        (P, 5, '{"payload":{"id":"x"}}'),
    ]
    df = lines_frame(spark, rows)
    assert sorted(r["line_no"] for r in E.keyed_lines(df).collect()) == [1, 2, 5]
    assert sorted(r["line_no"] for r in E.keyed_lines(df, literal=True).collect()) == [2, 5]


def test_converted_field_keeps_json_null_rows(spark):
    rows = [
        (P, 1, '{"payload":{"id":1,"price":null}}'),
        (P, 2, '{"payload":{"id":1,"price":"abc"}}'),
        (P, 3, '{"payload":{"id":1}}'),
        (P, 4, '{"payload":{"id":1,"price":"-1e2"}}'),
    ]
    got = {r["line_no"]: (r["price_raw"], r["price"]) for r in E.converted_field(lines_frame(spark, rows), "price").collect()}
    assert got == {1: (None, None), 2: ("abc", None), 4: ("-1e2", -100.0)}


def test_route_and_conform(spark):
    rows = [(P, i + 1, line) for i, (line, _) in enumerate(CASES[:4])]
    changes = E.parse_changes(lines_frame(spark, rows))
    routes = {r["line_no"]: (r["route"], r["queues_key"]) for r in E.route(changes).collect()}
    assert routes == {1: ("upsert", True), 2: ("upsert", True), 3: ("delete", True), 4: ("upsert", True)}
    conformed = E.conform(changes)
    assert conformed.columns == ["file_path", "line_no", "id", "name", "price", "updated_at"]
    assert conformed.count() == 3


def test_source_tables_reads_the_folder_after_the_last_marker(spark):
    rows = [
        ("gs://b/cdc-staging/cdc-staging/public_categories/x.jsonl", 1, "{bad"),
        ("gs://b/other/public_products/x.jsonl", 1, "{}"),
    ]
    got = [tuple(r) for r in E.source_tables(lines_frame(spark, rows), "/cdc-staging/").collect()]
    assert got == [("gs://b/cdc-staging/cdc-staging/public_categories/x.jsonl", 1, "public_categories")]


def test_a_repeated_key_keeps_its_last_value(spark):
    # A made-up line whose payload names the price twice.
    text = '{"source_metadata":{"change_type":"UPDATE","seq":1},"payload":{"id":3,"price":1.5,"price":"2.5"}}'
    got = E.valid_changes(E.classify(lines_frame(spark, [(P, 1, text)]))).collect()
    assert [(r["id"], r["price"]) for r in got] == [(3, 2.5)]
    assert brute.classify(text)[1]["price"] == 2.5


def test_stored_classifications_keep_text_for_rejected_lines_only(spark):
    rows = [(P, 1, CASES[0][0]), (P, 2, "{bad")]
    kept = {r["line_no"]: r["line"] for r in E.keep_rejected_text(E.classify(lines_frame(spark, rows))).collect()}
    assert kept == {1: None, 2: "{bad"}
