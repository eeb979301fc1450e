import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.making import (
    arrow_table,
    clean_tables,
    make_event,
    make_rate,
    make_source_df,
    write_sources,
)
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.sources.event_export import parse_lines, read_export_files
from tillhouse.sources.jobs import ingest_event_export
from tillhouse.sources.raw import SourceError, Sources
from tillhouse.sources.schemas import (
    CART_ITEM_SCHEMA,
    SOURCE_SCHEMAS,
    TRACKER_EVENT_SCHEMA,
)
from tillhouse.sources.seeds import write_missing_sheets
from tillhouse.sources.sheets import read_sheet, write_sheet

RATES_SCHEMA = SOURCE_SCHEMAS["currency_rates"]
HEADER = ",".join(RATES_SCHEMA.names)

# Synthetic export lines, most deliberately malformed, mapped to their rejection reason (None if valid).
EXPORT_LINES = {
    '{"mongo_id": "a", "store_id": 7, "screen": {"width": 1.5}, "email_address": "\\u00e9@x.example"}': None,
    ' {"mongo_id": 12, "order_id": 123456789012345678901234567890, "cart_products": []} ': None,
    '{"mongo_id": "a", "ip": null, "cart_products": [null, {"amount": 2, "price": 5}, {"amount": null}]}': None,
    '{"mongo_id": "a", "mongo_id": "b", "bad": "x", "seal": 1, "time_stamp": -9223372036854775808}': None,
    None: "empty line",
    "  ": "empty line",
    "null": "not one JSON object",
    '[{"mongo_id": "a"}]': "not one JSON object",
    '{"mongo_id": "a"': "not one JSON object",
    '{"mongo_id": "a': "not one JSON object",
    '{"mongo_id": "a",}': "not one JSON object",
    "{'mongo_id': 'a'}": "not one JSON object",
    '{"mongo_id": "a"} trailing': "not one JSON object",
    '{"mongo_id": "a"}}': "not one JSON object",
    '{"mongo_id": "a"}, "#"]': "not one JSON object",
    '{"mongo_id": "a"}{"mongo_id": "b"}': "not one JSON object",
    '{"mongo_id": "a"}, "ip": "b"': "not one JSON object",
    '{"mongo_id": "a", "time_stamp": "1"}': "wrong type",
    '{"mongo_id": "a", "time_stamp": 1.0}': "wrong type",
    '{"mongo_id": "a", "time_stamp": 9223372036854775808}': "wrong type",
    '{"mongo_id": "a", "store_id": 7.0}': "wrong type",
    '{"mongo_id": "a", "store_id": true}': "wrong type",
    '{"mongo_id": {"oid": "a"}}': "wrong type",
    '{"mongo_id": "a", "cart_products": ""}': "wrong type",
    '{"mongo_id": "a", "cart_products": {"amount": 1}}': "wrong type",
    '{"mongo_id": "a", "cart_products": [1]}': "wrong type",
    '{"mongo_id": "a", "cart_products": [[]]}': "wrong type",
    '{"mongo_id": "a", "cart_products": [{"amount": "two"}]}': "wrong type",
    '{"mongo_id": "a", "cart_products": [{"price": 1.5}]}': "wrong type",
    '{"Mongo_Id": "a"}': "no mongo_id",
    '{"mongo_id": null}': "no mongo_id",
}


def matches_schema(record: dict, schema) -> bool:
    def matches_type(value, type_name: str) -> bool:
        if type_name == "string":
            return type(value) in (str, int)
        if type_name == "long":
            return type(value) is int and -(2**63) <= value < 2**63
        return type(value) is list and all(
            i is None or (type(i) is dict and matches_schema(i, CART_ITEM_SCHEMA))
            for i in value
        )

    return all(
        record.get(f.name) is None
        or matches_type(record[f.name], f.dataType.typeName())
        for f in schema
    )


def expected_load_outcome(line_id: int, text: str | None) -> tuple:
    try:
        record = json.loads(text or "")
    except ValueError:
        record = None
    if (
        type(record) is not dict
        or record.get("mongo_id") is None
        or not matches_schema(record, TRACKER_EVENT_SCHEMA)
    ):
        return line_id, "quarantined", *[None] * 8
    string_fields = ("mongo_id", "order_id", "email_address", "store_id", "collection")
    string_values = [
        None if record.get(name) is None else str(record[name])
        for name in string_fields
    ]
    cart = record.get("cart_products")
    amounts = [
        item["amount"] for item in cart or [] if item and item.get("amount") is not None
    ]
    cart_totals = (
        None if cart is None else len(cart),
        sum(amounts) if amounts else None,
    )
    return line_id, "loaded", *string_values, record.get("time_stamp"), *cart_totals


@pytest.fixture
def export_rows():
    return [
        {"line_id": n, "file_name": f"{n % 2}.jsonl", "json_text": text}
        for n, text in enumerate(EXPORT_LINES)
    ]


def test_verify_reports_missing_source(spark, tmp_path):
    with pytest.raises(SourceError, match="raw_events is missing"):
        Sources(spark, str(tmp_path)).verify(["raw_events"])


def test_verify_reports_missing_columns_including_nested_fields(spark, tmp_path):
    events_df = make_source_df(spark, "raw_events", [make_event()]).drop("ip")
    events_df.selectExpr(
        "* EXCEPT (cart_products)", "array(struct('1' AS product_id)) AS cart_products"
    ).write.parquet(str(tmp_path / "raw_events.parquet"))
    with pytest.raises(
        SourceError,
        match="cart_products.amount, cart_products.currency, cart_products.price, ip",
    ):
        Sources(spark, str(tmp_path)).verify(["raw_events"])


def test_reads_events_from_json(spark, tmp_path):
    checkout = make_event()
    (tmp_path / "raw_events.json").write_text(
        json.dumps(checkout, default=lambda timestamp: timestamp.isoformat())
    )
    assert_same_rows(
        Sources(spark, str(tmp_path))["raw_events"],
        arrow_table("raw_events", [checkout]),
    )


def test_sheet_round_trips_through_csv(spark, tmp_path):
    names = [
        None,
        "",
        " pad ",
        'a "b", c',
        '"',
        '""',
        "a\nb",
        "dos\r\nline",
        "\\",
        "\\N",
        "null",
        "#1",
        "złoty",
    ]
    rows = [
        make_rate(f"#{n}", "0.000000001", currency_name=name)
        for n, name in enumerate(names)
    ]
    rows.append(
        make_rate(
            "",
            "12345678901234567890123456789.123456789",
            effective_date=date(2023, 12, 1),
        )
    )
    write_sheet(make_source_df(spark, "currency_rates", rows), str(tmp_path / "sheet"))
    assert_same_rows(
        read_sheet(spark, str(tmp_path / "sheet"), RATES_SCHEMA),
        arrow_table("currency_rates", rows),
    )


def test_read_sheet_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "rates.csv").write_bytes(
        f"{HEADER}\r\nEUR,euro,1.1,2023-12-01\r\n".encode()
    )
    expected = [("EUR", "euro", Decimal("1.1"), date(2023, 12, 1))]
    assert_same_rows(
        read_sheet(spark, str(tmp_path / "rates.csv"), RATES_SCHEMA), expected
    )


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\nEUR,euro,much,\n",
        f"{HEADER}\nEUR,1.1\n",
        f"{HEADER}\nEUR,euro,1,,extra\n",
        "a,b,c,d\nEUR,,1,\n",
    ],
)
def test_read_sheet_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "rates.csv").write_text(text)
    with pytest.raises(Exception, match="rates.csv"):
        read_sheet(spark, str(tmp_path / "rates.csv"), RATES_SCHEMA).select(
            "currency_code"
        ).collect()


def test_seeds_are_written_only_for_missing_sheets(spark, tmp_path):
    assert write_missing_sheets(spark, str(tmp_path)) == [
        "currency_labels",
        "store_directory",
    ]
    assert write_missing_sheets(spark, str(tmp_path)) == []
    sources = Sources(spark, str(tmp_path))
    labels = dict(collect_rows(sources["currency_labels"]))
    assert (len(labels), len(set(labels.values()) - {None})) == (82, 48)
    assert (labels["CHF '"], labels["￥"], labels["Ucretsiz"]) == ("CHF", "CNY", None)
    assert sources["store_directory"].isEmpty()


def test_parse_lines_assigns_expected_rejection_reasons(spark, export_rows):
    parsed_df = parse_lines(make_source_df(spark, "event_export_lines", export_rows))
    assert dict(collect_rows(parsed_df.select("json_text", "reason"))) == EXPORT_LINES


def test_ingest_matches_python_json_parser(spark, large, tmp_path, export_rows):
    dataset_lines = pq.read_table(Path(large, "event_export_lines.parquet")).to_pylist()
    lines = dataset_lines + [
        row | {"line_id": -1 - row["line_id"]} for row in export_rows
    ]
    result_df = ingest_event_export(
        spark, write_sources(tmp_path, {"event_export_lines": lines})
    )
    assert_same_rows(
        result_df,
        [expected_load_outcome(line["line_id"], line["json_text"]) for line in lines],
    )


def test_reingest_adds_only_new_lines(spark, tmp_path, target, export_rows):
    for name, rows in (
        ("some", export_rows[1:9]),
        ("all", export_rows),
        ("again", export_rows),
    ):
        source = write_sources(tmp_path / name, clean_tables(event_export_lines=rows))
        assert ingest_event_export(spark, source, target).count() == len(rows)
    warehouse = open_warehouse(spark, source, target)
    assert set(TRACKER_EVENT_SCHEMA.names) < set(
        warehouse.table("exported_events", "landing").read().columns
    )
    quarantined_df = (
        warehouse.table("export_lines", "quarantine")
        .read()
        .select("json_text", "reason")
    )
    assert_same_rows(
        quarantined_df,
        [(text, reason) for text, reason in EXPORT_LINES.items() if reason],
    )


def test_line_numbers_are_sequential_across_file_splits(
    spark, tmp_path, settings, many_partitions
):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    for name in ("a.jsonl", "b.jsonl"):
        (tmp_path / name).write_text("".join(f"line {n}\n" for n in range(1, 201)))
    expected = [
        (n, name, f"line {n}") for name in ("a.jsonl", "b.jsonl") for n in range(1, 201)
    ]
    lines_df = read_export_files(spark, str(tmp_path))
    relative_path_expr = f"substring_index(file_name, '{tmp_path}/', -1)"
    assert_same_rows(
        lines_df.selectExpr("line_id", relative_path_expr, "json_text"), expected
    )


def test_ingest_reads_export_files_from_directory(spark, tmp_path):
    (tmp_path / "events.jsonl").write_bytes(
        b'{"mongo_id": "a"}\r\n\r\n{"mongo_id": "b"}'
    )
    lines_df = ingest_event_export(
        spark, str(tmp_path), export_dir=str(tmp_path)
    ).select("line_id", "status", "mongo_id")
    assert_same_rows(
        lines_df, [(1, "loaded", "a"), (2, "quarantined", None), (3, "loaded", "b")]
    )


def test_ingest_loads_same_named_files_and_rejects_modified_lines(
    spark, tmp_path, target
):
    def write_and_ingest(folder: str, *mongo_ids: str):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "events.json").write_text(
            "".join(f'{{"mongo_id": "{mongo_id}"}}\n' for mongo_id in mongo_ids)
        )
        lines_df = ingest_event_export(
            spark, str(tmp_path), target, str(tmp_path / folder)
        )
        return sorted(row.mongo_id for row in lines_df.collect())

    assert write_and_ingest("monday", "a") == ["a"]
    assert write_and_ingest("tuesday", "b") == ["a", "b"]
    with pytest.raises(SourceError, match="Line 1 of .*monday/events.json has changed"):
        write_and_ingest("monday", "x", "y")
    assert write_and_ingest("monday", "a", "c") == ["a", "b", "c"]
