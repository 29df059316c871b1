"""Test the sheet export queries against pure-Python reference implementations."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from caderneta.cli import query_functions
from caderneta.functions.text import UNICODE_SPACES
from caderneta.ingest import client_merge, queries
from caderneta.sources.tables import REQUIRED_COLUMNS
from tests import made_up, plain_exports
from tests.support import (
    assert_same_rows,
    rows,
    submit_selected_checks,
    stopped_before_publishing,
    write_tables,
)


def ingest_quality(exports):
    for export in exports:
        document, num_columns = export.document, len(export.document.header)
        counts = (
            num_columns,
            len(document.kept),
            sum(len(fields) < num_columns for fields in document.kept),
            len(document.rejected),
        )
        yield *export.labels, document.verdict, *(
            counts if document.usable else [None] * 4
        )


def ingest_client_rows(exports):
    for export in exports:
        if export.tab == "clientes":
            yield from ((export.id, export.business, *row) for row in export.rows())


def ingest_rejected_rows(exports):
    return [
        (*export.labels, *rejected)
        for export in exports
        for rejected in export.document.rejected
    ]


def export_missing_columns(exports):
    latest_ids = {export.id for export in plain_exports.latest(exports).values()}
    for export in exports:
        for column in export.missing:
            yield export.id, column, export.business, export.tab, export.id in latest_ids


def quarantine_bad_sales(exports):
    for export in plain_exports.latest(
        [export for export in exports if export.tab == "vendas"]
    ).values():
        for timestamp, service, phone in export.rows():
            violations = {
                "bad_time": timestamp is not None
                and not plain_exports.is_time(timestamp),
                "no_time": timestamp is None,
                "no_service": not (service or "").strip(UNICODE_SPACES),
                "no_phone": not re.search("[0-9]", phone or ""),
            }
            if reason := next(filter(violations.get, violations), None):
                yield export.business, export.id, timestamp, service, phone, reason


def export_changes(exports):
    previous_snapshots = {}
    for export in exports:
        if export.document.usable and export.tab in REQUIRED_COLUMNS:
            current = Counter(export.document.rows(REQUIRED_COLUMNS[export.tab]))
            previous_id, previous = previous_snapshots.get(
                (export.business, export.tab), (None, Counter())
            )
            previous_snapshots[export.business, export.tab] = export.id, current
            yield *export.labels, previous_id, (current - previous).total(), (
                previous - current
            ).total(), (current & previous).total()


def merge_client_exports(exports):
    clients, last_applied = {}, {}
    for export in exports:
        if export.tab == "clientes" and export.document.usable:
            last_applied[export.business], candidates_by_key = export.id, defaultdict(
                list
            )
            for phone, *attributes in export.document.rows(
                ("telefone", "nome", "bairro")
            ):
                if key := re.sub("[^0-9]", "", phone or ""):
                    normalized = [
                        value and value.strip(UNICODE_SPACES).upper()
                        for value in attributes
                    ]
                    candidates_by_key[export.business, key].append(normalized)
            for key, candidates in candidates_by_key.items():
                selected = max(
                    candidates,
                    key=lambda attributes: [
                        (value is not None, value) for value in attributes
                    ],
                )
                clients[key] = (
                    *selected,
                    clients[key][2] if key in clients else export.id,
                    export.id,
                )
    return [
        (*key, *state, state[3] != last_applied[key[0]])
        for key, state in clients.items()
    ]


def stream_export_ingest(exports):
    exports_by_sheet = defaultdict(list)
    for export in exports:
        exports_by_sheet[export.business, export.tab].append(export)
    for sheet_key, history in exports_by_sheet.items():
        usable = [export for export in history if export.document.usable]
        current = (
            (usable[-1].id, len(usable[-1].document.kept)) if usable else (None, None)
        )
        yield *sheet_key, len(history), len(history) - len(usable), sum(
            not export.document.kept for export in usable
        ), *current


EXPECTED = {
    "ingest_quality": ingest_quality,
    "ingest_client_rows": ingest_client_rows,
    "ingest_rejected_rows": ingest_rejected_rows,
    "export_missing_columns": export_missing_columns,
    "quarantine_bad_sales": quarantine_bad_sales,
    "export_changes": export_changes,
    "merge_client_exports": merge_client_exports,
    "stream_export_ingest": stream_export_ingest,
    "ingest_sheets": plain_exports.load_statuses,
}


def assert_matches_reference(result_df, query_name, data_dir):
    assert_same_rows(
        rows(result_df), EXPECTED[query_name](plain_exports.read(data_dir))
    )


@pytest.fixture(scope="module")
def export_checks(request, spark, shuffling_spark, sample_dir, awkward_dir, empty_dir):
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (shuffling_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(dataset: str, query_name: str) -> None:
        session, data_dir = inputs[dataset]
        assert_matches_reference(
            query_functions()[query_name](session, data_dir), query_name, data_dir
        )

    yield from submit_selected_checks(request, check_query, "tables", "name")


@pytest.mark.parametrize("name", EXPECTED)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_implementation(export_checks, tables, name):
    export_checks[tables, name].result()


def test_very_long_field_is_not_truncated(spark, tmp_path):
    long_value = 'linha, com "aspas"\r\n' * 50_000
    text = (
        'nome,telefone\r\n"'
        + long_value.replace('"', '""')
        + '",011\r\n'
        + "\r\n" * 50_000
    )
    data_dir = write_tables(
        tmp_path, sheet_exports=[(1, 1, "clientes", datetime(2026, 6, 17), text)]
    )
    assert rows(queries.ingest_client_rows(spark, data_dir), "nome", "telefone") == [
        (long_value, "011")
    ]


def test_union_of_clean_and_quarantined_sales_equals_parsed_records(
    spark, awkward_dir, warehouse
):
    quarantined_df = queries.quarantine_bad_sales(spark, awkward_dir, warehouse.root)
    latest_exports = plain_exports.latest(
        [export for export in plain_exports.read(awkward_dir) if export.tab == "vendas"]
    )
    expected = [
        (export.business, export.id, *row)
        for export in latest_exports.values()
        for row in export.rows()
    ]
    assert_same_rows(
        rows(quarantined_df.drop("reason")) + rows(warehouse.read("clean_sales")),
        expected,
    )


def test_client_merge_handles_backlog_crash_and_late_arriving_export(
    spark, tmp_path, warehouse
):
    def make_export(day: int, phones: str) -> tuple:
        text = "telefone,nome\n" + "".join(f"{phone},dia {day}\n" for phone in phones)
        return 100 - day, 1, "clientes", datetime(2026, 6, 1) + timedelta(day), text

    backlog = [make_export(day, "12" if day % 2 else "13") for day in range(1, 4)]
    data_dir = write_tables(tmp_path, sheet_exports=backlog)
    with stopped_before_publishing(client_merge.LEDGER_TABLE):
        queries.merge_client_exports(spark, data_dir, warehouse.root)
    queries.merge_client_exports(spark, data_dir, warehouse.root)
    version_before = warehouse.table(client_merge.CLIENTS_TABLE).manifest().version

    write_tables(tmp_path, sheet_exports=[make_export(0, "14")])
    merged_df = queries.merge_client_exports(spark, data_dir, warehouse.root)
    assert_matches_reference(merged_df, "merge_client_exports", data_dir)
    assert (
        warehouse.table(client_merge.CLIENTS_TABLE).manifest().version
        == version_before + 1
    )


def test_long_backlog_is_merged_in_daily_batches_writing_only_changed_rows(
    spark, tmp_path, warehouse
):
    def make_export(day: int) -> tuple:
        unchanged_rows = "".join(f"{phone},Ana\n" for phone in range(100, 150))
        return (
            day,
            1,
            "clientes",
            datetime(2026, 6, day),
            f"telefone,nome\n{unchanged_rows}{day},Visita\n",
        )

    data_dir = write_tables(tmp_path, sheet_exports=map(make_export, range(1, 11)))
    merged_df = queries.merge_client_exports(spark, data_dir, warehouse.root)
    assert_matches_reference(merged_df, "merge_client_exports", data_dir)
    table_path = f"{warehouse.root}/{client_merge.CLIENTS_TABLE}"
    data_folders = warehouse.table(client_merge.CLIENTS_TABLE).manifest().folders
    assert [
        len(pq.read_table(f"{table_path}/{folder}")) for folder in data_folders
    ] == [51] + 9 * [2]


def test_alert_messages_identify_business_and_issue(spark, awkward_dir):
    alerts_df = queries.alert_messages(spark, awkward_dir)
    assert rows(
        alerts_df.filter("level = 'error'").select("empresa_id").distinct()
    ) == list(zip((5, 6, 7, 8, 10, 11)))
    assert (
        alerts_df.filter(
            "empresa_id = 9 AND event = 'empty' AND level = 'warning'"
        ).count()
        == 4
    )
    expected_text = "*🚨 FALHA CRÍTICA: Seu negócio*\n\nNa aba metas falta: meta."
    assert (7, "build", expected_text) in rows(
        alerts_df, "empresa_id", "stage", "chat_text"
    )


def test_alert_messages_report_every_issue_for_a_business(spark, tmp_path):
    tabs = {
        "clientes": made_up.HTML_PAGE,
        "vendas": "data_hora\nontem\na,b",
        "precos": "servico,data_criacao,valor",
    }
    exports = [
        (export_id, 1, tab, datetime(2026, 6, 17), text)
        for export_id, (tab, text) in enumerate(tabs.items())
    ]
    alerts_df = queries.alert_messages(
        spark, write_tables(tmp_path, sheet_exports=exports)
    )
    assert rows(alerts_df, "aba", "level", "message") == [
        (
            "clientes",
            "error",
            "A aba clientes veio como página HTML; confira o link e o compartilhamento.",
        ),
        ("metas", "error", "A aba metas não foi exportada."),
        ("precos", "warning", "A aba precos está sem linhas."),
        ("vendas", "error", "Na aba vendas falta: servico."),
        ("vendas", "error", "Na aba vendas falta: telefone."),
        ("vendas", "error", "Vendas com data_hora ilegível: 1, por exemplo 'ontem'."),
        (
            "vendas",
            "warning",
            "Linhas da aba vendas ignoradas por terem campos demais: 1.",
        ),
    ]
