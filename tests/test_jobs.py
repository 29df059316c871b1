"""Tests for the load, build and report jobs: published output, error handling and recovery from interruptions."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from caderneta import alerts
from caderneta.business import DEFAULT_REPORT_DATE as TODAY
from caderneta.models.books import Books
from caderneta.plans import build, daily, notify, report
from caderneta.plans.incremental import MonthlySales, IncrementalDashboard
from caderneta.plans.report import ReportOptions
from caderneta.report import hints, history, leaders
from caderneta.sources.csv_folders import InvalidExportError
from caderneta.sources.exports import read_exports
from caderneta.sources.settings import read_settings
from caderneta.sources.tables import RAW_TABLES, TAB_COLUMNS, read_table
from caderneta.sources.warehouse import MissingTableError, Warehouse
from tests import made_up, plain_exports
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql_definition,
    create_dataframe,
    rows,
    stopped_before_publishing,
    write_csv_folders,
    write_tables,
)

MARTS = [name for name in build.MODELS if name.startswith("mart_")]


@pytest.fixture
def small_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "small",
        raw_clientes=[(None, "Ana", "1", None, "Sé", "Sim", "2")],
        raw_vendas=[("16/06/2026 10:00:00", "Corte", "1")],
        raw_precos=[("Corte", None, "40")],
        raw_metas=[("6", "2026", "100")],
    )


def test_daily_run_resumes_idempotently_after_interruptions(spark, warehouse, tmp_path):
    tables = made_up.generate_edge_case_tables()
    for name in RAW_TABLES.values():
        tables[name] = [tuple(cell or None for cell in row) for row in tables[name]]
    data_dir = write_tables(tmp_path / "tables", **tables)
    csv_by_tab = {
        tab: [made_up.build_csv(TAB_COLUMNS[tab], tables[name])]
        for tab, name in RAW_TABLES.items()
    }
    folders = write_csv_folders(tmp_path, **csv_by_tab)
    history.create_if_missing(
        warehouse, earlier=read_table(spark, data_dir, history.TABLE)
    )

    for table in ("raw_vendas", "mart_indicacoes", history.TABLE):
        with stopped_before_publishing(table):
            daily.run_daily(warehouse, folders, ReportOptions(TODAY))
    for _ in range(2):
        daily.run_daily(warehouse, folders, ReportOptions(TODAY))

    for name in build.MODELS:
        assert warehouse.table(name).manifest().version == 1
        assert_matches_sql_definition(warehouse.read(name), name, data_dir)
    assert_matches_sql_definition(
        warehouse.read(report.VIPS_TABLE), "top_clientes", data_dir
    )
    assert_matches_sql_definition(
        warehouse.read(report.BRIEFING_TABLE), "contexto_relatorio", data_dir
    )
    assert_matches_sql_definition(
        warehouse.read(history.TABLE), "historico_append", data_dir
    )


def test_failed_stage_records_error_and_corrected_input_is_reloaded(
    warehouse, tmp_path
):
    def run_pipeline(sales_csv: str) -> None:
        daily.run_daily(
            warehouse,
            write_csv_folders(tmp_path, vendas=[sales_csv]),
            ReportOptions(TODAY),
        )

    with pytest.raises(InvalidExportError, match="lack the columns telefone"):
        run_pipeline("data_hora,servico\n")
    with pytest.raises(Exception, match="unreadable sale time: ontem"):
        run_pipeline("data_hora,servico,telefone\nontem,Corte,1")
    assert not any(
        warehouse.table(name).exists() for name in [*MARTS, report.FIGURES_TABLE]
    )
    errors = dict(
        rows(warehouse.read(alerts.TABLE).filter("level = 'error'"), "stage", "message")
    )
    assert set(errors) == {"load", "build"} and "ontem" in errors["build"]

    run_pipeline("data_hora,servico,telefone\n16/06/2026 10:00:00,Corte,1")
    assert rows(daily.summarize_run(warehouse)) == [
        (TODAY, 1, 0, 1, 0, 0, 0, 1, "Indefinido", "Terça - Manhã", "Nenhum", None, 1)
    ]


def test_selective_build_includes_models_required_for_consistency(
    spark, warehouse, small_dir
):
    build.build(
        Books.from_folder(spark, small_dir), warehouse, TODAY, ["mart_indicacoes"]
    )
    assert {name for name in build.MODELS if warehouse.table(name).exists()} == {
        "mart_indicacoes",
        "mart_dashboard",
    }
    assert rows(warehouse.read("mart_indicacoes")) == [("2", "Desconhecido", 1, 40)]
    with pytest.raises(ValueError, match="unknown models: mart_nada"):
        build.build(
            Books.from_folder(spark, small_dir), warehouse, TODAY, ["mart_nada"]
        )


def test_missing_raw_column_fails_build_before_publishing_marts(
    spark, warehouse, small_dir
):
    with pytest.raises(AnalysisException, match="bairro"):
        build.build(
            Books(lambda name: read_table(spark, small_dir, name).drop("bairro")),
            warehouse,
            TODAY,
        )
    assert not any(warehouse.table(name).exists() for name in MARTS)


def test_report_requires_only_sales_and_dashboard(spark, warehouse, small_dir):
    with pytest.raises(MissingTableError):
        report.publish_report(warehouse, ReportOptions(TODAY))

    build.build(
        Books.from_folder(spark, small_dir),
        warehouse,
        TODAY,
        ["stg_vendas", "mart_dashboard", "stg_metas"],
    )
    for file in Path(warehouse.root, "stg_metas").rglob("*.parquet"):
        # Simulate a corrupt Parquet file.
        file.write_bytes(b"damaged")
    logged_at = datetime(2026, 6, 17, 8, 5)
    metrics_df = report.publish_report(warehouse, ReportOptions(TODAY, logged_at))
    assert rows(
        metrics_df,
        "valor_mes",
        "top_bairro",
        "top_horario",
        "top_indicador",
        "meta_status",
    ) == [(40, "SÉ", "N/A", "N/A", "error")]
    assert rows(warehouse.read(alerts.TABLE), "level") == [
        ("error",),
        ("warning",),
        ("warning",),
        ("warning",),
    ]
    assert rows(history.read(warehouse), "insight_gerado", "criado_em") == [
        (history.NO_HINT, logged_at)
    ]


def test_rerun_completes_report_after_transient_mart_read_error(
    spark, warehouse, small_dir
):
    build.build(Books.from_folder(spark, small_dir), warehouse, TODAY)
    # Simulate a transient read error.
    with patch.object(
        leaders, "best_slot", side_effect=MissingTableError("storage is away")
    ):
        assert rows(
            report.publish_report(warehouse, ReportOptions(TODAY)), "top_horario"
        ) == [("N/A",)]
    assert rows(
        report.publish_report(warehouse, ReportOptions(TODAY)), "top_horario"
    ) == [("Terça - Manhã",)]
    assert_matches_sql_definition(
        warehouse.read(report.BRIEFING_TABLE), "contexto_relatorio", small_dir
    )
    assert history.read(warehouse).count() == 1


def test_failed_report_queues_alert_with_cause(spark, warehouse):
    settings_df = create_dataframe(spark, "nome_empresa string", [("Navalha",)])
    assert notify.queue_alerts(warehouse, settings_df).isEmpty()
    with pytest.raises(MissingTableError):
        report.publish_report(warehouse, ReportOptions(TODAY))
    [(text,)] = rows(notify.queue_alerts(warehouse, settings_df), "chat_text")
    assert text.startswith(
        "*🚨 FALHA CRÍTICA: Navalha*\n\nErro SQL: MissingTableError: table stg_vendas"
    )


def test_new_export_does_not_duplicate_records_of_other_businesses(
    spark, warehouse, tmp_path
):
    def build_exports(business_id: int, **overrides: str) -> list[tuple]:
        csv_by_tab = {
            tab: ",".join(columns) + "\n1/1/2026 1:00:00"
            for tab, columns in TAB_COLUMNS.items()
        }
        tabs = enumerate((csv_by_tab | overrides).items(), start=10 * business_id)
        return [
            (export_id, business_id, tab, datetime(2026, 6, 17), text)
            for export_id, (tab, text) in tabs
        ]

    def run_pipeline(new_exports: list[tuple]) -> None:
        data_dir = write_tables(tmp_path, sheet_exports=new_exports)
        daily.run_all_businesses(
            warehouse, read_exports(spark, data_dir), ReportOptions(TODAY)
        )

    def queue_alerts() -> list[tuple]:
        return rows(
            notify.queue_alerts(warehouse, read_settings(spark, str(tmp_path))),
            "empresa_id",
            "aba",
            "event",
        )

    invalid_exports = [
        *build_exports(2, precos=""),
        *build_exports(3, metas="mes,ano,meta\n1,2,3,4"),
        *build_exports(4, metas="mes\n1"),
    ]
    with stopped_before_publishing(daily.OUTCOMES_TABLE):
        run_pipeline([*build_exports(1), *invalid_exports])
    initial_alerts = [
        (2, "precos", "failed"),
        (3, "metas", "empty"),
        (3, "metas", "skipped_records"),
        (4, None, "failed"),
    ]
    assert queue_alerts() == initial_alerts

    run_pipeline(
        [(99, 2, "precos", datetime(2026, 6, 17, 9), "servico,data_criacao,valor")]
    )
    assert rows(history.read(warehouse), "empresa_id") == [(1,), (2,), (3,)]
    assert (
        warehouse.read(report.BRIEFING_TABLE)
        .filter(F.col("line").contains(history.NO_HINT))
        .isEmpty()
    )
    with stopped_before_publishing(notify.OUTBOX_TABLE):
        queue_alerts()
    assert queue_alerts() == queue_alerts() == [(2, "precos", "empty"), *initial_alerts]


def expected_outcome(
    exports: list[plain_exports.Export], folder: Path
) -> tuple[str, str | None]:
    """Return a business's expected status and the folder its raw tables were written to (None on failure)."""
    if any(
        status == "failed" for *_, status, _ in plain_exports.load_statuses(exports)
    ):
        return "ingest_failed", None
    latest_by_tab = {
        export.tab: export for export in exports if export.tab in TAB_COLUMNS
    }
    sale_times = [
        time for time, *_ in latest_by_tab["vendas"].rows() if time is not None
    ]
    if any(export.missing for export in latest_by_tab.values()) or not all(
        map(plain_exports.is_time, sale_times)
    ):
        return "build_failed", None
    return "reported", write_tables(
        folder,
        **{RAW_TABLES[tab]: export.rows() for tab, export in latest_by_tab.items()},
    )


def assert_business_reports_isolated(
    warehouse: Warehouse, data_dir: str, scratch_dir: Path
) -> list[str]:
    summary = daily.summarize_businesses(
        warehouse, read_settings(warehouse.spark, data_dir)
    ).collect()
    published = {name: rows(warehouse.read(name)) for name in build.MODELS}
    published["top_clientes"] = rows(warehouse.read(report.VIPS_TABLE))
    exports = plain_exports.read(data_dir)
    assert sorted(row.empresa_id for row in summary) == sorted(
        {export.business for export in exports}
    )
    for business_id, _, status, *metrics in summary:
        business_exports = [
            export for export in exports if export.business == business_id
        ]
        expected_status, business_dir = expected_outcome(
            business_exports, scratch_dir / str(business_id)
        )
        assert status == expected_status
        if not business_dir:
            assert set(metrics) == {None}
            continue
        [totals] = (
            run_sql_definition("mart_financeiro", business_dir)
            .select("total_vendas", "faturamento_total")
            .fetchall()
        )
        [report_metrics] = (
            run_sql_definition("daily_report", business_dir)
            .select(*summary[0].__fields__[5:])
            .fetchall()
        )
        assert tuple(metrics) == totals + report_metrics
        for name, table_rows in published.items():
            assert_same_rows(
                [row[1:] for row in table_rows if row[0] == business_id],
                run_sql_definition(name, business_dir).fetchall(),
            )
    return sorted({row.status for row in summary})


def test_businesses_are_isolated_and_failure_preserves_existing_models(
    shuffling_spark, tmp_path
):
    spark = shuffling_spark
    data_dir = write_tables(tmp_path / "tables", **made_up.generate_edge_case_tables())
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with stopped_before_publishing(daily.OUTCOMES_TABLE):
        daily.run_all_businesses(
            warehouse, read_exports(spark, data_dir), ReportOptions(TODAY)
        )
    daily.run_all_businesses(
        warehouse, read_exports(spark, data_dir), ReportOptions(TODAY)
    )
    statuses = assert_business_reports_isolated(warehouse, data_dir, tmp_path)
    assert statuses == ["build_failed", "ingest_failed", "reported"]
    assert rows(history.read(warehouse), "empresa_id") == [(1,), (2,), (3,), (4,), (9,)]
    assert (
        warehouse.read(alerts.TABLE)
        .filter(F.col("event") != alerts.SKIPPED_RECORDS)
        .count()
        == 10
    )

    def read_second_business_rows() -> list:
        return [
            rows(warehouse.read(name).filter("empresa_id = 2"))
            for name in ["raw_vendas", "raw_metas", *MARTS]
        ]

    rows_before = read_second_business_rows()
    tomorrow = datetime(2026, 6, 18)
    write_tables(
        tmp_path / "tables",
        sheet_exports=[(2000, 2, "vendas", tomorrow, made_up.HTML_PAGE)],
    )
    options = ReportOptions(
        tomorrow.date(),
        hint_writer=hints.write_hints,
        settings=read_settings(spark, data_dir),
    )
    daily.run_all_businesses(warehouse, read_exports(spark, data_dir), options)
    assert read_second_business_rows() == rows_before
    assert rows(warehouse.read(report.EMAILS_TABLE), "empresa_id") == [
        (1,),
        (3,),
        (4,),
        (9,),
    ]
    assert history.read(warehouse).count() == 9


def test_incremental_dashboard_matches_full_rebuild_after_interruptions_and_replays(
    either_spark, awkward_dir
):
    books = Books.from_folder(either_spark, awkward_dir)
    dashboard = IncrementalDashboard(Warehouse(either_spark))
    initial_batch, *later_batches = (
        books.priced_sales.filter(F.pmod(F.hash("data_venda"), 3) == bucket)
        for bucket in range(3)
    )
    is_new_client = (F.hash("indicacao", "tel_indicacao") % 2 == 0) | (
        F.hash("cliente_id") % 3 == 0
    )
    existing_clients_df = books.clients.filter(~is_new_client)
    new_clients_df = books.clients.filter(is_new_client)
    dashboard.start(existing_clients_df, initial_batch)
    with stopped_before_publishing("running_dashboard"):
        dashboard.merge_sales(later_batches[1], "sales 1")
    for batch_index in (1, 0, 1):
        dashboard.start(existing_clients_df, initial_batch)
        dashboard.merge_sales(later_batches[batch_index], f"sales {batch_index}")
        dashboard.merge_clients(new_clients_df, 1)
    assert_matches_sql_definition(dashboard.read(TODAY), "mart_dashboard", awkward_dir)


def test_refresh_overwrites_only_selected_months(spark, warehouse, tmp_path):
    def build_sales(folder: str, *days: str | None):
        sales_rows = [(day and f"{day}/2026 00:00:00", "Corte", "1") for day in days]
        data_dir = write_tables(
            tmp_path / folder,
            raw_vendas=sales_rows,
            raw_precos=[("Corte", None, "0,5")],
        )
        return Books.from_folder(spark, data_dir).priced_sales

    table = MonthlySales(warehouse)
    corrected_df = build_sales("second", "29/04", "28/04", "01/05", "31/05", "01/07")
    table.load(build_sales("first", "30/04", "01/05", "01/06", None), load_no=1)
    with stopped_before_publishing("sales_by_month"):
        table.refresh(corrected_df, 2, first_month=date(2026, 5, 1))
    assert rows(table.totals(), "qtd", "load_no") == [(1, 1)] * 4
    for _ in range(2):
        table.refresh(corrected_df, 2, first_month=date(2026, 5, 1))
    unit_price = Decimal("0.5")
    assert rows(table.totals()) == [
        (date(2026, 4, 1), 1, unit_price, 1),
        (date(2026, 5, 1), 2, 1, 2),
        (date(2026, 7, 1), 1, unit_price, 2),
        (None, 1, unit_price, 1),
    ]
