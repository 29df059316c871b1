"""Tests for the marts and report metrics against hand-computed values, and for the generated text."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest.mock import patch
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from caderneta.business import DEFAULT_REPORT_DATE as TODAY
from caderneta.models import queries as models
from caderneta.models.books import Books
from caderneta.operators.lineage import materialize
from caderneta.plans import queries as jobs
from caderneta.report import audience, figures, hints, history, periods, queries
from caderneta.sources.tables import SCHEMAS
from tests.support import create_dataframe, rows, write_tables


def make_client_row(
    phone: str | None, name: str, referrer: str | None = None, born: str | None = None
) -> tuple:
    return None, name, phone, born, None, None, referrer


def test_duplicate_prices_and_registrations_cause_join_fanout_in_marts(spark, tmp_path):
    ana = make_client_row("1", "Ana", referrer="9")
    data_dir = write_tables(
        tmp_path,
        raw_precos=[("Corte", "01/01/2026", "40"), ("corte", "01/01/2030", "50")],
        raw_vendas=[
            ("01/06/2026 23:00:00", "Corte", "(1)"),
            (None, "Outro", "balcão"),
            (None, "Corte", None),
        ],
        raw_clientes=[
            ana,
            ana,
            make_client_row("1", "Aninha"),
            make_client_row("-", "Bia"),
            make_client_row(None, "Caio", "1"),
        ],
    )
    assert rows(
        models.mart_dashboard(spark, data_dir),
        "nome",
        "frequencia_visitas",
        "total_gasto_ltv",
    ) == [
        ("ANA", 4, 180),
        ("ANINHA", 2, 90),
        ("BIA", 1, 0),
        ("CAIO", 0, None),
    ]
    assert rows(models.mart_indicacoes(spark, data_dir)) == [
        ("1", "ANINHA", 0, None),
        ("9", "Desconhecido", 4, 540),
    ]
    assert rows(queries.top_horario(spark, data_dir)) == [("Segunda - Noite", 6)]


def test_periods_and_ages_at_year_boundary(spark, tmp_path):
    times = [
        "31/12/2025 0:0:0",
        "31/12/2025 0:0:1",
        "28/12/2025 23:59:59",
        "04/01/2026 23:59:59",
        "31/01/2026 9:0:0",
    ]
    data_dir = write_tables(
        tmp_path,
        raw_vendas=[(time, "Corte", "1") for time in times],
        raw_clientes=[make_client_row("1", "Ana", born="31/12/2008")],
    )
    new_year = date(2026, 1, 1)
    assert rows(
        queries.kpi_periodos(spark, data_dir, new_year),
        "qtd_ontem",
        "qtd_semana",
        "qtd_mes",
    ) == [(1, 3, 2)]
    assert rows(
        queries.segmento_idade(spark, data_dir, new_year), "idade", "faixa_etaria"
    ) == [(18, "Jovem Adulto")]


@pytest.mark.parametrize(
    "query",
    [
        models.stg_vendas,
        models.mart_dashboard,
        queries.kpi_periodos,
        queries.top_horario,
    ],
)
def test_invalid_timestamp_raises_even_for_unmatched_sale(spark, tmp_path, query):
    sale = "31/02/2026 10:00:00", None, None
    data_dir = write_tables(
        tmp_path, raw_vendas=[sale], raw_clientes=[make_client_row("1", "Ana")]
    )
    with pytest.raises(Exception, match="unreadable sale time"):
        query(spark, data_dir).collect()


@pytest.mark.parametrize(
    "goals, price, expected",
    [
        ([], "10", ("undefined", None, None, None, None)),
        (["0", "a definir"], "10", ("undefined", 0, None, None, None)),
        (["100,50"], "10", ("error", None, None, None, None)),
        (["1", "19.99"], "10", ("ok", Decimal("19.99"), Decimal("9.99"), 3, "#ff9800")),
        (["10"], "10", ("ok", 10, 0, 0, "#4caf50")),
        (["50"], "0", ("ok", 50, 50, 0, "#ff9800")),
    ],
)
def test_goal_progress_estimates_remaining_sales_from_rounded_average_ticket(
    spark, tmp_path, goals, price, expected
):
    data_dir = write_tables(
        tmp_path,
        raw_metas=[("6", "2026", goal) for goal in goals],
        raw_precos=[("Corte", None, price)],
        raw_vendas=[
            ("01/06/2026 10:00:00", service, "1")
            for service in ("Corte", "Outro", "Outro")
        ],
    )
    progress_df = queries.meta_atingimento(spark, data_dir)
    assert rows(
        progress_df, "status", "meta", "falta_valor", "cortes_restantes", "cor_barra"
    ) == [expected]


def test_each_run_logs_one_row_of_standard_json(spark, awkward_dir, warehouse):
    for _ in range(2):
        log_df = queries.historico_append(
            spark, awkward_dir, warehouse_dir=warehouse.root
        )
    first, second = (
        metrics_json
        for day, metrics_json in rows(log_df, "data_referencia", "metricas_json")
        if day == TODAY
    )
    assert first == second == json.dumps(json.loads(first))


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_hint_does_not_repeat_last_three_tactics(spark, request, tables):
    books = Books.from_folder(spark, request.getfixturevalue(tables))
    report_df = materialize(figures.compute_from_books(books, TODAY)[0])
    audience_df = materialize(audience.summarize_audience(books.clients, TODAY))
    log_rows, tactics = [], []
    for day in range(4):
        recent_hints_df = history.get_recent_hints(
            create_dataframe(spark, SCHEMAS[history.TABLE], log_rows)
        )
        [(tactic, hint)] = rows(
            hints.write_hints(report_df, audience_df, recent_hints_df),
            "tactic",
            "insight_gerado",
        )
        assert len(hint.splitlines()) == 2 and "meta" in hint.lower()
        log_rows.append((TODAY + timedelta(day), hint, None, datetime(2026, 6, 17)))
        tactics.append(tactic)
    assert len(set(tactics)) == 4


def test_hint_reports_daily_revenue_needed_to_reach_goal(spark, tmp_path):
    sale = "16/06/2026 13:00:00", "Corte", "1"
    data_dir = write_tables(
        tmp_path, raw_metas=[("6", "2026", "1400")], raw_vendas=[sale]
    )
    [(day, tactic, hint)] = rows(queries.report_hint(spark, data_dir))
    assert (day, tactic) == (TODAY, "use_peak_slot")
    assert hint.startswith(
        "Faltam R$ 1400.00 para a meta: R$ 100.00 por dia.\nO pico é Terça - Tarde"
    )


def test_birthday_tactic_has_priority_and_other_tactics_rotate(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_clientes=[(None, "Ana", "1", "01/06/1990", "Sé", "Sim", "2")],
        raw_vendas=[("06/01/2026 13:00:00", "Corte", "1")],
    )
    books = Books.from_folder(spark, data_dir)
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(8)))
    # Use nine business IDs to simulate one business on nine consecutive days.
    report_df = figures.compute_from_books(books, TODAY)[0].withColumn(
        "empresa_id", day_offsets
    )
    report_df = materialize(
        report_df.withColumn(
            "data_referencia", F.date_add("data_referencia", "empresa_id")
        )
    )
    audience_df = audience.summarize_audience(books.clients, TODAY).withColumn(
        "empresa_id", day_offsets
    )
    empty_hints_df = history.get_recent_hints(
        create_dataframe(spark, SCHEMAS[history.BUSINESSES_TABLE], [])
    )
    assert set(
        rows(hints.write_hints(report_df, audience_df, empty_hints_df), "tactic")
    ) == {("birthday_coupon",)}

    non_birthday_hints_df = hints.write_hints(
        report_df, audience_df.withColumn("aniversariantes", F.lit(0)), empty_hints_df
    )
    hints_by_tactic = dict(rows(non_birthday_hints_df, "tactic", "insight_gerado"))
    assert (
        len(hints_by_tactic) == 9
        and "O pico é Terça - Tarde" in hints_by_tactic["use_peak_slot"]
    )


def test_restated_metrics_differ_from_logged_metrics_by_late_arriving_sales(
    spark, tmp_path
):
    def get_restatement_deltas() -> list[tuple]:
        delta_cols = [
            F.col(f"restated_{name}") - F.col(name) for name in periods.PERIOD_COLUMNS
        ]
        return rows(queries.historico_metricas(spark, str(tmp_path)).select(delta_cols))

    times = [
        "01/06/2026 09:00:00",
        "16/06/2026 00:00:00",
        "17/06/2026 09:00:00",
        "20/06/2026 09:00:00",
    ]
    sales = [(time, "Corte", "1") for time in times]
    data_dir = write_tables(
        tmp_path, raw_vendas=sales, raw_precos=[("Corte", None, "40")]
    )
    write_tables(tmp_path, historico_ia=rows(queries.historico_append(spark, data_dir)))
    assert get_restatement_deltas() == [(0, 0, 0, 0, 0, 0)]
    write_tables(tmp_path, raw_vendas=sales[:2])
    assert get_restatement_deltas() == [(40, 1, 40, 1, 80, 2)]


def test_metrics_are_computed_without_materializing_sales(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_vendas=[
            (f"16/06/2026 13:{minute}:00", "Corte", "1") for minute in range(60)
        ],
    )
    with patch.object(figures, "materialize", wraps=materialize) as materialize_spy:
        figures.compute_from_books(Books.from_folder(spark, data_dir), TODAY)
    assert max(call.args[0].count() for call in materialize_spy.call_args_list) == 1


def test_log_audit_counts_missing_days_duplicate_runs_and_invalid_hints(
    spark, tmp_path
):
    logged_hints = [
        (8, "A"),
        (9, None),
        (10, "1\n2\n\n3"),
        (11, "A"),
        (11, "A"),
        (13, "1\n2\n3\n "),
    ]
    logged_hints += [(14, "Dica não gerada."), (15, "a"), (17, "A")]
    log_rows = [
        (1, date(2026, 6, day), hint, None, datetime(2026, 6, day))
        for day, hint in logged_hints
    ]
    log_rows.append((2, date(2026, 6, 18), "A", None, datetime(2026, 6, 18)))
    assert rows(
        queries.report_log_audit(
            spark, write_tables(tmp_path, historico_empresas=log_rows)
        )
    ) == [
        (1, 9, date(2026, 6, 8), TODAY, 2, 1, 2, 1, 2),
        (2, 1, date(2026, 6, 18), date(2026, 6, 18), 0, 0, 0, 0, 0),
    ]


def test_emails_are_well_formed_and_escape_spreadsheet_text(spark, awkward_dir):
    emails = {
        business_id: email
        for business_id, _, *email in rows(jobs.report_email_bodies(spark, awkward_dir))
    }
    assert set(emails) == {1, 2, 3, 4, 9}
    assert emails[1][0] == "Relatório diário: Navalha & <Cia> (17/06)"
    html_trees = {
        business_id: ElementTree.fromstring(body)
        for business_id, (_, body) in emails.items()
    }
    texts = {
        business_id: list(tree.itertext()) for business_id, tree in html_trees.items()
    }
    assert all(tree.find(".//b") is None for tree in html_trees.values())
    assert {"Navalha & <Cia>", "Relatório de 17/06/2026", "Ontem", "Mês Atual"} <= set(
        texts[1]
    )
    assert sum(text in ("Ativo", "Sumido") for text in texts[1]) == 5
    assert {
        "Seu negócio",
        "Sem dados",
        "0 vendas",
        "Meta não definida para este mês.",
    } <= set(texts[9])


def test_prompts_include_per_business_settings_and_hints(spark, awkward_dir, warehouse):
    log_rows = [(1, date(2026, 6, 16), "Abra mais cedo.", None, datetime(2026, 6, 16))]
    history.create_if_missing(
        warehouse,
        earlier=create_dataframe(
            spark, f"empresa_id BIGINT, {SCHEMAS[history.TABLE]}", log_rows
        ),
    )
    prompts = dict(
        rows(jobs.hint_prompts(spark, awkward_dir, warehouse_dir=warehouse.root))
    )
    assert set(prompts) == {1, 2, 3, 4, 9}
    assert prompts[1].startswith(
        'Negócio: Navalha & <Cia>\nRamo: Salão\nTom: "Leve"\n\nNúmeros do dia:\n- Ontem: R$ '
    )
    assert [
        business_id
        for business_id, prompt in prompts.items()
        if "- Abra mais cedo." in prompt
    ] == [1]
    assert (
        "\nClientes: 0\nAniversariantes do mês: 0\n" in prompts[9]
        and "prioridade aos" not in prompts[9]
    )
    assert all(
        heading in prompts[1] for heading in ("Idade média: ", "Faixa principal: ")
    )
