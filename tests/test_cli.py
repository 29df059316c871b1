"""Test the CLI subcommands, running them in sequence as a scheduler would."""

import pytest

from caderneta.cli import main
from caderneta.plans import report
from tests.support import rows, write_csv_folders


def test_load_build_and_report_share_data_through_warehouse(spark, warehouse, tmp_path):
    write_csv_folders(
        tmp_path,
        vendas=["data_hora,servico,telefone\n02/01/2027 10:00:00,Corte,1\n"],
        precos=['servico,data_criacao,valor\nCorte,,"42,50"\n'],
    )
    (tmp_path / "settings.json").write_text(
        '{\n  "nome_empresa": "Tesoura de Ouro"\n}\n'
    )
    warehouse_args = ["--warehouse", warehouse.root, "--database", "tesoura"]
    date_args = ["--date", "2027-01-03"]
    main(["load", *warehouse_args, "--csv", str(tmp_path)], spark)
    main(["build", *warehouse_args, *date_args], spark)
    main(["report", *warehouse_args, *date_args], spark)
    main(
        [
            "report",
            *warehouse_args,
            *date_args,
            "--settings",
            str(tmp_path / "settings.json"),
        ],
        spark,
    )

    assert rows(spark.table("tesoura.mart_financeiro")) == [(42.5, 42.5, "corte", 1)]
    assert spark.table("tesoura.historico_ia").count() == 1
    [(subject, body)] = rows(
        warehouse.read(report.EMAILS_TABLE), "subject", "html_body"
    )
    assert subject == "Relatório diário: Tesoura de Ouro (03/01)" and "R$ 42.50" in body


def test_daily_all_succeeds_without_exports(spark, empty_dir, warehouse):
    main(["daily-all", "--warehouse", warehouse.root, "--data", empty_dir], spark)
    assert (
        warehouse.read(report.EMAILS_TABLE).isEmpty()
        and warehouse.read("mart_dashboard").isEmpty()
    )


def test_query_uses_date_argument_and_writes_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "kpi_periodos",
            "--data",
            awkward_dir,
            "--date",
            "2020-01-01",
            "--output",
            output_path,
        ],
        spark,
    )
    assert rows(spark.read.parquet(output_path), "qtd_mes") == [(0,)]


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nada", "--data", "anywhere"])
    assert "mart_dashboard" in capsys.readouterr().err
