"""Test loading folders of CSV files. The malformed files used here are synthetic."""

import gzip
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from caderneta import alerts
from caderneta.functions.csv_text import MISSING_VALUE_TOKENS
from caderneta.plans import load
from caderneta.sources import exports
from caderneta.sources.csv_folders import InvalidExportError, open_folder
from caderneta.sources.tables import RAW_TABLES, TAB_COLUMNS
from caderneta.sources.warehouse import Warehouse
from tests import made_up
from tests.plain_exports import Document
from tests.support import assert_same_rows, create_dataframe, rows, write_csv_folders

HEADER = "data_hora,servico,telefone"
EDGE_CASE_RECORDS = [
    "1,2,3",
    "6,7,8,",
    "4,5",
    "",
    " \t",
    '"x, y","q""q","l1\nl2"',
    '"m,n","o","p",',
    '" a ", b ,007',
    ",,",
    "7",
    '"crlf\r\ninside","\n\n",""""',
    'C:\\,"back\\",5" largo',
    '#1, "not quoted",x"y"',
    '"long\nrecord",b,c,"d""e"',
    '""',
    '"\0""\0",\0,x',
    HEADER,
    *(f'{token},"{token}", {token}' for token in MISSING_VALUE_TOKENS),
]


def assert_load_matches_reference(warehouse, files: dict[str, list[str]]) -> None:
    for tab, csv_texts in files.items():
        documents = [Document(text) for text in csv_texts]
        expected_valid = [
            row for document in documents for row in document.rows(TAB_COLUMNS[tab])
        ]
        assert_same_rows(rows(warehouse.read(RAW_TABLES[tab])), expected_valid)
        expected_rejected = [
            record for document in documents for record in document.rejected
        ]
        assert_same_rows(
            rows(warehouse.read(f"rejected_{tab}").drop("file")), expected_rejected
        )


@pytest.mark.parametrize(
    "start", ["", made_up.BYTE_ORDER_MARK, "\n \n"], ids=["plain", "marked", "blank"]
)
def test_edge_case_records_match_reference_parser(warehouse, tmp_path, start):
    csv_texts = [
        start + eol.join([HEADER, *EDGE_CASE_RECORDS]) + suffix
        for eol in ("\n", "\r\n")
        for suffix in ("", eol)
    ]
    files = {
        "vendas": [
            *csv_texts,
            start
            + '"TELEFONE",servico,obs,"Data_Hora"\r\n1,2,3,"4"\r\n5,6\n7,8,9,10,11',
        ]
    }
    load.load_csv_folders(warehouse, write_csv_folders(tmp_path, **files))
    assert_load_matches_reference(warehouse, files)


def test_file_larger_than_input_split_is_read_intact(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    warehouse, rng = Warehouse(session), Random(7)
    multiline_records = [
        'a,"' + 'x,""y""\n\n' * 200 + '",c',
        '"' + "z" * 2000 + '\r"',
        '"\n","\n","\n","\n"',
    ]
    records = rng.choices(EDGE_CASE_RECORDS, k=30_000) + 150 * multiline_records
    rng.shuffle(records)
    files = {
        "vendas": [
            "".join(
                record + rng.choice(["\n", "\r\n"]) for record in [HEADER, *records]
            )
        ]
    }
    load.load_csv_folders(warehouse, write_csv_folders(tmp_path, **files))
    assert_load_matches_reference(warehouse, files)


@pytest.mark.parametrize("stray", ['2,"corte,22', '2,corte,"22', '"2,corte,22'])
@pytest.mark.parametrize("later", ["500,corte,5", '500,"corte",5'])
def test_unclosed_quote_fails_load_instead_of_dropping_records(
    warehouse, tmp_path, stray, later
):
    records = [f"{number},corte,{number}" for number in range(1000)]
    records[1], records[500] = stray, later
    with pytest.raises(
        InvalidExportError, match=f"export%200.csv has an unclosed quote .* '{stray}"
    ):
        load.load_csv_folders(
            warehouse,
            write_csv_folders(tmp_path, vendas=["\n".join([HEADER, *records])]),
        )
    assert not warehouse.table("raw_vendas").exists()


def test_malformed_quotes_within_line_match_sheet_export_parsing(
    spark, warehouse, tmp_path
):
    text = f'{HEADER}\n8,"corte" ,88\n9,"a"b"c",99\n'
    load.load_csv_folders(warehouse, write_csv_folders(tmp_path, vendas=[text]))
    export_df = exports.kept_rows(
        create_dataframe(spark, "conteudo string", [(text,)]), TAB_COLUMNS["vendas"]
    )
    assert (
        rows(warehouse.read("raw_vendas"))
        == rows(export_df)
        == [("8", '"corte" ', "88"), ("9", 'a"b"c', "99")]
    )


@pytest.mark.parametrize(
    "widths", [[502], [501, 502, 503, 505], [501, 20_481, 200_000]], ids=str
)
def test_rejects_very_wide_records_and_loads_valid_ones(warehouse, tmp_path, widths):
    wide_records = [
        first_field + "," * (width - 1)
        for width in widths
        for first_field in ("", '"a,\n""b"')
    ]
    files = {
        "vendas": [
            "\n".join([HEADER, "1,2,3", *wide_records, "4,5,6"]),
            f"{HEADER}\n7,8,9",
        ]
    }
    load.load_csv_folders(warehouse, write_csv_folders(tmp_path, **files))
    assert rows(warehouse.read("raw_vendas")) == [
        ("1", "2", "3"),
        ("4", "5", "6"),
        ("7", "8", "9"),
    ]
    expected_rejected = [
        (3, width, record) for width, record in zip(sorted(2 * widths), wide_records)
    ]
    assert_same_rows(
        rows(warehouse.read("rejected_vendas").drop("file")), expected_rejected
    )


def test_gzipped_export_stays_compressed_in_scratch_and_raw_tables(
    warehouse, tmp_path, monkeypatch
):
    def get_codecs(df) -> set[str]:
        footers = [pq.read_metadata(file) for file in df.inputFiles()]
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    def open_folder_spy(*args):
        folder = open_folder(*args)
        scratch_codecs.update(get_codecs(folder.records))
        return folder

    text = "\n".join([HEADER, *EDGE_CASE_RECORDS])
    folders = write_csv_folders(tmp_path)
    scratch_codecs = set()
    Path(folders["vendas"], "zipped.csv.gz").write_bytes(gzip.compress(text.encode()))
    monkeypatch.setattr(load, "open_folder", open_folder_spy)
    load.load_csv_folders(warehouse, folders)
    assert_load_matches_reference(warehouse, {"vendas": [text]})
    assert scratch_codecs == get_codecs(warehouse.read("raw_vendas")) == {"ZSTD"}


def test_very_wide_header_is_supported(warehouse, tmp_path):
    text = (
        "".join(f"extra{index}," for index in range(498))
        + HEADER
        + "\n"
        + "," * 498
        + "1,2,3"
    )
    load.load_csv_folders(warehouse, write_csv_folders(tmp_path, vendas=[text]))
    assert rows(warehouse.read("raw_vendas")) == [("1", "2", "3")]


def test_trailing_carriage_return_in_quoted_last_field_is_preserved(
    warehouse, tmp_path
):
    load.load_csv_folders(
        warehouse,
        write_csv_folders(tmp_path, vendas=[f'{HEADER}\na,b,"c\r"\nd,e,f\r\n']),
    )
    assert rows(warehouse.read("raw_vendas"), "telefone") == [("c\r",), ("f",)]


def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    rng = Random(8)
    files = {
        "clientes": [
            made_up.build_messy_csv(rng, "clientes", made_up.clients(rng, 9))
            for _ in range(25)
        ],
        "vendas": [
            made_up.build_messy_csv(rng, "vendas", made_up.sales(rng, 9))
            for _ in range(25)
        ],
    }
    load.load_csv_folders(warehouse, write_csv_folders(tmp_path, **files))
    assert_load_matches_reference(warehouse, files)


def test_empty_inputs_and_missing_columns_are_loaded_with_a_warning(
    warehouse, tmp_path
):
    folders = write_csv_folders(
        tmp_path,
        vendas=[f"{HEADER}\nhoje,Pé,\na,b,c,d"],
        precos=["servico,valor\nCorte,40"],
    )
    for _ in range(2):
        load.load_csv_folders(warehouse, folders)
    assert rows(warehouse.read(alerts.TABLE), "level", "message") == [
        ("warning", f"files in {folders['precos']} lack the columns data_criacao"),
        ("warning", "raw_clientes is empty"),
        ("warning", "raw_metas is empty"),
        (
            "warning",
            "records with too many fields were skipped: 1, see rejected_vendas",
        ),
    ]
    column_stats = rows(load.summarize_loaded_columns(warehouse))
    assert len(column_stats) == 16 and warehouse.read("historico_ia").isEmpty()
    assert {
        ("raw_vendas", "servico", 1, 1, 0, 2),
        ("raw_precos", "data_criacao", 1, 0, 1, 0),
        ("raw_metas", "mes", 0, 0, 0, 0),
    } <= set(column_stats)


@pytest.mark.parametrize(
    "text, problem",
    [(made_up.HTML_PAGE, "HTML page"), (" \n", "no file with a header")],
)
def test_invalid_export_fails_before_any_table_is_overwritten(
    warehouse, tmp_path, text, problem
):
    folders = write_csv_folders(tmp_path, metas=[text])
    with pytest.raises(InvalidExportError, match=problem):
        load.load_csv_folders(warehouse, folders)
    assert rows(warehouse.read(alerts.TABLE), "stage", "level") == [("load", "error")]
    assert not any(
        Path(warehouse.root, table).exists() for table in RAW_TABLES.values()
    )
