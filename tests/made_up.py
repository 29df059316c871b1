"""Small test tables covering edge cases. All names, phone numbers and malformed text are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from caderneta.sources.tables import TAB_COLUMNS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
HTML_PAGE = '<!DOCTYPE html>\n<html lang="pt"><body>Entrar, por favor</body></html>\n'

COUNTER_PHONE = "00000000000"
_PHONES = [f"119000000{number:02d}" for number in range(40)]
_EDGE_CASE_PHONES = [
    None,
    "sem telefone",
    " ",
    "２０９",
    "+55 11 90000-0001",
    "11900000002.0",
    "7",
]
_SERVICES = [
    "Corte",
    " CORTE ",
    f"corte{NO_BREAK_SPACE}",
    "corte\t",
    "Barba",
    "barba",
    "Pézinho",
    "pezinho",
    "Luzes",
    "Estorno",
    "Franja",
    "cortee",
    "brba",
    "",
    " ",
    None,
    'nota, com "aspas"\ne quebra',
    "💈 vip",
]
_NAMES = [
    "Ana",
    " ana ",
    "Ána",
    "Bia",
    f"Caio{WIDE_SPACE}",
    "<b>Duda</b>",
    "Édson\t",
    'Zé, o "Rei"',
    "",
    None,
]
_BIRTH_DATES = [
    "05/06/1990",
    "5/6/1990",
    "31/12/2008",
    "01/01/2009",
    "29/02/2000",
    "1/1/2001",
    "1/1/1986",
    "1/1/1985",
    "31/02/1990",
    "7/6/94",
    "1/1/2030",
    "1990-06-05",
    "",
    None,
]
_NEIGHBOURHOODS = ["Centro", "centro ", "Centro", "Sé", "Se", "Lapa", " ", None]

# Boundaries of reporting periods, dayparts and months, plus a time that falls in a DST gap in some time zones.
_BASE_TIMESTAMPS = [
    datetime(2026, 6, 16),
    datetime(2026, 6, 15),
    datetime(2026, 6, 22),
    datetime(2026, 6, 1),
    datetime(2026, 7, 1),
    datetime(2026, 6, 18),
    datetime(2026, 5, 18, 12),
    datetime(2026, 5, 17, 18),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 1, 1),
    datetime(2025, 10, 31, 23, 50),
]
_OFFSETS = [
    0,
    0,
    0,
    -1,
    1,
    120,
    121,
    241,
    -119,
    1800,
    3601,
    -1800,
    7 * 86400 - 1,
    7 * 86400,
    -7 * 86400,
]

PRICES = [
    ("Corte", "01/01/2026", "40,00"),
    ("corte ", "1/6/2026", "45.00"),
    ("CORTE", "1/6/2026", "44"),
    ("Barba", "01/01/2026", "27,895"),
    ("Barba", "01/01/2026", "27,895"),
    ("Pézinho", "abril", "1e1"),
    ("Luzes", "01/08/2026", "1.250,00"),
    ("Estorno", "01/01/2026", "-15,00"),
    ("Franja", "01/01/2026", "0"),
    ("Tintura", "01/01/2026", "90"),
    ("💈 vi", None, " 70 "),
    (None, "01/01/2026", "19"),
    (None, None, None),
]
HINTS = [
    None,
    "",
    "Dica não gerada.",
    "Abra cedo.",
    "Abra cedo. ",
    "a\nb\n\nc",
    "a\nb\nc\nd",
]
GOALS = [
    ("6", "2026", "90000"),
    ("06", "2026.0", "85000.005"),
    ("5", "2026", "100"),
    ("1", "2026", "0"),
    ("3", "2026", "6200,50"),
    ("13", "2026", "5"),
    ("9.0", "2026", "7e3"),
    ("junho", None, "1"),
]


def written(timestamp: datetime) -> str:
    return f"{timestamp:%d/%m/%Y %H:%M:%S}"


def _random_timestamp(rng: Random, base_timestamps: list[datetime]) -> str | None:
    ts = rng.choice(base_timestamps) + timedelta(seconds=rng.choice(_OFFSETS))
    unpadded = f" {ts.day}/{ts.month}/{ts.year}  {ts.hour}:{ts.minute}:{ts.second}"
    return rng.choices([written(ts), unpadded, None], [16, 3, 1])[0]


def _random_phone(rng: Random) -> str | None:
    phone = rng.choice(_PHONES)
    return rng.choices(
        [
            phone,
            f"({phone[:2]}) {phone[2:7]}-{phone[7:]}",
            rng.choice(_EDGE_CASE_PHONES),
        ],
        [5, 3, 1],
    )[0]


def sales(rng: Random, count: int) -> list[tuple]:
    """Generate sales rows. About a third use ``COUNTER_PHONE``; phones ending in 3 have no recent purchases."""
    phones = [
        COUNTER_PHONE if rng.random() < 1 / 3 else _random_phone(rng)
        for _ in range(count)
    ]
    return [
        (
            _random_timestamp(
                rng,
                _BASE_TIMESTAMPS[7:] if str(phone).endswith("3") else _BASE_TIMESTAMPS,
            ),
            rng.choice(_SERVICES),
            phone,
        )
        for phone in phones
    ]


def clients(rng: Random, count: int) -> list[tuple]:
    return [
        (
            rng.choices([_random_timestamp(rng, _BASE_TIMESTAMPS), "ontem"], [9, 1])[0],
            rng.choice(_NAMES),
            rng.choices(
                [rng.choice(_PHONES[:34]), COUNTER_PHONE, "-", None], [16, 4, 1, 1]
            )[0],
            rng.choice(_BIRTH_DATES),
            rng.choice(_NEIGHBOURHOODS),
            rng.choice(["Sim", " não", None]),
            rng.choice([_random_phone(rng), None]),
        )
        for _ in range(count)
    ]


def build_csv(
    header: list[str],
    records: list,
    line_ending: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        [header, *records]
    )
    return buffer.getvalue()


def build_messy_csv(rng: Random, tab: str, records: list[tuple]) -> str:
    """Build CSV text with shuffled columns and random blank lines, ragged rows and missing-value tokens."""
    columns = [
        *TAB_COLUMNS[tab],
        *rng.choice([[], [], ["obs,\n(livre)"], [TAB_COLUMNS[tab][1]]]),
    ]
    column_order = rng.sample(range(len(columns)), len(columns))
    header = [
        rng.choice([str.upper, str.title, str])(columns[index])
        for index in column_order
    ]
    csv_rows = [
        [(*record, "extra")[index] for index in column_order] for record in records
    ]
    for edge_case_row in (
        ["N/A"],
        [""] * (len(columns) + 1),
        ["a,b"] * (len(columns) + 2),
        [""] * len(columns),
        ["null", "#N/A"],
    ):
        if rng.random() < 0.3:
            csv_rows.insert(rng.randint(0, len(csv_rows)), edge_case_row)
    line_ending = rng.choice(["\n", "\r\n"])
    text = build_csv(
        header, csv_rows, line_ending, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    )
    prefix = rng.choice(["", "", BYTE_ORDER_MARK, f" \t{line_ending}"])
    return (
        prefix
        + text.removesuffix(line_ending)
        + rng.choice(["", line_ending, f"{line_ending}{line_ending}  {line_ending}"])
    )


def sheet_exports(rng: Random) -> list[tuple]:
    """Generate exports for ten businesses: 1-4 are valid; the rest each have a different issue in their latest exports."""
    exports, base_time = [], datetime(2026, 6, 15, 9)
    for business_id in range(1, 11):
        tabs = {
            "clientes": clients(rng, 14),
            "vendas": sales(rng, 40),
            "precos": PRICES,
            "metas": GOALS,
        }
        for tab, records in tabs.items():
            for day_offset in (0, 1, 1):
                sampled = rng.sample(records, len(records) * 3 // 4)
                if (business_id, tab) != (8, "precos"):
                    text = build_messy_csv(rng, tab, sampled + sampled[:2])
                    exports.append(
                        (business_id, tab, base_time + timedelta(day_offset), text)
                    )
    latest_exports = [
        (5, "vendas", HTML_PAGE),
        (
            6,
            "vendas",
            "data_hora,servico,telefone\nontem à tarde,Corte,1\n17/06/2026 10:00:00,Corte,1",
        ),
        (7, "metas", "mes,ano, meta\n6,2026,100\n"),
        *((9, tab, ",".join(columns) + "\r\n") for tab, columns in TAB_COLUMNS.items()),
        (10, "clientes", None),
        (10, "metas", " \n\t\n"),
        (1, "estoque", 'item,qtd\npente 5" largo,3\nC:\\gel\\,"1"\na,b,c\n'),
        (11, "estoque", "<!doctype html>\n"),
    ]
    exports += [
        (business_id, tab, base_time + timedelta(2), text)
        for business_id, tab, text in latest_exports
    ]
    export_ids = rng.sample(range(1000), len(exports))
    return [(export_id, *export) for export_id, export in zip(export_ids, exports)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    sales_rows = sales(rng, 900)
    client_rows = clients(rng, 110)
    logged_at = datetime(2026, 6, 16, 11)
    metrics = (
        '{"ticket_medio": "nan", "periodos": {"Ontem": {"valor": "12.50", "qtd": 1}}}'
    )
    return {
        "raw_vendas": [*sales_rows, *sales_rows[:30], (None, None, None)],
        "raw_clientes": [*client_rows, *client_rows[:8], (None,) * 7],
        "raw_precos": PRICES,
        "raw_metas": GOALS,
        "historico_ia": [
            (date(2026, 6, 16), None, metrics, logged_at),
            (date(2026, 6, 16), "Dica\nem duas linhas", None, logged_at),
            (date(2026, 6, 16), "Mais cedo", "{", logged_at - timedelta(hours=1)),
            (date(2026, 6, 15), "De anteontem", metrics, logged_at + timedelta(days=1)),
        ],
        "sheet_exports": sheet_exports(rng),
        "historico_empresas": [
            (
                rng.choice([2, 2, 3, 99]),
                date(2026, 6, rng.randint(5, 18)),
                rng.choice(HINTS),
                None,
                logged_at,
            )
            for _ in range(60)
        ],
        "config_empresas": [
            (
                1,
                '{"nome_empresa": "Navalha & <Cia>", "tipo_negocio": "Salão",\n'
                ' "foco_estrategico": "", "tom_de_voz": "\\"Leve\\""}',
            ),
            (
                2,
                ' {"nome_empresa": 12, "Tipo_Negocio": "x", "extra": {"tom_de_voz": "y"}, "foco_estrategico": null} ',
            ),
            (3, '{"nome_empresa": "Cortad'),
            (5, '{"nome_empresa": "Dois"} {"nome_empresa": "objetos"}'),
            (6, '["nome_empresa"]'),
            (7, "{'nome_empresa': 'aspas simples'}"),
            (8, None),
            (9, "{}"),
            (10, ""),
            (12, '{"nome_empresa": "Sem planilha"}, {}'),
        ],
    }
