"""Render the report as an e-mail subject and HTML body per business, ready for any mailer.

Mail clients ignore style sheets, so the layout is a table with inline styles. All values from
spreadsheets or settings files are HTML-escaped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.business import business_key
from caderneta.functions.columns import ColumnOrName
from caderneta.functions.text import fill_template, escape_html, concat_ordered
from caderneta.operators.frames import combine_by_key
from caderneta.report.briefing import goal_line
from caderneta.report.leaders import NO_DATA
from caderneta.report.periods import PERIODS
from caderneta.sources.settings import display_name

_CELL_STYLE = "padding:6px 14px;border-bottom:1px solid #e4e0d8"
_PAGE_TEMPLATE = (
    '<!DOCTYPE html><html lang="pt-BR"><head><meta charset="utf-8"/></head><body>'
    '<table role="presentation" align="center" cellspacing="0" '
    'style="width:100%;max-width:600px;font:14px/1.4 Helvetica,sans-serif;color:#2b2a28">'
    '<tr><td colspan="3" style="padding:18px 14px;background:#23423a;color:#ffffff">'
    '<div style="font-size:20px">{}</div>Relatório de {}</td></tr>{}</table></body></html>'
)
_HEADING_TEMPLATE = f'<tr><th colspan="3" align="left" style="{_CELL_STYLE};background:#f4f1ea">{{}}</th></tr>'
_PARAGRAPH_TEMPLATE = f'<tr><td colspan="3" style="{_CELL_STYLE}">{{}}</td></tr>'
_ROW_TEMPLATE = (
    f'<tr><td style="{_CELL_STYLE}">{{}}</td>'
    + 2 * f'<td align="right" style="{_CELL_STYLE}">{{}}</td>'
    + "</tr>"
)
_KEY_VALUE_TEMPLATE = f'<tr><td style="{_CELL_STYLE}">{{}}</td><td colspan="2" align="right" style="{_CELL_STYLE}">{{}}</td></tr>'
_PROGRESS_BAR_TEMPLATE = '<div style="background:#e4e0d8"><div style="height:12px;width:{}%;background:{}"></div></div>'

_NULL_PLACEHOLDER = "–"


def _escape_text(text: ColumnOrName) -> Column:
    return F.coalesce(escape_html(text), F.lit(_NULL_PLACEHOLDER))


def _format_brl(amount: str) -> Column:
    return F.coalesce(fill_template("R$ {}", amount), F.lit(_NULL_PLACEHOLDER))


def _build_sections() -> dict[str, list[Column]]:
    """Build the HTML table rows of the e-mail body, keyed by section heading."""
    progress_bar = fill_template(
        _PROGRESS_BAR_TEMPLATE,
        F.round(F.greatest("largura_barra", F.lit(0.0)), 1),
        "cor_barra",
    )
    highlights = {
        "Ticket médio": _format_brl("ticket_medio"),
        "Melhor bairro": _escape_text("top_bairro"),
        "Horário de pico": _escape_text("top_horario"),
        "Quem mais indica": _escape_text("top_indicador"),
    }
    return {
        "Dica do dia": [
            fill_template(
                _PARAGRAPH_TEMPLATE,
                F.regexp_replace(_escape_text("insight_gerado"), r"\R", "<br/>"),
            )
        ],
        "Meta do mês": [
            fill_template(
                _PARAGRAPH_TEMPLATE, F.concat_ws("", progress_bar, goal_line())
            )
        ],
        "Faturamento": [
            fill_template(
                _ROW_TEMPLATE,
                F.lit(label),
                _format_brl(f"valor_{period}"),
                fill_template("{} vendas", f"qtd_{period}"),
            )
            for period, label in PERIODS.items()
        ],
        "Destaques": [
            fill_template(_KEY_VALUE_TEMPLATE, F.lit(label), value)
            for label, value in highlights.items()
        ],
        "Melhores clientes": [
            F.when(F.col("vip_rows") != "", F.col("vip_rows")).otherwise(
                _PARAGRAPH_TEMPLATE.format(NO_DATA)
            )
        ],
    }


def render(figures: DataFrame, vips: DataFrame, settings: DataFrame) -> DataFrame:
    """Render ``subject`` and ``html_body`` per business. ``figures`` must include the hint in ``insight_gerado``."""
    keys = business_key(figures)
    vip_row = fill_template(
        _ROW_TEMPLATE, _escape_text("nome"), _format_brl("total_gasto_ltv"), "status"
    )
    vip_rows = vips.groupBy(*keys).agg(
        concat_ordered(vip_row, "posicao", "").alias("vip_rows")
    )
    reports = combine_by_key(
        [figures, vip_rows, settings.select(*keys, "nome_empresa")], keys
    )

    business_name = display_name()
    report_date = F.col("data_referencia")
    html_rows = [
        row
        for heading, section in _build_sections().items()
        for row in (F.lit(_HEADING_TEMPLATE.format(heading)), *section)
    ]
    return reports.filter(report_date.isNotNull()).select(
        *keys,
        report_date,
        fill_template(
            "Relatório diário: {} ({})",
            business_name,
            F.date_format(report_date, "dd/MM"),
        ).alias("subject"),
        fill_template(
            _PAGE_TEMPLATE,
            _escape_text(business_name),
            F.date_format(report_date, "dd/MM/yyyy"),
            F.concat(*html_rows),
        ).alias("html_body"),
    )
