"""Briefing text and prompts for the person or language model that writes the daily hint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.business import business_key
from caderneta.functions.money import money_text, rounded_ratio
from caderneta.functions.text import fill_template, concat_ordered, collapse_whitespace
from caderneta.operators.frames import combine_by_key
from caderneta.report.periods import PERIODS
from caderneta.sources.settings import display_name

# Headings for the top-performer lines, and fallback messages for when goal progress is unavailable.
LEADER_HEADINGS = {
    "top_bairro": "Top Bairro",
    "top_horario": "Melhor Horário",
    "top_indicador": "Top Indicador",
}
NO_GOAL = "Meta não definida para este mês."
GOAL_ERROR = "Erro ao calcular meta"

# One line per period and top performer, plus the average ticket and the goal. Recent hints follow these lines.
FIGURE_LINE_COUNT = len(PERIODS) + len(LEADER_HEADINGS) + 2

_SETTING_HEADINGS = {
    "tipo_negocio": "Ramo",
    "foco_estrategico": "Prioridade",
    "tom_de_voz": "Tom",
}
_PROMPT_INSTRUCTION = "Sugira uma única ação para hoje, em até três linhas, que aproxime o negócio da meta do mês."
_BIRTHDAY_INSTRUCTION = "Dê prioridade aos aniversariantes."


def goal_line() -> Column:
    """Format progress toward the monthly goal as a single line."""
    percent = rounded_ratio(100 * F.col("faturamento_mes"), F.col("meta"), 1)
    progress = fill_template(
        "Meta: R$ {} | Atingido: {}% | Falta: R$ {} (~{} cortes)",
        "meta",
        percent,
        "falta_valor",
        "cortes_restantes",
    )
    status = F.col("meta_status")
    return (
        F.when(status == "ok", progress)
        .when(status == "undefined", NO_GOAL)
        .otherwise(GOAL_ERROR)
    )


def _fill_null_text(column: str) -> Column:
    return F.coalesce(column, F.lit("None"))


def build_lines(figures: DataFrame, recent_hints: DataFrame) -> DataFrame:
    """Build the numbered briefing lines: periods, average ticket, top performers, goal and then recent hints."""
    keys = business_key(figures)
    line_array = F.array(
        *(
            fill_template(
                "- {}: R$ {} ({} vendas)",
                F.lit(label),
                money_text(f"valor_{period}"),
                f"qtd_{period}",
            )
            for period, label in PERIODS.items()
        ),
        fill_template("Ticket Médio: R$ {}", money_text("ticket_medio")),
        *(
            fill_template("{}: {}", F.lit(heading), _fill_null_text(column))
            for column, heading in LEADER_HEADINGS.items()
        ),
        goal_line(),
    )
    figure_lines = figures.select(
        *keys, F.posexplode(line_array).alias("line_no", "line")
    )
    hint_lines = recent_hints.select(
        *keys,
        (FIGURE_LINE_COUNT + F.col("posicao")).alias("line_no"),
        fill_template("- {}", _fill_null_text("insight_gerado")).alias("line"),
    )
    return figure_lines.withColumn("line_no", F.col("line_no") + 1).unionByName(
        hint_lines
    )


def build_prompts(
    numbered_lines: DataFrame, audience: DataFrame, settings: DataFrame
) -> DataFrame:
    """Build one ``prompt`` per business from its settings, ``build_lines`` output, audience summary and instructions."""
    keys = business_key(numbered_lines)
    is_figure = F.col("line_no") <= FIGURE_LINE_COUNT
    line = F.col("line")
    text_blocks = numbered_lines.groupBy(*keys).agg(
        concat_ordered(F.when(is_figure, line), "line_no", "\n").alias("today"),
        concat_ordered(F.when(~is_figure, line), "line_no", "\n").alias("earlier"),
    )

    def format_if_not_empty(template: str, value: Column) -> Column:
        return F.when(value != "", fill_template(template, value))

    prompt = F.concat_ws(
        "\n",
        fill_template("Negócio: {}", display_name()),
        *(
            format_if_not_empty(heading + ": {}", collapse_whitespace(name))
            for name, heading in _SETTING_HEADINGS.items()
        ),
        fill_template("\nNúmeros do dia:\n{}", "today"),
        fill_template("\nClientes: {}", F.zeroifnull("total_clientes")),
        fill_template("Idade média: {} anos", F.round("idade_media").cast("long")),
        fill_template("Faixa principal: {}", "faixa_principal"),
        fill_template("Aniversariantes do mês: {}", F.zeroifnull("aniversariantes")),
        format_if_not_empty(
            "\nSugestões recentes, que não devem voltar:\n{}", F.col("earlier")
        ),
        F.lit("\n" + _PROMPT_INSTRUCTION),
        F.when(F.col("aniversariantes") > 0, _BIRTHDAY_INSTRUCTION),
    )
    combined = combine_by_key([text_blocks, audience, settings], keys)
    return combined.filter(F.isnotnull("today")).select(*keys, prompt.alias("prompt"))
