"""Rule-based hint generation: one short tactic for reaching the monthly goal, avoiding recent suggestions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.business import MISSING_AFTER_DAYS, business_key
from caderneta.functions.columns import ColumnOrName
from caderneta.functions.money import money
from caderneta.functions.text import fill_template, collapse_whitespace
from caderneta.operators.frames import combine_by_key
from caderneta.operators.ordering import first_row_per_group
from caderneta.report import leaders

# A tactic counts as repeated if a recent hint contains at least this fraction of its words.
REPEAT_THRESHOLD = 0.6

# Fallback tactics that always apply. With four of them and three recent hints, at least one is always unused.
GENERAL_TACTICS = {
    "add_on": "Sugira um serviço extra em cada atendimento para subir o ticket médio.",
    "rebook": "Marque a próxima visita antes que o cliente saia do salão.",
    "prepaid_pack": "Venda pacotes pré-pagos com desconto para antecipar receita.",
    "confirm_bookings": "Confirme a agenda por mensagem na véspera e preencha as desistências.",
}


def _build_tactics() -> dict[str, Column]:
    """Map each tactic to its advice, or null if it does not apply. The first always has priority; the rest rotate."""

    def leader_or_null(name: str) -> Column:
        placeholders = [
            "",
            leaders.NO_NEIGHBOURHOOD,
            leaders.NO_DATA,
            leaders.NO_REFERRER,
            leaders.UNAVAILABLE,
        ]
        return F.when(~F.col(name).isin(placeholders), F.col(name))

    return {
        "birthday_coupon": fill_template(
            "Envie um cupom válido até o fim do mês aos aniversariantes ({} no cadastro).",
            F.nullifzero("aniversariantes"),
        ),
        "win_back_vips": fill_template(
            "Ligue hoje para {} dos seus melhores clientes, ausentes há mais de {} dias, e reserve um horário.",
            F.nullifzero("vips_sumidos"),
            F.lit(MISSING_AFTER_DAYS),
        ),
        "use_peak_slot": fill_template(
            "O pico é {}: abra encaixes nesse turno e dê vantagem a quem aceitar os mais calmos.",
            leader_or_null("top_horario"),
        ),
        "reward_referrer": fill_template(
            "Agradeça a {} com uma cortesia e peça mais duas indicações nesta semana.",
            leader_or_null("top_indicador"),
        ),
        "local_campaign": fill_template(
            "Concentre a divulgação em {}, o bairro que mais rende, com uma oferta para vizinhos.",
            leader_or_null("top_bairro"),
        ),
        "age_band_offer": fill_template(
            "Seu maior público é da faixa {}: monte um combo pensado para essa idade.",
            "faixa_principal",
        ),
        **{name: F.lit(advice) for name, advice in GENERAL_TACTICS.items()},
    }


def _describe_goal_status() -> Column:
    report_date = F.col("data_referencia")
    shortfall = F.col("falta_valor")
    days_left = F.datediff(F.last_day(report_date), report_date) + 1
    return (
        F.when(
            F.col("meta_status") != "ok",
            "Sem meta válida neste mês: preencha a planilha de metas.",
        )
        .when(
            shortfall > 0,
            fill_template(
                "Faltam R$ {} para a meta: R$ {} por dia.",
                shortfall,
                money(shortfall / days_left),
            ),
        )
        .otherwise(
            fill_template(
                "Meta batida, com R$ {} de folga.",
                F.col("faturamento_mes") - F.col("meta"),
            )
        )
    )


def _words(text: ColumnOrName) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), 0))


def write_hints(
    figures: DataFrame, audience: DataFrame, recent_hints: DataFrame
) -> DataFrame:
    """Add the selected ``tactic`` and its two-line hint, ``insight_gerado``, to ``figures``.

    The first line gives the goal status. The second is an applicable tactic that was not suggested
    recently: the birthday coupon if possible, otherwise the next in a daily rotation. Word overlap
    ignores numbers, so the same advice with different values still counts as repeated.
    """
    keys = business_key(figures)
    recent_words = recent_hints.groupBy(*keys).agg(
        F.collect_list(_words("insight_gerado")).alias("earlier_words")
    )
    options = [
        F.struct(F.lit(name).alias("tactic"), advice.alias("advice"))
        for name, advice in _build_tactics().items()
    ]
    overlaps = F.transform(
        "earlier_words",
        lambda hint_words: F.size(F.array_intersect("words", hint_words))
        / F.size("words"),
    )
    candidates = (
        combine_by_key([figures, audience, recent_words], keys)
        .filter(F.isnotnull("data_referencia"))
        .select("*", F.posexplode(F.array(*options)).alias("rank", "option"))
        .filter(F.isnotnull("option.advice"))
        .withColumn("words", _words("option.advice"))
        .withColumn(
            "repetition",
            F.zeroifnull(
                F.array_max(
                    F.filter(overlaps, lambda overlap: overlap >= REPEAT_THRESHOLD)
                )
            ),
        )
    )
    hint = F.concat_ws(
        "\n", _describe_goal_status(), collapse_whitespace("option.advice")
    ).alias("insight_gerado")
    rank = F.col("rank")
    rotation_order = F.when(rank == 0, -1).otherwise(
        F.pmod(rank - F.unix_date("data_referencia"), len(options) - 1)
    )
    return first_row_per_group(candidates, ["repetition", rotation_order], keys).select(
        *figures.columns, "option.tactic", hint
    )
