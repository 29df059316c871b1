"""Client demographics: age bands and birthdays in the report month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.business import business_key
from caderneta.functions.columns import most_common
from caderneta.functions.dates import age_in
from caderneta.functions.money import ratio
from caderneta.models.marts import build_client_profiles


def age_band(age: Column) -> Column:
    """Return the marketing age band, or null if the age is null."""
    return (
        F.when(age < 18, "Jovem")
        .when(age <= 25, "Jovem Adulto")
        .when(age <= 40, "Adulto")
        .when(age > 40, "Senior")
    )


def _is_birthday_month(report_date: date) -> Column:
    return F.month("data_nascimento") == report_date.month


def _build_profiles_with_age_band(clients: DataFrame, report_date: date) -> DataFrame:
    age = age_in("data_nascimento", report_date)
    return build_client_profiles(clients).withColumns(
        {"idade": age, "faixa_etaria": age_band(age)}
    )


def assign_age_bands(clients: DataFrame, report_date: date) -> DataFrame:
    """Return each client profile with its age and marketing age band; both are null if the birth date is missing."""
    return _build_profiles_with_age_band(clients, report_date).drop("registrations")


def birthdays(clients: DataFrame, report_date: date) -> DataFrame:
    """Return each registration with a flag for whether the birthday falls in the report month."""
    birthday_flag = _is_birthday_month(report_date).alias("is_aniversariante_mes")
    return clients.select(
        *business_key(clients), "cliente_id", "nome", "data_nascimento", birthday_flag
    )


def summarize_audience(clients: DataFrame, report_date: date) -> DataFrame:
    """Return the profile count, mean age, most common age band and count of registrations with a birthday in the report month."""
    keys = business_key(clients)
    return (
        _build_profiles_with_age_band(clients, report_date)
        .groupBy(*keys, "faixa_etaria")
        .agg(
            F.count("*").alias("profiles"),
            F.count("idade").alias("aged"),
            F.sum("idade").alias("years"),
            F.sum(
                F.when(_is_birthday_month(report_date), F.col("registrations"))
            ).alias("birthdays"),
        )
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("profiles")).alias("total_clientes"),
            ratio(F.sum("years"), F.sum("aged")).alias("idade_media"),
            most_common("faixa_etaria", "profiles").alias("faixa_principal"),
            F.zeroifnull(F.sum("birthdays")).alias("aniversariantes"),
        )
    )
