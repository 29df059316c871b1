"""Per-business JSON settings: business name and type, and the report's focus and tone."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.text import fill_template, collapse_whitespace
from caderneta.sources.tables import read_table

SETTINGS = ("nome_empresa", "tipo_negocio", "foco_estrategico", "tom_de_voz")

UNNAMED_BUSINESS = "Seu negócio"


def parse_settings(configs: DataFrame) -> DataFrame:
    """Replace ``config_json`` with ``is_valid``, ``is_complete`` and one column per setting.

    A setting is null unless the input is a single well-formed JSON object with a string value for it.
    """
    other_cols = [name for name in configs.columns if name != "config_json"]
    # Spark's parser ignores trailing content after the first JSON value. Parse the input both as
    # an object member and as an array element: both succeed only if there is no trailing content.
    as_member = F.variant_get(
        F.try_parse_json(fill_template('{"value":{}}', "config_json")),
        "$.value",
        "variant",
    )
    as_element = F.try_parse_json(fill_template("[{}]", "config_json"))
    is_object = F.col("config_json").rlike(r"^\s*\{")
    parsed = configs.select(
        *other_cols,
        F.when(is_object & as_element.isNotNull(), as_member).alias("document"),
    )

    def extract_setting(name: str) -> Column:
        value = F.variant_get("document", f"$.{name}", "variant")
        return F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ).alias(name)

    typed = parsed.select(
        *other_cols,
        F.isnotnull("document").alias("is_valid"),
        *map(extract_setting, SETTINGS),
    )
    return typed.select(
        *other_cols,
        "is_valid",
        reduce(and_, map(F.isnotnull, SETTINGS)).alias("is_complete"),
        *SETTINGS,
    )


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the settings of all businesses from the ``config_empresas`` table in ``data_dir``."""
    return parse_settings(read_table(spark, data_dir, "config_empresas"))


def read_settings_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the settings of a single business from a JSON file."""
    return parse_settings(spark.read.text(path, wholetext=True).toDF("config_json"))


def display_name() -> Column:
    """Return ``nome_empresa`` with whitespace collapsed, or a default name if it is null or blank."""
    return F.coalesce(
        F.nullif(collapse_whitespace("nome_empresa"), F.lit("")),
        F.lit(UNNAMED_BUSINESS),
    )
