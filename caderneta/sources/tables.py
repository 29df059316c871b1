"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from caderneta.operators.joins import estimate_size_bytes

# The spreadsheet tabs in load order, with their columns. All columns are strings.
TAB_COLUMNS = {
    "clientes": (
        "data_hora",
        "nome",
        "telefone",
        "data_nascimento",
        "bairro",
        "indicacao",
        "tel_indicacao",
    ),
    "vendas": ("data_hora", "servico", "telefone"),
    "precos": ("servico", "data_criacao", "valor"),
    "metas": ("mes", "ano", "meta"),
}

# Columns required by the staging models: all except the registration timestamp.
REQUIRED_COLUMNS = {**TAB_COLUMNS, "clientes": TAB_COLUMNS["clientes"][1:]}

RAW_TABLES = {tab: f"raw_{tab}" for tab in TAB_COLUMNS}

_LOG_SCHEMA = "data_referencia DATE, insight_gerado STRING, metricas_json STRING, criado_em TIMESTAMP_NTZ"

SCHEMAS = {
    **{
        RAW_TABLES[tab]: ", ".join(f"{name} STRING" for name in names)
        for tab, names in TAB_COLUMNS.items()
    },
    "historico_ia": _LOG_SCHEMA,
    "historico_empresas": f"empresa_id BIGINT, {_LOG_SCHEMA}",
    "sheet_exports": "export_id BIGINT, empresa_id BIGINT, aba STRING, baixado_em TIMESTAMP_NTZ, conteudo STRING",
    "config_empresas": "empresa_id BIGINT, config_json STRING",
}

# Minimum compressed input size that justifies a separate parsing task.
_TASK_BYTES = 256 << 10

# With fewer bytes per core than this, a scan leaves most cores idle.
_SCAN_BYTES_PER_CORE = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    Raw tables are read with their stored schema, so a missing column fails the job
    instead of being filled with nulls.
    """
    reader = (
        spark.read if name in RAW_TABLES.values() else spark.read.schema(SCHEMAS[name])
    )
    df = reader.parquet(f"{data_dir}/{name}.parquet")
    return _repartition_small_table(df, estimate_size_bytes(df))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    size_bytes = estimate_size_bytes(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )
    # Use a glob pattern so the path can be either a single file or a folder.
    return _repartition_small_table(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), size_bytes
    )


def _repartition_small_table(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a table with few row groups to increase parallelism. The scan already splits larger tables."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _TASK_BYTES)
    if num_partitions < 4 or size_bytes >= num_cores * _SCAN_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions, "_metadata.row_index").select(*df.columns)
