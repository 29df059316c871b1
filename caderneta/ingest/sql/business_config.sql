-- The string settings of each well-formed JSON object.
WITH parsed AS (SELECT empresa_id, try(config_json::JSON) AS document FROM config_empresas),
typed AS (
    SELECT
        empresa_id,
        ifnull(json_type(document) = 'OBJECT', false) AS is_valid,
        [
            if(json_type(document, name) = 'VARCHAR', json_extract_string(document, name), NULL)
            FOR name IN ['nome_empresa', 'tipo_negocio', 'foco_estrategico', 'tom_de_voz']
        ] AS settings
    FROM parsed
)
SELECT
    empresa_id,
    is_valid,
    list_count(settings) = 4 AS is_complete,
    settings[1] AS nome_empresa,
    settings[2] AS tipo_negocio,
    settings[3] AS foco_estrategico,
    settings[4] AS tom_de_voz
FROM typed
