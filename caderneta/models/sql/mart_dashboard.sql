-- Totals over all pairs of a registration and a sale of its phone, per distinct profile.
SELECT
    cliente_id,
    nome,
    bairro,
    count(venda_id) AS frequencia_visitas,
    sum(valor_faturamento) AS total_gasto_ltv,
    max(data_venda) AS ultima_visita,
    DATE '2026-06-17' - ultima_visita::DATE AS dias_desde_ultima_visita,
    2026 - year(data_nascimento) AS idade
FROM stg_clientes LEFT JOIN stg_vendas USING (cliente_id)
GROUP BY cliente_id, nome, bairro, data_nascimento
