"""The same results stated as plain DuckDB SQL over the input tables.

Each constant is one query over the views ``vra_voos``, ``vra_arquivos``,
``aerodromos`` and ``empresas_aereas``. The connection pairs here use a plain
self join with the band in its condition, so they check the binned join of
the Spark jobs independently. Used by the test suite.
"""

from __future__ import annotations


def _parse(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({field}, '%d/%m/%Y %H:%M') END"
    )


HUB_FILTER = "(sigla_icao_origem = 'SBGR' OR sigla_icao_destino = 'SBGR')"

# Silver legs of the hub lines, with the raw line's file id carried along.
SILVER_LEGS = f"""
SELECT id_arquivo,
       sigla_icao_empresa AS cd_icao_empresa,
       numero_voo AS nr_voo,
       sigla_icao_origem AS cd_icao_origem,
       sigla_icao_destino AS cd_icao_destino,
       {_parse('partida_prevista')} AS dt_partida_prevista,
       {_parse('partida_real')} AS dt_partida_real,
       {_parse('chegada_prevista')} AS dt_chegada_prevista,
       {_parse('chegada_real')} AS dt_chegada_real,
       situacao_voo AS nm_situacao_voo,
       (epoch({_parse('chegada_real')}) - epoch({_parse('chegada_prevista')})) / 60 AS vl_atraso_chegada_min
FROM vra_voos
WHERE {HUB_FILTER}
"""

SILVER_COLUMNS = (
    "cd_icao_empresa, nr_voo, cd_icao_origem, cd_icao_destino, dt_partida_prevista, dt_partida_real, "
    "dt_chegada_prevista, dt_chegada_real, nm_situacao_voo, vl_atraso_chegada_min"
)

TRANSFORM_SILVER = f"SELECT {SILVER_COLUMNS} FROM ({SILVER_LEGS})"

# Hub arrivals and hub departures are two sets with a minute each. A risk class is a range of
# whole minutes between them, and the ranges together are the band of feasible connections.
PAIRS = f"""
WITH operated AS (SELECT * FROM ({SILVER_LEGS}) WHERE nm_situacao_voo = 'REALIZADO'),
arrivals AS (
  SELECT cd_icao_empresa, nr_voo AS nr_voo_chegada, dt_chegada_real, id_arquivo AS id_arquivo_chegada,
         cd_icao_origem AS origem, vl_atraso_chegada_min AS atraso_chegada, epoch(dt_chegada_real) / 60 AS landed
  FROM operated WHERE cd_icao_destino = 'SBGR'
),
departures AS (
  SELECT cd_icao_empresa, nr_voo AS nr_voo_partida, dt_partida_prevista, id_arquivo AS id_arquivo_partida,
         cd_icao_destino AS destino, dt_partida_real AS dt_partida_real_saida, epoch(dt_partida_prevista) / 60 AS leaves
  FROM operated WHERE cd_icao_origem = 'SBGR'
),
risks (desc_status_risco, first_minute, last_minute) AS (
  VALUES ('Risco Crítico', 30, 59), ('Risco Médio', 60, 89), ('Seguro', 90, 240)
)
SELECT * EXCLUDE (landed, leaves, first_minute, last_minute), leaves - landed AS janela_conexao_min
FROM arrivals JOIN departures USING (cd_icao_empresa)
JOIN risks ON leaves BETWEEN landed + first_minute AND landed + last_minute
"""

FACT_COLUMNS = (
    "cd_icao_empresa, nr_voo_chegada, nr_voo_partida, dt_chegada_real, dt_partida_prevista, "
    "janela_conexao_min, desc_status_risco"
)

FACT_CONNECTIONS = f"SELECT {FACT_COLUMNS} FROM ({PAIRS})"

RISK_REPORT = f"""
WITH fact AS ({FACT_CONNECTIONS})
SELECT 'total' AS section, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS cd_icao_empresa,
       CAST(NULL AS VARCHAR) AS nr_voo_chegada, CAST(NULL AS VARCHAR) AS nr_voo_partida,
       CAST(NULL AS DOUBLE) AS janela_conexao_min, CAST(NULL AS VARCHAR) AS desc_status_risco,
       count(*) AS n
FROM fact
UNION ALL
SELECT * FROM (
  SELECT 'tightest', CAST(row_number() OVER (ORDER BY janela_conexao_min NULLS FIRST, cd_icao_empresa NULLS FIRST,
                                             nr_voo_chegada NULLS FIRST, nr_voo_partida NULLS FIRST) AS INTEGER) AS rank,
         cd_icao_empresa, nr_voo_chegada, nr_voo_partida, janela_conexao_min, desc_status_risco, CAST(NULL AS BIGINT)
  FROM fact
  QUALIFY rank <= 10
)
UNION ALL
SELECT 'by_risk', NULL, NULL, NULL, NULL, NULL, desc_status_risco, count(*)
FROM fact GROUP BY desc_status_risco
"""

COUNT_STAGE_ROWS = f"""
SELECT 'read' AS stage, count(*) AS n_rows FROM vra_voos
UNION ALL SELECT 'hub', count(*) FROM vra_voos WHERE {HUB_FILTER}
UNION ALL SELECT 'connections', count(*) FROM ({FACT_CONNECTIONS})
"""

WRITE_FACT_PARTITIONED = f"SELECT *, CAST(dt_partida_prevista AS DATE) AS dt_referencia FROM ({FACT_CONNECTIONS})"

CONNECTIONS_ACROSS_FILES = f"""
SELECT {FACT_COLUMNS}, id_arquivo_chegada, id_arquivo_partida
FROM ({PAIRS}) WHERE id_arquivo_chegada <> id_arquivo_partida
"""

TOO_TIGHT_PAIRS = f"""
WITH flown AS (SELECT * FROM ({SILVER_LEGS}) WHERE nm_situacao_voo = 'REALIZADO')
SELECT a.cd_icao_empresa, a.nr_voo AS nr_voo_chegada, b.nr_voo AS nr_voo_partida, a.dt_chegada_real,
       b.dt_partida_prevista, (epoch(b.dt_partida_prevista) - epoch(a.dt_chegada_real)) / 60 AS janela_conexao_min
FROM flown a JOIN flown b
  ON a.cd_icao_empresa = b.cd_icao_empresa AND a.cd_icao_destino = 'SBGR' AND b.cd_icao_origem = 'SBGR'
WHERE (epoch(b.dt_partida_prevista) - epoch(a.dt_chegada_real)) / 60 > 0
  AND (epoch(b.dt_partida_prevista) - epoch(a.dt_chegada_real)) / 60 < 30
"""

NEAREST_ONWARD_CONNECTION = f"""
WITH silver AS (SELECT row_number() OVER () AS leg_id, * FROM ({SILVER_LEGS})),
flown AS (SELECT * FROM silver WHERE nm_situacao_voo = 'REALIZADO'),
pairs AS (
  SELECT a.leg_id, a.cd_icao_empresa, a.nr_voo AS nr_voo_chegada, a.dt_chegada_real, b.dt_partida_prevista,
         (epoch(b.dt_partida_prevista) - epoch(a.dt_chegada_real)) / 60 AS gap
  FROM flown a JOIN flown b
    ON a.cd_icao_empresa = b.cd_icao_empresa AND a.cd_icao_destino = 'SBGR' AND b.cd_icao_origem = 'SBGR'
   AND b.dt_partida_prevista > a.dt_chegada_real
  WHERE (epoch(b.dt_partida_prevista) - epoch(a.dt_chegada_real)) / 60 BETWEEN 30 AND 240
),
best AS (SELECT leg_id, min(gap) AS gap FROM pairs GROUP BY leg_id)
SELECT p.cd_icao_empresa, p.nr_voo_chegada, p.dt_chegada_real, any_value(p.dt_partida_prevista) AS dt_partida_prevista,
       p.gap AS janela_conexao_min,
       CASE WHEN p.gap < 60 THEN 'Risco Crítico' WHEN p.gap < 90 THEN 'Risco Médio' ELSE 'Seguro' END AS desc_status_risco,
       count(*) AS n_opcoes
FROM pairs p JOIN best USING (leg_id, gap)
GROUP BY p.leg_id, p.cd_icao_empresa, p.nr_voo_chegada, p.dt_chegada_real, p.gap
"""

CONNECTIONS_PER_INBOUND = f"""
SELECT cd_icao_empresa, nr_voo_chegada, dt_chegada_real, count(*) AS n_conexoes,
       count(*) FILTER (WHERE desc_status_risco = 'Risco Crítico') AS n_critico,
       count(*) FILTER (WHERE desc_status_risco = 'Risco Médio') AS n_medio,
       count(*) FILTER (WHERE desc_status_risco = 'Seguro') AS n_seguro,
       min(janela_conexao_min) AS min_janela_min
FROM ({FACT_CONNECTIONS}) GROUP BY ALL
"""

TIGHTEST_PER_CARRIER = f"""
SELECT cd_icao_empresa, CAST(rank AS INTEGER) AS rank, nr_voo_chegada, nr_voo_partida, dt_chegada_real,
       dt_partida_prevista, janela_conexao_min, desc_status_risco
FROM (
  SELECT *, row_number() OVER (PARTITION BY cd_icao_empresa ORDER BY janela_conexao_min NULLS FIRST,
         nr_voo_chegada NULLS FIRST, nr_voo_partida NULLS FIRST, dt_chegada_real NULLS FIRST) AS rank
  FROM ({FACT_CONNECTIONS})
) WHERE rank <= 3
"""

REALIZED_CONNECTION_MISSES = f"""
SELECT desc_status_risco, count(*) AS n_conexoes, count(dt_partida_real_saida) AS n_com_partida_real,
       count(*) FILTER (WHERE (epoch(dt_partida_real_saida) - epoch(dt_chegada_real)) / 60 < 30) AS n_perdidas,
       CASE WHEN count(dt_partida_real_saida) > 0 THEN
         count(*) FILTER (WHERE (epoch(dt_partida_real_saida) - epoch(dt_chegada_real)) / 60 < 30)
         / count(dt_partida_real_saida) END AS taxa_perda
FROM ({PAIRS}) GROUP BY desc_status_risco
"""

RISK_README_THRESHOLDS = f"""
SELECT desc_status_risco AS label_codigo,
       CASE WHEN janela_conexao_min < 60 THEN 'Risco Crítico' WHEN janela_conexao_min <= 120 THEN 'Risco Médio'
            ELSE 'Seguro' END AS label_readme,
       count(*) AS n
FROM ({FACT_CONNECTIONS}) GROUP BY ALL
"""

CONNECTION_GAP_HISTOGRAM = f"""
SELECT CAST(10 * floor(janela_conexao_min / 10) AS INTEGER) AS bin_inicio, count(*) AS n,
       count(*) FILTER (WHERE desc_status_risco = 'Risco Crítico') AS n_critico
FROM ({FACT_CONNECTIONS}) GROUP BY ALL
"""

RISK_BY_ROUTE_PAIR = f"SELECT origem, destino, desc_status_risco, count(*) AS n FROM ({PAIRS}) GROUP BY ALL"

MISSED_CONNECTION_RATE_BY_ROUTE = f"""
SELECT origem, destino, count(*) AS n_conexoes, count(dt_partida_real_saida) AS n_com_partida_real,
       count(*) FILTER (WHERE (epoch(dt_partida_real_saida) - epoch(dt_chegada_real)) / 60 < 30) AS n_perdidas,
       CASE WHEN count(dt_partida_real_saida) > 0 THEN
         count(*) FILTER (WHERE (epoch(dt_partida_real_saida) - epoch(dt_chegada_real)) / 60 < 30)
         / count(dt_partida_real_saida) END AS taxa_perda
FROM ({PAIRS}) GROUP BY origem, destino
"""

RISK_BY_CARRIER_WAVE = f"""
WITH counts AS (
  SELECT cd_icao_empresa, CAST(hour(dt_chegada_real) AS INTEGER) AS hora_onda, desc_status_risco, count(*) AS n
  FROM ({FACT_CONNECTIONS}) GROUP BY ALL
)
SELECT cd_icao_empresa, hora_onda, desc_status_risco, n,
       sum(CASE WHEN desc_status_risco = 'Risco Crítico' THEN n ELSE 0 END)
         OVER (PARTITION BY cd_icao_empresa, hora_onda)
       / sum(n) OVER (PARTITION BY cd_icao_empresa, hora_onda) AS share_critico_onda
FROM counts
"""

DELAY_PROPAGATION_BY_GAP = f"""
SELECT CAST(floor(janela_conexao_min / 10) * 10 AS INTEGER) AS bin_inicio,
       CASE WHEN atraso_chegada < 0 THEN '< 0 min'
            WHEN atraso_chegada < 15 THEN '0 a 15 min'
            WHEN atraso_chegada < 60 THEN '15 a 60 min'
            WHEN atraso_chegada >= 60 THEN '>= 60 min' END AS faixa_atraso_chegada,
       count(*) AS n_conexoes,
       count(dt_partida_real_saida) AS n_com_partida_real,
       avg((epoch(dt_partida_real_saida) - epoch(dt_partida_prevista)) / 60) AS atraso_medio_partida_min
FROM ({PAIRS})
GROUP BY ALL
"""

CONNECTIONS_DISTINCT_LEGS = f"""
WITH raw AS (SELECT desc_status_risco, count(*) AS n_bruto FROM ({FACT_CONNECTIONS}) GROUP BY ALL),
dedup AS (
  SELECT desc_status_risco, count(*) AS n FROM (
    {FACT_CONNECTIONS.replace('FROM vra_voos', 'FROM (SELECT DISTINCT * EXCLUDE (id_arquivo), 0 AS id_arquivo FROM vra_voos)')}
  ) GROUP BY ALL
)
SELECT desc_status_risco, coalesce(n, 0) AS n, coalesce(n_bruto, 0) AS n_bruto
FROM dedup FULL JOIN raw USING (desc_status_risco)
"""

RISK_BY_CARRIER = f"""
SELECT cd_icao_empresa,
       CASE WHEN cd_icao_empresa = 'GLO' THEN 'Gol Linhas Aéreas' WHEN cd_icao_empresa = 'TAM' THEN 'LATAM Brasil'
            WHEN cd_icao_empresa = 'AZU' THEN 'Azul Linhas Aéreas' WHEN cd_icao_empresa = 'PTB' THEN 'VoePass'
            ELSE 'Empresa - ' || cd_icao_empresa END AS nm_empresa,
       desc_status_risco, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY cd_icao_empresa) AS share
FROM ({FACT_CONNECTIONS}) GROUP BY cd_icao_empresa, desc_status_risco
"""

RISK_BY_DAY = f"""
SELECT CAST(dt_partida_prevista AS DATE) AS sk_data, dayname(CAST(dt_partida_prevista AS DATE)) AS nm_dia_semana,
       desc_status_risco, count(*) AS n
FROM ({FACT_CONNECTIONS}) GROUP BY ALL
"""

RISK_BY_ARRIVAL_HOUR = f"""
SELECT CAST(hour(dt_chegada_real) AS INTEGER) AS hora, desc_status_risco, count(*) AS n
FROM ({FACT_CONNECTIONS}) GROUP BY ALL
"""

DAILY_RISK_TREND = f"""
WITH daily AS (
  SELECT CAST(dt_partida_prevista AS DATE) AS sk_data, count(*) AS n,
         count(*) FILTER (WHERE desc_status_risco = 'Risco Crítico') AS n_critico
  FROM ({FACT_CONNECTIONS}) GROUP BY ALL
)
SELECT sk_data, n, n_critico,
       CAST(sum(n) OVER w AS BIGINT) AS n_7d,
       CAST(sum(n_critico) OVER w AS BIGINT) AS n_critico_7d,
       sum(n_critico) OVER w / sum(n) OVER w AS share_critico_7d
FROM daily
WINDOW w AS (ORDER BY sk_data RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

CARRIER_HUB_SHARE = f"""
SELECT cd_icao_empresa,
       count(*) FILTER (WHERE cd_icao_destino = 'SBGR') AS n_chegadas,
       count(*) FILTER (WHERE cd_icao_origem = 'SBGR') AS n_partidas,
       (count(*) FILTER (WHERE cd_icao_destino = 'SBGR') + count(*) FILTER (WHERE cd_icao_origem = 'SBGR'))
         / sum(count(*) FILTER (WHERE cd_icao_destino = 'SBGR') + count(*) FILTER (WHERE cd_icao_origem = 'SBGR')) OVER ()
         AS share_movimentos
FROM ({SILVER_LEGS}) WHERE nm_situacao_voo = 'REALIZADO' GROUP BY cd_icao_empresa
"""

HUB_MOVEMENTS_PER_HOUR = f"""
WITH flown AS (SELECT * FROM ({SILVER_LEGS}) WHERE nm_situacao_voo = 'REALIZADO'),
moves AS (
  SELECT date_trunc('hour', dt_chegada_real) AS h, 1 AS a, 0 AS d FROM flown
  WHERE cd_icao_destino = 'SBGR' AND dt_chegada_real IS NOT NULL
  UNION ALL
  SELECT date_trunc('hour', dt_partida_real), 0, 1 FROM flown
  WHERE cd_icao_origem = 'SBGR' AND dt_partida_real IS NOT NULL
)
SELECT h AS hora_inicio, CAST(sum(a) AS BIGINT) AS n_chegadas, CAST(sum(d) AS BIGINT) AS n_partidas
FROM moves GROUP BY h
"""

ROUTE_VOLUME = f"""
SELECT cd_icao_origem, cd_icao_destino, count(*) AS n_legs,
       count(*) FILTER (WHERE nm_situacao_voo = 'REALIZADO') AS n_realizados,
       count(*) FILTER (WHERE nm_situacao_voo = 'CANCELADO') AS n_cancelados,
       count(*) FILTER (WHERE nm_situacao_voo IS NULL OR nm_situacao_voo NOT IN ('REALIZADO', 'CANCELADO')) AS n_outros
FROM ({SILVER_LEGS}) GROUP BY ALL
"""

_FLOWN_ARRIVALS = f"""
SELECT * FROM ({SILVER_LEGS})
WHERE nm_situacao_voo = 'REALIZADO' AND cd_icao_destino = 'SBGR' AND vl_atraso_chegada_min IS NOT NULL
"""

ON_TIME_BY_CARRIER = f"""
SELECT cd_icao_empresa, count(*) AS n, avg(vl_atraso_chegada_min) AS atraso_medio_min,
       max(vl_atraso_chegada_min) AS atraso_max_min,
       avg(CASE WHEN vl_atraso_chegada_min > 15 THEN 1.0 ELSE 0.0 END) AS share_atraso_15,
       avg(CASE WHEN vl_atraso_chegada_min < 0 THEN 1.0 ELSE 0.0 END) AS share_antecipado
FROM ({_FLOWN_ARRIVALS}) GROUP BY ALL
"""

DELAY_BY_ORIGIN_AIRPORT = f"""
SELECT cd_icao_origem,
       CASE WHEN cd_icao_origem = 'SBGR' THEN 'Guarulhos' WHEN cd_icao_origem = 'SBRJ' THEN 'Santos Dumont'
            WHEN cd_icao_origem = 'SBGL' THEN 'Galeão' WHEN cd_icao_origem = 'SBSP' THEN 'Congonhas'
            ELSE 'Outros' END AS nm_aeroporto,
       CASE WHEN cd_icao_origem = 'SBGR' THEN 'São Paulo' WHEN cd_icao_origem = 'SBRJ' THEN 'Rio de Janeiro'
            ELSE 'Interior/Outros' END AS nm_cidade,
       count(*) AS n, avg(vl_atraso_chegada_min) AS atraso_medio_min, max(vl_atraso_chegada_min) AS atraso_max_min
FROM ({_FLOWN_ARRIVALS}) GROUP BY ALL
"""

CANCELLATION_RATE_BY_CARRIER_MONTH = f"""
SELECT cd_icao_empresa, CAST(date_trunc('month', dt_partida_prevista) AS DATE) AS mes, count(*) AS n_legs,
       count(*) FILTER (WHERE nm_situacao_voo = 'CANCELADO') AS n_cancelados,
       count(*) FILTER (WHERE nm_situacao_voo = 'CANCELADO') / count(*) AS taxa_cancelamento
FROM ({SILVER_LEGS}) WHERE dt_partida_prevista IS NOT NULL GROUP BY ALL
"""

_ALL_FIELDS = (
    "sigla_icao_empresa, empresa_aerea, numero_voo, codigo_di, codigo_tipo_linha, modelo_equipamento, "
    "numero_assentos, sigla_icao_origem, descricao_origem, partida_prevista, partida_real, sigla_icao_destino, "
    "descricao_destino, chegada_prevista, chegada_real, situacao_voo, justificativa"
)

DUPLICATE_LINES_REPORT = f"""
WITH g AS (
  SELECT id_arquivo, {_ALL_FIELDS}, count(*) AS c FROM vra_voos GROUP BY ALL
)
SELECT id_arquivo, CAST(sum(c) AS BIGINT) AS n_linhas, count(*) AS n_distintas,
       CAST(sum(c) - count(*) AS BIGINT) AS n_excesso,
       count(*) FILTER (WHERE c > 1) AS n_repetidas,
       count(*) FILTER (WHERE c > 1 AND coalesce({HUB_FILTER}, false)) AS n_repetidas_hub
FROM g GROUP BY id_arquivo
"""

LATE_REPORTED_LEGS = f"""
SELECT v.id_arquivo, CAST(date_trunc('month', {_parse('v.partida_prevista')}) AS DATE) AS mes_voo,
       count(*) AS n_linhas,
       count(*) FILTER (WHERE coalesce(v.sigla_icao_origem = 'SBGR' OR v.sigla_icao_destino = 'SBGR', false)) AS n_hub
FROM vra_voos v JOIN vra_arquivos m USING (id_arquivo)
WHERE CAST(date_trunc('month', {_parse('v.partida_prevista')}) AS DATE) < make_date(m.ano, m.mes, 1)
GROUP BY ALL
"""

UNKNOWN_CODES_REPORT = f"""
WITH lines AS (SELECT row_number() OVER () AS line_id, * FROM vra_voos),
carrier_use AS (
  SELECT 'carrier' AS kind, sigla_icao_empresa AS code, coalesce({HUB_FILTER}, false) AS hub FROM lines
  WHERE sigla_icao_empresa IS NOT NULL AND sigla_icao_empresa NOT IN (SELECT cd_icao FROM empresas_aereas)
),
airport_use AS (
  SELECT DISTINCT line_id, code, hub FROM (
    SELECT line_id, sigla_icao_origem AS code, coalesce({HUB_FILTER}, false) AS hub FROM lines
    UNION ALL
    SELECT line_id, sigla_icao_destino, coalesce({HUB_FILTER}, false) FROM lines
  ) WHERE code IS NOT NULL AND code NOT IN (SELECT cd_icao FROM aerodromos)
)
SELECT kind, code, count(*) AS n_linhas, count(*) FILTER (WHERE hub) AS n_hub FROM carrier_use GROUP BY ALL
UNION ALL
SELECT 'airport', code, count(*), count(*) FILTER (WHERE hub) FROM airport_use GROUP BY ALL
"""

# Register entries of the codes in use, without the dimensions' labels.
AIRPORT_REGISTER_ENTRIES = f"""
SELECT u.cd_icao, r.nome AS nome_registro, r.cidade AS cidade_registro, r.uf, r.pais,
       CAST(r.fuso_utc_min AS INTEGER) AS fuso_utc_min, r.cd_icao IS NOT NULL AS no_registro
FROM (SELECT DISTINCT unnest([cd_icao_origem, cd_icao_destino]) AS cd_icao FROM ({SILVER_LEGS})) u
LEFT JOIN aerodromos r ON u.cd_icao = r.cd_icao
"""

CARRIER_REGISTER_ENTRIES = f"""
SELECT u.cd_icao_empresa, r.nome AS nome_registro, r.cd_iata, r.pais, r.ativa, r.cd_icao IS NOT NULL AS no_registro,
       u.n_realizados
FROM (
  SELECT cd_icao_empresa, count(*) FILTER (WHERE nm_situacao_voo = 'REALIZADO') AS n_realizados
  FROM ({SILVER_LEGS}) GROUP BY ALL
) u LEFT JOIN empresas_aereas r ON u.cd_icao_empresa = r.cd_icao
"""

STATUS_VALUES_PROFILE = f"""
SELECT situacao_voo, count(*) AS n_linhas,
       count(*) FILTER (WHERE coalesce({HUB_FILTER}, false)) AS n_hub,
       upper(trim(nfc_normalize(situacao_voo))) AS forma_normal,
       coalesce(situacao_voo = 'REALIZADO', false) AS conta_como_realizado
FROM vra_voos GROUP BY situacao_voo
"""

MANIFEST_RECONCILIATION = """
WITH counts AS (SELECT id_arquivo, count(*) AS n FROM vra_voos GROUP BY id_arquivo)
SELECT coalesce(m.id_arquivo, c.id_arquivo) AS id_arquivo, m.nome_arquivo, m.ano, m.mes, m.disponivel,
       coalesce(c.n, 0) AS n_linhas,
       CASE WHEN m.id_arquivo IS NULL THEN 'nao_listado' WHEN NOT m.disponivel THEN 'ausente'
            WHEN coalesce(c.n, 0) = 0 THEN 'vazio' ELSE 'ok' END AS estado
FROM vra_arquivos m FULL JOIN counts c ON m.id_arquivo = c.id_arquivo
"""

FACT_CONNECTIONS_STAR = f"""
SELECT {FACT_COLUMNS}, CAST(dt_partida_prevista AS DATE) AS sk_data, origem AS cd_icao_origem,
       destino AS cd_icao_destino
FROM ({PAIRS})
"""

_TIME_OK = "(regexp_full_match({f}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') AND try_strptime({f}, '%d/%m/%Y %H:%M') IS NOT NULL)"

_RULE_FLAGS = f"""
  coalesce(sigla_icao_origem IS NULL OR sigla_icao_destino IS NULL, false) AS airport_missing,
  coalesce((sigla_icao_origem IS NOT NULL AND NOT regexp_full_match(sigla_icao_origem, '[A-Z]{{4}}'))
        OR (sigla_icao_destino IS NOT NULL AND NOT regexp_full_match(sigla_icao_destino, '[A-Z]{{4}}')), false)
    AS airport_not_clean,
  sigla_icao_empresa IS NULL AS carrier_missing,
  coalesce(sigla_icao_empresa IS NOT NULL AND NOT regexp_full_match(sigla_icao_empresa, '[A-Z]{{3}}'), false)
    AS carrier_not_clean,
  numero_voo IS NULL AS flight_missing,
  coalesce(situacao_voo NOT IN ('REALIZADO', 'CANCELADO', 'NÃO INFORMADO'), true) AS status_unknown,
  coalesce((partida_prevista IS NOT NULL AND NOT coalesce({_TIME_OK.format(f='partida_prevista')}, false))
        OR (partida_real IS NOT NULL AND NOT coalesce({_TIME_OK.format(f='partida_real')}, false))
        OR (chegada_prevista IS NOT NULL AND NOT coalesce({_TIME_OK.format(f='chegada_prevista')}, false))
        OR (chegada_real IS NOT NULL AND NOT coalesce({_TIME_OK.format(f='chegada_real')}, false)), false)
    AS time_unparseable
"""

_LINE_RULES = (
    "airport_missing",
    "airport_not_clean",
    "carrier_missing",
    "carrier_not_clean",
    "flight_missing",
    "status_unknown",
    "time_unparseable",
)

VALIDATE_EXTRACT = f"""
WITH flags AS (
  SELECT id_arquivo, {_RULE_FLAGS},
         row_number() OVER (PARTITION BY id_arquivo, {_ALL_FIELDS}) > 1 AS repeated_line
  FROM vra_voos
),
per_file AS (
  SELECT id_arquivo, count(*) AS n_lines,
         {', '.join(f'count(*) FILTER (WHERE {r}) AS {r}' for r in _LINE_RULES)},
         count(*) FILTER (WHERE repeated_line) AS repeated_line
  FROM flags GROUP BY id_arquivo
)
SELECT id_arquivo, rule, n_lines, n_failed FROM (
  UNPIVOT per_file ON {', '.join(_LINE_RULES)}, repeated_line INTO NAME rule VALUE n_failed
)
"""

QUARANTINE_BAD_LINES = f"""
WITH flags AS (SELECT *, {_RULE_FLAGS} FROM vra_voos)
SELECT id_arquivo, {_ALL_FIELDS},
       list_sort(list_filter([{', '.join(f"CASE WHEN {r} THEN '{r}' END" for r in _LINE_RULES)}], lambda x: x IS NOT NULL))
         AS reasons
FROM flags
WHERE {' OR '.join(_LINE_RULES)}
"""

ALL_LINES = "SELECT * FROM vra_voos"

LINE_CODES_AND_TIMES = (
    "SELECT id_arquivo, sigla_icao_empresa, numero_voo, sigla_icao_origem, sigla_icao_destino, partida_prevista, "
    "partida_real, chegada_prevista, chegada_real, situacao_voo FROM vra_voos"
)

HUB_LINES = f"SELECT * FROM vra_voos WHERE {HUB_FILTER}"

OPERATED_LEGS = f"SELECT {SILVER_COLUMNS} FROM ({SILVER_LEGS}) WHERE nm_situacao_voo = 'REALIZADO'"

LEGS_BY_DIRECTION = f"""
SELECT {SILVER_COLUMNS}, 'chegada' AS sentido FROM ({SILVER_LEGS}) WHERE cd_icao_destino = 'SBGR'
UNION ALL
SELECT {SILVER_COLUMNS}, 'partida' FROM ({SILVER_LEGS}) WHERE cd_icao_origem = 'SBGR'
"""

CONNECTION_PAIRS = (
    "SELECT cd_icao_empresa, nr_voo_chegada, nr_voo_partida, dt_chegada_real, dt_partida_prevista, "
    f"janela_conexao_min FROM ({PAIRS})"
)

CONNECTIONS_PER_RISK = f"SELECT desc_status_risco, count(*) AS n FROM ({FACT_CONNECTIONS}) GROUP BY ALL"

CARRIER_CODES = f"SELECT DISTINCT cd_icao_empresa FROM ({SILVER_LEGS})"

DEPARTURE_DATES = f"SELECT DISTINCT CAST(dt_partida_prevista AS DATE) AS sk_data FROM ({SILVER_LEGS})"

AIRPORT_CODES = f"""
SELECT cd_icao_origem AS cd_icao FROM ({SILVER_LEGS})
UNION
SELECT cd_icao_destino FROM ({SILVER_LEGS})
"""

TEN_TIGHTEST = f"""
SELECT janela_conexao_min, cd_icao_empresa, nr_voo_chegada, nr_voo_partida, desc_status_risco
FROM ({FACT_CONNECTIONS})
ORDER BY janela_conexao_min NULLS FIRST, cd_icao_empresa NULLS FIRST, nr_voo_chegada NULLS FIRST,
         nr_voo_partida NULLS FIRST
LIMIT 10
"""

PARSED_TIMES = f"""
SELECT partida_prevista, partida_real, chegada_prevista, chegada_real,
       {_parse('partida_prevista')} AS dt_partida_prevista, {_parse('partida_real')} AS dt_partida_real,
       {_parse('chegada_prevista')} AS dt_chegada_prevista, {_parse('chegada_real')} AS dt_chegada_real
FROM vra_voos
"""

LINE_ARRIVAL_DELAY = f"""
SELECT id_arquivo, sigla_icao_empresa, numero_voo,
       (epoch({_parse('chegada_real')}) - epoch({_parse('chegada_prevista')})) / 60 AS vl_atraso_chegada_min
FROM vra_voos
"""

CONNECTION_GAPS = (
    "SELECT cd_icao_empresa, nr_voo_chegada, nr_voo_partida, janela_conexao_min, desc_status_risco "
    f"FROM ({FACT_CONNECTIONS})"
)

_PLANNED = f"""
SELECT a.cd_icao_empresa, a.nr_voo AS nr_voo_chegada, b.nr_voo AS nr_voo_perdido, b.cd_icao_destino,
       a.dt_chegada_real, b.dt_partida_prevista,
       (epoch(b.dt_partida_prevista) - epoch(a.dt_chegada_prevista)) / 60 AS planned,
       CASE WHEN a.nm_situacao_voo IS DISTINCT FROM 'REALIZADO' OR a.dt_chegada_real IS NULL THEN 1
            WHEN b.nm_situacao_voo = 'CANCELADO' THEN 2
            WHEN b.nm_situacao_voo IS DISTINCT FROM 'REALIZADO' OR b.dt_partida_real IS NULL THEN 3
            WHEN b.dt_partida_real < a.dt_chegada_real + INTERVAL 30 MINUTE THEN 4 ELSE 5 END AS outcome
FROM ({SILVER_LEGS}) a JOIN ({SILVER_LEGS}) b USING (cd_icao_empresa)
WHERE a.cd_icao_destino = 'SBGR' AND b.cd_icao_origem = 'SBGR'
  AND epoch(b.dt_partida_prevista) - epoch(a.dt_chegada_prevista) BETWEEN 1800 AND 14400
"""

PLANNED_CONNECTION_OUTCOMES = f"""
SELECT cd_icao_empresa,
       CASE WHEN planned < 60 THEN 'Risco Crítico' WHEN planned < 90 THEN 'Risco Médio' ELSE 'Seguro' END AS risco_previsto,
       count(*) AS n_planejadas, count(*) FILTER (outcome = 1) AS n_sem_chegada, count(*) FILTER (outcome = 2) AS n_canceladas,
       count(*) FILTER (outcome = 3) AS n_sem_partida, count(*) FILTER (outcome = 4) AS n_perdidas,
       count(*) FILTER (outcome = 5) AS n_mantidas
FROM ({_PLANNED}) GROUP BY ALL
"""

REBOOK_LOST_CONNECTIONS = f"""
WITH lost AS (SELECT *, row_number() OVER () AS pair FROM ({_PLANNED}) WHERE outcome IN (2, 4)),
flown AS (
  SELECT cd_icao_empresa, cd_icao_destino, dt_partida_real AS leaves FROM ({SILVER_LEGS})
  WHERE nm_situacao_voo = 'REALIZADO' AND cd_icao_origem = 'SBGR'
),
found AS (
  SELECT pair, min(leaves) AS leaves FROM lost JOIN flown USING (cd_icao_empresa, cd_icao_destino)
  WHERE leaves >= dt_chegada_real + INTERVAL 30 MINUTE GROUP BY pair
)
SELECT cd_icao_empresa, nr_voo_chegada, nr_voo_perdido, cd_icao_destino, dt_chegada_real, dt_partida_prevista,
       leaves AS dt_proxima_partida, (epoch(leaves) - epoch(dt_chegada_real)) / 60 AS espera_min
FROM lost LEFT JOIN found USING (pair)
"""

REBUILD_TIMETABLE = f"""
WITH days AS (
  SELECT DISTINCT cd_icao_empresa, nr_voo, cd_icao_origem, cd_icao_destino,
         strftime(dt_partida_prevista, '%H:%M') AS horario_partida, CAST(dt_partida_prevista AS DATE) AS day
  FROM ({SILVER_LEGS}) WHERE dt_partida_prevista IS NOT NULL
),
starts AS (  -- a date opens a period if none of the seven days before it is a date of the flight
  SELECT * FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM days e WHERE e.day BETWEEN d.day - 7 AND d.day - 1 AND e.horario_partida = d.horario_partida
      AND e.cd_icao_empresa IS NOT DISTINCT FROM d.cd_icao_empresa AND e.nr_voo IS NOT DISTINCT FROM d.nr_voo
      AND e.cd_icao_origem IS NOT DISTINCT FROM d.cd_icao_origem AND e.cd_icao_destino IS NOT DISTINCT FROM d.cd_icao_destino)
),
placed AS (
  SELECT d.*, max(s.day) AS inicio FROM days d JOIN starts s ON s.day <= d.day AND s.horario_partida = d.horario_partida
    AND s.cd_icao_empresa IS NOT DISTINCT FROM d.cd_icao_empresa AND s.nr_voo IS NOT DISTINCT FROM d.nr_voo
    AND s.cd_icao_origem IS NOT DISTINCT FROM d.cd_icao_origem AND s.cd_icao_destino IS NOT DISTINCT FROM d.cd_icao_destino
  GROUP BY ALL
)
SELECT cd_icao_empresa, nr_voo, cd_icao_origem, cd_icao_destino, horario_partida, inicio, max(day) AS fim,
       count(*) AS n_dias, list_sort(list_distinct(list(CAST(isodow(day) AS INTEGER)))) AS dias_semana
FROM placed GROUP BY cd_icao_empresa, nr_voo, cd_icao_origem, cd_icao_destino, horario_partida, inicio
"""

_DISAGREES = "CASE WHEN count(DISTINCT {f}) + CAST(count({f}) < count(*) AS INTEGER) > 1 THEN '{f}' END"

CONFLICTING_LEG_REPORTS = f"""
SELECT sigla_icao_empresa, numero_voo, sigla_icao_origem, sigla_icao_destino, {_parse('partida_prevista')} AS dt_partida_prevista,
       count(*) AS n_linhas, count(DISTINCT ({_ALL_FIELDS})) AS n_versoes, count(DISTINCT id_arquivo) AS n_arquivos,
       list_sort(list_filter([{', '.join(_DISAGREES.format(f=field) for field in _ALL_FIELDS.replace(' ', '').split(','))}],
                             lambda field: field IS NOT NULL)) AS campos_divergentes
FROM vra_voos
WHERE sigla_icao_empresa IS NOT NULL AND numero_voo IS NOT NULL AND sigla_icao_origem IS NOT NULL
  AND sigla_icao_destino IS NOT NULL AND {_parse('partida_prevista')} IS NOT NULL
GROUP BY ALL HAVING n_versoes > 1
"""

RECOMMEND_CONNECT_TIME = f"""
WITH pairs AS (SELECT cd_icao_empresa, CAST(planned AS INTEGER) AS gap, outcome = 5 AS kept FROM ({_PLANNED}) WHERE outcome > 3),
least AS (
  SELECT cd_icao_empresa, m.gap AS least, count(*) AS served, avg(CAST(kept AS INTEGER)) AS share
  FROM pairs JOIN (SELECT DISTINCT cd_icao_empresa, gap FROM pairs) m USING (cd_icao_empresa) WHERE pairs.gap >= m.gap GROUP BY ALL
),
chosen AS (SELECT cd_icao_empresa, min(least) AS least, max(served) AS served FROM least WHERE share >= 0.95 GROUP BY ALL)
SELECT cd_icao_empresa, count(*) AS n_conexoes, avg(CAST(kept AS INTEGER)) AS taxa_mantida,
       any_value(least) AS tempo_minimo_min, coalesce(any_value(served), 0) AS n_atendidas
FROM pairs LEFT JOIN chosen USING (cd_icao_empresa) GROUP BY cd_icao_empresa
"""

HOLD_LATE_DEPARTURES = f"""
WITH legs AS (SELECT *, row_number() OVER () AS leg FROM ({SILVER_LEGS}) WHERE nm_situacao_voo = 'REALIZADO'),
needs AS (
  SELECT b.cd_icao_empresa, b.leg, 30 - CAST(epoch(b.dt_partida_real) - epoch(a.dt_chegada_real) AS BIGINT) // 60 AS need
  FROM legs a JOIN legs b USING (cd_icao_empresa)
  WHERE a.cd_icao_destino = 'SBGR' AND b.cd_icao_origem = 'SBGR'
    AND b.dt_partida_prevista BETWEEN a.dt_chegada_prevista + INTERVAL 30 MINUTE AND a.dt_chegada_prevista + INTERVAL 4 HOUR
    AND b.dt_partida_real < a.dt_chegada_real + INTERVAL 30 MINUTE
),
flights AS (
  SELECT cd_icao_empresa, limite_min, leg, count(*) AS missed, count(*) FILTER (need <= limite_min) AS saved,
         max(need) FILTER (need <= limite_min) AS hold
  FROM needs CROSS JOIN (VALUES (15), (30), (60)) limits (limite_min) GROUP BY ALL
)
SELECT cd_icao_empresa, limite_min, CAST(sum(missed) AS BIGINT) AS n_perdidas, CAST(sum(saved) AS BIGINT) AS n_salvas,
       count(hold) AS n_partidas_retidas, CAST(coalesce(sum(hold), 0) AS BIGINT) AS espera_total_min
FROM flights GROUP BY ALL
"""

PEAK_OPEN_CONNECTIONS = f"""
WITH fact AS (SELECT dt_chegada_real AS opens, dt_partida_prevista AS closes, desc_status_risco AS risk FROM ({PAIRS})),
minutes AS (SELECT DISTINCT opens AS minute FROM fact UNION SELECT DISTINCT date_trunc('day', closes) FROM fact),
load AS (
  SELECT minute, count(*) AS n, count(*) FILTER (risk = 'Risco Crítico') AS critical
  FROM minutes JOIN fact ON opens <= minute AND closes > minute GROUP BY minute
)
SELECT CAST(minute AS DATE) AS dt_referencia, n AS n_pico, minute AS inicio_pico, critical AS n_pico_critico
FROM load QUALIFY row_number() OVER (PARTITION BY CAST(minute AS DATE) ORDER BY n DESC, minute) = 1
"""

BANK_LOAD_BY_CARRIER_HOUR = f"""
WITH flown AS (SELECT * FROM ({SILVER_LEGS}) WHERE nm_situacao_voo = 'REALIZADO'),
moves AS (
  SELECT cd_icao_empresa, dt_chegada_real AS time, 'in' AS kind FROM flown WHERE cd_icao_destino = 'SBGR'
  UNION ALL SELECT cd_icao_empresa, dt_partida_real, 'out' FROM flown WHERE cd_icao_origem = 'SBGR'
  UNION ALL SELECT cd_icao_empresa, dt_chegada_real, 'fed' FROM ({PAIRS})
)
SELECT cd_icao_empresa, date_trunc('hour', time) AS hora_inicio, count(*) FILTER (kind = 'in') AS n_chegadas,
       count(*) FILTER (kind = 'out') AS n_partidas, count(*) FILTER (kind = 'fed') AS n_conexoes
FROM moves WHERE time IS NOT NULL GROUP BY ALL
"""

DISRUPTION_REASONS = f"""
WITH legs AS (
  SELECT nullif(trim(regexp_replace(lower(nfc_normalize(justificativa)), '[\\s\\p{{Z}}]+', ' ', 'g')), '') AS motivo, situacao_voo,
         (epoch({_parse('chegada_real')}) - epoch({_parse('chegada_prevista')})) / 60 AS delay
  FROM vra_voos WHERE {HUB_FILTER}
)
SELECT motivo, count(*) AS n_linhas, count(*) FILTER (situacao_voo = 'CANCELADO') AS n_cancelados,
       count(*) FILTER (situacao_voo = 'REALIZADO' AND delay > 0) AS n_com_atraso,
       avg(delay) FILTER (situacao_voo = 'REALIZADO' AND delay > 0) AS atraso_medio_min
FROM legs GROUP BY motivo
"""

# Distances follow from the angle between two unit vectors.
HUB_DEPENDENT_PAIRS = f"""
WITH places AS (
  SELECT cd_icao AS code, cos(radians(latitude)) * cos(radians(longitude)) AS x, cos(radians(latitude)) * sin(radians(longitude)) AS y,
         sin(radians(latitude)) AS z FROM aerodromos
),
distances AS (
  SELECT a.code AS start, b.code AS stop,
         2 * 6371 * asin(least(1, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / 2)) AS km
  FROM places a CROSS JOIN places b
),
routes AS (SELECT origem, destino, count(*) AS n_conexoes FROM ({PAIRS}) GROUP BY ALL)
SELECT origem, destino, n_conexoes,
       (SELECT count(*) FROM vra_voos WHERE sigla_icao_origem = origem AND sigla_icao_destino = destino AND situacao_voo = 'REALIZADO') AS n_diretos,
       straight.km AS km_direto, there.km + onward.km AS km_via_hub, (there.km + onward.km) / nullif(straight.km, 0) AS fator_desvio
FROM routes
LEFT JOIN distances straight ON straight.start = origem AND straight.stop = destino
LEFT JOIN distances there ON there.start = origem AND there.stop = 'SBGR'
LEFT JOIN distances onward ON onward.start = 'SBGR' AND onward.stop = destino
"""

SNAPSHOT_LEG_HISTORY = f"""
WITH reports AS (
  SELECT cd_icao_empresa, nr_voo, cd_icao_origem, cd_icao_destino, dt_partida_prevista, publicado_em, id_arquivo,
         nm_situacao_voo, dt_partida_real, dt_chegada_real
  FROM ({SILVER_LEGS}) JOIN vra_arquivos USING (id_arquivo)
  WHERE cd_icao_empresa IS NOT NULL AND nr_voo IS NOT NULL AND cd_icao_origem IS NOT NULL AND cd_icao_destino IS NOT NULL
    AND dt_partida_prevista IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY cd_icao_empresa, nr_voo, cd_icao_origem, cd_icao_destino, dt_partida_prevista, id_arquivo
    ORDER BY (nm_situacao_voo IS NOT DISTINCT FROM 'REALIZADO') DESC, dt_chegada_real DESC NULLS LAST,
             dt_partida_real DESC NULLS LAST, nm_situacao_voo NULLS LAST) = 1
),
changes AS (
  SELECT * FROM reports
  WINDOW leg AS (PARTITION BY cd_icao_empresa, nr_voo, cd_icao_origem, cd_icao_destino, dt_partida_prevista ORDER BY publicado_em, id_arquivo)
  QUALIFY row_number() OVER leg = 1 OR nm_situacao_voo IS DISTINCT FROM lag(nm_situacao_voo) OVER leg
    OR dt_partida_real IS DISTINCT FROM lag(dt_partida_real) OVER leg OR dt_chegada_real IS DISTINCT FROM lag(dt_chegada_real) OVER leg
)
SELECT cd_icao_empresa, nr_voo, cd_icao_origem, cd_icao_destino, dt_partida_prevista, CAST(row_number() OVER leg AS INTEGER) AS n_versao,
       nm_situacao_voo, dt_partida_real, dt_chegada_real, publicado_em AS valido_de, lead(publicado_em) OVER leg AS valido_ate
FROM changes
WINDOW leg AS (PARTITION BY cd_icao_empresa, nr_voo, cd_icao_origem, cd_icao_destino, dt_partida_prevista ORDER BY publicado_em, id_arquivo)
"""
