"""Business constants, column names and the connection rules.

Table names, column names and labels are the data contract of the gold layer
and stay in Portuguese; everything else is English.
"""

from __future__ import annotations

from dataclasses import dataclass

# The hub airport and the status that marks a leg as flown.
HUB = "SBGR"
OPERATED = "REALIZADO"
CANCELLED = "CANCELADO"
NOT_REPORTED = "NÃO INFORMADO"
# The three status values a clean extract line may carry (composed Unicode form).
KNOWN_STATUSES = (OPERATED, CANCELLED, NOT_REPORTED)

# Risk labels of the connection fact.
RISK_CRITICAL = "Risco Crítico"
RISK_MEDIUM = "Risco Médio"
RISK_SAFE = "Seguro"
RISK_LABELS = (RISK_CRITICAL, RISK_MEDIUM, RISK_SAFE)

# Text layout of every time field in the extract.
TIME_PATTERN = "dd/MM/yyyy HH:mm"

# Airport code -> display name used by the airport dimension; any other code is OTHER_AIRPORT.
AIRPORT_NAMES = {
    "SBGR": "Guarulhos",
    "SBRJ": "Santos Dumont",
    "SBGL": "Galeão",
    "SBSP": "Congonhas",
}
OTHER_AIRPORT = "Outros"

# Airport code -> city used by the airport dimension; any other code is OTHER_CITY.
AIRPORT_CITIES = {
    "SBGR": "São Paulo",
    "SBRJ": "Rio de Janeiro",
}
OTHER_CITY = "Interior/Outros"

# Carrier code -> display name used by the carrier dimension; any other code
# is shown as CARRIER_PREFIX followed by the code.
CARRIER_NAMES = {
    "GLO": "Gol Linhas Aéreas",
    "TAM": "LATAM Brasil",
    "AZU": "Azul Linhas Aéreas",
    "PTB": "VoePass",
}
CARRIER_PREFIX = "Empresa - "

# The 17 fields of an extract line, named as in the raw table, in file order.
RAW_COLUMNS = (
    "sigla_icao_empresa",
    "empresa_aerea",
    "numero_voo",
    "codigo_di",
    "codigo_tipo_linha",
    "modelo_equipamento",
    "numero_assentos",
    "sigla_icao_origem",
    "descricao_origem",
    "partida_prevista",
    "partida_real",
    "sigla_icao_destino",
    "descricao_destino",
    "chegada_prevista",
    "chegada_real",
    "situacao_voo",
    "justificativa",
)

# Header line of the published CSV files, in file order (one per RAW_COLUMNS entry).
CSV_HEADERS = (
    "Sigla ICAO Empresa Aérea",
    "Empresa Aérea",
    "Número Voo",
    "Código DI",
    "Código Tipo Linha",
    "Modelo Equipamento",
    "Número de Assentos",
    "Sigla ICAO Aeroporto Origem",
    "Descrição Aeroporto Origem",
    "Partida Prevista",
    "Partida Real",
    "Sigla ICAO Aeroporto Destino",
    "Descrição Aeroporto Destino",
    "Chegada Prevista",
    "Chegada Real",
    "Situação Voo",
    "Justificativa",
)

HEADER_TO_RAW = dict(zip(CSV_HEADERS, RAW_COLUMNS))

# Raw field -> silver column for the nine fields silver keeps.
SILVER_SOURCES = {
    "cd_icao_empresa": "sigla_icao_empresa",
    "nr_voo": "numero_voo",
    "cd_icao_origem": "sigla_icao_origem",
    "cd_icao_destino": "sigla_icao_destino",
    "dt_partida_prevista": "partida_prevista",
    "dt_partida_real": "partida_real",
    "dt_chegada_prevista": "chegada_prevista",
    "dt_chegada_real": "chegada_real",
    "nm_situacao_voo": "situacao_voo",
}

SILVER_COLUMNS = (
    "cd_icao_empresa",
    "nr_voo",
    "cd_icao_origem",
    "cd_icao_destino",
    "dt_partida_prevista",
    "dt_partida_real",
    "dt_chegada_prevista",
    "dt_chegada_real",
    "nm_situacao_voo",
    "vl_atraso_chegada_min",
)

FACT_COLUMNS = (
    "cd_icao_empresa",
    "nr_voo_chegada",
    "nr_voo_partida",
    "dt_chegada_real",
    "dt_partida_prevista",
    "janela_conexao_min",
    "desc_status_risco",
)

STAGING_VIEW = "stg_anac_vra"
GOLD_SCHEMA = "gold"
FACT_TABLE = "fato_conexoes"
DIM_AIRPORTS = "dim_aeroportos"
DIM_CARRIERS = "dim_empresas"
DIM_CALENDAR = "dim_calendario"
PARTITION_COLUMN = "dt_referencia"


def garbled(text: str) -> str:
    """The spelling a UTF-8 text takes when its bytes are decoded as Latin-1."""
    return text.encode("utf-8").decode("latin-1")


@dataclass(frozen=True)
class ConnectionRules:
    """What makes a pair of legs a connection, and how it is graded.

    A connection is an operated arrival at ``hub`` followed by an operated
    departure from ``hub`` of the same carrier whose scheduled time lies
    ``min_gap`` to ``max_gap`` minutes (both inclusive) after the arrival's
    actual time. Gaps below ``critical_below`` are critical, below
    ``medium_below`` medium, the rest safe.
    """

    hub: str = HUB
    status: str = OPERATED
    min_gap: int = 30
    max_gap: int = 240
    critical_below: float = 60
    medium_below: float = 90

    def __post_init__(self):
        if self.max_gap < self.min_gap:
            raise ValueError("max_gap must not be below min_gap")
