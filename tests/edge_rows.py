"""Hand-written extract lines that pin the connection rules at their edges.

All rows are made up for the tests: carriers, flight numbers and times are
invented so that each row exercises one rule (band edges, status spelling,
NULL carriers, month boundaries, duplicates, hub-to-hub legs).
"""

HEADER = (
    "Sigla ICAO Empresa Aérea;Número Voo;Sigla ICAO Aeroporto Origem;Sigla ICAO Aeroporto Destino;"
    "Partida Prevista;Partida Real;Chegada Prevista;Chegada Real;Situação Voo"
)

ROWS = [
    "GLO;0100;SBRJ;SBGR;15/01/2025 08:50;15/01/2025 09:00;15/01/2025 09:50;15/01/2025 10:00;REALIZADO",
    "GLO;1000;SBGR;SBGL;15/01/2025 10:00;;;;REALIZADO",
    "GLO;1029;SBGR;SBGL;15/01/2025 10:29;;;;REALIZADO",
    "GLO;1030;SBGR;SBGL;15/01/2025 10:30;15/01/2025 13:00;;;REALIZADO",
    "GLO;1059;SBGR;SBRJ;15/01/2025 10:59;;;;REALIZADO",
    "GLO;1060;SBGR;SBSP;15/01/2025 11:00;;;;REALIZADO",
    "GLO;1089;SBGR;SBBR;15/01/2025 11:29;;;;REALIZADO",
    "GLO;1090;SBGR;SBBR;15/01/2025 11:30;;;;REALIZADO",
    "GLO;1120;SBGR;SBBR;15/01/2025 12:00;;;;REALIZADO",
    "GLO;1240;SBGR;SBBR;15/01/2025 14:00;;;;REALIZADO",
    "GLO;1241;SBGR;SBBR;15/01/2025 14:01;;;;REALIZADO",
    "GLO;1900;SBGR;SBBR;15/01/2025 11:15;;;;CANCELADO",
    "GLO;1901;SBGR;SBBR;15/01/2025 11:15;;;;realizado",
    "TAM;3000;SBGR;SBBR;15/01/2025 11:00;;;;REALIZADO",
    "AZU;4000;SBPA;SBGR;31/01/2025 22:00;31/01/2025 22:00;31/01/2025 23:45;31/01/2025 23:30;REALIZADO",
    "AZU;4050;SBGR;SBPA;01/02/2025 00:20;;;;REALIZADO",
    "AZU;4050;SBGR;SBPA;01/02/2025 00:20;;;;REALIZADO",
    "PTB;2000;SBGR;SBGR;20/01/2025 10:00;20/01/2025 08:00;20/01/2025 10:45;20/01/2025 08:45;REALIZADO",
    ";9000;SBRJ;SBGR;15/01/2025 09:00;15/01/2025 09:00;15/01/2025 10:00;15/01/2025 10:00;REALIZADO",
    ";9001;SBGR;;15/01/2025 11:00;;;;REALIZADO",
    "AAL;0950;KMIA;SBGR;;15/01/2025 01:00;;15/01/2025 10:00;REALIZADO",
    "TAP;0082;SBGR;LPPT;01/04/2025 16:00;;;;NÃO INFORMADO",
    "KLM;0700;SBCF;SBRJ;16/01/2025 09:00;16/01/2025 09:00;16/01/2025 10:00;16/01/2025 10:00;REALIZADO",
]

# (carrier, inbound, outbound, gap, label) of every expected connection.
EXPECTED_CONNECTIONS = [
    ("GLO", "0100", "1030", 30.0, "Risco Crítico"),
    ("AZU", "4000", "4050", 50.0, "Risco Crítico"),
    ("AZU", "4000", "4050", 50.0, "Risco Crítico"),
    ("GLO", "0100", "1059", 59.0, "Risco Crítico"),
    ("GLO", "0100", "1060", 60.0, "Risco Médio"),
    ("PTB", "2000", "2000", 75.0, "Risco Médio"),
    ("GLO", "0100", "1089", 89.0, "Risco Médio"),
    ("GLO", "0100", "1090", 90.0, "Seguro"),
    ("GLO", "0100", "1120", 120.0, "Seguro"),
    ("GLO", "0100", "1240", 240.0, "Seguro"),
]


def csv_text(rows=ROWS, header=HEADER) -> str:
    return "\n".join([header, *rows]) + "\n"


def write_csv(path, encoding: str = "utf-8", rows=ROWS, header=HEADER, bom: bool = False) -> str:
    data = csv_text(rows, header).encode(encoding)
    if bom:
        data = b"\xef\xbb\xbf" + data
    with open(path, "wb") as f:
        f.write(data)
    return str(path)
