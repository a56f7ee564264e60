"""DuckDB text shared by the reference SQL that the tests run beside each Spark job.

Each job module keeps the SQL that states what it returns as a constant named
``<JOB>_SQL``; the pieces here keep those statements consistent.  They run in DuckDB
over views named after the landed tables.
"""

# Strict flight time: exact 'yyyy-MM-dd HH:mm:ss' shape naming a real date and time.
_TS_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def ts(x: str) -> str:
    """DuckDB expression: the text ``x`` as TIMESTAMP, NULL unless strictly valid."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_TS_SHAPE}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


def day_first(x: str) -> str:
    """DuckDB expression: 'dd/MM/yyyy' text as DATE, NULL unless strictly valid."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"
    )


def code_piece(x: str, i: int) -> str:
    """DuckDB expression: piece ``i`` (0-based) of ``x`` split at single spaces."""
    return f"string_split({x}, ' ')[{i + 1}]"


# Legal name per registry ICAO code.
AIRLINES_CTE = """airlines AS (
  SELECT code AS icao, min(razao_social) AS legal_name
  FROM (SELECT string_split(icao_iata, ' ')[1] AS code, razao_social FROM airline_registry)
  WHERE code IS NOT NULL
  GROUP BY code)"""

# Reply status per answered code, and the decoded body.
REPLIES_CTE = """replies AS (
  SELECT icao_param, http_status, j,
         CASE WHEN json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'error') THEN 'not_found'
              WHEN json_type(j) = 'OBJECT' THEN 'ok'
              ELSE 'failed' END AS status
  FROM (SELECT icao_param, http_status,
               CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
        FROM airport_service))"""

# Found airports with the fields the reports use.
KNOWN_CTE = """known AS (
  SELECT icao_param AS icao, j->>'name' AS name, j->>'county' AS county,
         j->>'country_iso' AS country_iso
  FROM replies WHERE status = 'ok')"""

# Distinct airport codes used by flights.
CODES_CTE = """codes AS (
  SELECT icao_aerodromo_origem AS icao FROM flight_records WHERE icao_aerodromo_origem IS NOT NULL
  UNION
  SELECT icao_aerodromo_destino FROM flight_records WHERE icao_aerodromo_destino IS NOT NULL)"""


def minutes(a: str, b: str) -> str:
    """DuckDB expression: minutes from timestamp ``a`` to ``b`` as DOUBLE."""
    return f"((epoch({b}) - epoch({a})) / 60.0)"


# Flight records with their four strictly parsed times (sd, ad, sa, aa).
FLIGHTS_TS_CTE = f"""ft AS (
  SELECT *, {ts('partida_prevista')} AS sd, {ts('partida_real')} AS ad,
         {ts('chegada_prevista')} AS sa, {ts('chegada_real')} AS aa
  FROM flight_records)"""
